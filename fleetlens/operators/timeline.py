"""Operators on per-key event histories: latest state and validity periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    hour,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    minute,
    second,
    struct,
    when,
)

from fleetlens.operators.filters import frequent_keys

LONG_HISTORY_THRESHOLD = 1_000


def latest_per_key(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Partial aggregation reduces a hot key to one row per task."""
    value_cols = [name for name in events.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return (
        events.groupBy(*keys)
        .agg(latest)
        .select(*keys, "_latest.*")
        .select(*events.columns)
    )


def build_validity_periods(
    events: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    long_history_threshold: int = LONG_HISTORY_THRESHOLD,
) -> DataFrame:
    """Collapse each key's runs of equal values into SCD Type 2 rows: `key`, `valid_from`, `valid_to`, `value_col`.

    `valid_to` is the start of the next run, or null for the last. Each key must have at most one event per
    timestamp. Values are compared with null-safe equality.

    A key with at least `long_history_threshold` events is never sorted in a single task. Its runs are merged within
    each second and then within each hour, leaving at most two runs per hour for the final merge.
    """
    runs = events.select(
        key,
        col(time_col).alias("valid_from"),
        lit(None).cast(events.schema[time_col].dataType).alias("valid_to"),
        value_col,
        lit(True).alias("_may_continue"),
    )
    hour_bucket = struct(col("valid_from").cast("date"), hour("valid_from"))
    second_bucket = struct(hour_bucket, minute("valid_from"), second("valid_from"))
    global_bucket = lit(0)

    hot_keys = frequent_keys(events, key, long_history_threshold)
    regular_runs = hot_keys.join(runs, "left_anti")
    hot_runs = hot_keys.join(runs, "left_semi")
    for time_bucket in (second_bucket, hour_bucket):
        hot_runs = _merge_adjacent_runs(hot_runs, key, value_col, time_bucket)
    return _merge_adjacent_runs(
        regular_runs.unionByName(hot_runs), key, value_col, global_bucket
    ).drop("_may_continue")


def _merge_adjacent_runs(
    runs: DataFrame, key: str, value_col: str, time_bucket: Column
) -> DataFrame:
    """Merge each key's adjacent runs that have equal values and start in the same `time_bucket`.

    Afterwards only a bucket's first run has `_may_continue` set, and only its last has a null `valid_to`. All other
    runs are final. Each final run gets its own window partition to avoid skew when merging over a wider bucket.
    """
    start = col("valid_from")
    may_continue = col("_may_continue")
    continues = col("_continues")
    is_final = ~may_continue & isnotnull("valid_to")
    window = Window.partitionBy(key, "_lane").orderBy(start)
    is_unchanged = lag(start).over(window).isNotNull() & col(value_col).eqNullSafe(
        lag(value_col).over(window)
    )
    merged_start = F.max(when(~continues, start)).over(window)
    return (
        runs.withColumn("_lane", struct(time_bucket, when(is_final, start)))
        .withColumn("_continues", may_continue & is_unchanged)
        .withColumns(
            {
                "valid_from": merged_start,
                "valid_to": coalesce("valid_to", lead(start).over(window)),
                "_may_continue": ~is_final
                & (merged_start == first(start).over(window)),
                "_goes_on": lead(continues, default=False).over(window),
            }
        )
        .filter(~col("_goes_on"))
        .select(*runs.columns)
    )
