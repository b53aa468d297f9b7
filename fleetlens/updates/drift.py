"""Detect monthly distribution drift between incoming rows and the registry, which row-level checks can miss."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from fleetlens.functions.dates import month_start
from fleetlens.operators.aggregates import count_by, value_counts
from fleetlens.operators.reuse import checkpoint, checkpoint_and_measure
from fleetlens.session import run_together
from fleetlens.updates.feed import is_removal

MONITORED_COLUMNS = ("state", "make", "model", "ev_type", "cafv_eligibility")

_SERIES_KEYS = ["month_start", "column_name"]


def monthly_value_drift(
    registrations: DataFrame,
    updates: DataFrame,
    columns: Sequence[str] = MONITORED_COLUMNS,
) -> DataFrame:
    """Compute the total variation distance from the registry and the count of unseen values per month and column.

    Half the sum of absolute share differences equals the sum of the positive differences. Only values present in
    a month can have a positive difference, which avoids cross joining months with all registry values. The
    distance is null if the registry is empty.
    """
    monthly_shares, (baseline_shares, registry_row_count) = run_together(
        updates.sparkSession,
        [
            partial(_monthly_shares, updates, columns),
            partial(_registry_shares, registrations, columns),
        ],
    )
    positive_diff = greatest(col("share") - zeroifnull("registry_share"), lit(0.0))
    distance = when(lit(registry_row_count > 0), least(F.sum(positive_diff), lit(1.0)))
    is_new = isnotnull("value") & isnull("registry_share")
    return (
        monthly_shares.join(
            baseline_shares, struct("column_name", "value") == col("cell"), "left"
        )
        .groupBy(*_SERIES_KEYS, "n_updates")
        .agg(distance.alias("distance"), count_if(is_new).alias("new_values"))
    )


def _monthly_shares(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each value's `share` of the month's `n_updates`, excluding removals and duplicate deliveries."""
    month = month_start("effective_at").alias("month_start")
    incoming = (
        updates.filter(~is_removal()).select("update_id", month, *columns).distinct()
    )
    counts = checkpoint(value_counts(incoming, columns, ["month_start"]))
    totals = counts.groupBy(*_SERIES_KEYS).agg(F.sum("n_rows").alias("n_updates"))
    return counts.join(totals, _SERIES_KEYS).withColumn(
        "share", col("n_rows") / col("n_updates")
    )


def _registry_shares(
    registrations: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the `registry_share` per `cell` (column name and nullable value) and the registry row count."""
    # The columns have few distinct combinations, so pre-aggregate to avoid unpivoting every row.
    combination_counts, metrics = checkpoint_and_measure(
        count_by(registrations, columns, "n_rows"), n_rows=zeroifnull(F.sum("n_rows"))
    )
    shares = (
        combination_counts.unpivot(["n_rows"], list(columns), "column_name", "value")
        .groupBy(struct("column_name", "value").alias("cell"))
        .agg((F.sum("n_rows") / metrics["n_rows"]).alias("registry_share"))
    )
    return shares, metrics["n_rows"]
