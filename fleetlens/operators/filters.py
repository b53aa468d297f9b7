"""Null-aware filters, deduplication and filters based on aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from fleetlens.operators.aggregates import count_by
from fleetlens.operators.joins import Lookup
from fleetlens.operators.reuse import checkpoint_and_measure, with_columns_once


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this is pushed down into the scan."""
    for name in columns:
        df = df.filter(isnotnull(name))
    return df


def exclude(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows for which `condition` is true. Unlike `where(~condition)`, keep those where it is null."""
    return df.filter(~condition.eqNullSafe(True))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions that reference many columns.

    Below a projection, Spark would derive a copy of the condition for every subset of the columns renamed or cast
    there. With a dozen such columns, planning takes longer than most queries.
    """
    return with_columns_once(df, {"_keep": condition}).filter("_keep").drop("_keep")


def frequent_keys(df: DataFrame, key: str, min_rows: int) -> Lookup:
    """Return a lookup of the non-null values of `key` that occur at least `min_rows` times."""
    counts = count_by(filter_not_null(df, key), [key], "_rows")
    return Lookup(counts.filter(col("_rows") >= min_rows).select(key), [key])


def filter_min_support(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keep rows whose `key` is non-null and occurs at least `min_rows` times."""
    return frequent_keys(df, key, min_rows).join(df, "left_semi").select(*df.columns)


def drop_duplicate_rows(
    df: DataFrame, key: str, ignored_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows, keeping all rows with a null `key`.

    `ignored_cols` are excluded from the comparison, and each takes its minimum value across duplicates. Only rows
    with a repeated key can be duplicates, so if those keys can be broadcast, no other rows are shuffled.
    """

    def deduplicate(rows: DataFrame) -> DataFrame:
        compared_cols = [name for name in rows.columns if name not in ignored_cols]
        min_exprs = [F.min(name).alias(name) for name in ignored_cols]
        return (
            rows.groupBy(*compared_cols).agg(*min_exprs)
            if min_exprs
            else rows.distinct()
        )

    duplicate_keys = frequent_keys(df, key, 2)
    if duplicate_keys.fits_broadcast:
        passthrough = duplicate_keys.join(df, "left_anti")
        candidates = duplicate_keys.join(df, "left_semi")
    else:
        passthrough = df.filter(isnull(key))
        candidates = filter_not_null(df, key)
    return passthrough.unionByName(deduplicate(candidates)).select(*df.columns)


def filter_groups_by_support(
    groups: DataFrame, key: str, count_col: str, min_rows: int
) -> DataFrame:
    """Apply the `filter_min_support` rule to aggregated data, where `count_col` holds each group's row count.

    Filtering after aggregation scans the source once, whereas filtering the raw rows scans it twice.
    """
    support = F.sum(count_col).over(Window.partitionBy(key))
    with_support = filter_not_null(groups, key).withColumn("_support", support)
    return with_support.filter(col("_support") >= min_rows).drop("_support")


def filter_trailing_periods(
    groups: DataFrame, period_col: str, n_periods: int
) -> DataFrame:
    """Keep the aggregated rows of the last `n_periods` periods, ending at the latest period in the data."""
    checkpointed, metrics = checkpoint_and_measure(groups, latest=F.max(period_col))
    return checkpointed.filter(
        col(period_col) > lit(metrics["latest"]).cast("bigint") - n_periods
    )
