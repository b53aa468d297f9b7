"""Aggregation helpers for grouped counts and sums, value counts and rollups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    grouping_id,
    lit,
    posexplode,
)


def count_by(df: DataFrame, keys: Sequence[str | Column], output_col: str) -> DataFrame:
    """Count the rows in each group. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def sum_by(df: DataFrame, keys: Sequence[str | Column], *measures: str) -> DataFrame:
    """Sum each measure per group, keeping its column name."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def value_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows` per group, `column_name` and `value` (including null) for all `columns` in one pass.

    The columns must share a type, or be integers of different widths. Values are grouped by column position,
    which is cheaper than grouping by the column name that `unpivot` would produce.
    """
    exploded = df.select(*keys, posexplode(array(*columns)).alias("position", "value"))
    column_name = lit(list(columns))[col("position")].alias("column_name")
    return count_by(exploded, [*keys, "position", "value"], "n_rows").select(
        *keys, column_name, "value", "n_rows"
    )


def rollup_level(keys: Sequence[str]) -> Column:
    """Return an aggregate for `rollup(*keys)` that labels each row with its most granular key, or 'total'."""
    return lit([*reversed(keys), "total"])[bit_count(grouping_id())]
