"""Table profiling: schema comparison and per-column statistics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when, zeroifnull
from pyspark.sql.types import IntegralType, StructType

from fleetlens.operators.aggregates import value_counts
from fleetlens.sources.tables import literal_table


def schema_diff(actual_schema: StructType, expected_schema: StructType) -> list[Row]:
    """Return the declared and actual type of every column in either schema, with None where it is missing."""
    expected, actual = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (expected_schema, actual_schema)
    )
    return [
        Row(
            column_name=name,
            declared_type=expected.get(name),
            found_type=actual.get(name),
        )
        for name in expected | actual
    ]


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, min, max and mode (the smallest value on ties).

    Columns are grouped by type so that values are compared in their native type rather than as strings.
    """
    columns_by_type: dict[str, list[str]] = {}
    for field in df.schema:
        type_family = (
            "integer"
            if isinstance(field.dataType, IntegralType)
            else field.dataType.simpleString()
        )
        columns_by_type.setdefault(type_family, []).append(field.name)
    return reduce(
        DataFrame.unionByName,
        (_profile_columns(df, columns) for columns in columns_by_type.values()),
    )


def _profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Add a zero count per column so that every column appears in the profile even if the table is empty.
    zero_counts = literal_table(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, n_rows bigint",
    )
    is_not_null = isnotnull("value")
    mode = F.min(when(is_not_null, struct((-col("n_rows")).alias("rank"), "value")))
    return (
        value_counts(df, columns)
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(is_not_null, 0).otherwise(col("n_rows"))).alias("n_null"),
            count("value").alias("n_distinct"),
            F.min("value").cast("string").alias("min_text"),
            F.max("value").cast("string").alias("max_text"),
            mode["value"].cast("string").alias("top_text"),
            zeroifnull(-mode["rank"]).alias("top_rows"),
        )
    )
