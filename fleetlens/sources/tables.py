"""Readers for the input tables in a data directory, each stored as `<name>.parquet`.

Schemas are explicit, so loading a table doesn't trigger a Spark job for schema inference.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens import schema


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry, typed but not cleaned."""
    return spark.read.schema(schema.REGISTRY_SCHEMA).parquet(
        f"{data_dir}/registrations.parquet"
    )


def registry_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of add, change and remove events since the registry snapshot was taken."""
    return spark.read.schema(schema.UPDATES).parquet(
        f"{data_dir}/registry_updates.parquet"
    )


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV extracts, one row per line."""
    return spark.read.schema(schema.EXTRACT_LINES_SCHEMA).parquet(
        f"{data_dir}/extract_lines.parquet"
    )


def census_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census tracts, one row per tract with its county and household count."""
    return spark.read.schema(schema.CENSUS_TRACTS_SCHEMA).parquet(
        f"{data_dir}/census_tracts.parquet"
    )


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validation rules defined by data stewards."""
    return spark.read.schema(schema.CHECK_RULES_SCHEMA).parquet(
        f"{data_dir}/check_rules.parquet"
    )


def read_table(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    """Read any Parquet table and cast it to `table_schema`. A missing column raises instead of reading as null."""
    return spark.read.parquet(path).select(*table_schema.names).to(table_schema)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], table_schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of job statuses, that is embedded in the query plan and needs no Python worker."""
    struct_type = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
