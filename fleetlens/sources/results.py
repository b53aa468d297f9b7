"""Read and write result tables: Parquet directories that are overwritten on each run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.session import run_together
from fleetlens.sources.folders import is_write_complete

# Always overwrite the whole directory and write a `_SUCCESS` marker, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def write_result(df: DataFrame, folder: str, folder_per: str | None = None) -> None:
    """Overwrite `folder` with `df`, optionally partitioned by the column `folder_per`.

    The partition column is also kept in the data files, since directory names can't distinguish an empty string
    from null, or '01' from the number 1.
    """
    if folder_per is None:
        writer = df.write
    else:
        writer = df.withColumn(f"by_{folder_per}", df[folder_per]).write.partitionBy(
            f"by_{folder_per}"
        )
    writer.mode("overwrite").options(**_WRITE_OPTIONS).parquet(folder)


def read_result(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame | None:
    """Read a result table, or return None if it is missing or only partially written."""
    return (
        _read_parquet(spark, folder, schema)
        if is_write_complete(spark, folder)
        else None
    )


def store(df: DataFrame, folder: str, folder_per: str | None = None) -> DataFrame:
    """Write `df` and read it back, so that downstream steps don't recompute it."""
    write_result(df, folder, folder_per)
    return _read_parquet(df.sparkSession, folder, df.schema)


def store_all(output_dir: str, **results: DataFrame) -> list[DataFrame]:
    """Call `store` on several results concurrently, writing each to `<output_dir>/<name>`."""
    write_actions = [
        partial(store, df, f"{output_dir}/{name}") for name, df in results.items()
    ]
    return run_together(next(iter(results.values())).sparkSession, write_actions)


def _read_parquet(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)
