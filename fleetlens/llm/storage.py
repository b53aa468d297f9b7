"""Materialise intermediate tables in the session's shared directory so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import new_scratch_path, session_settings
from fleetlens.sources.folders import staging_folder
from fleetlens.sources.results import store

Materialiser = Callable[[DataFrame], DataFrame]

# A step's shuffle files aren't needed once its table is written, so Spark can clean them up immediately.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a table that backs an operator's result. Its files are retained in the shared directory."""
    return _materialise(df, new_scratch_path(df.sparkSession, "corpus"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like `materialise` for temporary tables that are deleted when the context exits.

    Staging an aggregate before a join also lets Spark split the join's skewed partitions, which it can't do while
    the join inherits the aggregate's partitioning.
    """
    with staging_folder(spark) as staging_dir:
        yield lambda df: _materialise(df, f"{staging_dir}/{uuid.uuid4().hex}")


def _materialise(df: DataFrame, path: str) -> DataFrame:
    with session_settings(df.sparkSession, _WRITE_SETTINGS):
        return store(df, path)
