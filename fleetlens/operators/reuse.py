"""Checkpointing, caching and other helpers that avoid recomputation."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, inline, struct

from fleetlens.session import get_shared_folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and collect aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed, observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block, such as one that writes it to multiple outputs."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns with expensive expressions, evaluating each only once per row.

    Spark inlines a column's expression into every downstream filter that references it, but not through a generator.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
