"""Utilities for running Python functions on the executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def arrow_function(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that applies it row by row. Array values are passed as NumPy arrays."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*map(_to_python, values)) for values in zip(*columns)], arrow_type
        )

    return arrow_udf(apply, spark_type)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast `args` and return a getter that lazily computes `factory(*args)` once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_or_create


def slices_by_bytes(
    texts: pa.BinaryArray, chunk_bytes: int = 4 * 2**20
) -> Iterator[slice]:
    """Split a batch into slices of about `chunk_bytes` bytes to limit memory use. Longer texts are not split."""
    chunk_ids = pc.binary_length(texts).to_numpy().cumsum() // chunk_bytes
    return starmap(
        slice,
        pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]),
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _to_python(value: pa.Scalar) -> object:
    if isinstance(value, pa.ListScalar) and value.is_valid:
        return value.values.to_numpy()
    return value.as_py()
