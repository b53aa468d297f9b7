"""Discover exact and approximate functional dependencies. Strong ones are candidates for cross-column checks."""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, try_divide
from pyspark.sql.types import IntegralType

from fleetlens.operators.aggregates import sum_by
from fleetlens.operators.codes import build_codebooks
from fleetlens.operators.reuse import checkpoint
from fleetlens.schema import REGISTRY_COLUMNS
from fleetlens.sources.tables import literal_table

# Exclude the vehicle id, which trivially determines every other column.
DESCRIPTIVE_COLUMNS = tuple(name for name in REGISTRY_COLUMNS if name != "vehicle_id")

# Each task processes rows in blocks of this size to bound memory usage.
BLOCK_ROWS = 2_000_000

# Input rows per task when merging the blocks' partial counts.
_ROWS_PER_SUM = 250_000

_PAIR = ["from_no", "to_no"]
_COMBINATION = ["one", "other", "value", "other_value"]


def column_dependencies(
    df: DataFrame, columns: Sequence[str] = DESCRIPTIVE_COLUMNS
) -> DataFrame:
    """Measure how well the first column of each ordered pair predicts the second, over rows where both are non-null.

    `violating_rows` is the number of rows to remove for each `from_column` value to map to one `to_column` value, and
    `baseline_rows` is the number to remove to make `to_column` constant. `strength` is the proportional reduction
    from that baseline: 1 for an exact dependency, 0 for none, and null if `to_column` is already constant.
    """
    totals = checkpoint(
        _count_agreement_per_value(df, columns)
        .groupBy(*_PAIR)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("from_values"),
            F.sum(col("n_rows") - col("agreeing")).alias("violating_rows"),
            (F.sum("n_rows") - F.max("n_rows")).alias("reverse_baseline"),
        )
    )
    baselines = totals.select("to_no", "from_no", "reverse_baseline").toDF(
        *_PAIR, "baseline_rows"
    )
    pair_rows = [
        (i, j, columns[i], columns[j]) for i, j in permutations(range(len(columns)), 2)
    ]
    pairs = literal_table(
        df.sparkSession,
        pair_rows,
        "from_no int, to_no int, from_column string, to_column string",
    )
    return (
        pairs.join(totals, _PAIR, "left")
        .join(baselines, _PAIR, "left")
        .drop(*_PAIR, "reverse_baseline")
        .fillna(0)
        .withColumn(
            "strength",
            try_divide(col("baseline_rows") - col("violating_rows"), "baseline_rows"),
        )
    )


def _count_agreement_per_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column pair and determinant value, count `n_rows` and those `agreeing` on the most frequent dependent value.

    Each count is reused for both directions of a pair. Each pair's contingency table is partitioned into square
    tiles, which spreads a hot key across tasks to avoid skew while limiting the partial aggregates per value.
    """
    n_partitions = max(
        math.ceil(df.count() / _ROWS_PER_SUM),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    buckets = (
        pmod(F.hash(name), math.isqrt(n_partitions) + 1)
        for name in ("value", "other_value")
    )
    tiled = _count_pairs_per_block(_encode_as_integers(df, columns)).withColumn(
        "tile", F.hash("one", "other", *buckets)
    )
    counts = sum_by(
        tiled.repartition(n_partitions, "tile"), ["tile", *_COMBINATION], "n_rows"
    )

    both_directions = expr(
        "stack(2, one, other, value, other, one, other_value)"
    ).alias(*_PAIR, "from_value")
    return (
        counts.select("n_rows", both_directions)
        .groupBy(*_PAIR, "from_value")
        .agg(F.sum("n_rows").alias("n_rows"), F.max("n_rows").alias("agreeing"))
    )


def _encode_as_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns and dictionary-encode the non-integer ones, with a unique code per distinct value."""
    encoded = df.select(*columns).toDF(
        *(f"column_{index}" for index in range(len(columns)))
    )
    non_integer_columns = [
        field.name
        for field in encoded.schema
        if not isinstance(field.dataType, IntegralType)
    ]
    encoded = encoded.withColumns(
        {name: col(name).cast("string") for name in non_integer_columns}
    )
    for codebook in build_codebooks(encoded, non_integer_columns):
        encoded = codebook.encode(encoded)
    return encoded


def _count_pairs_per_block(encoded: DataFrame) -> DataFrame:
    """Compute `n_rows` per row block, unordered column pair and value combination.

    Pre-aggregating each column pair emits one row per observed combination instead of one per input row and pair.
    """
    block_rows = BLOCK_ROWS

    def iter_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.DictionaryArray]]:
        while True:
            chunks, n_rows = [], 0
            while n_rows < block_rows and (batch := next(batches, None)) is not None:
                chunks.append([column.dictionary_encode() for column in batch.columns])
                n_rows += batch.num_rows
            if not n_rows:
                return
            chunks = [
                pa.chunked_array(column).combine_chunks() for column in zip(*chunks)
            ]
            yield chunks

    def count_pairs(block: list[pa.DictionaryArray]) -> Iterator[pa.RecordBatch]:
        indices = [column.indices.fill_null(-1).to_numpy() for column in block]
        dictionaries = [
            column.dictionary.to_numpy().astype(np.int64) for column in block
        ]
        for i, j in combinations(range(len(block)), 2):
            width = len(dictionaries[j])
            non_null = (indices[i] >= 0) & (indices[j] >= 0)
            cells, n_rows = np.unique(
                (indices[i].astype(np.int64) * width + indices[j])[non_null],
                return_counts=True,
            )
            pair_ids = (np.full(len(cells), index, np.int32) for index in (i, j))
            arrays = [
                *pair_ids,
                dictionaries[i][cells // width],
                dictionaries[j][cells % width],
                n_rows,
            ]
            yield pa.record_batch(arrays, [*_COMBINATION, "n_rows"])

    return encoded.mapInArrow(
        lambda batches: (
            counts
            for block in iter_blocks(iter(batches))
            for counts in count_pairs(block)
        ),
        "one int, other int, value bigint, other_value bigint, n_rows bigint",
    )
