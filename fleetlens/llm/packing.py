"""Sequence packing: concatenate tokenized documents and split the stream into fixed-length training sequences."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
)

from fleetlens.llm.documents import DOC_KEY, to_doc_id, with_doc_key
from fleetlens.llm.expressions import let
from fleetlens.llm.storage import materialise
from fleetlens.llm.tokenizer import ID_BYTES, ID_TYPE, Encode, Vocabulary
from fleetlens.llm.workers import arrow_function, slices_by_bytes
from fleetlens.operators.joins import Lookup

_ENCODED_SCHEMA = (
    "part int, part_offset bigint, doc bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each and pack them into sequences. Only the last one may be partial.

    Returns one row per segment, the part of a document that falls in one sequence: `doc_id`, the segment's `start` in
    the document, its `length`, the document's total `doc_tokens`, the `sequence_id`, the segment's `offset` in that
    sequence, and its token `ids` as little-endian 32-bit integers. Only `doc_id` and `text` are read from the input.

    Documents are packed in key order regardless of input partitioning. The first pass tokenizes range partitions and
    counts their tokens. A cumulative sum of those counts gives each partition's offset in the token stream, so the
    second pass can split documents in place without shuffling tokens.

    A null or empty text encodes to just `eos_id`, long texts span several sequences, and duplicate rows are each
    packed. Null ids sort last, and ties on id are broken by text hash. Empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    # The input partition id is only a salt, so that heavily duplicated rows can span several range partitions.
    texts = with_doc_key(docs).select(
        *DOC_KEY, "text", spark_partition_id().alias("origin")
    )
    ordered = texts.repartitionByRange(*DOC_KEY, "origin").sortWithinPartitions(
        *DOC_KEY
    )
    encode = partial(
        _encode_partition,
        vocabulary.encoder(docs.sparkSession),
        eos_id.to_bytes(ID_BYTES, "little"),
    )
    encoded = materialise(
        ordered.select("doc", col("text").cast("binary")).mapInArrow(
            encode, _ENCODED_SCHEMA
        )
    )

    with_offsets = Lookup(_partition_offsets(encoded), ["part"]).join(encoded)
    position = col("part_start") + col("part_offset")
    segment_array = let(
        col("ids"),
        lambda ids: _split_at_sequence_boundaries(ids, position, sequence_length),
    )
    segments = with_offsets.select(
        "doc", "doc_tokens", position.alias("position"), inline(segment_array)
    )
    return segments.select(
        to_doc_id(col("doc")).alias("doc_id"),
        "start",
        (octet_length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "doc_tokens",
        expr(f"(position + start) div {sequence_length}").alias("sequence_id"),
        ((col("position") + col("start")) % sequence_length).alias("offset"),
        "ids",
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Assemble the segments from `pack_documents` into one row per training sequence.

    Each row has a `sequence_id`, `n_tokens` before padding, the padded `input_ids`, and the ordered document
    `boundaries` used to build attention masks.
    """

    def pad_tokens(ids: bytes) -> np.ndarray:
        tokens = np.frombuffer(ids, ID_TYPE).astype(np.int32)
        return np.pad(
            tokens, (0, sequence_length - len(tokens)), constant_values=pad_id
        )

    grouped = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(
            collect_list(struct("offset", "length", "doc_id", "start", "ids"))
        ).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        arrow_function(pad_tokens, "array<int>")(token_ids).alias("input_ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_partition(
    encode: Encode, end: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition's documents and record each document's token offset within the partition."""
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for docs in (
        batch[rows] for batch in batches for rows in slices_by_bytes(batch["text"])
    ):
        ids = pc.binary_join_element_wise(encode(docs["text"]), end, b"")
        lengths = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
        yield pa.record_batch(
            {
                "part": np.full(len(docs), partition_id, np.int32),
                "part_offset": offset + lengths.cumsum() - lengths,
                "doc": docs["doc"],
                "doc_tokens": lengths,
                "ids": ids,
            }
        )
        offset += lengths.sum()


def _partition_offsets(encoded: DataFrame) -> DataFrame:
    """Compute each partition's offset in the token stream. The global window holds only one row per partition."""
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    return totals.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias(
            "part_start"
        ),
    )


def _split_at_sequence_boundaries(
    ids: Column, position: Column, sequence_length: int
) -> Column:
    """Split the document starting at `position` in the token stream into (`start`, `ids`) segments."""

    def make_segment(window_start: Column) -> Column:
        start = greatest(window_start, lit(0))
        token_ids = substring(
            ids,
            start * ID_BYTES + 1,
            (window_start + sequence_length - start) * ID_BYTES,
        )
        return struct(start.alias("start"), token_ids.alias("ids"))

    window_starts = sequence(
        -(position % sequence_length), col("doc_tokens") - 1, lit(sequence_length)
    )
    return transform(window_starts, make_segment)
