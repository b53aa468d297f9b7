"""Exact substring deduplication using a suffix array partitioned by content.

A window is the first `min_bytes` bytes of a suffix. Its anchor is the minimum hash of the shorter substrings it
contains (a minimizer; Roberts et al., 2004). Identical windows have the same anchor, so each anchor's suffixes can be
sorted independently. Consecutive windows usually share an anchor too, and are shuffled together as a single run.

1. Count the anchors. A run with a unique anchor cannot contain duplicates, so its bytes are not shuffled.
2. Shuffle the remaining candidate runs by anchor and sort their suffixes by bucket-pointer refinement to find the
   first occurrence of each window.
3. Merge all other windows of those runs, which are duplicates, into spans.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from fleetlens.llm.documents import DOC_KEY, distinct_texts, with_doc_key, unwrap_row
from fleetlens.llm.storage import Materialiser, materialise, staging
from fleetlens.llm.suffix_buckets import bucket_pointers
from fleetlens.llm.workers import arrow_function, concat_ranges
from fleetlens.operators.joins import salted_join

RUNS_PER_ANCHOR = 4096

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_RUNS_PER_SORT = 2048
_WINDOWS_PER_BATCH = 2**18
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def dedup_substrings(
    docs: DataFrame, min_bytes: int = 100, runs_per_anchor: int = RUNS_PER_ANCHOR
) -> DataFrame:
    """Remove from `text` every substring of `min_bytes` UTF-8 bytes that has an earlier occurrence.

    An earlier occurrence starts in a previous document or at a lower offset in the same one, and may overlap.
    Substrings are matched against the original input and never cross documents. Adds the input size `n_bytes`, the
    maximal `removed_spans` as byte offsets (zero-based `start`, exclusive `end`) and `kept_bytes`. A span can split a
    multi-byte character; `text` is `kept_bytes` decoded with partial characters dropped. `runs_per_anchor` limits
    how many runs are sorted together and does not affect the result.

    Null text stays null and counts as zero bytes, text shorter than `min_bytes` is unchanged, and long text is
    searched in full. Duplicate rows are not deduplicated against each other. Null ids sort last, and ties on id are
    broken by a hash of the text. Output columns overwrite columns of the same name. Empty input gives empty output.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    with staging(docs.sparkSession) as stage:
        with staging(docs.sparkSession) as temp_stage:
            candidates = stage(
                _find_candidate_runs(docs, min_bytes, runs_per_anchor, temp_stage)
            )
        first_windows = stage(
            _find_first_windows(
                _distinct_run_contents(docs, candidates, min_bytes, stage), min_bytes
            )
        )
        spans = materialise(_find_repeated_spans(candidates, first_windows, min_bytes))

    rows = with_doc_key(docs).drop("text").join(spans, DOC_KEY, "left")
    text = coalesce("row.text", lit("")).cast("binary")
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    rows = rows.select(
        "row",
        octet_length(text).cast("bigint").alias("n_bytes"),
        spans.alias("removed_spans"),
        arrow_function(_remove_spans, "binary")(
            text, spans["start"], spans["end"]
        ).alias("kept_bytes"),
    )
    decoded = arrow_function(
        lambda kept_bytes: kept_bytes.decode(errors="ignore"), "string"
    )("kept_bytes")
    rows = rows.withColumn(
        "row", col("row").withField("text", when(col("row.text").isNotNull(), decoded))
    )
    return unwrap_row(rows, "n_bytes", "removed_spans", "kept_bytes")


def _find_candidate_runs(
    docs: DataFrame, min_bytes: int, runs_per_anchor: int, stage: Materialiser
) -> DataFrame:
    """Return each document's `runs` with a non-unique anchor: `start`, `n_windows`, `anchor` and skew flag `crowded`."""
    runs_udf = arrow_function(
        partial(_extract_runs, min_bytes),
        "start array<int>, n_windows array<int>, anchor array<bigint>",
    )
    doc_runs = (
        with_doc_key(docs)
        .select(*DOC_KEY, runs_udf(col("text").cast("binary")).alias("runs"))
        .select(*DOC_KEY, "runs.*")
    )
    runs = stage(doc_runs).select(
        *DOC_KEY, inline(arrays_zip("start", "n_windows", "anchor"))
    )
    repeated_anchors = stage(runs.groupBy("anchor").count().filter(col("count") > 1))
    candidates = salted_join(runs, repeated_anchors, ["anchor"], counted_in="count")
    run = struct(
        "start",
        "n_windows",
        "anchor",
        (col("count") > runs_per_anchor).alias("crowded"),
    )
    return candidates.groupBy(*DOC_KEY).agg(collect_set(run).alias("runs"))


def _distinct_run_contents(
    docs: DataFrame, candidates: DataFrame, min_bytes: int, stage: Materialiser
) -> DataFrame:
    """Return each distinct `content` of the candidate runs with its `anchor` and earliest position.

    Runs with a skewed (`crowded`) anchor, such as a phrase that appears in many different contexts, are split into
    individual windows, each using its own hash as the anchor.
    """

    def keep_first_occurrence(runs: DataFrame, *keys: str) -> DataFrame:
        return (
            runs.groupBy(*keys)
            .agg(F.min(struct(*DOC_KEY, "start")).alias("place"))
            .select(*keys, "place.*")
        )

    def extract_contents(
        text: bytes, starts: np.ndarray, n_windows: np.ndarray
    ) -> list[bytes]:
        return [
            text[start : start + n + min_bytes - 1]
            for start, n in zip(starts.tolist(), n_windows.tolist())
        ]

    contents = arrow_function(extract_contents, "array<binary>")(
        col("text").cast("binary"), "runs.start", "runs.n_windows"
    )
    texts = distinct_texts(docs).join(candidates, DOC_KEY)
    runs = texts.select(
        *DOC_KEY, inline(arrays_zip("runs", contents)).alias("run", "content")
    )
    # Adjacent runs overlap, so they are cheap to store, and staging them releases the shuffle data for the texts.
    distinct_runs = stage(
        keep_first_occurrence(
            stage(runs.select(*DOC_KEY, "run.*", "content")),
            "anchor",
            "crowded",
            "content",
        )
    )

    shifts = explode(sequence(lit(0), octet_length("content") - min_bytes))
    windows = distinct_runs.filter("crowded").withColumn("shift", shifts)
    window = substring("content", col("shift") + 1, min_bytes)
    windows = windows.withColumns(
        {"anchor": xxhash64(window), "content": window, "start": expr("start + shift")}
    )
    return (
        distinct_runs.filter(~col("crowded"))
        .drop("crowded")
        .unionByName(keep_first_occurrence(windows, "anchor", "content"))
    )


def _find_first_windows(contents: DataFrame, min_bytes: int) -> DataFrame:
    """Return the document key, `start` and `end` of each range of first-occurrence windows."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _rebatch_by_anchor(batches):
            _, anchor_idx, counts = np.unique(
                runs["anchor"].to_numpy(), return_inverse=True, return_counts=True
            )
            # If a run's anchor is unique after exact deduplication, all of its windows are first occurrences.
            singletons = runs.filter(counts[anchor_idx] == 1)
            starts = singletons["start"].to_numpy().astype(np.int64)
            yield _build_span_batch(
                singletons,
                starts,
                starts
                + pc.binary_length(singletons["content"]).to_numpy()
                - min_bytes
                + 1,
            )
            if len(singletons) < len(runs):
                yield _sort_runs(runs.filter(counts[anchor_idx] > 1), min_bytes)

    by_anchor = contents.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        sort_partition, "doc bigint, tag bigint, start bigint, end bigint"
    )


def _find_repeated_spans(
    candidates: DataFrame, first_windows: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the `spans` covered by each document's candidate windows, excluding first occurrences."""

    def merge_spans(
        repeat_starts: np.ndarray, repeat_ends: np.ndarray
    ) -> list[tuple[int, int]]:
        repeat_starts = np.sort(repeat_starts)
        repeat_ends = np.sort(repeat_ends)
        starts = repeat_starts[repeat_starts < repeat_ends]
        ends = repeat_ends[repeat_starts < repeat_ends] + min_bytes - 1
        merge_idx = np.flatnonzero(starts[1:] <= ends[:-1])
        return list(
            zip(
                np.delete(starts, merge_idx + 1).tolist(),
                np.delete(ends, merge_idx).tolist(),
            )
        )

    first_ranges = first_windows.groupBy(*DOC_KEY).agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    run_ends = transform("runs", lambda run: run["start"] + run["n_windows"])
    # A repeated range starts where a run starts or a first-occurrence range ends. It ends where a run ends or a
    # first-occurrence range starts.
    repeat_starts = concat("runs.start", coalesce("ends", array()))
    repeat_ends = concat(run_ends, coalesce("starts", array()))
    spans = arrow_function(merge_spans, _SPANS_TYPE)(repeat_starts, repeat_ends)
    return candidates.join(first_ranges, DOC_KEY, "left").select(
        *DOC_KEY, spans.alias("spans")
    )


def _extract_runs(min_bytes: int, text: bytes) -> tuple[np.ndarray, ...] | None:
    """Return the start offset, window count and anchor of each run in `text`, or None if it has no windows."""
    anchor_bytes = max(1, min_bytes // 3)
    data = np.frombuffer(text, np.uint8)

    def extract_batch_runs(offset: int) -> tuple[np.ndarray, ...]:
        hashes = _sliding_reduce(
            _combine_hashes,
            data[offset : offset + _WINDOWS_PER_BATCH + min_bytes - 1].astype(
                np.uint64
            ),
            anchor_bytes,
        )
        anchors = _sliding_reduce(np.minimum, hashes, min_bytes - anchor_bytes + 1)
        # A run also ends when its anchor substring leaves the window, which bounds the run's length and keeps its
        # windows distinct.
        is_run_end = (anchors[:-1] != anchors[1:]) | (
            anchors[:-1] == hashes[: len(anchors) - 1]
        )
        boundaries = np.concatenate(
            [[0], np.flatnonzero(is_run_end) + 1, [len(anchors)]], dtype=np.int32
        )
        return (
            offset + boundaries[:-1],
            np.diff(boundaries),
            anchors[boundaries[:-1]].view(np.int64),
        )

    batches = map(
        extract_batch_runs, range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH)
    )
    return tuple(map(np.concatenate, zip(*batches))) or None


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * _HASH_MULTIPLIERS[0] ^ right) * _HASH_MULTIPLIERS[1]


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split runs already sorted by anchor into small batches, keeping each anchor's runs in one batch."""
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), _RUNS_PER_SORT):
            runs = pa.concat_batches([*pending, batch.slice(offset, _RUNS_PER_SORT)])
            anchors = runs["anchor"].to_numpy()
            last_anchor_start = np.searchsorted(anchors, anchors[-1])
            pending = [runs.slice(last_anchor_start)]
            if last_anchor_start:
                yield runs.slice(0, last_anchor_start)
    yield from pending


def _sort_runs(runs: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Suffix-sort the runs and return the ranges of first-occurrence windows.

    Runs are concatenated in document order, so the lowest offset in each bucket is the first occurrence.
    """
    runs = runs.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
    lengths = pc.binary_length(runs["content"]).to_numpy()
    offsets = lengths.cumsum() - lengths
    pointers = bucket_pointers(
        np.frombuffer(b"".join(runs["content"].to_pylist()), np.uint8), min_bytes
    )

    windows = concat_ranges(offsets, lengths - min_bytes + 1)
    min_offsets = np.full(len(pointers), len(pointers))
    np.minimum.at(min_offsets, pointers[windows], windows)
    first_windows = windows[min_offsets[pointers[windows]] == windows]

    adjacent = np.flatnonzero(np.diff(first_windows) == 1)
    starts = np.delete(first_windows, adjacent + 1)
    ends = np.delete(first_windows, adjacent) + 1
    run_idx = np.searchsorted(offsets, starts, "right") - 1
    shift = runs["start"].to_numpy()[run_idx] - offsets[run_idx]
    return _build_span_batch(
        runs.select(DOC_KEY).take(run_idx), starts + shift, ends + shift
    )


def _build_span_batch(
    keys: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return (
        keys.select(DOC_KEY).append_column("start", starts).append_column("end", ends)
    )


def _remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
