"""Benchmark contamination detection using SimHash windows, multi-index Hamming search and exact verification.

A window is a span of a document with the same word count as a benchmark item. Its SimHash fingerprint is computed
from prefix sums of the word hash bits. Fingerprints are indexed by radius + 1 blocks, at least one of which must
match, so every item within the radius is found (Norouzi et al., "Fast Search in Hamming Space with Multi-Index
Hashing", 2012). Candidates are then verified by the weighted Jaccard similarity of their word shingles.

The fraction of a window's shingles that occur anywhere in the benchmark is an upper bound on that similarity. Windows
whose bound is below the threshold are pruned before fingerprinting, which saves most of the work and loses no matches.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    element_at,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    regexp_count,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    xxhash64,
)

from fleetlens.llm import simhash
from fleetlens.llm.documents import DOC_KEY, with_doc_key, unwrap_row
from fleetlens.llm.storage import Materialiser, materialise, staging
from fleetlens.llm.workers import arrow_function, cache_per_worker, concat_ranges

INDEX_WORDS = 1_000_000

_MATCHES_TYPE = "array<struct<item_id: bigint, start_word: bigint, distance: int, similarity: double>>"
_WINDOWS_PER_BATCH = 4096

_NON_ASCII_SEPARATORS = re.compile(r"[^\x00-\x7f\w]")
_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria: shingle size in words, minimum Jaccard similarity and maximum Hamming distance (`radius`)."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_words: int = INDEX_WORDS,
) -> DataFrame:
    """Add a `contaminated` flag and each row's `matches` against the items (`item_id`, `text`) in `benchmark`.

    Each match describes the best window for an item: `item_id`, zero-based `start_word`, Hamming `distance` and
    `similarity`. Ties go to the first window. Words are case-insensitive runs of letters and digits. Shingles shared by
    many items are down-weighted so that template boilerplate isn't flagged as leakage. The benchmark is broadcast in
    shards of about `index_words` words, and the documents are scanned once per shard.

    Null and empty texts are never flagged, and long texts are not truncated. Items that are null or shorter than one
    shingle never match. Benchmark items are deduplicated, while duplicate documents each get their matches. Output
    columns overwrite input columns of the same name, and empty input produces empty output.
    """
    joined = with_doc_key(docs).join(
        _find_matches(docs, benchmark, config, index_words), DOC_KEY, "left"
    )
    matches = coalesce("matches", array().cast(_MATCHES_TYPE))
    return unwrap_row(joined, contaminated=col("matches").isNotNull(), matches=matches)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_words: int = INDEX_WORDS,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    return unwrap_row(
        with_doc_key(docs).join(
            _find_matches(docs, benchmark, config, index_words), DOC_KEY, "left_anti"
        )
    )


def with_fragments(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Extend the benchmark with the fragments of a quoted item that may survive line dedup, under the same `item_id`.

    A fragment is a single line, or the first and last lines together, since those merge with the surrounding text. It
    must have at least `min_words` words. Fragments shared by several items are excluded as template boilerplate.
    """
    items = benchmark.select("item_id", "text")
    lines = split("text", "\n")
    outer_lines = concat_ws("\n", lines[0], element_at(lines, -1))
    fragments = items.filter(F.size(lines) > 1).withColumn(
        "fragment", explode(array_append(lines, outer_lines))
    )
    candidates = (
        fragments.filter(regexp_count("fragment", lit(r"\S+")) >= min_words)
        .groupBy("fragment")
        .agg(
            F.min("item_id").alias("item_id"),
            (F.min("text") == F.max("text")).alias("unique"),
        )
    )
    return items.union(candidates.filter("unique").select("item_id", "fragment"))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, index_words: int
) -> DataFrame:
    """Return the key and `matches` of each contaminated document."""
    if config.shingle_words < 1 or not 0 < config.min_similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_similarity above 0 and at most 1"
        )
    with staging(docs.sparkSession) as stage:
        items = stage(_prepare_benchmark_items(benchmark, config.shingle_words, stage))
        n_words = items.agg(F.sum(F.size("words"))).first()[0] or 0
        n_shards = max(1, math.ceil(n_words / index_words))
        shards = (
            items.filter(pmod(xxhash64("item_id", "words"), n_shards) == i)
            for i in range(n_shards)
        )
        matches = reduce(
            DataFrame.unionByName,
            [
                stage(_search_documents(docs, shard.toArrow(), config))
                for shard in shards
            ],
        )
        return materialise(
            matches.groupBy(*DOC_KEY).agg(
                sort_array(collect_set("match")).alias("matches")
            )
        )


def _prepare_benchmark_items(
    benchmark: DataFrame, shingle_words: int, stage: Materialiser
) -> DataFrame:
    """Compute each item's hashed `words` and shingle `weights`. A shingle in n items has weight 1 / (1 + ln n)."""

    def hash_text(text: str) -> tuple[np.ndarray, np.ndarray]:
        words = _words(text)
        return words.view(np.int64), _shingles(words, shingle_words).view(np.int64)

    hash_udf = arrow_function(hash_text, "words array<bigint>, shingles array<bigint>")
    texts = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .dropna(subset="text")
        .distinct()
    )
    item_key = sha2(to_json(struct("item_id", "text")), 256).alias("item")
    items = stage(
        texts.select(item_key, "item_id", hash_udf("text").alias("split")).select(
            "item", "item_id", "split.*"
        )
    )

    item_shingles = items.select(
        "item", posexplode("shingles").alias("position", "shingle")
    )
    weights = stage(
        item_shingles.groupBy("shingle").agg(
            (1 / (1 + log(count_distinct("item")))).alias("weight")
        )
    )
    ordered_weights = sort_array(collect_list(struct("position", "weight")))["weight"]
    item_weights = (
        item_shingles.join(weights, "shingle")
        .groupBy("item")
        .agg(ordered_weights.alias("weights"))
    )
    return items.join(item_weights, "item").select("item_id", "words", "weights")


def _search_documents(
    docs: DataFrame, items: pa.Table, config: MatchConfig
) -> DataFrame:
    get_index = cache_per_worker(
        docs.sparkSession, partial(_BenchmarkIndex, *astuple(config)), items
    )
    match_udf = arrow_function(
        lambda text: get_index().matches(text.decode(errors="replace")), _MATCHES_TYPE
    )
    return with_doc_key(docs).select(
        *DOC_KEY, explode(match_udf(col("text").cast("binary"))).alias("match")
    )


def _words(text: str) -> np.ndarray:
    casefolded = text.casefold()
    normalised = (
        casefolded
        if casefolded.isascii()
        else _NON_ASCII_SEPARATORS.sub(" ", casefolded)
    )
    return simhash.hash_features(
        normalised.encode().translate(_ASCII_SEPARATORS).split()
    )


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    count = max(len(words) - width + 1, 0)
    return reduce(
        lambda acc, word: acc * _HASH_MULTIPLIER + word,
        (words[i : i + count] for i in range(width)),
    )


class _BenchmarkIndex:
    """In-memory search index over one benchmark shard, queried on the executors."""

    def __init__(
        self, shingle_words: int, min_similarity: float, radius: int, items: pa.Table
    ):
        self._width = shingle_words
        self._min_similarity = min_similarity
        self._radius = radius
        words = [item.values.to_numpy().view(np.uint64) for item in items["words"]]
        self._ids = items["item_id"].to_pylist()
        self._weights = [item.values.to_numpy() for item in items["weights"]]
        self._shingles = [_shingles(item, shingle_words) for item in words]
        self._sizes = np.array([len(item) for item in words], np.int64)
        self._window_sizes = np.unique(self._sizes).tolist()

        bit_counts = np.array(
            [simhash.unpack_bits(item).sum(axis=0) for item in words]
        ).reshape(-1, simhash.BITS)
        self._fingerprints = simhash.majority_fingerprints(
            bit_counts, self._sizes[:, None]
        )
        self._masks = simhash.block_masks(radius + 1)
        keys = self._block_keys(self._fingerprints, self._sizes[:, None])
        self._keys, self._item_of_key = np.sort(keys), np.argsort(keys) // len(
            self._masks
        )

        # A single-hash Bloom filter, about 1/32 full, lets most shingles skip the binary search.
        self._all_shingles = np.unique(
            np.concatenate([np.empty(0, np.uint64), *self._shingles])
        )
        self._flags = np.zeros(32 << len(self._all_shingles).bit_length(), bool)
        self._flags[self._flag_of(self._all_shingles)] = True

    def matches(self, text: str) -> list[tuple[int | None, int, int, float]]:
        """Return the best-matching window of `text` for each item that meets the similarity threshold."""
        words = _words(text)
        shingles = _shingles(words, self._width)
        best_matches = {}
        for item_idx, start, distance in self._candidates(words, shingles):
            best_similarity = (
                best_matches[item_idx][-1] if item_idx in best_matches else 0
            )
            if best_similarity < 1:
                similarity = self._similarity(
                    item_idx, shingles[start : start + len(self._shingles[item_idx])]
                )
                if similarity >= self._min_similarity and similarity > best_similarity:
                    best_matches[item_idx] = (
                        self._ids[item_idx],
                        start,
                        distance,
                        similarity,
                    )
        return list(best_matches.values())

    def _candidates(
        self, words: np.ndarray, shingles: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, start, distance) for each window within the Hamming radius of an item of the same size."""
        for size, starts, fingerprints in self._windows(words, shingles):
            keys = self._block_keys(fingerprints, size)
            low, high = (
                np.searchsorted(self._keys, keys, side) for side in ("left", "right")
            )
            window_idx = np.repeat(np.arange(len(keys)) // len(self._masks), high - low)
            item_idx = self._item_of_key[concat_ranges(low, high - low)]
            distance = simhash.hamming_distance(
                fingerprints[window_idx], self._fingerprints[item_idx]
            )
            mask = (distance <= self._radius) & (self._sizes[item_idx] == size)
            yield from sorted(
                set(
                    zip(
                        item_idx[mask].tolist(),
                        starts[window_idx[mask]].tolist(),
                        distance[mask].tolist(),
                    )
                )
            )

    def _windows(
        self, words: np.ndarray, shingles: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (size, starts, fingerprints) batches of the windows with enough benchmark shingles to match."""
        is_hit = self._in_benchmark(shingles)
        if not is_hit.any():
            return
        max_size = self._window_sizes[-1]
        for batch_start in range(0, len(shingles), _WINDOWS_PER_BATCH):
            hits = batch_start + np.flatnonzero(
                is_hit[batch_start : batch_start + _WINDOWS_PER_BATCH + max_size]
            )
            if not self._could_match(len(hits), self._window_sizes[0]):
                continue
            low = max(batch_start, hits[0] - max_size)
            high = min(batch_start + _WINDOWS_PER_BATCH, hits[-1] + 1)
            hit_cumsum = _prefix_sums(is_hit[low : high + max_size])
            bit_cumsum = _prefix_sums(simhash.unpack_bits(words[low : high + max_size]))
            for size in filter(
                partial(self._could_match, len(hits)), self._window_sizes
            ):
                n_shingles = size - self._width + 1
                window_hits = (hit_cumsum[n_shingles:] - hit_cumsum[:-n_shingles])[
                    : high - low
                ]
                if len(starts := np.flatnonzero(self._could_match(window_hits, size))):
                    yield size, low + starts, simhash.majority_fingerprints(
                        bit_cumsum[starts + size] - bit_cumsum[starts], size
                    )

    def _in_benchmark(self, shingles: np.ndarray) -> np.ndarray:
        is_hit = self._flags[self._flag_of(shingles)]
        candidates = shingles[is_hit]
        nearest = self._all_shingles.take(
            self._all_shingles.searchsorted(candidates), mode="clip"
        )
        is_hit[is_hit.nonzero()] = nearest == candidates
        return is_hit

    def _could_match(self, n_hits: int | np.ndarray, size: int) -> bool | np.ndarray:
        return n_hits / (size - self._width + 1) >= self._min_similarity

    def _similarity(self, item_idx: int, window_shingles: np.ndarray) -> float:
        """Compute the weighted Jaccard similarity of two shingle multisets. Shingles not in the item have weight 1."""
        unmatched = Counter(window_shingles.tolist())
        matched_weights = []
        for shingle, weight in zip(
            self._shingles[item_idx].tolist(), self._weights[item_idx].tolist()
        ):
            if unmatched[shingle]:
                unmatched[shingle] -= 1
                matched_weights.append(weight)
        return math.fsum(matched_weights) / (
            math.fsum(self._weights[item_idx]) + unmatched.total()
        )

    def _block_keys(
        self, fingerprints: np.ndarray, sizes: int | np.ndarray
    ) -> np.ndarray:
        """Return one key per block, in fingerprint order, combining the block's bits, its index and the word count."""
        salts = (
            sizes * simhash.BITS + np.arange(len(self._masks))
        ) * _HASH_MULTIPLIER.view(np.int64)
        return ((fingerprints[:, None] & self._masks) ^ salts).ravel()

    def _flag_of(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (len(self._flags) - 1)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(values) + 1, *values.shape[1:]), np.int32)
    np.cumsum(values, axis=0, dtype=np.int32, out=sums[1:])
    return sums
