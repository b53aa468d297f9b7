"""Language identification using multinomial naive Bayes over hashed byte trigrams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetlens.llm.workers import arrow_function

# The model is collected and broadcast, so these two limits cap its size at 32 MiB.
MAX_LANGUAGES = 256
_FEATURE_BITS = 15

_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Fraction of each language's probability mass spread uniformly over all trigrams, including unseen ones.
_SMOOTHING = 0.01

# Each byte appears in three trigrams, so log-likelihoods are divided by this to count it once.
_OVERLAP = 3


@dataclass(frozen=True)
class TrigramModel:
    """A trained model with sorted `languages` and one row of `log_probabilities` per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return an array of the full text's log-likelihood per language, or all zeros for null or empty text."""
        broadcast_log_probs = spark.sparkContext.broadcast(self.log_probabilities)

        def score(text_bytes: bytes | None) -> np.ndarray:
            features, counts = np.unique(
                _hash_trigrams(text_bytes or b""), return_counts=True
            )
            return broadcast_log_probs.value[:, features] @ (counts / _OVERLAP)

        return arrow_function(score, "array<double>")(text.cast("binary"))


def train(labelled_docs: DataFrame) -> TrigramModel:
    """Fit the model on trigram counts of `text` per `lang`, skipping rows where either is null or empty."""
    rows = labelled_docs.filter((col("lang") != "") & (col("text") != "")).select(
        "lang", col("text").cast("binary")
    )
    language_rows = rows.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in language_rows)

    partial_counts = rows.mapInArrow(
        _count_trigrams, "lang string, feature bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), _FEATURES))
    language_idx = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_idx, totals["feature"].to_numpy()] = totals["n"].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TrigramModel(
        languages,
        np.log((1 - _SMOOTHING) * probs + _SMOOTHING / _FEATURES).astype(np.float32),
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_FEATURES, np.int64))
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            np.add.at(counts[language], _hash_trigrams(text.as_py()), 1)
    for language, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(features)),
                "feature": features,
                "n": feature_counts[features],
            }
        )


def _hash_trigrams(text: bytes) -> np.ndarray:
    """Hash the trigrams of the lowercased UTF-8 text whose middle byte is an ASCII letter or is non-ASCII."""
    padded = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode(), np.uint8
    ).astype(np.uint32)
    before = padded[:-2]
    middle = padded[1:-1]
    after = padded[2:]
    is_letter = (middle > 127) | ((middle >= ord("a")) & (middle <= ord("z")))
    return (before << 16 | middle << 8 | after)[is_letter] * _HASH_MULTIPLIER >> (
        32 - _FEATURE_BITS
    )
