"""Document quality rules with thresholds derived from the corpus for each language and source.

Each signal's distribution is stored as a sketch with logarithmic buckets (Masson et al., "DDSketch", 2019).
Sketches merge by summing their counts, so thresholds are independent of partitioning, a language's sketch is the
sum of its per-source sketches, and sketches from multiple batches can be unioned.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from fleetlens.llm.documents import ALL_COLUMNS, unwrap_row
from fleetlens.llm.storage import materialise
from fleetlens.llm.workers import arrow_function
from fleetlens.operators.joins import Lookup

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_GROUP_KEYS = ["lang", "source"]
_CAPITALS = string.ascii_uppercase.encode()

# Sketch quantiles have at most 1% relative error. Values below the minimum are clamped to its bucket.
_BUCKET_RATIO = 1.02
_MIN_SKETCH_VALUE = 1e-6


@dataclass(frozen=True)
class Rule:
    """An outlier rule on the ratio of two `COUNTS`. Flags high values, and also low values if `two_sided`.

    `least_spread` is a lower bound on the interquartile range (IQR). Most prose has no symbols or duplicate lines,
    so without it a single occurrence would be an outlier.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def signal(self) -> Column:
        """Return the ratio, or null if the text has no words."""
        return try_divide(self.count, self.per)

    def limits(self, quartiles: Column, reach: float) -> Column:
        """Return Tukey's fences, `reach` IQRs beyond the first and third quartiles."""
        q1, q3 = quartiles[0], quartiles[1]
        margin = reach * greatest(q3 - q1, lit(self.least_spread))
        lower = q1 - margin if self.two_sided else lit(0.0)
        return struct(lower.alias("lower"), (q3 + margin).alias("upper"))


RULES = (
    Rule("word_length", "word_chars", "n_words", least_spread=0.4, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", least_spread=0.03),
    Rule("capitals", "n_capitals", "word_chars", least_spread=0.08),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.12),
    Rule("repeated_words", "n_repeat_words", "n_words", least_spread=0.12),
)


def assess(
    docs: DataFrame,
    carry: Sequence[str] = ALL_COLUMNS,
    reach: float = 3.0,
    min_docs: int = 100,
) -> DataFrame:
    """Return each row's `carry` columns with its `COUNTS`, `base_failed`, `kept` and the names of its `broken_rules`.

    A document fails the base check if it has fewer than 50 words or over half of them are in repeated trigrams. The
    remaining documents determine the thresholds for their `lang` and `source` (see `compute_thresholds`), and are
    kept if they satisfy all of them. There is no fixed drop rate, so a clean source keeps every document.

    Null and empty texts have no words and fail. Long texts are measured in full. A null language or source is
    treated as an empty string and grouped normally. Duplicate rows count separately, and thresholds are inclusive.
    Output columns overwrite existing columns of the same name, and empty input produces empty output.
    """
    metrics = materialise(measure(docs, carry))
    return apply_thresholds(
        metrics,
        compute_thresholds(materialise(build_sketches(metrics)), reach, min_docs),
    )


def filter_by_quality(
    docs: DataFrame, reach: float = 3.0, min_docs: int = 100
) -> DataFrame:
    """Return the rows that pass `assess`, unchanged."""
    wrapped = docs.select("text", *_GROUP_KEYS, struct("*").alias("row"))
    return unwrap_row(assess(wrapped, ["row"], reach, min_docs).filter("kept"))


def measure(docs: DataFrame, carry: Sequence[str] = ALL_COLUMNS) -> DataFrame:
    """Compute each row's group keys, `COUNTS` and `base_failed` for `build_sketches` and `apply_thresholds`."""
    counts_udf = arrow_function(
        _compute_text_counts, ", ".join(f"{name} bigint" for name in COUNTS)
    )
    metrics = docs.select(
        struct(*carry).alias("row"),
        *(coalesce(name, lit("")).alias(name) for name in _GROUP_KEYS),
        counts_udf(coalesce("text", lit("")).cast("binary")).alias("counts"),
    ).select("row", *_GROUP_KEYS, "counts.*")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_sketches(metrics: DataFrame) -> DataFrame:
    """Build sketches from documents that pass the base check: `n_docs` per `lang`, `source`, `rule` and `bucket`."""

    def build_entry(rule: Rule) -> Column:
        bucket = ceil(
            log(greatest(rule.signal(), lit(_MIN_SKETCH_VALUE)))
            / math.log(_BUCKET_RATIO)
        )
        return struct(lit(rule.name).alias("rule"), bucket.alias("bucket"))

    entries = metrics.filter(~col("base_failed")).select(
        *_GROUP_KEYS, inline(array(*map(build_entry, RULES)))
    )
    return entries.groupBy(*entries.columns).agg(F.count("*").alias("n_docs"))


def compute_thresholds(
    sketches: DataFrame, reach: float = 3.0, min_docs: int = 100
) -> DataFrame:
    """Compute each rule's `limits` per `lang` and `source`, at `reach` interquartile ranges beyond the quartiles.

    A source with fewer than `min_docs` documents falls back to its language's thresholds, or to the global
    thresholds if the language also has too few.
    """
    has_min_docs = col("n_docs") >= min_docs
    by_language = (
        _compute_limits(sketches, ["lang"], reach)
        .filter(has_min_docs)
        .select("lang", col("limits").alias("wider"))
    )
    global_limits = _compute_limits(sketches, [], reach).select("limits").scalar()
    limits = coalesce(when(has_min_docs, col("limits")), "wider", global_limits)
    by_source = Lookup(by_language, ["lang"]).join(
        _compute_limits(sketches, _GROUP_KEYS, reach), "left"
    )
    return by_source.select(*_GROUP_KEYS, limits.alias("limits"))


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Check `metrics` against the output of `compute_thresholds`. Groups without thresholds get only the base check."""

    def flag_violation(rule: Rule) -> Column:
        bounds = col("limits")[rule.name]
        return when(~rule.signal().between(bounds["lower"], bounds["upper"]), rule.name)

    violations = array_compact(array(*map(flag_violation, RULES)))
    passes_checks = ~col("base_failed") & (size(violations) == 0)
    return unwrap_row(
        Lookup(thresholds, _GROUP_KEYS).join(metrics, "left"),
        *COUNTS,
        "base_failed",
        kept=passes_checks,
        broken_rules=violations,
    )


def _compute_limits(sketches: DataFrame, keys: list[str], reach: float) -> DataFrame:
    """Merge sketches by `keys` into at most a few hundred buckets per rule, then compute the limits."""
    merged = sketches.groupBy(*keys, "rule", "bucket").agg(F.sum("n_docs").alias("n"))
    histograms = merged.groupBy(*keys).agg(
        (F.sum("n") / len(RULES)).alias("n_docs"),
        sort_array(collect_list(struct("rule", "bucket", "n"))).alias("buckets"),
    )

    def compute_quartiles(rule_name: Column) -> Column:
        rule_buckets = F.filter("buckets", lambda entry: entry["rule"] == rule_name)
        return array(_quantile(rule_buckets, 0.25), _quantile(rule_buckets, 0.75))

    with_quartiles = histograms.withColumn(
        "quartiles", transform(lit([rule.name for rule in RULES]), compute_quartiles)
    )
    limits = (
        rule.limits(col("quartiles")[i], reach).alias(rule.name)
        for i, rule in enumerate(RULES)
    )
    return with_quartiles.select(*keys, "n_docs", struct(*limits).alias("limits"))


def _quantile(buckets: Column, probability: float) -> Column:
    """Return the midpoint of the first sorted bucket whose cumulative count reaches `probability` * `n_docs`."""

    def accumulate(acc: Column, entry: Column) -> Column:
        updated = struct(
            (acc["n"] + entry["n"]).alias("n"), entry["bucket"].alias("bucket")
        )
        return when(acc["n"] < probability * col("n_docs"), updated).otherwise(acc)

    initial = struct(
        lit(0).cast("bigint").alias("n"), lit(None).cast("bigint").alias("bucket")
    )
    return (
        2
        * F.pow(_BUCKET_RATIO, aggregate(buckets, initial, accumulate)["bucket"])
        / (_BUCKET_RATIO + 1)
    )


def _compute_text_counts(text: bytes) -> dict[str, int]:
    """Compute `COUNTS` for UTF-8 text. Words are split on ASCII whitespace, and blank lines are ignored."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode(errors="replace")),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_capitals": len(text) - len(text.translate(None, _CAPITALS)),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a word trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
