"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import col, lit, sha1, when

from fleetlens.sources.tables import literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "doc",
    "tag",
    "row",
    "key",
    "hash",
    "lines",
    "spans",
    "counts",
    "digest",
    "part",
    "Leader",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two  WORDS",
    "ÉCOLE école İß é ́ 😀😀\x00\x1c\x85 ΟΔΟΣ",
    "it's <|endoftext|> 12,345 x<|startoftext|>y\r\n",
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"]


def generate_text(seed, n_words, words_per_line=None):
    """Generate pseudorandom text that shares no phrases with text from other seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    ]
    step = words_per_line or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def make_documents(spark, texts, ids=None, lang="en", source="web"):
    """Build a multi-partition documents DataFrame from `texts`, numbered from 0 unless `ids` is given."""
    pairs = zip(ids or range(len(texts)), texts, strict=True)
    rows = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return literal_table(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def make_skewed_documents(spark, n_docs):
    """Build skewed documents in many partitions: every third has the same two words, the rest one unique word each."""
    text = when(col("id") % 3 == 0, "hot text").otherwise(
        sha1(col("id").cast("string"))
    )
    return spark.range(n_docs, numPartitions=16).select(
        col("id").alias("doc_id"), text.alias("text")
    )


def with_clashing_columns(df, *extra_names):
    """Add a string column for each internal column name and each of `extra_names`, to test name collisions."""
    return df.select(
        "*",
        *(
            lit(f"my {name}").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *extra_names)
        ),
    )


def collect_sorted_records(df, key="doc_id"):
    """Collect the rows as dictionaries, sorted by `key` with nulls last."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key])
    )


def column(df, name):
    """Collect the values of one column, ordered by `doc_id`."""
    return [row[name] for row in collect_sorted_records(df)]
