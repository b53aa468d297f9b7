"""Token counting with a cache keyed by content digest, so each distinct text is encoded only once."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, sha2, struct, unhex

from fleetlens.llm.documents import (
    ALL_COLUMNS,
    DOC_KEY,
    distinct_texts,
    with_doc_key,
    unwrap_row,
)
from fleetlens.llm.storage import materialise
from fleetlens.llm.tokenizer import ID_BYTES, Vocabulary
from fleetlens.llm.workers import slices_by_bytes
from fleetlens.operators.joins import salted_join
from fleetlens.sources.folders import list_entry_names
from fleetlens.sources.tables import literal_table

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    passthrough_cols: Sequence[str] = ALL_COLUMNS,
) -> DataFrame:
    """Return each row's `passthrough_cols` with `n_bytes` (UTF-8), `n_tokens` and the cache-hit flag `was_cached`.

    `cache_dir` holds one Parquet directory per tokenizer version, with counts keyed by the SHA-256 of the normalised
    text. For each missing digest, one document is encoded and its count appended. The cache is append-only, so an
    interrupted or concurrent run can at worst leave duplicate entries.

    Null or empty text has zero bytes and tokens, long text is counted in full, and duplicate rows each get a count.
    Output columns overwrite columns of the same name. Empty input gives empty output.
    """
    cache_path = f"{cache_dir}/tokenizer={vocabulary.version}"
    digest = unhex(sha2(vocabulary.normalise(col("text")), 256)).alias("digest")
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    rows = materialise(
        with_doc_key(docs, passthrough_cols).select(*DOC_KEY, "row", digest, n_bytes)
    )

    distinct_digests = (
        rows.groupBy("digest")
        .agg(F.min(struct(*DOC_KEY)).alias("first"))
        .select("digest", "first.*")
    )
    cache_lookup = materialise(
        distinct_digests.join(
            _read_cached_counts(docs.sparkSession, cache_path), "digest", "left"
        )
    )
    counts = (
        cache_lookup.filter(col("n_tokens").isNotNull())
        .drop(*DOC_KEY)
        .withColumn("was_cached", lit(True))
    )
    cache_misses = cache_lookup.filter(col("n_tokens").isNull()).drop("n_tokens")
    if not cache_misses.isEmpty():
        new_counts = materialise(_encode(docs, cache_misses, vocabulary))
        new_counts.write.mode("append").parquet(cache_path)
        counts = counts.unionByName(new_counts.withColumn("was_cached", lit(False)))
    return unwrap_row(
        salted_join(rows, counts, ["digest"]), "n_bytes", "n_tokens", "was_cached"
    )


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    if not list_entry_names(spark, cache_path):
        return literal_table(spark, [], _CACHE_SCHEMA)
    return (
        spark.read.schema(_CACHE_SCHEMA).parquet(cache_path).dropDuplicates(["digest"])
    )


def _encode(
    docs: DataFrame, cache_misses: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    encode = vocabulary.encoder(docs.sparkSession)

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        n_bytes = pa.concat_arrays(
            [pc.binary_length(encode(texts[chunk])) for chunk in slices_by_bytes(texts)]
        )
        return pc.divide(n_bytes.cast(pa.int64()), ID_BYTES)

    # With few cache misses, Spark pushes the semi-join down to the scan, so cached texts are not shuffled.
    texts = distinct_texts(docs).join(cache_misses, DOC_KEY, "left_semi")
    counts = texts.select(
        *DOC_KEY, count_tokens_udf(col("text").cast("binary")).alias("n_tokens")
    )
    return counts.join(cache_misses, DOC_KEY).select("digest", "n_tokens")
