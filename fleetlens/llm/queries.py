"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    crc32,
    format_string,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from fleetlens.llm import tables, trigram_model
from fleetlens.llm.decontamination import find_contamination
from fleetlens.llm.language_id import identify_languages
from fleetlens.llm.line_dedup import dedup_lines
from fleetlens.llm.near_dedup import group_near_duplicates
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.pseudonyms import pseudonymise
from fleetlens.llm.quality import assess
from fleetlens.llm.sharding import write_shards
from fleetlens.llm.substring_dedup import dedup_substrings
from fleetlens.llm.token_counts import count_tokens
from fleetlens.llm.tokenizer import Vocabulary
from fleetlens.operators.joins import Lookup
from fleetlens.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
TOKEN_LIMIT = 2048

TOKEN_CACHE_SETTING = "spark.fleetlens.llm.countCacheDir"
SECRET_SETTING = "spark.fleetlens.llm.pseudonymSecret"

_TRIAL_SECRET = "public, for trial runs only"

log = logging.getLogger(__name__)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the count, location and similarity of its benchmark matches."""
    contamination = find_contamination(
        tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        zeroifnull(array_max("matches.similarity")).alias("similarity"),
        "matches",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and token counts per document. The cache starts empty unless a persistent one is configured."""
    cache_dir = spark.conf.get(TOKEN_CACHE_SETTING, None) or new_scratch_path(
        spark, "token-cache"
    )
    counts = count_tokens(
        tables.read_documents(spark, data_dir),
        Vocabulary(TOKENIZER_FILE),
        cache_dir,
        ["doc_id"],
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymised using the secret from the session config."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning("%s isn't set, so anyone can undo these pseudonyms", SECRET_SETTING)
    pseudonymised = pseudonymise(
        tables.read_documents(spark, data_dir), secret or _TRIAL_SECRET
    )
    return pseudonymised.select("doc_id", "text", "n_replaced", "replaced_kinds")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a hash of its remaining bytes."""
    n_removed = col("n_bytes") - octet_length("kept_bytes")
    return dedup_substrings(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's language and supporting evidence. The text model is trained on labelled documents."""
    model = trigram_model.train(tables.read_documents(spark, data_dir))
    return identify_languages(tables.read_pages(spark, data_dir), model, ["page_id"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 64 MiB of text, and return each document's shard assignment."""
    shards, manifest = write_shards(
        tables.read_documents(spark, data_dir), new_scratch_path(spark, "shards")
    )
    assignments = Lookup(manifest, ["shard"]).join(
        shards.select("doc_id", "n_bytes", "shard")
    )
    return assignments.select("doc_id", "n_bytes", "shard", "shard_docs", "shard_bytes")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 4,096-token sequences and a checksum of its token ids."""
    pieces = pack_documents(
        tables.read_documents(spark, data_dir),
        Vocabulary(TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    assessments = assess(tables.read_documents(spark, data_dir), ["doc_id"])
    return assessments.drop("n_lines", "n_capitals").withColumn(
        "broken_rules", array_join("broken_rules", ",")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines within edit distance 1 of an earlier line."""
    deduplicated = dedup_lines(tables.read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "text", "n_lines", size("removed_lines").alias("n_removed")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    components = group_near_duplicates(tables.read_documents(spark, data_dir))
    return components.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )
