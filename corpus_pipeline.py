"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All stages except the last preserve their input columns.
See `fleetlens.llm` for the handling of nulls, empty and long texts, duplicate rows and empty tables.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from fleetlens.llm import tables
from fleetlens.llm.decontamination import decontaminate, with_fragments
from fleetlens.llm.line_dedup import dedup_lines
from fleetlens.llm.near_dedup import drop_near_duplicates
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.quality import filter_by_quality
from fleetlens.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_FILE
from fleetlens.llm.tokenizer import Vocabulary
from fleetlens.session import build_session, new_scratch_path
from fleetlens.sources.results import store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or an outlier for its language and source."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and recompute `n_chars`. No rows are dropped."""
    deduplicated = dedup_lines(
        docs.select("doc_id", "text", struct("*").alias("given"))
    )
    updated = (
        col("given")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    return deduplicated.select(updated.alias("updated")).select("updated.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Duplicate rows share a cluster, as do all empty texts."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or a fragment of one left by line dedup. Keep null and empty texts."""
    return decontaminate(docs, with_fragments(tables.read_benchmark(spark, sf_dir)))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences. Return one row per chunk, with its `ids` and their checksum."""
    return pack_documents(
        docs, Vocabulary(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Each stage writes Parquet to a subdirectory named after it, which the next stage reads. `output_dir` defaults to
    a new scratch path in the session's shared directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "pipeline")
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir, args.output_dir).drop(
        "ids"
    ).show()
