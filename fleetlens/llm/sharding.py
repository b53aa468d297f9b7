"""Partition documents into size-bounded shards using extendible hashing (Fagin et al., 1979) in Spark SQL.

A bucket holds the documents whose first `depth` hash bits equal its `prefix`. A bucket is split on the next bit
only if it exceeds the size limit. Shard assignment is therefore independent of input order, and as the corpus
grows, a document is reassigned only if its own shard is split.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    lpad,
    octet_length,
    row_number,
    rpad,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substr,
    when,
    xxhash64,
)

from fleetlens.llm.documents import DOC_KEY, with_doc_key, unwrap_row
from fleetlens.llm.storage import materialise, staging
from fleetlens.operators.joins import Lookup
from fleetlens.sources.results import store

SHARD_BYTES = 64 * 2**20

_HASH_BITS = 63
_BUCKET_COLUMNS = ("depth", "prefix", "bytes", "rows")

# Number of split levels resolved in each pass over the document sizes.
_BITS_PER_PASS = 7


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add `n_bytes` (UTF-8 text size) and `shard` ('s' followed by the bucket's prefix bits) to each row.

    A shard exceeds `max_bytes` only if it holds a single oversized document. The hash covers both id and text, so
    documents with identical text are distributed like any others. Duplicate rows share a hash and can't be split:
    if they exceed the limit, they overflow into shards with a numeric suffix. Null and empty texts count as zero
    bytes. Output columns overwrite existing columns of the same name, and empty input produces empty output.
    """
    hashed_docs = _hash_documents(docs)
    return _assign_rows_to_shards(
        hashed_docs, build_bucket_directory(hashed_docs, max_bytes), max_bytes
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Write the output of `assign_shards` to `shards`, one Parquet file per shard, then write the `manifest`.

    Returns both stored tables. The manifest records `shard_docs` and `shard_bytes` for each `shard` as written.
    The bucket directory determines the task count, so each task writes about one shard regardless of corpus size.
    """
    hashed_docs = _hash_documents(docs)
    buckets = build_bucket_directory(hashed_docs, max_bytes)
    n_shards = (
        buckets.agg(F.sum(least("rows", ceil(col("bytes") / max_bytes)))).first()[0]
        or 1
    )
    partitioned = _partition_by_shard(
        _assign_rows_to_shards(hashed_docs, buckets, max_bytes), n_shards
    )
    shards = store(partitioned, f"{output_dir}/shards", folder_per="shard")
    manifest = shards.groupBy("shard").agg(
        count("*").alias("shard_docs"), F.sum("n_bytes").alias("shard_bytes")
    )
    return shards, store(manifest, f"{output_dir}/manifest")


def build_bucket_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Compute `depth`, `prefix`, `bytes` and `rows` per non-empty bucket from rows of 63-bit `hash` and `n_bytes`."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    leaf_buckets = []
    with staging(sizes.sparkSession) as stage:
        for depth in range(0, _HASH_BITS, _BITS_PER_PASS):
            cell = _hash_prefix(col("hash"), lit(depth + _BITS_PER_PASS))
            sizes = stage(sizes.select("hash", "n_bytes", cell.alias("cell")))
            cells = stage(_split_buckets(sizes, depth, max_bytes))
            leaf_buckets.append(
                cells.filter(col("bucket").isNotNull()).select("bucket.*")
            )
            oversized = cells.filter(col("bucket").isNull()).select("cell")
            if oversized.isEmpty():
                break
            sizes = Lookup(oversized, ["cell"]).join(sizes, "left_semi")
        return materialise(reduce(DataFrame.unionByName, leaf_buckets).distinct())


def _hash_documents(docs: DataFrame) -> DataFrame:
    return with_doc_key(docs).select(
        "row",
        shiftrightunsigned(xxhash64(*DOC_KEY), 64 - _HASH_BITS).alias("hash"),
        octet_length("text").cast("bigint").alias("n_bytes"),
    )


def _assign_rows_to_shards(
    hashed_docs: DataFrame, buckets: DataFrame, max_bytes: int
) -> DataFrame:
    assignments = _look_up(hashed_docs, buckets)
    is_overflow = (col("bytes") > max_bytes) & (col("rows") > 1)
    if not buckets.filter(is_overflow).isEmpty():
        assignments = assignments.filter(~is_overflow).unionByName(
            _assign_overflow_shards(assignments.filter(is_overflow), max_bytes)
        )
    return unwrap_row(assignments, "n_bytes", "shard")


def _partition_by_shard(assignments: DataFrame, n_shards: int) -> DataFrame:
    """Repartition by the leading bits of `shard`. Hashing its name would skew the number of shards per task.

    Only overflow shards are hash-partitioned, because those from the same bucket share a prefix.
    """
    n_bits = max(1, (n_shards - 1).bit_length())
    partition_id = conv(rpad(substr("shard", lit(2)), n_bits, "0"), 2, 10).cast("int")
    return assignments.repartitionById(
        2**n_bits,
        when(col("shard").contains("-"), F.hash("shard")).otherwise(partition_id),
    )


def _hash_prefix(hash_value: Column, depth: Column) -> Column:
    return call_function("shiftright", hash_value, _HASH_BITS - depth)


def _split_buckets(sizes: DataFrame, start_depth: int, max_bytes: int) -> DataFrame:
    """Map each `cell` (this pass's longest prefix) to its shallowest enclosing `bucket` needing no split, or null."""
    cells = sizes.groupBy("cell").agg(
        F.sum("n_bytes").alias("cell_bytes"),
        count("*").alias("cell_rows"),
        F.min("hash").alias("least"),
        F.max("hash").alias("greatest"),
    )
    levels = cells.withColumn(
        "depth",
        explode(lit(list(range(start_depth, start_depth + _BITS_PER_PASS + 1)))),
    )
    bucket_window = Window.partitionBy("depth", "prefix")
    levels = levels.withColumn(
        "prefix", _hash_prefix(col("least"), col("depth"))
    ).withColumns(
        {
            "bytes": F.sum("cell_bytes").over(bucket_window),
            "rows": F.sum("cell_rows").over(bucket_window),
            "one_hash": F.min("least").over(bucket_window)
            == F.max("greatest").over(bucket_window),
        }
    )
    candidate_bucket = when(
        (col("bytes") <= max_bytes) | col("one_hash"), struct(*_BUCKET_COLUMNS)
    )
    return levels.groupBy("cell").agg(F.min(candidate_bucket).alias("bucket"))


def _look_up(hashed_docs: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join each row to its bucket, adding `shard` and the bucket directory's columns.

    The join key is the hash prefix at the minimum bucket depth, and each entry lists the few buckets under it.
    Indexing at the maximum depth would double the directory size for every split caused by one long document.
    """
    index_bits = buckets.agg(F.min("depth")).first()[0] or 0
    join_key = call_function(
        "shiftright", col("prefix"), col("depth") - index_bits
    ).alias("entry")
    entries = buckets.groupBy(join_key).agg(
        collect_list(struct(*_BUCKET_COLUMNS)).alias("buckets")
    )
    joined = Lookup(entries, ["entry"]).join(
        hashed_docs.withColumn("entry", _hash_prefix(col("hash"), lit(index_bits))),
        "left",
    )
    matching_buckets = F.filter(
        "buckets",
        lambda bucket: _hash_prefix(col("hash"), bucket["depth"]) == bucket["prefix"],
    )
    assignments = joined.select("row", "n_bytes", inline(matching_buckets))
    return assignments.withColumn(
        "shard", concat(lit("s"), lpad(F.bin("prefix"), col("depth"), "0"))
    )


def _assign_overflow_shards(overflow_docs: DataFrame, max_bytes: int) -> DataFrame:
    """Split a bucket's duplicate rows into overflow shards, per input partition so no single task gets them all."""
    row_index = (
        row_number().over(Window.partitionBy("shard", "origin").orderBy("n_bytes")) - 1
    )
    overflow_index = floor(
        row_index / greatest(floor(max_bytes / col("n_bytes")), lit(1))
    )
    with_partition_id = overflow_docs.withColumn("origin", spark_partition_id())
    return with_partition_id.withColumn(
        "shard", concat_ws("-", "shard", "origin", overflow_index)
    ).drop("origin")
