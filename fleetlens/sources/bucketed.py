"""A Parquet table bucketed by a join key, so that joins on that key don't shuffle the table."""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from fleetlens.operators.codes import Codebook, build_codebooks
from fleetlens.operators.joins import estimate_row_bytes
from fleetlens.operators.reuse import checkpoint
from fleetlens.operators.sketches import frequent_values
from fleetlens.session import run_together, session_settings
from fleetlens.sources.folders import qualify_path, read_text, write_text
from fleetlens.sources.results import write_result

# Target in-memory bucket size. A task sorts a bucket on write and for each join, and at this size it doesn't spill.
BUCKET_BYTES = 128 * 2**20
MIN_BUCKETS = 16

# Spark's default limit.
_MAX_BUCKETS = 100_000

_LAYOUT_FILE = "layout.json"


class BucketedTable:
    """A bucketed table stored in `folder`. It needs no metastore, since its catalog entries are only temporary.

    To avoid skew, rows with a null key or a hot key (one that would fill a bucket by itself) are stored in separate,
    unbucketed files.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: StructType, key: str):
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._columns = columns
        self._key = key

    def write(self, rows: DataFrame) -> None:
        """Write `rows`, then the `_SUCCESS` marker. The input is scanned several times."""
        n_rows, n_bytes = rows.agg(
            count("*"), zeroifnull(F.sum(estimate_row_bytes(self._columns)))
        ).first()
        n_buckets = min(
            max(math.ceil(n_bytes / BUCKET_BYTES), MIN_BUCKETS), _MAX_BUCKETS
        )
        key = col(self._key)
        frequent_keys = frequent_values(
            rows.filter(key.isNotNull()), key, 1 / n_buckets
        )
        hot_keys = checkpoint(
            frequent_keys.select(col("value").alias(self._key), lit(True).alias("_hot"))
        )
        flagged = rows.join(broadcast(hot_keys), self._key, "left")
        is_skewed = key.isNull() | isnotnull("_hot")
        unskewed, skewed = (
            flagged.filter(cond).select(*self._columns.names)
            for cond in (~is_skewed, is_skewed)
        )

        string_columns = [
            f.name
            for f in self._columns
            if f.dataType == StringType() and f.name != self._key
        ]
        bucketed = self._dealt(
            unskewed,
            n_buckets,
            build_codebooks(rows, string_columns) if n_bytes > BUCKET_BYTES else [],
        )
        writer = bucketed.write.bucketBy(n_buckets, self._key).sortBy(self._key)
        # Shuffle map tasks also buffer their rows in memory, so limit each input split to about one bucket of data.
        scan_settings = session_settings(
            self._spark, {"spark.sql.files.minPartitionNum": str(n_buckets)}
        )
        with self._catalog_name() as name, scan_settings:
            write_buckets = partial(
                writer.saveAsTable,
                name,
                "parquet",
                "overwrite",
                path=f"{self._folder}buckets",
            )
            run_together(
                self._spark,
                [
                    write_buckets,
                    partial(write_result, skewed, f"{self._folder}crowded"),
                ],
            )
        write_text(
            self._spark,
            self._folder + _LAYOUT_FILE,
            json.dumps({"rows": n_rows, "buckets": n_buckets}),
        )
        write_text(self._spark, f"{self._folder}_SUCCESS", "")

    @property
    def n_rows(self) -> int:
        """The row count recorded at write time."""
        return self._layout["rows"]

    def read(self) -> DataFrame:
        """Read all rows, both bucketed and unbucketed."""
        return self._buckets.unionByName(self._crowded)

    def with_keys(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in `keys`, scanning only the buckets those keys hash to."""
        bucket_id = pmod(
            F.hash(col(self._key).cast(self._columns[self._key].dataType)),
            self._layout["buckets"],
        )
        buckets_to_scan = keys.agg(collect_set(bucket_id)).first()[0]
        # Spark only prunes buckets for literal keys, but it can skip files by name, which ends in the bucket ID.
        file_bucket_id = regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast(
            "int"
        )
        return self._join(
            self._buckets.filter(file_bucket_id.isin(buckets_to_scan)),
            keys,
            "left_semi",
        )

    def without_keys(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key is not in `keys`."""
        return self._join(self._buckets, keys, "left_anti")

    def _dealt(
        self, rows: DataFrame, n_buckets: int, codebooks: list[Codebook]
    ) -> DataFrame:
        """Repartition into one partition per bucket.

        Strings dominate the row size, so they are dictionary-encoded for the shuffle if their codebook is small
        enough to broadcast.
        """
        codebooks = [codebook for codebook in codebooks if codebook.fits_broadcast]
        for codebook in codebooks:
            rows = codebook.encode(rows)
        rows = rows.repartition(n_buckets, self._key)
        for codebook in codebooks:
            rows = codebook.decode(rows)
        return rows

    def _join(self, buckets: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Join the bucketed and unbucketed rows with `keys` separately, then union the results.

        If `keys` is too large to broadcast, it is shuffled to match the bucketing. Hot keys are safe to broadcast,
        since there are at most two per bucket.
        """
        keys = keys.select(self._key)
        hot_keys = keys.join(
            broadcast(self._crowded.select(self._key).distinct()),
            self._key,
            "left_semi",
        ).distinct()
        joined_dfs = buckets.join(keys, self._key, how), self._crowded.join(
            broadcast(hot_keys), self._key, how
        )
        return DataFrame.unionByName(*joined_dfs).select(*self._columns.names)

    @cached_property
    def _layout(self) -> dict[str, int]:
        return json.loads(read_text(self._spark, self._folder + _LAYOUT_FILE))

    @cached_property
    def _crowded(self) -> DataFrame:
        return self._spark.read.schema(self._columns).parquet(f"{self._folder}crowded")

    @cached_property
    def _buckets(self) -> DataFrame:
        location = json.dumps(f"{self._folder}buckets")
        with self._catalog_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({self._columns.toDDL()}) USING parquet LOCATION {location} "
                f"CLUSTERED BY ({self._key}) SORTED BY ({self._key}) INTO {self._layout['buckets']} BUCKETS"
            )
            return self._spark.table(name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
        name = f"fleetlens_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
