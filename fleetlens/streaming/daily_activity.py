"""Streaming counts of add, change and remove events per effective date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    lit,
    make_dt_interval,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from fleetlens.operators.aggregates import sum_by
from fleetlens.operators.filters import filter_not_null
from fleetlens.operators.reuse import cached
from fleetlens.schema import UPDATES
from fleetlens.sources.batch_tables import BatchTable, MergeOnReadTable
from fleetlens.streaming.job import StreamingJob

LATE_AFTER_HOURS = 168

_COUNT_COLUMNS = ("added", "changed", "removed", "late")

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class DailyActivityStream(StreamingJob):
    """Deduplicates and counts updates, and copies late-arriving ones to a side table.

    No watermark is set, because it would drop late updates and evict IDs that may still be redelivered. State
    therefore holds one entry per update, so it uses RocksDB unless the session configures another state store.
    """

    output_mode = "update"

    @property
    def daily_counts(self) -> MergeOnReadTable:
        """Counts per effective date: on-time updates by kind, late updates in total. Each batch adds its own counts."""
        schema = "effective_date date, " + ", ".join(
            f"{name} bigint" for name in _COUNT_COLUMNS
        )
        return MergeOnReadTable(
            self.spark, f"{self.output_dir}/daily_counts", schema, _merge_counts
        )

    @property
    def late_updates(self) -> BatchTable:
        """The deduplicated late-arriving updates."""
        return BatchTable(self.spark, f"{self.output_dir}/late_updates", UPDATES)

    def stream(self, reader: DataStreamReader) -> DataFrame:
        updates = reader.schema(UPDATES).parquet(self.landing_dir)
        classified_updates = updates.select(
            "update_id",
            col("effective_at").cast("date").alias("effective_date"),
            _classify_update().alias("counted_as"),
            when(_is_late(), struct(*UPDATES.names)).alias("late_update"),
        )
        return _deduplicate_stream(classified_updates)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = [
            count_if(col("counted_as") == name).alias(name) for name in _COUNT_COLUMNS
        ]
        with cached(batch_df) as cached_df:
            self.daily_counts.apply(
                batch_id, cached_df.groupBy("effective_date").agg(*count_exprs)
            )
            self.late_updates.write(
                batch_id,
                filter_not_null(cached_df, "late_update").select("late_update.*"),
            )

    def result(self) -> DataFrame:
        return self.daily_counts.read()

    def settings(self) -> dict[str, str]:
        return {
            key: self.spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_CONFIG.items()
        }


def _is_late() -> Column:
    """Return whether an update arrived more than seven days after it took effect."""
    return col("received_at") > col("effective_at") + make_dt_interval(
        hours=lit(LATE_AFTER_HOURS)
    )


def _classify_update() -> Column:
    kind = col("update_kind")
    on_time_category = (
        when(kind == "add", "added")
        .when(kind == "remove", "removed")
        .otherwise("changed")
    )
    return when(_is_late(), "late").otherwise(on_time_category)


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation combines them
    map-side. In a stream, `current_timestamp` is the batch timestamp and doesn't change when a batch is replayed.
    """
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("in_one_batch"))
        .filter("in_one_batch")
        .select(*df.columns)
    )


def _merge_counts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return sum_by(stored.unionByName(changes), ["effective_date"], *_COUNT_COLUMNS)
