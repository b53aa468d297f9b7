"""Run row-level quality checks on the update stream and report results by arrival week."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from fleetlens.functions.dates import week_start
from fleetlens.operators.aggregates import sum_by
from fleetlens.quality.quarantine import failing_rows
from fleetlens.quality.suite import ROW_CHECKS
from fleetlens.quality.validation import check_counts, meets_required_share
from fleetlens.schema import UPDATES
from fleetlens.session import run_together
from fleetlens.sources.batch_tables import BatchTable, MergeOnReadTable
from fleetlens.streaming.job import StreamingJob
from fleetlens.updates.feed import is_removal


class QualityMonitorStream(StreamingJob):
    """Validate the raw update feed. Redelivered updates are counted again; removals have no payload and are skipped."""

    @property
    def weekly_counts(self) -> MergeOnReadTable:
        """Table of counts per week and check, accumulated across batches."""
        schema = (
            "week_start date, check_name string, evaluated bigint, unexpected bigint"
        )
        return MergeOnReadTable(
            self.spark, f"{self.output_dir}/weekly_counts", schema, _merge_counts
        )

    @property
    def quarantined(self) -> BatchTable:
        """Table of invalid updates and the checks they failed."""
        schema = StructType(
            [*UPDATES.fields, StructField("failed_checks", StringType())]
        )
        return BatchTable(self.spark, f"{self.output_dir}/quarantined", schema)

    def stream(self, reader: DataStreamReader) -> DataFrame:
        return reader.schema(UPDATES).parquet(self.landing_dir).filter(~is_removal())

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        counts = check_counts(
            batch_df.withColumn("week_start", week_start("received_at")),
            ROW_CHECKS,
            ["week_start"],
        )
        writes = [
            partial(self.weekly_counts.apply, batch_no, counts),
            partial(self.quarantined.write, batch_no, failing_rows(batch_df)),
        ]
        run_together(batch_df.sparkSession, writes)

    def result(self) -> DataFrame:
        return self.weekly_counts.read().withColumn(
            "success", meets_required_share(ROW_CHECKS)
        )


def _merge_counts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return sum_by(
        stored.unionByName(changes),
        ["week_start", "check_name"],
        "evaluated",
        "unexpected",
    )
