"""The share of eligible vehicles per model year, updated incrementally as registrations arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from fleetlens.plans.analytics import eligible_share_by_year
from fleetlens.plans.tally import with_measures
from fleetlens.schema import REGISTRY_SCHEMA
from fleetlens.sources.batch_tables import BatchTable
from fleetlens.streaming.job import StreamingJob

# Each state store partition writes a file per batch, and a few partitions are enough for a few dozen model years.
_STATE_PARTITIONS = 4


class EligibleShareStream(StreamingJob):
    """Runs the batch analysis as a streaming aggregation. State holds the total and eligible counts per model year.

    The result is small, so each batch writes a full snapshot to `shares` and readers never see a partial result.
    """

    output_mode = "complete"

    @property
    def shares(self) -> BatchTable:
        """Snapshots of the result, one per batch."""
        schema = "model_year int, total bigint, eligible bigint, eligible_share double"
        return BatchTable(self.spark, f"{self.output_dir}/shares", schema)

    def stream(self, reader: DataStreamReader) -> DataFrame:
        return eligible_share_by_year(
            with_measures(reader.schema(REGISTRY_SCHEMA).parquet(self.landing_dir))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.shares.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.shares.read_last().orderBy("model_year")

    def settings(self) -> dict[str, str]:
        return {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
