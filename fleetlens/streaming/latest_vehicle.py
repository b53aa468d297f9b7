"""Maintain each vehicle's latest state from the update feed, handling out-of-order updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamReader

from fleetlens.operators.filters import filter_not_null
from fleetlens.schema import UPDATES
from fleetlens.sources.keyed_tables import KeyedTable
from fleetlens.streaming.job import StreamingJob
from fleetlens.updates.feed import PRECEDENCE_COLUMNS, is_removal

_VEHICLE_STATE_SCHEMA = (
    "vehicle_id bigint, update_id bigint, effective_at timestamp_ntz, first_effective_at timestamp_ntz, "
    "active boolean, state string, county string, electric_utility string"
)
_LATEST_UPDATE_COLUMNS = (
    *PRECEDENCE_COLUMNS,
    "active",
    "state",
    "county",
    "electric_utility",
)


class LatestVehicleStream(StreamingJob):
    """Upserts each batch's vehicles into `standings`.

    The table is the job's only state. Removed vehicles are soft-deleted, so updates are resolved correctly no
    matter how late they arrive.
    """

    @property
    def standings(self) -> KeyedTable:
        """The latest state of each vehicle seen in the feed, one row per vehicle."""
        return KeyedTable(
            self.spark,
            f"{self.output_dir}/standings",
            _VEHICLE_STATE_SCHEMA,
            "vehicle_id",
            _merge_vehicle_states,
        )

    def stream(self, reader: DataStreamReader) -> DataFrame:
        updates = filter_not_null(
            reader.schema(UPDATES).parquet(self.landing_dir), "vehicle_id"
        )
        vehicle_states = updates.withColumns(
            {"active": ~is_removal(), "first_effective_at": col("effective_at")}
        )
        return vehicle_states.select(
            "vehicle_id", "first_effective_at", *_LATEST_UPDATE_COLUMNS
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.standings.apply(batch_id, _merge_vehicle_states(batch_df))

    def result(self) -> DataFrame:
        return self.standings.read()


def _merge_vehicle_states(standings: DataFrame) -> DataFrame:
    return (
        standings.groupBy("vehicle_id")
        .agg(
            F.min("first_effective_at").alias("first_effective_at"),
            F.max(struct(*_LATEST_UPDATE_COLUMNS)).alias("latest"),
        )
        .select("vehicle_id", "first_effective_at", "latest.*")
    )
