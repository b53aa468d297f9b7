"""A persisted registry table, maintained incrementally by merging batches of updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from fleetlens.schema import REGISTRY_COLUMNS, UPDATES
from fleetlens.session import run_together
from fleetlens.sources.batch_tables import NO_BATCH, BatchTable
from fleetlens.sources.keyed_tables import KeyedTable
from fleetlens.updates.feed import as_baseline_updates, is_removal, latest_updates


class StoredRegistry:
    """A registry persisted in `folder`, with each row carrying the metadata of its source update.

    Baseline rows have no update metadata, so any update supersedes them. Removals are kept as tombstones so that
    a late-arriving older update can't restore the vehicle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._vehicles = KeyedTable(
            spark, f"{folder}/vehicles", UPDATES, "vehicle_id", latest_updates
        )
        self._rejected = BatchTable(spark, f"{folder}/rejected", UPDATES)

    def is_started(self) -> bool:
        """Return whether the initial snapshot has been fully written."""
        return self._vehicles.last_batch() != NO_BATCH

    def start_from(self, registrations: DataFrame) -> None:
        """Initialize the table from a registry snapshot."""
        self._vehicles.start_from(as_baseline_updates(registrations))

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch idempotently, rejecting updates with a null vehicle id."""
        if not self.is_started():
            raise FileNotFoundError(
                f"{self.folder} holds no registry; start it from an edition first"
            )
        batch_no = max(self._vehicles.last_batch(), self._rejected.last_batch()) + 1
        rejects = (
            updates.filter(isnull("vehicle_id"))
            .distinct()
            .join(self.rejected(), "update_id", "left_anti")
        )
        writes = [
            partial(self._rejected.write, batch_no, rejects),
            partial(self._vehicles.apply, batch_no, latest_updates(updates)),
        ]
        run_together(updates.sparkSession, writes)

    def compact(self) -> None:
        """Rewrite the table with all batches merged, so reads become a plain scan."""
        self._vehicles.compact()

    def read(self) -> DataFrame:
        """Return the current registry; `last_update_id` is null for rows that were never updated."""
        current = self._vehicles.read().filter(~is_removal())
        return current.select(
            *REGISTRY_COLUMNS, col("update_id").alias("last_update_id")
        )

    def rejected(self) -> DataFrame:
        """Return the deduplicated updates that were rejected for a null vehicle id."""
        return self._rejected.read()
