"""Crash-safe Parquet tables that are written incrementally in batches.

Each batch has its own directory and is committed only once Spark writes the `_SUCCESS` marker. Writes are
idempotent: a retry overwrites the batch instead of duplicating its rows. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.sources.folders import list_entry_names, is_write_complete
from fleetlens.sources.results import write_result
from fleetlens.sources.tables import literal_table

NO_BATCH = -1

_PARTITION_PREFIX = "batch="


class BatchTable:
    """An append-only table. Any Spark reader can load its directory as a table partitioned by `batch`."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write `df` as the given batch, overwriting any previous attempt."""
        write_result(df.select(*self.schema.names), self.folder_of(batch_id))

    def batches(self, after: int = NO_BATCH) -> list[int]:
        """Return the committed batch IDs greater than `after`, in ascending order."""
        return [
            i
            for i in self._started()
            if i > after and is_write_complete(self.spark, self.folder_of(i))
        ]

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or `NO_BATCH`."""
        committed_ids = (
            i
            for i in reversed(self._started())
            if is_write_complete(self.spark, self.folder_of(i))
        )
        return next(committed_ids, NO_BATCH)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            self.folder_of(i)
            for i in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_last(self) -> DataFrame:
        """Read the latest committed batch, or return an empty DataFrame if there is none."""
        last_id = self.last_batch()
        return self.read([] if last_id == NO_BATCH else [last_id])

    def folder_of(self, batch_id: int) -> str:
        """Return the partition directory of the given batch."""
        return f"{self.folder}/{_PARTITION_PREFIX}{batch_id}"

    def _started(self) -> list[int]:
        names = list_entry_names(self.spark, self.folder)
        return sorted(
            int(name.removeprefix(_PARTITION_PREFIX))
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        )


class MergeOnReadTable:
    """A small mutable table, such as daily counts, stored as a snapshot plus subsequent change batches.

    Reads return `merge(snapshot, changes)`, which is compacted into a new snapshot every `compact_every` batches.
    Nothing is deleted: directories older than the latest snapshot are no longer read and can be left to a retention
    policy. For a table that grows with the registry, see `KeyedTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        self._snapshots = BatchTable(spark, f"{folder}/snapshots", schema)
        self._changes = BatchTable(spark, f"{folder}/changes", schema)
        self._merge = merge
        self._compact_every = compact_every

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Write a change batch and compact if due. It must be the next batch or a retry of the last one."""
        self._changes.write(batch_id, changes)
        if (
            len(self._changes.batches(after=self._snapshots.last_batch()))
            >= self._compact_every
        ):
            self.compact()

    def compact(self) -> None:
        """Merge pending changes into a new snapshot, so that reads don't have to."""
        if (last_id := self.last_batch()) > self._snapshots.last_batch():
            self._snapshots.write(last_id, self.read())

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or `NO_BATCH`."""
        return max(self._snapshots.last_batch(), self._changes.last_batch())

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with any pending changes."""
        snapshot_id = self._snapshots.last_batch()
        snapshot = self._snapshots.read(
            [] if snapshot_id == NO_BATCH else [snapshot_id]
        )
        pending_ids = self._changes.batches(after=snapshot_id)
        return (
            self._merge(snapshot, self._changes.read(pending_ids))
            if pending_ids
            else snapshot
        )
