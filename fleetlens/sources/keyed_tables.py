"""Incremental upserts into a large table, at a cost proportional to the changes rather than the table size."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.sources.batch_tables import NO_BATCH, BatchTable
from fleetlens.sources.bucketed import BucketedTable
from fleetlens.sources.folders import staging_folder
from fleetlens.sources.results import store

MINOR_COMPACTION_INTERVAL = 16

# Rewrite the snapshot once pending changes reach this fraction of its row count.
MAJOR_COMPACTION_RATIO = 0.25

_CHANGE_FOLDERS = ("changes", "folded-1", "folded-2", "folded-3", "folded-4")


class KeyedTable:
    """A bucketed snapshot plus subsequent change batches. `resolve` reduces each changed key to a single row.

    A batch writes only its own rows. Compaction is tiered: every `fold_every` batches in a level are merged into one
    batch in the next level, so reads open few directories and write amplification stays low. Nothing is deleted:
    superseded directories are no longer read and can be left to a retention policy. The table is crash-safe, but
    does not support concurrent writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: str,
        resolve: Callable[[DataFrame], DataFrame],
        fold_every: int = MINOR_COMPACTION_INTERVAL,
    ):
        self._spark = spark
        self._key = key
        self._resolve = resolve
        self._fold_every = fold_every
        self._snapshots = BatchTable(spark, f"{folder}/snapshots", schema)
        self._levels = [
            BatchTable(spark, f"{folder}/{name}", schema) for name in _CHANGE_FOLDERS
        ]

    def start_from(self, df: DataFrame) -> None:
        """Initialize an empty table with `df` as batch 0. Duplicate and null keys are allowed."""
        if self.last_batch() != NO_BATCH:
            raise FileExistsError(
                f"{self._snapshots.folder} belongs to a table that was already started"
            )
        self._snapshot(0).write(df)

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert a change batch. It must be the next batch or a retry of the last one, and have no null keys."""
        self._levels[0].write(batch_id, changes)
        for level, next_level in zip(self._levels, self._levels[1:]):
            pending_ids = self._pending()[level]
            if len(pending_ids) < self._fold_every:
                return
            snapshot = self._last_snapshot()
            if (
                snapshot is None
                or self._changes().count() >= MAJOR_COMPACTION_RATIO * snapshot.n_rows
            ):
                return self.compact()
            next_level.write(batch_id, self._resolve(level.read(pending_ids)))

    def compact(self) -> None:
        """Merge pending changes into a new snapshot, so that reads don't have to."""
        if (last_id := self.last_batch()) > self._snapshots.last_batch():
            with staging_folder(self._spark) as staging_dir:
                self._snapshot(last_id).write(store(self.read(), f"{staging_dir}/rows"))

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or `NO_BATCH`."""
        return max(table.last_batch() for table in (self._snapshots, *self._levels))

    def read(self) -> DataFrame:
        """Return the current rows. Snapshot rows are shuffled only if their key has pending changes."""
        snapshot = self._last_snapshot()
        changes = self._changes()
        if snapshot is None:
            return self._resolved(changes)
        if not any(self._pending().values()):
            return snapshot.read()
        return snapshot.without_keys(changes).union(
            self._resolved(snapshot.with_keys(changes).union(changes))
        )

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Look up the current rows for `keys`, scanning only the snapshot buckets those keys hash to."""
        snapshot = self._last_snapshot()
        changes = self._changes().join(keys, self._key, "left_semi")
        if snapshot is None:
            return self._resolved(changes)
        snapshot_rows = snapshot.with_keys(keys)
        unchanged, changed = (
            snapshot_rows.join(changes, self._key, how)
            for how in ("left_anti", "left_semi")
        )
        return self._resolved(changed.unionByName(changes)).unionByName(unchanged)

    def _resolved(self, df: DataFrame) -> DataFrame:
        return self._resolve(df).select(*self._snapshots.schema.names)

    def _snapshot(self, batch_id: int) -> BucketedTable:
        return BucketedTable(
            self._spark,
            self._snapshots.folder_of(batch_id),
            self._snapshots.schema,
            self._key,
        )

    def _last_snapshot(self) -> BucketedTable | None:
        batch_id = self._snapshots.last_batch()
        return None if batch_id == NO_BATCH else self._snapshot(batch_id)

    def _pending(self) -> dict[BatchTable, list[int]]:
        """Return each level's batch IDs that are not yet compacted into a higher level or the snapshot."""
        pending_by_level = {}
        last_compacted_id = self._snapshots.last_batch()
        for level in reversed(self._levels):
            pending_by_level[level] = level.batches(after=last_compacted_id)
            last_compacted_id = max(pending_by_level[level], default=last_compacted_id)
        return pending_by_level

    def _changes(self) -> DataFrame:
        change_dfs = [
            level.read(batch_ids)
            for level, batch_ids in self._pending().items()
            if batch_ids
        ]
        return reduce(DataFrame.union, change_dfs or [self._levels[0].read([])])
