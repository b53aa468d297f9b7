"""Persisted yearly vehicle counts and mean ranges, maintained incrementally from the update feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fleetlens.operators.aggregates import sum_by
from fleetlens.operators.filters import filter_not_null, filter_groups_by_support
from fleetlens.operators.reuse import checkpoint
from fleetlens.plans.tally import (
    MEASURES,
    MIN_YEAR_ROWS,
    MEASURE_INPUT_COLUMNS,
    mean_range,
    negate_measures,
    roll_up,
    with_measures,
)
from fleetlens.schema import UPDATES
from fleetlens.sources.batch_tables import NO_BATCH, BatchTable
from fleetlens.sources.keyed_tables import KeyedTable
from fleetlens.updates.feed import (
    UPDATE_METADATA_COLUMNS,
    as_baseline_updates,
    is_removal,
    latest_updates,
)

_GROUP_KEYS = ("model_year", "ev_type")
_INPUT_COLUMNS = (*_GROUP_KEYS, *MEASURE_INPUT_COLUMNS)
_SUM_COLUMNS = (*MEASURES, "vehicle_change")
_AGGREGATE_SCHEMA = "model_year int, ev_type string, " + ", ".join(
    f"{name} bigint" for name in _SUM_COLUMNS
)
_LEDGER_SCHEMA = StructType(
    [UPDATES[name] for name in (*UPDATE_METADATA_COLUMNS, *_INPUT_COLUMNS)]
)


class YearlyAggregates:
    """Aggregates per model year and EV type for the `registrations` snapshot and its subsequent updates.

    A ledger tracks each vehicle's contribution, taken from the snapshot or its latest update. `revise` reads the
    ledger buckets of the updated vehicles, retracts their previous contributions and adds the new ones, so duplicate
    or stale updates have no net effect. The snapshot is only read by `start`. Years below the minimum row count
    are also stored, since they may reach it later.
    """

    def __init__(self, registrations: DataFrame, folder: str):
        spark = registrations.sparkSession
        self._registrations = registrations
        self._figures = BatchTable(spark, f"{folder}/figures", _AGGREGATE_SCHEMA)
        self._ledger = KeyedTable(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, "vehicle_id", latest_updates
        )

    def start(self) -> None:
        """Initialize the aggregates and ledger from the snapshot, unless already initialized."""
        if self._ledger.last_batch() == NO_BATCH:
            aggregates = roll_up(with_measures(self._registrations), *_GROUP_KEYS)
            self._figures.write(
                0, aggregates.withColumn("vehicle_change", lit(0).cast("bigint"))
            )
            self._ledger.start_from(
                as_baseline_updates(filter_not_null(self._registrations, "vehicle_id"))
            )

    def revise(self, updates: DataFrame) -> None:
        """Incrementally refresh the aggregates for the vehicles in `updates`.

        The ledger is written last and commits the batch, so a failure between the two writes loses no data.
        """
        incoming = filter_not_null(updates, "vehicle_id").select(*_LEDGER_SCHEMA.names)
        old_entries = checkpoint(self._ledger.rows_of(incoming.select("vehicle_id")))
        new_entries = checkpoint(latest_updates(old_entries.unionByName(incoming)))
        deltas = _compute_measure_deltas(
            _select_active_rows(old_entries), _select_active_rows(new_entries)
        )

        batch_no = self._current_batch() + 1
        self._figures.write(
            batch_no,
            sum_by(self._current().unionByName(deltas), _GROUP_KEYS, *_SUM_COLUMNS),
        )
        self._ledger.apply(batch_no, new_entries)

    def read(self, min_year_rows: int = MIN_YEAR_ROWS) -> DataFrame:
        """Return vehicle count, mean range and count change from baseline for years with at least `min_year_rows`."""
        non_empty = self._current().filter(col("vehicles") > 0)
        supported = filter_groups_by_support(
            non_empty, "model_year", "vehicles", min_year_rows
        )
        return supported.select(
            *_GROUP_KEYS, "vehicles", mean_range(), "vehicle_change"
        )

    def _current_batch(self) -> int:
        return max(self._ledger.last_batch(), 0)

    def _current(self) -> DataFrame:
        return self._figures.read([self._current_batch()])


def _select_active_rows(entries: DataFrame) -> DataFrame:
    """Select the aggregation input columns from ledger entries, excluding removals."""
    return entries.filter(~is_removal()).select(*_INPUT_COLUMNS)


def _compute_measure_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the signed deltas to add to the aggregates when the `after` rows replace the `before` rows."""
    deltas = with_measures(after).union(negate_measures(with_measures(before)))
    return deltas.select(
        *_GROUP_KEYS, *MEASURES, col("vehicles").alias("vehicle_change")
    )
