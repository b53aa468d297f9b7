"""Tests for the update feed: incremental table updates under arbitrary batching and failures, and derived history."""

import random
from datetime import date, datetime
from itertools import batched, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, concat, lit, md5, when

from fleetlens import schema
from fleetlens.sources import tables
from fleetlens.sources.keyed_tables import KeyedTable
from fleetlens.updates import sql
from fleetlens.updates.drift import monthly_value_drift
from fleetlens.updates.editions import edition_diff, drop_unchanged_vehicles
from fleetlens.updates.feed import apply_updates, split_by_arrival
from fleetlens.updates.history import county_moves, month_end_fleet, vehicle_history
from fleetlens.updates.stored_registry import StoredRegistry
from fleetlens.updates.yearly_figures import YearlyAggregates
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    read_rows,
    rows_of,
    shuffled_bytes,
    table,
    update,
    make_vehicle,
    write_parquet,
)


def make_update_feed(spark, *updates):
    return table(spark, updates, schema.UPDATES)


@pytest.fixture(scope="module")
def shuffled_batches(spark, awkward_dir):
    """Split the edge-case update feed into three random batches, ignoring timestamps."""
    updates = read_rows(awkward_dir, "registry_updates")
    random.Random(2).shuffle(updates)
    return [
        make_update_feed(spark, *batch)
        for batch in batched(updates, len(updates) // 3 + 1)
    ]


def test_split_by_arrival_yields_each_update_once_in_order(spark, awkward_dir):
    updates = tables.registry_updates(spark, awkward_dir).select(
        "received_at", "update_id"
    )
    batches = [rows_of(batch) for batch in split_by_arrival(updates, 3)]
    assert_same_rows([row for batch in batches for row in batch], updates)
    assert all(max(earlier) < min(later) for earlier, later in pairwise(batches))


def test_apply_updates_matches_sql_merge(spark, awkward_dir):
    updated = apply_updates(
        tables.registrations(spark, awkward_dir),
        tables.registry_updates(spark, awkward_dir),
    )
    assert_matches_sql(
        updated,
        awkward_dir,
        f"SELECT * EXCLUDE (last_update_id) FROM ({sql.MERGE_REGISTRY_UPDATES})",
    )


class TestStoredRegistry:
    def test_merge_is_unaffected_by_order_replays_and_compaction(
        self, spark, awkward_dir, shuffled_batches, tmp_path
    ):
        first, second, third = shuffled_batches
        registry = StoredRegistry(spark, str(tmp_path))
        registry.start_from(tables.registrations(spark, awkward_dir))
        registry.merge(third)
        registry.compact()
        for batch in (first, third, second):
            StoredRegistry(spark, str(tmp_path)).merge(batch)

        assert_matches_sql(registry.read(), awkward_dir, sql.MERGE_REGISTRY_UPDATES)
        null_id_query = (
            "SELECT DISTINCT * FROM registry_updates WHERE vehicle_id IS NULL"
        )
        assert_matches_sql(registry.rejected(), awkward_dir, null_id_query)

    def test_late_stale_update_does_not_restore_removed_vehicle(self, spark, tmp_path):
        registry = StoredRegistry(spark, str(tmp_path))
        registry.start_from(table(spark, [make_vehicle(), make_vehicle()]))
        registry.merge(make_update_feed(spark, update(1, "remove", "2023-06-01")))
        registry.compact()
        registry.merge(
            make_update_feed(spark, update(2, "change", "2023-05-01", "2023-07-01"))
        )
        assert rows_of(registry.read()) == []

    def test_retry_after_failure_does_not_duplicate_merged_or_rejected_rows(
        self, spark, tmp_path
    ):
        batch = make_update_feed(
            spark,
            update(1, "add", "2023-01-01"),
            update(2, "add", "2023-01-01", vehicle_id=None),
        )
        registry = StoredRegistry(spark, str(tmp_path))
        registry.start_from(table(spark, []))
        with patch.object(
            KeyedTable, "apply", side_effect=ConnectionError
        ), pytest.raises(ConnectionError):
            registry.merge(batch)
        registry.merge(batch)
        assert (registry.read().count(), registry.rejected().count()) == (1, 1)

    def test_merge_raises_when_initial_load_is_incomplete(self, spark, tmp_path):
        registry = StoredRegistry(spark, str(tmp_path))
        registry.start_from(table(spark, [make_vehicle()]))
        next(tmp_path.rglob("_SUCCESS")).unlink()
        with pytest.raises(FileNotFoundError):
            registry.merge(make_update_feed(spark, update(1, "add", "2023-01-01")))


class TestYearlyFigures:
    def test_incremental_refresh_matches_full_recompute_after_replays_and_failure(
        self, spark, awkward_dir, shuffled_batches, tmp_path
    ):
        first, second, third = shuffled_batches
        aggregates = YearlyAggregates(
            tables.registrations(spark, awkward_dir), str(tmp_path)
        )
        aggregates.start()
        aggregates.revise(second)
        with patch.object(
            KeyedTable, "apply", side_effect=ConnectionError
        ), pytest.raises(ConnectionError):
            aggregates.revise(first)
        aggregates.start()
        for batch in (third, first, second):
            aggregates.revise(batch)
        assert_matches_sql(
            aggregates.read(), awkward_dir, sql.REFRESH_RESULTS_FROM_UPDATES
        )

    def test_incremental_refresh_does_not_read_base_edition(self, spark, tmp_path):
        YearlyAggregates(
            table(spark, [make_vehicle(), make_vehicle(), make_vehicle(vehicle_id=2)]),
            str(tmp_path),
        ).start()
        aggregates = YearlyAggregates(table(spark, []), str(tmp_path))
        aggregates.revise(
            make_update_feed(
                spark, update(1, "change", "2023-01-01", electric_range=100)
            )
        )
        assert rows_of(aggregates.read(min_year_rows=1)) == [
            (2020, schema.BATTERY, 2, 150.0, -1)
        ]

    def test_years_cross_min_rows_threshold_in_both_directions(self, spark, tmp_path):
        rows = [
            make_vehicle(vehicle_id=i, model_year=year)
            for i, year in enumerate([2019, 2019, 2020])
        ]
        aggregates = YearlyAggregates(table(spark, rows), str(tmp_path))
        aggregates.start()
        aggregates.revise(
            make_update_feed(
                spark,
                update(1, "change", "2023-01-01", vehicle_id=0, electric_range=100),
            )
        )
        assert rows_of(aggregates.read(min_year_rows=2)) == [
            (2020, schema.BATTERY, 2, 150.0, 1)
        ]


class TestHistory:
    UPDATES = (
        update(1, "add", "2023-01-10"),
        update(2, "change", "2023-01-20", base_msrp=1),
        update(4, "change", "2023-02-01", county="Birch"),
        update(3, "remove", "2023-02-01"),
        update(5, "remove", "2023-04-30T23:59:59.999999"),
        update(6, "add", "2023-05-01", county="Birch"),
    )

    def test_validity_periods_open_on_move_and_close_on_removal(self, spark):
        periods = vehicle_history(make_update_feed(spark, *self.UPDATES * 2)).select(
            "valid_from", "valid_to", "county"
        )
        assert_same_rows(
            periods,
            [
                (datetime(2023, 1, 10), datetime(2023, 2, 1), "Alder"),
                (
                    datetime(2023, 2, 1),
                    datetime(2023, 4, 30, 23, 59, 59, 999_999),
                    "Birch",
                ),
                (datetime(2023, 5, 1), None, "Birch"),
            ],
        )

    def test_county_moves_counts_vehicle_once_per_distinct_origin(self, spark):
        base_df = table(
            spark,
            [
                make_vehicle(county=county)
                for county in ("Cedar", "Cedar", "Birch", None)
            ],
        )
        assert rows_of(
            county_moves(base_df, make_update_feed(spark, *self.UPDATES))
        ) == [("WA", "Cedar", "WA", "Birch", 1)]

    def test_month_end_fleet_includes_updates_through_last_microsecond(self, spark):
        base_df = table(spark, [make_vehicle(county="Cedar")] * 2)
        counts = month_end_fleet(base_df, make_update_feed(spark, *self.UPDATES)).drop(
            "state"
        )
        assert_same_rows(
            counts,
            [
                (date(2023, 1, 1), "Alder", 1),
                (date(2023, 2, 1), "Birch", 1),
                (date(2023, 5, 1), "Birch", 1),
            ],
        )


def test_edition_diff_compares_distinct_rows_per_vehicle(spark):
    old = [make_vehicle(vehicle_id=i) for i in (1, 1, 2, 3, 4, None)] + [
        make_vehicle(vehicle_id=4, model="OTHER")
    ]
    new = [make_vehicle(vehicle_id=i) for i in (1, 4, 5)] + [
        make_vehicle(vehicle_id=3, make=None, city="Brook")
    ]
    assert_same_rows(
        edition_diff(table(spark, old), table(spark, new)),
        [
            (2, "removed", None),
            (3, "changed", "city,make"),
            (4, "changed", "model"),
            (5, "added", None),
        ],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_edition_diff_with_hot_key_scans_each_input_once_without_join(spark, tmp_path):
    skewed = [make_vehicle(postal_code=i % 500) for i in range(2000)]
    old = [*skewed, make_vehicle(vehicle_id=2), make_vehicle(vehicle_id=3)]
    new = [*skewed[1:500], make_vehicle(vehicle_id=2)]
    paths = [
        write_parquet(tmp_path / name, rows, schema.REGISTRY_SCHEMA)
        for name, rows in (("old", old), ("new", new))
    ]
    changes = edition_diff(*map(spark.read.parquet, paths))
    assert_same_rows(changes, [(1, "changed", "postal_code"), (3, "removed", None)])
    plan = final_plan(changes)
    assert (plan.count("FileScan"), plan.count("Join")) == (2, 0)


@pytest.mark.usefixtures("as_if_huge")
class TestLargeEditions:
    @pytest.fixture
    def edition(self, spark):
        text_cols = {name: md5(concat(lit(name), "id")) for name in schema.TEXT_COLUMNS}
        columns = (
            {name: lit(value) for name, value in make_vehicle().items()}
            | text_cols
            | {"vehicle_id": col("id")}
        )
        return (
            spark.range(40_000, numPartitions=2)
            .withColumns(columns)
            .to(schema.REGISTRY_SCHEMA)
        )

    def test_apply_updates_does_not_shuffle_unaffected_vehicles(self, spark, edition):
        updates = make_update_feed(
            spark,
            *(
                update(i, "remove", "2023-01-01", vehicle_id=100 * i)
                for i in range(400)
            ),
        )
        baseline_bytes = shuffled_bytes(
            spark, edition.repartition("vehicle_id").toArrow
        )
        assert (
            shuffled_bytes(spark, lambda: apply_updates(edition, updates).toArrow())
            < baseline_bytes / 10
        )
        assert_same_rows(
            apply_updates(edition, updates), edition.filter("vehicle_id % 100 > 0")
        )

    def test_shuffles_only_row_hashes_for_unchanged_vehicles(self, spark, edition):
        new = edition.withColumn("city", when(col("vehicle_id") % 100 > 0, col("city")))
        baseline_bytes = shuffled_bytes(spark, edition_diff(edition, new).toArrow)
        actual = []
        pruned_bytes = shuffled_bytes(
            spark,
            lambda: actual.extend(
                rows_of(edition_diff(*drop_unchanged_vehicles(edition, new)))
            ),
        )
        assert pruned_bytes < baseline_bytes / 4
        assert_same_rows(actual, [(100 * i, "changed", "city") for i in range(400)])

    def test_pruning_keeps_all_rows_of_changed_vehicles(self, spark):
        unchanged = [
            make_vehicle(vehicle_id=1),
            make_vehicle(vehicle_id=1, make=None),
            make_vehicle(vehicle_id=None),
        ]
        skewed = [make_vehicle(vehicle_id=0, postal_code=i) for i in range(200)]
        old = [
            *unchanged,
            *unchanged,
            *skewed,
            make_vehicle(vehicle_id=-2, make="X", model=None),
            make_vehicle(vehicle_id=3),
        ]
        added = [make_vehicle(vehicle_id=i) for i in range(10, 30)]
        new = [
            *unchanged,
            *skewed[1:],
            make_vehicle(vehicle_id=-2, make=None, model="X"),
            *added,
        ]
        expected = [
            (0, "changed", "postal_code"),
            (-2, "changed", "make,model"),
            (3, "removed", None),
        ]
        changes = edition_diff(
            *drop_unchanged_vehicles(table(spark, old), table(spark, new))
        )
        assert_same_rows(
            changes, expected + [(i, "added", None) for i in range(10, 30)]
        )


@pytest.mark.parametrize(
    ("makes", "distance", "new_values"),
    [(["A", "A", "B", None], 0.5, 1), ([], None, 2)],
)
def test_drift_includes_values_missing_from_either_side(
    spark, makes, distance, new_values
):
    incoming = [update(1, "add", "2023-01-01", make="A")] * 3 + [
        update(2, "change", "2023-01-31", make="NEW")
    ]
    updates = make_update_feed(spark, *incoming, update(3, "remove", "2023-02-01"))
    drift = monthly_value_drift(
        table(spark, [make_vehicle(make=make) for make in makes]), updates, ["make"]
    )
    assert rows_of(drift) == [(date(2023, 1, 1), "make", 2, distance, new_values)]
