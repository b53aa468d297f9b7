"""Tests for market, geography, range, price and utility analyses: hand-computed cases and estimate error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from fleetlens.plans import geography, market, queries, ranges_and_prices, utilities
from fleetlens.plans.sql import DISTINCT_BY_AREA
from fleetlens.plans.tally import with_measures
from tests.support import (
    assert_same_rows,
    read_rows,
    rows_of,
    run_sql,
    table,
    make_vehicle,
)


def make_fleet(spark, columns, counts):
    """Build a registry of default vehicles, with the given row count for each combination of column values."""
    templates = {
        values: make_vehicle(**dict(zip(columns, values, strict=True)))
        for values in counts
    }
    return table(spark, [templates[values] for values in Counter(counts).elements()])


class TestMarket:
    def test_growth_requires_consecutive_supported_years(self, spark):
        counts = {
            (2018, "A"): 2,
            (2019, "A"): 3,
            (2019, "B"): 1,
            (2020, "A"): 1,
            (2021, "A"): 2,
        }
        growth = market.make_share_growth(
            with_measures(make_fleet(spark, ["model_year", "make"], counts)),
            min_year_rows=2,
        )
        assert_same_rows(
            growth.drop("state"),
            [
                (2018, "A", 2, 1.0, None, None),
                (2019, "A", 3, 0.75, 2, 0.5),
                (2019, "B", 1, 0.25, 0, None),
                (2021, "A", 2, 1.0, None, None),
            ],
        )

    def test_adoption_curve_includes_supported_years_without_county_data(self, spark):
        measures = with_measures(
            make_fleet(
                spark,
                ["model_year", "county"],
                {(2018, "A"): 1, (2019, None): 1, (2020, "A"): 3},
            )
        )
        curve = market.county_adoption_curve(measures, min_year_rows=1).drop(
            "state", "county"
        )
        assert_same_rows(
            curve, [(2018, 1, 1, 0.25), (2019, 0, 1, 0.25), (2020, 3, 4, 1.0)]
        )

    @pytest.mark.parametrize(
        ("counts", "expected"),
        [
            (
                {(2019, "Up"): 1, (2020, "Up"): 3, (2019, "Down"): 4},
                [("Up", 2.0, 2021, 5.0), ("Down", -4.0, 2021, 0.0)],
            ),
            ({(2010, "Gone"): 1, (2020, "Level"): 3}, [("Level", 0.0, 2021, 3.0)]),
        ],
    )
    def test_forecast(self, spark, counts, expected):
        measures = with_measures(make_fleet(spark, ["model_year", "county"], counts))
        assert_same_rows(
            market.county_volume_forecast(measures, min_year_rows=1).drop("state"),
            expected,
        )


class TestRangesAndPrices:
    def test_range_is_imputed_from_nearest_year_preferring_earlier_on_ties(self, spark):
        known = {(2016, 100): 2, (2016, 130): 1, (2020, 300): 1}
        unknown = {
            (2010, 0): 1,
            (2016, None): 1,
            (2018, -1): 2,
            (2019, 0): 1,
            (None, 0): 1,
        }
        filled = ranges_and_prices.fill_unknown_range(
            make_fleet(spark, ["model_year", "electric_range"], known | unknown)
        )
        assert_same_rows(
            filled.select("model_year", "source_year", "filled_range"),
            [
                *((year, 2016, 110.0) for year in (2010, 2016, 2018, 2018)),
                (2019, 2020, 300.0),
                (None, None, None),
            ],
        )

    def test_price_at_exactly_three_times_median_is_not_an_outlier(self, spark):
        prices = make_fleet(
            spark, ["base_msrp"], {(price,): 1 for price in [0, 9, 10, 29, 31, 90, 91]}
        )
        outliers = ranges_and_prices.price_outliers(prices).select(
            "base_msrp", "make_median"
        )
        assert_same_rows(outliers, [(9, 30.0), (91, 30.0)])


def test_dense_cells_connect_diagonally_but_not_across_sparse_cells(spark):
    cells = {(-1, 0): 4, (0, -1): 5, (1, -1): 1, (2, -1): 4}
    counts = {
        (f"POINT ({x / 64} {y / 64})",): vehicles for (x, y), vehicles in cells.items()
    }
    hotspots = geography.vehicle_hotspots(
        make_fleet(spark, ["vehicle_location"], counts | {("nowhere",): 50})
    )
    assert_same_rows(hotspots, [(-1, 0, 2, 9, 5), (2, -1, 1, 4, 4)])


def test_utility_group_counts_each_vehicle_once(spark):
    groups = utilities.utility_groups(
        make_fleet(
            spark, ["electric_utility"], {("C||B",): 2, ("A|C",): 1, ("D|D",): 4}
        )
    )
    assert_same_rows(
        groups, [("A", "A", 3, 3), ("B", "A", 3, 3), ("C", "A", 3, 3), ("D", "D", 1, 4)]
    )


class TestEstimates:
    def test_approx_distinct_counts_are_within_error_bounds(self, spark, filled_dir):
        exact = {
            tuple(row.values())[:3]: row
            for row in run_sql(filled_dir, DISTINCT_BY_AREA).to_pylist()
        }
        estimates = {
            row[:3]: row[3:]
            for row in rows_of(queries.approx_distinct_by_area(spark, filled_dir))
        }
        assert estimates.keys() == exact.keys()
        assert all(
            id_rows == exact[area]["id_rows"]
            for area, (id_rows, _, _) in estimates.items()
        )

        pairs = [
            pair
            for area, (_, ids, prefixes) in estimates.items()
            for pair in (
                (ids, exact[area]["ids"]),
                (prefixes, exact[area]["vin_prefixes"]),
            )
        ]
        assert all(estimate == 0 for estimate, expected in pairs if expected == 0)
        assert all(
            abs(estimate - expected) <= max(2, 0.1 * expected)
            for estimate, expected in pairs
        )
        assert sum(
            abs(estimate - expected) <= max(2, 0.03 * expected)
            for estimate, expected in pairs
        ) >= 0.95 * len(pairs)

    def test_approx_percentiles_are_input_values_within_one_percent_rank_error(
        self, spark, filled_dir
    ):
        rows = read_rows(filled_dir, "registrations")
        year_counts = Counter(
            row["model_year"] for row in rows if row["model_year"] is not None
        )
        values_by_group = defaultdict(list)
        for measure in ("electric_range", "base_msrp"):
            for row in sorted(
                (row for row in rows if (row[measure] or 0) > 0),
                key=lambda row: row[measure],
            ):
                if year_counts[row["model_year"]] >= 500:
                    values_by_group[row["model_year"], row["ev_type"], measure].append(
                        row[measure]
                    )

        actual = {
            row[:4]: row[4:]
            for row in rows_of(queries.approx_range_price_quantiles(spark, filled_dir))
        }
        assert len(actual) == len(values_by_group) * len(ranges_and_prices.PERCENTILES)
        for group, values in values_by_group.items():
            counts, estimates = zip(
                *(actual[*group, pct] for pct in ranges_and_prices.PERCENTILES),
                strict=True,
            )
            assert set(counts) == {len(values)}
            assert list(estimates) == sorted(estimates)
            for pct, estimate in zip(
                ranges_and_prices.PERCENTILES, estimates, strict=True
            ):
                assert estimate in values
                assert (
                    bisect_left(values, estimate) <= len(values) * (pct + 1) / 100 + 1
                )
                assert (
                    bisect_right(values, estimate) >= len(values) * (pct - 1) / 100 - 1
                )

    def test_frequent_pairs_have_no_false_negatives_and_bounded_error(
        self, spark, filled_dir
    ):
        combinations = (
            (r["make"], r["model"], r["electric_utility"])
            for r in read_rows(filled_dir, "registrations")
        )
        exact = Counter(
            combination for combination in combinations if None not in combination
        )
        estimates = {
            row[:3]: row[3]
            for row in rows_of(queries.frequent_model_utility_pairs(spark, filled_dir))
        }

        required = {
            combination
            for combination, n_rows in exact.items()
            if n_rows >= 0.002 * exact.total()
        }
        assert required
        assert required <= estimates.keys()
        for combination, estimate in estimates.items():
            assert exact[combination] >= 0.001 * exact.total()
            assert abs(estimate - exact[combination]) <= 0.001 * exact.total()
