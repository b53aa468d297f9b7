"""Tests for the standard analyses and chart tables, using datasets small enough to verify by hand."""

import pytest

from fleetlens import schema
from fleetlens.plans import analytics, charts, queries
from fleetlens.plans.tally import negate_measures, roll_up, with_measures
from fleetlens.sources import tables
from fleetlens.sources.tables import literal_table
from tests.support import assert_same_rows, rows_of, table, make_vehicle

BATTERY = schema.BATTERY
HYBRID = schema.PLUG_IN_HYBRID
NULL_MEASURE_INPUTS = {
    "electric_range": None,
    "base_msrp": None,
    "cafv_eligibility": None,
}

# With min_year_rows=2, 2015, 2016 and 2020 are supported. 2021 has too few rows, and a null year never qualifies.
FLEET = [
    make_vehicle(model_year=2015, make="OLD", electric_range=50, base_msrp=0),
    make_vehicle(
        model_year=2015,
        make="OLD",
        electric_range=0,
        base_msrp=30_000,
        cafv_eligibility=schema.NOT_ELIGIBLE,
    ),
    *[
        make_vehicle(
            model_year=2016, make="BLANK", ev_type=HYBRID, **NULL_MEASURE_INPUTS
        )
    ]
    * 2,
    *[make_vehicle(model_year=2020)] * 3,
    make_vehicle(
        model_year=2021, electric_range=300, county=None, legislative_district=10
    ),
    *[make_vehicle(model_year=None, county="Birch", legislative_district=None)] * 2,
]


@pytest.fixture(scope="module")
def tallies(spark):
    return with_measures(table(spark, FLEET))


class TestAnalyses:
    def test_projection_accepts_csv_headers(self, spark):
        projected = analytics.select_analysis_columns(
            table(spark, FLEET).toDF(*schema.CSV_HEADERS.values())
        )
        assert [row.asDict() for row in projected.collect()] == [
            {name: row[name] for name in schema.PROJECTED_COLUMNS} for row in FLEET
        ]

    def test_min_year_rows_defaults_to_500(self, spark):
        years = table(
            spark,
            [
                make_vehicle(model_year=year)
                for year in [2020] * 500 + [2019] * 499 + [None] * 501
            ],
        )
        counts = analytics.rows_per_year(with_measures(years))
        assert rows_of(counts) == [
            (None, 501, False),
            (2019, 499, False),
            (2020, 500, True),
        ]

    def test_eligible_share(self, tallies):
        shares = analytics.eligible_share_by_year(tallies, min_year_rows=2)
        assert rows_of(shares) == [
            (2015, 2, 1, 0.5),
            (2016, 2, 0, 0.0),
            (2020, 3, 3, 1.0),
        ]

    def test_mean_range_includes_zeros_and_keeps_all_null_groups(self, tallies):
        means = analytics.mean_range_by_year_type(tallies, min_year_rows=2)
        assert rows_of(means) == [
            (2015, BATTERY, 25.0),
            (2016, HYBRID, None),
            (2020, BATTERY, 200.0),
        ]

    def test_mean_price_drops_all_null_groups(self, tallies):
        means = analytics.mean_price_by_year_make(tallies, min_year_rows=2)
        assert rows_of(means) == [(2015, "OLD", 15_000.0), (2020, "ACME", 40_000.0)]

    def test_zero_as_null_excludes_zeros_from_mean(self, spark):
        means = analytics.mean_price_by_year_make(
            with_measures(table(spark, FLEET), zero_as_null=True), min_year_rows=2
        )
        assert rows_of(means)[0] == (2015, "OLD", 30_000.0)

    def test_recent_years_are_relative_to_latest_supported_year(self, tallies):
        means = analytics.recent_mean_range_by_make(tallies, min_year_rows=2)
        assert rows_of(means) == [("ACME", 200.0), ("BLANK", None)]

    def test_analyses_not_grouped_by_year_use_all_rows(self, tallies):
        assert rows_of(analytics.volume_by_county(tallies)) == [
            ("Alder", 7),
            ("Birch", 2),
            (None, 1),
        ]
        assert rows_of(analytics.volume_by_district(tallies)) == [
            (None, 2),
            (7, 7),
            (10, 1),
        ]

    def test_roll_up_gives_same_results_as_unaggregated_rows(self, spark, awkward_dir):
        detail_df = with_measures(tables.registrations(spark, awkward_dir))
        summary_df = roll_up(detail_df.repartition(5), "model_year", "make", "state")
        assert_same_rows(
            analytics.mean_price_by_year_make(summary_df),
            analytics.mean_price_by_year_make(detail_df),
        )

    def test_negated_measures_cancel_originals(self, tallies):
        assert rows_of(roll_up(tallies.union(negate_measures(tallies)))) == [(0,) * 6]

    @pytest.mark.parametrize(
        ("query", "order"),
        [
            (
                queries.make_volume_by_state_year,
                lambda row: (row.state, row.model_year, -row.vehicles),
            ),
            (
                queries.leading_makes_in_top_states,
                lambda row: (row.state, -row.make_vehicles),
            ),
            (queries.volume_by_year_type, lambda row: (row.model_year, row.ev_type)),
            (queries.mean_range_by_eligibility, lambda row: (row.cafv_eligibility,)),
            (queries.volume_by_model_utility_type, lambda row: (-row.vehicles,)),
        ],
    )
    def test_results_are_sorted_with_nulls_first(
        self, spark, awkward_dir, query, order
    ):
        keys = [
            [(key is not None, key) for key in order(row)]
            for row in query(spark, awkward_dir).collect()
        ]
        assert keys == sorted(keys)


class TestCharts:
    def test_top_makes_include_ties_and_exclude_null_states(self, spark):
        counts = [
            (None, "A", 99),
            ("WA", "A", 5),
            ("WA", None, 5),
            ("WA", "B", 4),
            ("OR", "A", 1),
        ]
        rows = [(state, 2020, make, vehicles) for state, make, vehicles in counts]
        volumes = literal_table(
            spark, rows, "state string, model_year int, make string, vehicles bigint"
        )
        top_makes = charts.top_makes_by_state_year(volumes, states=1, makes=1)
        assert_same_rows(top_makes, [("WA", 2020, "A", 5, 1), ("WA", 2020, None, 5, 1)])

    def test_makes_are_ranked_by_mean_yearly_price_ignoring_excluded_year(self, spark):
        rows = [
            (2012, "FISKER", 9e5),
            (2013, "FISKER", 25.0),
            (2012, "A", 10.0),
            (2013, "A", 50.0),
            (2012, "B", 20.0),
        ]
        prices = literal_table(
            spark,
            [*rows, (2012, None, 9e5)],
            "model_year int, make string, mean_price double",
        )
        assert_same_rows(
            charts.priciest_makes_series(prices, makes=2),
            [
                ("A", 2012, 10.0, 30.0, 1),
                ("A", 2013, 50.0, 30.0, 1),
                ("FISKER", 2013, 25.0, 25.0, 2),
            ],
        )

    def test_makes_with_same_prices_tie_regardless_of_summation_order(self, spark):
        series = {"A": [0.3, 0.2, 0.1], "B": [0.1, 0.2, 0.3]}
        rows = [
            (year, make, price)
            for make, prices in series.items()
            for year, price in enumerate(prices)
        ]
        prices = literal_table(
            spark, rows, "model_year int, make string, mean_price double"
        )
        assert {
            row.make for row in charts.priciest_makes_series(prices, makes=1).collect()
        } == {"A"}

    def test_utilities_with_same_truncated_label_are_not_merged(self, spark):
        counts = {"LONG NAME 1": 3, "LONG NAME 2": 2, None: 9}
        rows = [
            ("A", "M", utility, BATTERY, vehicles)
            for utility, vehicles in counts.items()
        ]
        columns = "make string, model string, electric_utility string, ev_type string, vehicles bigint"
        top_models = charts.top_models_in_top_utilities(
            literal_table(spark, rows, columns), utilities=2, label_width=4
        )
        assert_same_rows(
            top_models.select("utility_short", "place", "vehicles"),
            [("LONG...", 1, 3), ("LONG...", 1, 2)],
        )

    def test_district_labels_are_normalized_and_numeric_labels_sort_first(self, spark):
        rows = [
            (label, 1)
            for label in ["10.0", "n/a", None, "9", "09", "Not Washington", "-1"]
        ]
        districts = literal_table(
            spark, rows, "legislative_district string, vehicles bigint"
        )
        assert_same_rows(
            charts.district_chart_labels(districts),
            [
                ("-1", 1, 1),
                ("9", 2, 2),
                ("10", 1, 3),
                ("Not Washington", 2, 4),
                ("n/a", 1, 5),
            ],
        )
