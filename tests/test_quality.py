"""Checks, quarantine, rule tables, proposed rules and unusual rows. Faulty values are made up for the tests."""

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, expr, lit, lower, nullif
from pyspark.sql.types import LongType, StringType

from fleetlens import schema
from fleetlens.quality import dependencies
from fleetlens.quality.anomalies import find_anomalous_registrations
from fleetlens.quality.checks import (
    Between,
    ColumnSet,
    NotNull,
    OfType,
    RowCount,
    UniqueShare,
)
from fleetlens.quality.cleansing import cleanse
from fleetlens.quality.consistency import city_spelling_groups, repeated_vehicle_ids
from fleetlens.quality.dependencies import column_dependencies
from fleetlens.quality.quarantine import failed_checks, split_and_store
from fleetlens.quality.rules import evaluate_rules
from fleetlens.quality.suggestions import suggest_rules
from fleetlens.quality.suite import ROW_CHECKS, build_registry_suite
from fleetlens.quality.validation import validate
from fleetlens.session import session_settings
from fleetlens.sources import tables
from fleetlens.sources.tables import literal_table
from tests.support import assert_same_rows, rows_of, table, make_vehicle

# Each case is (column, invalid value, space-separated check types expected to fail).
INVALID_VALUE_CASES = [
    ("vehicle_id", 0, "between"),
    ("vin_prefix", None, "not_null"),
    ("vin_prefix", "0AB1CD2EF", "length"),
    ("vin_prefix", "0AB1CD2EF\n", "pattern"),
    ("county", None, "not_null"),
    ("city", None, "not_null"),
    ("state", None, "not_null"),
    ("state", "XX", "in_set"),
    ("state", "wa", "in_set pattern"),
    ("state", "WA\n", "in_set length pattern"),
    ("postal_code", 100_000, "between"),
    ("model_year", 1996, "between"),
    ("model_year", 2024, "between"),
    ("make", None, "not_null"),
    ("model", None, "not_null"),
    ("ev_type", "BEV", "in_set"),
    ("cafv_eligibility", "Eligible", "in_set"),
    ("electric_range", 401, "between"),
    ("base_msrp", -1, "between"),
    ("legislative_district", 50, "between"),
    ("vehicle_location", "POINT (", "pattern"),
    ("electric_utility", "AB", "length"),
    ("census_tract", -5700000001, "pattern"),
]

# Boundary values that must pass validation.
BOUNDARY_CASES = [
    ("vehicle_id", None),
    ("county", ""),
    ("state", "DC"),
    ("postal_code", 0),
    ("model_year", 1997),
    ("model_year", 2023),
    ("electric_range", 400),
    ("base_msrp", 1_000_000),
    ("vehicle_location", "\r,\r"),
    ("electric_utility", "🔌🔌🔌"),
]


def outcomes(df, suite):
    return [row.success for row in validate(df, suite).collect()]


class TestChecks:
    def test_invalid_values_fail_only_expected_checks(self, spark):
        rows = [
            make_vehicle(**{column: value})
            for column, value, *_ in INVALID_VALUE_CASES + BOUNDARY_CASES
        ]
        expected = [
            ",".join(f"{column}:{kind}" for kind in kinds.split())
            for column, _, kinds in INVALID_VALUE_CASES
        ]
        assert set(",".join(expected).split(",")) == {
            check.name for check in ROW_CHECKS
        }
        actual = [
            failures
            for (failures,) in rows_of(table(spark, rows).select(failed_checks()))
        ]
        assert actual == expected + [""] * len(BOUNDARY_CASES)

    def test_valid_registry_passes_all_29_checks(self, spark):
        valid_df = table(spark, [make_vehicle(vehicle_id=i) for i in (1, 2, 3)])
        assert (
            outcomes(valid_df, build_registry_suite(expected_rows=(3, 3)))
            == [True] * 29
        )

    def test_mostly_threshold_is_inclusive(self, spark):
        one_percent_null_df = spark.range(100).select(
            nullif("id", lit(0)).alias("value")
        )
        suite = [
            NotNull("value", mostly=threshold) for threshold in (0.989, 0.99, 0.991)
        ]
        assert outcomes(one_percent_null_df, suite) == [True, True, False]

    def test_nulls_are_skipped_and_all_null_columns_pass(self, spark):
        df = literal_table(
            spark,
            [(None, 1), (None, 1), (None, 9), (None, None)],
            "blank int, value int",
        )
        suite = [
            Between("blank", 1, 2),
            UniqueShare("blank", 1),
            Between("value", 1, 2),
            UniqueShare("value", 1),
        ]
        assert rows_of(validate(df, suite)) == [
            ("blank:between", 0, 0, None, True),
            ("blank:unique_share", None, None, None, True),
            ("value:between", 3, 1, 2 / 3, False),
            ("value:unique_share", None, None, 2 / 3, False),
        ]

    def test_table_level_checks(self, spark):
        df = literal_table(
            spark,
            [("1", "1", 1), ("2", "2.0", 2)],
            "whole string, decimal string, number int",
        )
        expected = {
            RowCount(2, 2): True,
            RowCount(3): False,
            RowCount(high=1): False,
            ColumnSet(("number", "whole", "decimal")): True,
            ColumnSet(("number", "whole")): False,
            OfType("whole", LongType()): True,
            OfType("decimal", LongType()): False,
            OfType("number", StringType()): False,
            NotNull("absent"): False,
        }
        assert outcomes(df, list(expected)) == list(expected.values())


def test_quarantine_routes_each_row_to_one_table_and_rerun_overwrites_both(
    spark, awkward_dir, tmp_path
):
    registrations_df = tables.registrations(spark, awkward_dir)
    split_and_store(
        table(spark, [make_vehicle(), make_vehicle(make=None)]), str(tmp_path)
    )
    accepted_df, quarantined_df = split_and_store(registrations_df, str(tmp_path))
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("failed_checks")), registrations_df
    )
    assert accepted_df.filter(failed_checks() != "").isEmpty()


def test_cleansing_normalizes_names_nulls_invalid_values_and_drops_only_confirmed_duplicates(
    spark,
):
    # Each case is (raw values, cleansed values, repaired columns). Occasional out-of-range districts are tolerated.
    cases = [
        (
            {"vehicle_id": 2, "state": "wa ", "make": "Acme\N{NO-BREAK SPACE}"},
            {"vehicle_id": 2},
            "make,state",
        ),
        (
            {"city": " ", "ev_type": "BEV"},
            {"city": None, "ev_type": None},
            "city,ev_type",
        ),
        ({"electric_range": 401}, {"electric_range": None}, "electric_range"),
        ({"legislative_district": 50}, {"legislative_district": 50}, ""),
        *[({"vehicle_id": None}, {"vehicle_id": None}, "")] * 2,
        ({}, {}, ""),
    ]
    rows = [make_vehicle(**raw) for raw, _, _ in cases] + [make_vehicle()] * 2
    expected = [
        (*make_vehicle(**cleansed).values(), columns) for _, cleansed, columns in cases
    ]
    assert_same_rows(cleanse(table(spark, rows)), expected)


def test_cleansing_prefers_valid_spelling_and_deduplicates_after_repair(spark):
    state_rows = [
        make_vehicle(vehicle_id=i, state=state)
        for i, state in enumerate(["TX", "tx", "tx"], 2)
    ]
    cleansed_df = cleanse(
        table(spark, [*state_rows, make_vehicle(), make_vehicle(make="ACME ")])
    )
    assert_same_rows(
        cleansed_df.select("vehicle_id", "state", "repaired_columns"),
        [(1, "WA", ""), (2, "TX", ""), (3, "TX", "state"), (4, "TX", "state")],
    )


def test_rule_results_are_independent_of_rules_per_scan(spark, awkward_dir):
    df = tables.registrations(spark, awkward_dir)
    rules_df = tables.check_rules(spark, awkward_dir)
    assert_same_rows(
        evaluate_rules(df, rules_df, rules_per_scan=6), evaluate_rules(df, rules_df)
    )


def test_dependencies_match_hand_computed_values(spark):
    vehicles = [("A", "x"), ("A", "x"), ("A", "y"), ("B", "y"), ("B", "z"), ("B", None)]
    df = table(
        spark,
        [make_vehicle(make=make, model=model, city=None) for make, model in vehicles],
    )
    metrics = {
        row[:2]: row[2:]
        for row in rows_of(column_dependencies(df, ["make", "model", "city"]))
    }
    assert metrics["model", "make"] == (5, 3, 1, 2, 0.5)
    assert metrics["make", "model"] == (5, 2, 2, 3, 1 / 3)
    assert metrics["city", "make"] == (0, 0, 0, 0, None)


def test_dependencies_preaggregate_to_one_row_per_value_pair(spark):
    df = spark.range(30_000, numPartitions=1).select(
        *((col("id") % n).alias(f"mod_{n}") for n in (2, 3, 5))
    )
    counts = rows_of(
        dependencies._count_pairs_per_block(df).select("one", "other", "n_rows")
    )
    assert Counter(counts) == {(0, 1, 5000): 6, (0, 2, 3000): 10, (1, 2, 2000): 15}


@pytest.mark.usefixtures("as_if_huge")
def test_dependencies_are_exact_across_blocks_when_strings_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(dependencies, "BLOCK_ROWS", 20)
    columns = ["make", "model", "census_tract"]
    makes = ["A", "a", "A ", "", None]
    rows = [
        make_vehicle(
            make=makes[i % 5],
            model=f"M{i * i % 45}",
            census_tract=2**62 + i % 4 if i % 7 else None,
        )
        for i in range(600)
    ]
    expected = []
    for pair in permutations(columns, 2):
        pair_counts = Counter(
            values
            for row in rows
            if None not in (values := tuple(row[name] for name in pair))
        )
        group_mode_counts = {
            value: n_rows for (value, _), n_rows in reversed(pair_counts.most_common())
        }
        total = pair_counts.total()
        mode_count = max(Counter(rhs for _, rhs in pair_counts.elements()).values())
        expected.append(
            (
                *pair,
                total,
                len(group_mode_counts),
                total - sum(group_mode_counts.values()),
                total - mode_count,
            )
        )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            column_dependencies(table(spark, rows), columns).drop("strength"), expected
        )


class TestConsistency:
    def test_distinguishes_exact_duplicates_from_conflicting_rows(self, spark):
        rows = [
            make_vehicle(vehicle_id=vehicle_id)
            for vehicle_id in (0, 0, 1, 2, 2, None, None)
        ]
        rows.append(make_vehicle(vehicle_id=2, make=None, city="Brook"))
        assert_same_rows(
            repeated_vehicle_ids(table(spark, rows)),
            [(0, 2, 1, ""), (2, 3, 2, "city,make")],
        )

    def test_groups_spellings_transitively_within_county_excluding_transpositions(
        self, spark
    ):
        cities = ["Brook", "Brook", " BROOKS ", "Crooks", "Borok"]
        rows = [
            *(make_vehicle(city=city) for city in cities),
            make_vehicle(city="Brooks", county="Birch"),
        ]
        groups_df = city_spelling_groups(table(spark, rows)).select("city", "main_city")
        assert dict(rows_of(groups_df)) == dict.fromkeys(cities, "Brook") | {
            "Borok": "Borok",
            "Brooks": "Brooks",
        }


class TestSuggestedRules:
    @pytest.fixture(scope="class")
    @staticmethod
    def halves(spark, sample_dir):
        return tables.registrations(spark, sample_dir).randomSplit([1.0, 1.0], seed=1)

    @pytest.fixture(scope="class")
    @staticmethod
    def rules(spark, halves):
        return spark.createDataFrame(suggest_rules(halves[0]).toArrow())

    def test_edge_case_registry_passes_suggested_rules_at_reported_pass_rate(
        self, spark, awkward_dir
    ):
        registrations_df = tables.registrations(spark, awkward_dir)
        rules_df = spark.createDataFrame(suggest_rules(registrations_df).toArrow())
        results = (
            evaluate_rules(registrations_df, rules_df)
            .join(rules_df, "rule_id")
            .collect()
        )
        assert {result.status for result in results} == {"passed"}
        assert all(
            1 - r.unexpected / r.evaluated >= r.passing_share - 1e-9 for r in results
        )

    def test_all_rule_kinds_generalize_to_held_out_rows(self, halves, rules):
        results = evaluate_rules(halves[1], rules).join(rules, "rule_id").collect()
        assert {result.rule_kind for result in results} == {
            "not_null",
            "length",
            "between",
            "in_set",
            "pattern",
        }
        assert sum(result.status == "passed" for result in results) >= 0.95 * len(
            results
        )

    def test_infers_state_codes_from_dirty_data(self, spark, sample_dir):
        rules_df = suggest_rules(tables.registrations(spark, sample_dir))
        allowed_values = dict(
            rows_of(
                rules_df.filter("rule_kind = 'in_set'").select(
                    "column_name", "allowed_values"
                )
            )
        )
        assert allowed_values["state"] == sorted(schema.STATE_CODES)
        assert "vin_prefix" not in allowed_values

    def test_rules_detect_corrupted_columns(self, halves, rules):
        corruptions = {
            "electric_range": col("electric_range") * 10,
            "vin_prefix": lower("vin_prefix"),
            "ev_type": lit("BEV"),
            "census_tract": expr("census_tract div 10"),
            "county": lit(None).cast("string"),
        }
        failed_df = (
            evaluate_rules(halves[0].withColumns(corruptions), rules)
            .filter("status = 'failed'")
            .join(rules, "rule_id")
        )
        assert {rule.column_name for rule in failed_df.collect()} == set(corruptions)


class TestUnusualRegistrations:
    USUAL = [make_vehicle(vehicle_id=1000 + i) for i in range(160)]

    def scores(self, spark, *rows):
        return {
            row.vehicle_id: row
            for row in find_anomalous_registrations(
                table(spark, [*self.USUAL, *rows])
            ).collect()
        }

    def test_anomaly_score_sums_log_odds_of_findings(self, spark):
        scores = self.scores(
            spark,
            *[make_vehicle(vehicle_id=1, base_msrp=900_000)] * 2,
            make_vehicle(
                vehicle_id=2,
                model_year=2012,
                county="Birch",
                city="Brook",
                postal_code=999,
            ),
        )
        assert scores.keys() == {1, 2}
        assert (scores[1].copies, 2 ** scores[1].score) == (2, pytest.approx(161 / 2))
        assert (
            scores[1].findings
            == "make/model ACME/SPRINT has base_msrp about 1048576, usually about 32768"
        )
        assert 2 ** scores[2].score == pytest.approx(162 * 162)
        assert scores[2].findings.split("; ") == [
            "vin_prefix 0AB1CD2EF3 has make/model/model_year ACME/SPRINT/2012, usually ACME/SPRINT/2020",
            "census_tract 57000000001 has state/county WA/Birch, usually WA/Alder",
        ]

    def test_ignores_rare_near_typical_unknown_and_invalid_values(self, spark):
        assert not self.scores(
            spark,
            make_vehicle(
                vin_prefix="9ZZ9ZZ9ZZ9", make="RARE", model="ONE", base_msrp=900_000
            ),
            make_vehicle(base_msrp=50_000),
            make_vehicle(base_msrp=0),
            make_vehicle(county="Birch", legislative_district=99),
        )
