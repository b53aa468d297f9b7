"""Column expressions, on the values at their edges. Broken texts are made up for the tests."""

import csv
import itertools

import pytest
from pyspark.sql.functions import col, lit, transform

from fleetlens import schema
from fleetlens.functions.dates import month_start, week_start
from fleetlens.functions.geo import grid_index, parse_point
from fleetlens.functions.labels import (
    parse_label_number,
    label_or_default,
    truncate_text,
)
from fleetlens.functions.numbers import (
    TYPE_WIDENING_ORDER,
    narrowest_type,
    parse_integer,
)
from fleetlens.functions.records import split_record, unescape
from fleetlens.functions.rows import conflicting_columns, row_hash
from fleetlens.functions.vehicles import parse_utility_companies, is_eligible
from fleetlens.sources.tables import literal_table
from tests.support import csv_line, rows_of

VALUE = "value"


@pytest.fixture
def evaluate(spark):
    """Return a helper that maps each input value to the result of a single-column expression."""

    def evaluate_expression(expression, values, column=f"{VALUE} string"):
        return dict(
            rows_of(
                literal_table(spark, [[value] for value in values], column).select(
                    "*", expression
                )
            )
        )

    return evaluate_expression


def test_truncate_text_counts_code_points_and_keeps_text_at_limit(evaluate):
    expected = {
        "abc": "abc",
        "abcd": "abc...",
        "🔌🔌🔌": "🔌🔌🔌",
        "🔌🔌🔌🔌": "🔌🔌🔌...",
        "": "",
        None: None,
    }
    assert evaluate(truncate_text(col(VALUE), 3), expected) == expected


def test_label_or_default_uses_default_for_null(evaluate):
    expected = {9: "9", None: "none"}
    assert (
        evaluate(label_or_default(col(VALUE), "none"), expected, f"{VALUE} int")
        == expected
    )


def test_parse_label_number_truncates_towards_zero_and_returns_null_for_invalid_input(
    evaluate,
):
    valid = {
        "10.0": 10,
        "07": 7,
        "-0.5": 0,
        " 12 ": 12,
        "-3.9": -3,
        "999999999": 999_999_999,
    }
    invalid = dict.fromkeys(
        ["n/a", "7.", ".5", "+7", "1e3", "1234567890", "7\n", "\t7", "", None]
    )
    assert evaluate(parse_label_number(col(VALUE)), valid | invalid) == valid | invalid


def test_parse_integer_accepts_only_sign_and_digits_within_range(evaluate):
    valid = {
        "07": 7,
        "+7": 7,
        "-0": 0,
        "0" * 30 + "7": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = dict.fromkeys(
        ["2147483648", "10.0", " 12", "12 ", "12\n", "1e3", "-", "٣", "", None]
    )
    assert (
        evaluate(parse_integer(col(VALUE), "int"), valid | invalid) == valid | invalid
    )


def test_narrowest_type_widens_at_type_boundaries(evaluate):
    types = {
        "2147483647": "int",
        "2147483648": "bigint",
        "-9223372036854775808": "bigint",
        "9223372036854775808": "double",
        "1.0": "double",
        "1.": "string",
        " 1": "string",
    }
    expected = {
        text: TYPE_WIDENING_ORDER.index(name) for text, name in types.items()
    } | {None: None}
    assert evaluate(narrowest_type(col(VALUE)), expected) == expected


def test_split_record_accepts_valid_csv_and_rejects_malformed_lines(evaluate):
    def fields_if_valid(line):
        """Return the fields from csv.reader if they round-trip to the line under some quoting, otherwise None."""
        fields = next(csv.reader([line]))
        quoting_variants = (
            {csv_line([field]), csv_line([field], quote_all=True)} for field in fields
        )
        return (
            fields
            if line in map(",".join, itertools.product(*quoting_variants))
            else None
        )

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a", ', repeat=length)
    ]
    actual = evaluate(transform(split_record(col(VALUE)), unescape), lines)
    assert actual == {line: fields_if_valid(line) for line in lines}


def test_split_record_handles_very_long_lines(evaluate):
    fields = ['a",' * 100_000, *[""] * 50_000, "last"]
    line = csv_line(fields)
    actual = evaluate(transform(split_record(col(VALUE)), unescape), [line, line + '"'])
    assert actual == {line: fields, line + '"': None}


def test_parse_point_requires_exact_format(evaluate):
    valid = {"POINT (-120.5 47)": {"lon": -120.5, "lat": 47.0}}
    invalid = dict.fromkeys(
        [
            "POINT (1. 2)",
            "POINT (1  2)",
            "point (1 2)",
            "POINT (1 2)\n",
            "POINT (1e1 2)",
            None,
        ]
    )
    assert evaluate(parse_point(col(VALUE)), valid | invalid) == valid | invalid


def test_grid_index_floors_positive_and_negative_coordinates(evaluate):
    expected = {0.0: 0, 0.0156: 0, 1 / 64: 1, -0.001: -1, -180.0: -11520}
    assert evaluate(grid_index(col(VALUE)), expected, f"{VALUE} double") == expected


def test_eligibility_is_case_sensitive(evaluate):
    expected = {
        schema.ELIGIBLE: True,
        "Not Eligible": True,
        schema.NOT_ELIGIBLE: False,
        schema.NOT_RESEARCHED: False,
    }
    assert evaluate(is_eligible(), expected, "cafv_eligibility string") == expected


def test_parse_utility_companies_trims_deduplicates_and_drops_empty_names(evaluate):
    expected = {
        "A||B|C": ["A", "B", "C"],
        " A |A|a": ["A", "a"],
        "| |": [],
        "\tA": ["\tA"],
        None: None,
    }
    assert evaluate(parse_utility_companies(col(VALUE)), expected) == expected


@pytest.mark.parametrize(
    ("moment", "monday", "first_of_month"),
    [
        ("2023-01-01 23:59:59.999999", "2022-12-26", "2023-01-01"),
        ("2023-01-02 00:00:00", "2023-01-02", "2023-01-01"),
        ("2023-02-28 23:30:00", "2023-02-27", "2023-02-01"),
    ],
)
def test_week_and_month_start_ignore_session_time_zone(
    spark, moment, monday, first_of_month
):
    timestamps = spark.range(1).select(lit(moment).cast("timestamp_ntz").alias(VALUE))
    periods = timestamps.select(
        week_start(VALUE).cast("string"), month_start(VALUE).cast("string")
    )
    assert rows_of(periods) == [(monday, first_of_month)]


def test_row_hash_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    hashes = literal_table(spark, rows * 2, "x string, y string").select(
        row_hash(["x", "y"])
    )
    assert hashes.distinct().count() == len(rows)


def test_conflicting_columns_treats_null_as_a_value(spark):
    rows = [
        (1, None, 5),
        (1, None, 5),
        (2, "a", None),
        (2, "a", 5),
        (3, "a", 1),
        (3, "A", 2),
    ]
    groups = literal_table(spark, rows, "id int, y string, x int").groupBy("id")
    assert dict(rows_of(groups.agg(conflicting_columns(["y", "x"])))) == {
        1: "",
        2: "x",
        3: "x,y",
    }
