"""Helpers for building test data and comparing results."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlens import schema
from fleetlens.sources.tables import literal_table

TABLE_SCHEMAS = {
    "registrations": schema.REGISTRY_SCHEMA,
    "registry_updates": schema.UPDATES,
    "extract_lines": schema.EXTRACT_LINES_SCHEMA,
    "census_tracts": schema.CENSUS_TRACTS_SCHEMA,
    "check_rules": schema.CHECK_RULES_SCHEMA,
}

# A synthetic vehicle record that passes every validation check.
VALID_VEHICLE = {
    "vehicle_id": 1,
    "vin_prefix": "0AB1CD2EF3",
    "county": "Alder",
    "city": "Ashford",
    "state": "WA",
    "postal_code": 12345,
    "model_year": 2020,
    "make": "ACME",
    "model": "SPRINT",
    "ev_type": schema.BATTERY,
    "cafv_eligibility": schema.ELIGIBLE,
    "electric_range": 200,
    "base_msrp": 40000,
    "legislative_district": 7,
    "vehicle_location": "POINT (-120.5 47.25)",
    "electric_utility": "NORTH POWER",
    "census_tract": 57000000001,
}

HEADER = ",".join(schema.CSV_HEADERS.values())


def make_vehicle(**overrides):
    """Build a registry row from `VALID_VEHICLE` with the given field overrides."""
    return VALID_VEHICLE | overrides


def update(update_id, kind, effective_at, received_at=None, **overrides):
    """Build an update feed row. Timestamps are passed as ISO 8601 strings."""
    timestamps = {
        "effective_at": datetime.fromisoformat(effective_at),
        "received_at": datetime.fromisoformat(received_at or effective_at),
    }
    return (
        {"update_id": update_id, "update_kind": kind}
        | timestamps
        | make_vehicle(**overrides)
    )


def csv_line(values, quote_all=False):
    """Format values as a single RFC 4180 CSV record."""

    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set(',"\n')
            else text
        )

    return ",".join(map(format_field, values))


def write_csv(path, rows, header=HEADER):
    """Write dictionaries to a CSV file and return its path as a string."""
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(
            f"{line}\n" for line in [header, *(csv_line(row.values()) for row in rows)]
        )
    )
    return str(path)


def write_parquet(path, rows, table_schema):
    """Write dictionaries to a Parquet file and return its path as a string."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table_schema)), path)
    return str(path)


def read_rows(data_dir, table_name):
    """Read a Parquet table from `data_dir` as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def table(spark, rows, table_schema=schema.REGISTRY_SCHEMA):
    """Create a DataFrame from dictionaries, using null for missing keys."""
    return literal_table(
        spark,
        [[row.get(name) for name in table_schema.names] for row in rows],
        table_schema,
    )


def rows_of(df):
    """Collect the rows of `df` as tuples, without sorting."""
    return _arrow_to_tuples(df.toArrow())


def assert_same_rows(actual, expected):
    """Assert that rows and duplicate counts match in any order, allowing for floating-point summation error."""
    actual, expected = (
        sorted(r if isinstance(r, list) else rows_of(r), key=_row_sort_key)
        for r in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_arrow_to_tuples(actual), _arrow_to_tuples(expected))


def final_plan(df):
    """Execute `df` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_bytes(spark, action):
    """Run `action` and return the number of shuffle bytes its tasks wrote."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def _arrow_to_tuples(arrow_table):
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def _row_sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
