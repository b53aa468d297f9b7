"""Loading delivered files from disk. The files, broken lines included, are made up for the tests."""

from pathlib import Path

import pytest

from fleetlens import schema
from fleetlens.extracts.intake import load_extracts, ingest_extracts
from fleetlens.extracts.lines import read_lines
from tests.support import HEADER, assert_same_rows, csv_line, rows_of, make_vehicle

MOVED_VEHICLE = make_vehicle(vehicle_id=1, city='The "Port", West')


def vehicle_csv_line(**overrides):
    return csv_line(make_vehicle(**overrides).values())


FILES = {
    "a.csv": [
        HEADER,
        vehicle_csv_line(vehicle_id=1),
        "",
        "cut,off",
        HEADER,
        vehicle_csv_line(vehicle_id=2, base_msrp="$41,200", electric_range="10.0"),
        vehicle_csv_line(vehicle_id=3),
        vehicle_csv_line(vehicle_id=3, state="XX"),
    ],
    "b.csv": [
        csv_line(reversed(schema.CSV_HEADERS.values())),
        csv_line(reversed(MOVED_VEHICLE.values())),
    ],
    "c.csv": ["", vehicle_csv_line(vehicle_id=4)],
    "d.csv": [HEADER],
}


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    for name, file_lines in FILES.items():
        (folder / name).write_text("\n".join(file_lines))
    return read_lines(spark, str(folder))


def rows_with_file_names(df):
    return [(Path(file_id).name, *rest) for file_id, *rest in rows_of(df)]


def test_load_writes_typed_rows_and_rejected_lines_idempotently(spark, lines, tmp_path):
    for _ in range(2):
        load_extracts(lines, str(tmp_path))
    assert_same_rows(
        rows_with_file_names(spark.read.parquet(f"{tmp_path}/loaded")),
        [
            ("a.csv", 2, *make_vehicle(vehicle_id=1).values()),
            ("a.csv", 7, *make_vehicle(vehicle_id=3).values()),
            ("a.csv", 8, *make_vehicle(vehicle_id=3, state="XX").values()),
            ("b.csv", 2, *MOVED_VEHICLE.values()),
        ],
    )
    assert_same_rows(
        rows_with_file_names(spark.read.parquet(f"{tmp_path}/rejected")),
        [
            ("a.csv", 4, "cut,off", "malformed", "not a record of 17 fields"),
            (
                "a.csv",
                6,
                FILES["a.csv"][5],
                "bad_number",
                "not an integer: base_msrp,electric_range",
            ),
            ("c.csv", 2, FILES["c.csv"][1], "malformed", "the file has no header"),
        ],
    )


def test_ingest_accounts_for_every_record_and_only_valid_records_supersede(
    spark, lines, tmp_path
):
    counts = ingest_extracts(lines, str(tmp_path))
    assert_same_rows(
        rows_with_file_names(counts),
        [
            ("a.csv", 2, 1, 1, 1),
            ("b.csv", 0, 0, 0, 1),
            ("c.csv", 1, 0, 0, 0),
            ("d.csv", 0, 0, 0, 0),
        ],
    )
    accepted = spark.read.parquet(f"{tmp_path}/accepted").select(
        "file_id", "line_no", "vehicle_id"
    )
    assert_same_rows(rows_with_file_names(accepted), [("a.csv", 7, 3), ("b.csv", 2, 1)])

    reasons = dict(
        rows_of(spark.read.parquet(f"{tmp_path}/set_aside").select("outcome", "reason"))
    )
    assert reasons["quarantined"] == "state:in_set"
    assert reasons["superseded"].endswith("b.csv, line 2")
