"""Tests for CLI subcommand dispatch and exit codes."""

import re
import subprocess
import sys
from pathlib import Path
from unittest.mock import patch

import pytest

from fleetlens import schema
from fleetlens.catalog import discover_queries
from fleetlens.cli import main
from fleetlens.updates.stored_registry import StoredRegistry
from tests.support import rows_of, update, make_vehicle, write_csv, write_parquet

ROOT = Path(__file__).parent.parent

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments):
    return main([str(argument) for argument in arguments])


@pytest.fixture
def csv(tmp_path):
    return write_csv(
        tmp_path / "input" / "registry.csv",
        [make_vehicle(vehicle_id=1), make_vehicle(vehicle_id=2, base_msrp=0)],
    )


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    )
    assert sorted(documented) == sorted(discover_queries())


def test_list_describes_every_query():
    stdout = subprocess.check_output(
        [sys.executable, "-m", "fleetlens", "list"], cwd=ROOT, text=True, timeout=60
    )
    descriptions = dict(line.split(maxsplit=1) for line in stdout.splitlines())
    assert descriptions == {
        name: query.__doc__ for name, query in discover_queries().items()
    }


def test_analyse_export_and_charts_run_as_pipeline(spark, csv, tmp_path):
    assert (
        run(
            "analyse", csv, tmp_path / "results", "--min-year-rows", 2, "--zero-as-null"
        )
        == 0
    )
    assert run("export", tmp_path / "results", tmp_path / "export") == 0
    assert run("charts", tmp_path / "export", tmp_path / "charts") == 0
    prices = spark.read.parquet(f"{tmp_path}/charts/priciest_makes_series")
    assert rows_of(prices) == [("ACME", 2020, 40_000.0, 40_000.0, 1)]


@pytest.mark.parametrize(
    ("options", "status"),
    [([], 0), (["--strict"], 1), (["--strict", "--expected-rows", 1, 2], 0)],
)
def test_failed_check_exits_nonzero_only_in_strict_mode(csv, tmp_path, options, status):
    assert run("validate", csv, tmp_path, *options) == status
    assert (tmp_path / "report.html").is_file()


@pytest.mark.parametrize("command", ["validate", "analyse", "export", "refresh"])
def test_missing_input_exits_nonzero_and_writes_nothing(command, tmp_path, caplog):
    assert run(command, tmp_path / "absent.csv", tmp_path / "output") == 1
    assert "absent.csv" in caplog.text
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize("command", ["analyse", "refresh"])
def test_write_failure_exits_nonzero(command, csv, tmp_path):
    with patch("fleetlens.jobs.outputs.write_result", side_effect=OSError("disk full")):
        assert run(command, csv, tmp_path / "output") == 1


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["load"], "loaded"),
        (["intake"], "accepted"),
        (["stream", "extract_load"], "loaded"),
    ],
)
def test_extract_files_are_loaded_into_table(spark, csv, tmp_path, command, table):
    assert run(*command, Path(csv).parent, tmp_path / "output") == 0
    assert spark.read.parquet(f"{tmp_path}/output/{table}").count() == 2


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        (["analyse", "--parquet"], "projected_registry", 3),
        (["quarantine"], "quarantined", 1),
        (["release"], "withheld", 3),
        (["estimate", "--target", "eligibility"], "estimates", 2),
    ],
)
def test_parquet_input_is_processed_but_never_overwritten(
    spark, tmp_path, command, table, n_rows
):
    input_path = write_parquet(
        tmp_path / "output.parquet",
        [make_vehicle(), make_vehicle(), make_vehicle(make=None)],
        schema.REGISTRY_SCHEMA,
    )
    assert run(*command, input_path, tmp_path / "output") == 0
    assert run(*command, f"file:{tmp_path}/output/./{table}", tmp_path / "output") == 1
    assert spark.read.parquet(f"{tmp_path}/output/{table}").count() == n_rows


def test_revise_initializes_aggregates_and_applies_updates(tmp_path, capsys):
    snapshot = write_parquet(
        tmp_path / "edition.parquet",
        [make_vehicle(vehicle_id=None)] * 499,
        schema.REGISTRY_SCHEMA,
    )
    updates = write_parquet(
        tmp_path / "feed.parquet", [update(1, "add", "2023-01-01")], schema.UPDATES
    )
    assert run("revise", snapshot, updates, tmp_path / "output") == 0
    assert "|500|200.0|1|" in capsys.readouterr().out.replace(" ", "")


def test_merge_rejects_table_with_wrong_schema(tmp_path):
    snapshot = write_parquet(
        tmp_path / "edition.parquet", [make_vehicle()], schema.REGISTRY_SCHEMA
    )
    assert run("merge", snapshot, tmp_path / "registry") == 1
    assert not (tmp_path / "registry").exists()


def test_merge_and_diff(spark, tmp_path):
    old_snapshot = write_parquet(
        tmp_path / "old.parquet", [make_vehicle()], schema.REGISTRY_SCHEMA
    )
    city_update = update(9, "change", "2023-01-01", city="Brook")
    updates = write_parquet(tmp_path / "feed.parquet", [city_update], schema.UPDATES)
    for _ in range(2):
        assert (
            run(
                "merge",
                updates,
                tmp_path / "registry",
                "--start-from",
                old_snapshot,
                "--compact",
            )
            == 0
        )

    StoredRegistry(spark, f"{tmp_path}/registry").read().write.parquet(
        f"{tmp_path}/new.parquet"
    )
    assert run("diff", old_snapshot, tmp_path / "new.parquet", tmp_path) == 0
    assert rows_of(spark.read.parquet(f"{tmp_path}/edition_diff")) == [
        (1, "changed", "city")
    ]


def test_query_prints_and_writes_result(spark, awkward_dir, tmp_path, capsys):
    assert run("query", "top_states", awkward_dir, "--output-dir", tmp_path) == 0
    assert "state_vehicles" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/top_states").count() == 3
