"""The batch jobs, from CSV files on disk to stored tables. Broken inputs are made up for the tests."""

import json
import logging
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, raise_error

from fleetlens import schema
from fleetlens.jobs.analytics import run_analytics, standard_outputs, stored_result
from fleetlens.jobs.charts import CHART_TABLES, run_charts
from fleetlens.jobs.outputs import STATUS_FILE, JobAborted
from fleetlens.jobs.refresh import run_export, run_refresh
from fleetlens.jobs.validation import run_validation
from fleetlens.plans import sql
from fleetlens.quality.sql import REGISTRY_CHECK_RESULTS
from fleetlens.quality.suite import build_registry_suite
from fleetlens.session import get_shared_folder
from fleetlens.sources.folders import list_entry_names
from fleetlens.sources.registry_csv import write_registry
from fleetlens.sources.results import write_result
from tests.awkward import write_tables
from tests.support import (
    HEADER,
    assert_matches_sql,
    read_rows,
    rows_of,
    run_sql,
    table,
    make_vehicle,
    write_csv,
)

OUTPUTS = {output.name: output for output in standard_outputs()}
COUNTIES = OUTPUTS["volume_by_county"]
DISTRICTS = OUTPUTS["volume_by_district"]


def statuses_by_output(outcomes):
    return {outcome.output_name: outcome.status for outcome in outcomes}


def read_status_file(folder):
    records = map(json.loads, (folder / STATUS_FILE).read_text().splitlines())
    return {record["output_name"]: record for record in records}


@pytest.fixture
def small_csv(tmp_path):
    return write_csv(
        tmp_path / "input" / "a.csv",
        [make_vehicle(vehicle_id=1), make_vehicle(vehicle_id=2)],
    )


@pytest.fixture(scope="module")
def refreshed(spark, awkward_dir, tmp_path_factory):
    """Run a full refresh of the edge-case registry and return its stages and the folder with its input and outputs."""
    folder = tmp_path_factory.mktemp("refresh")
    rows = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in read_rows(awkward_dir, "registrations")
    ]
    write_tables(folder, {"registrations": rows})
    return (
        run_refresh(
            spark, write_csv(folder / "registry.csv", rows), str(folder), multiline=True
        ),
        folder,
    )


class TestRefresh:
    @pytest.mark.parametrize(
        ("subfolder", "outputs"),
        [
            ("results", OUTPUTS.values()),
            ("export", OUTPUTS.values()),
            ("charts", CHART_TABLES),
        ],
    )
    def test_output_tables_and_statuses_match_reference_sql(
        self, spark, refreshed, subfolder, outputs
    ):
        _, folder = refreshed
        statuses = read_status_file(folder / subfolder)
        for output in outputs:
            statement = getattr(sql, output.name.upper())
            output_df = spark.read.parquet(f"{folder}/{subfolder}/{output.name}").drop(
                "by_state"
            )
            assert_matches_sql(output_df, folder, statement)

            measure_values = run_sql(folder, statement)[output.measure].to_pylist()
            assert statuses[output.name]["n_rows"] == len(measure_values)
            assert statuses[output.name]["control_total"] == pytest.approx(
                sum(filter(None, measure_values))
            )

    def test_failed_checks_are_recorded_without_blocking_later_stages(
        self, spark, refreshed
    ):
        (validate, analyse, export, chart), folder = refreshed
        assert_matches_sql(
            spark.read.parquet(f"{folder}/validation/check_results"),
            folder,
            REGISTRY_CHECK_RESULTS,
        )
        assert (
            f"FAILED: {validate.n_failed} of 29 checks"
            in (folder / "validation" / "report.html").read_text()
        )
        assert [
            (stage.n_outputs, stage.n_failed) for stage in (analyse, export, chart)
        ] == [(12, 0)] * 3
        assert export.n_rows == analyse.n_rows

    def test_leading_makes_are_partitioned_by_state(self, refreshed):
        _, folder = refreshed
        states = set(
            run_sql(folder, sql.LEADING_MAKES_IN_TOP_STATES)["state"].to_pylist()
        )
        partitions = (folder / "export" / "leading_makes_in_top_states").glob(
            "by_state=*"
        )
        assert {path.name for path in partitions} == {
            f"by_state={state}" for state in states
        }

    def test_header_only_file_gives_empty_results_and_skips_charts(
        self, spark, tmp_path
    ):
        stages = run_refresh(
            spark, write_csv(tmp_path / "registry.csv", []), str(tmp_path)
        )
        assert [
            (stage.n_outputs, stage.n_rows, stage.n_failed) for stage in stages
        ] == [(29, 0, 1), *[(0, 0, 0)] * 3]
        assert {
            record["status"]
            for record in read_status_file(tmp_path / "results").values()
        } == {"empty"}
        assert {
            record["status"]
            for record in read_status_file(tmp_path / "charts").values()
        } == {"skipped"}

    def test_failed_output_leaves_no_stale_rows_published(self, spark, tmp_path):
        def fail_for_counties(df, folder, folder_per):
            if folder.endswith("results/volume_by_county"):
                raise OSError("disk full")
            write_result(df, folder, folder_per)

        run_refresh(
            spark,
            write_csv(tmp_path / "a.csv", [make_vehicle(county="Old")]),
            str(tmp_path),
        )
        with patch("fleetlens.jobs.outputs.write_result", fail_for_counties):
            _, analyse, export, _ = run_refresh(
                spark, write_csv(tmp_path / "b.csv", [make_vehicle()]), str(tmp_path)
            )

        assert (analyse.n_outputs, analyse.n_rows, analyse.n_failed) == (
            export.n_outputs,
            export.n_rows,
            1,
        )
        expected = {
            "export/projected_registry": [("Alder",)],
            "export/volume_by_county": [],
            "charts/top_counties": [],
        }
        for folder, counties in expected.items():
            assert (
                rows_of(spark.read.parquet(f"{tmp_path}/{folder}").select("county"))
                == counties
            )


class TestUnreadableValues:
    @pytest.fixture
    def lossy_csv(self, tmp_path):
        price_rows = [
            make_vehicle(base_msrp=price)
            for price in ("41200.50", "41200.00", "100", "dear")
        ]
        short_row = dict(list(make_vehicle().items())[:12])
        long_row = make_vehicle(base_msrp=None, note="a surplus field")
        return write_csv(tmp_path / "lossy.csv", [*price_rows, short_row, long_row])

    @pytest.mark.parametrize("multiline", [False, True])
    def test_analysis_aborts_and_preserves_previous_results(
        self, spark, small_csv, lossy_csv, tmp_path, multiline
    ):
        run_analytics(spark, small_csv, str(tmp_path), [COUNTIES])
        with pytest.raises(
            JobAborted, match="ragged_line in 2 rows, base_msrp in 2 rows"
        ):
            run_analytics(spark, lossy_csv, str(tmp_path), multiline=multiline)
        assert rows_of(stored_result(spark, str(tmp_path), COUNTIES.name)) == [
            ("Alder", 2)
        ]

    def test_lenient_analysis_warns_and_keeps_integral_values(
        self, spark, lossy_csv, tmp_path, caplog
    ):
        run_analytics(spark, lossy_csv, str(tmp_path), min_year_rows=1, lenient=True)
        assert "base_msrp in 2 rows" in caplog.text
        assert rows_of(
            stored_result(spark, str(tmp_path), "mean_price_by_year_make")
        ) == [(2020, "ACME", 20_650.0)]

    def test_validation_counts_parse_errors(self, spark, lossy_csv, tmp_path):
        error_counts = run_validation(spark, lossy_csv, str(tmp_path)).faults
        assert {name: n_rows for name, n_rows in error_counts.items() if n_rows} == {
            "ragged_line": 2,
            "base_msrp": 2,
        }

    def test_refresh_reports_parse_errors_and_aborts(self, spark, lossy_csv, tmp_path):
        with pytest.raises(JobAborted, match="base_msrp in 2 rows"):
            run_refresh(spark, lossy_csv, str(tmp_path))
        assert (
            "<td>ragged_line</td><td>2</td>"
            in (tmp_path / "validation" / "report.html").read_text()
        )
        assert not (tmp_path / "results").exists()


class TestAnalytics:
    def test_killed_run_invalidates_stored_results(self, spark, small_csv, tmp_path):
        run_analytics(spark, small_csv, str(tmp_path), [COUNTIES])
        with patch(
            "fleetlens.jobs.outputs.run_together", side_effect=SystemExit
        ), pytest.raises(SystemExit):
            run_analytics(spark, small_csv, str(tmp_path), [COUNTIES])
        assert stored_result(spark, str(tmp_path), COUNTIES.name) is None

    def test_output_failure_is_isolated_and_rerun_recovers(
        self, spark, small_csv, tmp_path
    ):
        error_expr = raise_error(col("county")).isNull()
        failing_output = replace(
            COUNTIES, build=lambda df: COUNTIES.build(df).filter(error_expr)
        )
        outcomes = run_analytics(
            spark, small_csv, str(tmp_path), [failing_output, DISTRICTS]
        )
        assert statuses_by_output(outcomes) == {
            COUNTIES.name: "failed",
            DISTRICTS.name: "written",
        }
        assert "Alder" in read_status_file(tmp_path)[COUNTIES.name]["error"]
        assert stored_result(spark, str(tmp_path), COUNTIES.name) is None

        run_analytics(spark, small_csv, str(tmp_path), [COUNTIES, DISTRICTS])
        assert rows_of(stored_result(spark, str(tmp_path), COUNTIES.name)) == [
            ("Alder", 2)
        ]
        assert rows_of(stored_result(spark, str(tmp_path), DISTRICTS.name)) == [(7, 2)]

    @pytest.mark.parametrize(
        "input_name",
        ["absent", "input"],
        ids=["no input", "a file with another header"],
    )
    def test_unreadable_input_preserves_results_and_leaves_no_staging_table(
        self, spark, small_csv, tmp_path, input_name
    ):
        def list_staging_folders():
            return {
                name
                for name in list_entry_names(spark, get_shared_folder(spark))
                if name.startswith("staging")
            }

        results_dir = tmp_path / "results"
        staging_before = list_staging_folders()
        run_analytics(spark, small_csv, str(results_dir), [COUNTIES])
        files_before = sorted(results_dir.rglob("*"))

        write_csv(
            tmp_path / "input" / "b.csv",
            [make_vehicle()],
            HEADER.replace("County,City", "City,County"),
        )
        with pytest.raises(JobAborted) as exc_info:
            run_analytics(spark, f"{tmp_path}/{input_name}", str(results_dir))
        assert statuses_by_output(exc_info.value.outcomes) == dict.fromkeys(
            OUTPUTS, "not_run"
        )
        assert sorted(results_dir.rglob("*")) == files_before
        assert list_staging_folders() == staging_before

    def test_schemas_and_row_counts_are_logged(self, spark, tmp_path, caplog):
        path = write_csv(
            tmp_path / "registry.csv",
            [make_vehicle(), make_vehicle(), make_vehicle(model_year=2000)],
        )
        with caplog.at_level(logging.INFO, "fleetlens"):
            run_analytics(spark, path, str(tmp_path), [], min_year_rows=2)
        assert (
            f"Source schema: {schema.REGISTRY_SCHEMA.simpleString()}" in caplog.messages
        )
        assert "3 rows before the year filter, 2 after it" in caplog.messages


def test_charts_of_missing_results_are_skipped_with_a_warning(
    spark, small_csv, tmp_path, caplog
):
    run_analytics(spark, small_csv, f"{tmp_path}/results", [COUNTIES])
    outcomes = run_charts(spark, f"{tmp_path}/results", f"{tmp_path}/charts")
    assert statuses_by_output(outcomes) == {
        chart.name: "skipped" for chart in CHART_TABLES
    } | {"top_counties": "written"}
    assert (
        "volume_by_district is missing, so district_chart_labels is skipped"
        in caplog.messages
    )


@pytest.mark.parametrize("job", [run_export, run_charts])
def test_downstream_jobs_never_overwrite_their_input(spark, small_csv, tmp_path, job):
    run_analytics(spark, small_csv, f"{tmp_path}/results", [COUNTIES])
    with pytest.raises(JobAborted):
        job(spark, f"{tmp_path}/results", f"file:{tmp_path}/input/../results/")
    assert rows_of(stored_result(spark, f"{tmp_path}/results", COUNTIES.name)) == [
        ("Alder", 2)
    ]


class TestValidation:
    def test_valid_file_passes_and_overwrites_previous_report(
        self, spark, small_csv, tmp_path
    ):
        assert run_validation(spark, small_csv, str(tmp_path)).failed_checks == [
            "table:row_count"
        ]
        validation = run_validation(
            spark, small_csv, str(tmp_path), build_registry_suite(expected_rows=(1, 2))
        )
        assert (
            validation.n_rows,
            validation.results.count(),
            validation.failed_checks,
        ) == (2, 29, [])
        assert "PASSED: all 29 checks" in (tmp_path / "report.html").read_text()

    def test_headers_may_be_reordered_but_are_case_sensitive(self, spark, tmp_path):
        def get_failed_checks(header):
            path = write_csv(tmp_path / "registry.csv", [make_vehicle()], header)
            return run_validation(
                spark, path, str(tmp_path), build_registry_suite(expected_rows=(1, 1))
            ).failed_checks

        assert get_failed_checks(HEADER.replace("County,City", "City,County")) == []
        assert get_failed_checks(HEADER.replace("County", "county")) == [
            "table:columns",
            "county:not_null",
            "county:type",
        ]

    def test_misnamed_column_and_invalid_numbers_fail_checks_without_aborting(
        self, spark, tmp_path
    ):
        rows = [make_vehicle(base_msrp="<b>dear</b>", census_tract="57000000001.0")]
        path = write_csv(
            tmp_path / "registry.csv", rows, HEADER.replace("Make", "Brand")
        )
        validation = run_validation(
            spark,
            path,
            str(tmp_path),
            build_registry_suite(expected_rows=(1, 1)),
            list_values=True,
        )
        assert validation.failed_checks == [
            "table:columns",
            "make:not_null",
            "base_msrp:between",
            "census_tract:pattern",
            "census_tract:type",
        ]
        report_html = (tmp_path / "report.html").read_text()
        assert "<td>&lt;b&gt;dear&lt;/b&gt;</td>" in report_html
        assert "<td>base_msrp</td><td>int</td><td>string</td>" in report_html


@pytest.mark.parametrize("multiline", [False, True])
def test_rerun_on_truncated_gzip_preserves_previous_results(spark, tmp_path, multiline):
    csv_dir = tmp_path / "csv"
    results_dir = str(tmp_path / "results")
    registrations = table(spark, [make_vehicle(vehicle_id=i) for i in range(20_000)])
    write_registry(registrations.coalesce(1), str(csv_dir), compressed=True)
    outcomes = run_analytics(
        spark, str(csv_dir), results_dir, [COUNTIES], multiline=multiline
    )
    assert statuses_by_output(outcomes) == {COUNTIES.name: "written"}

    # Deliberately corrupt the gzip file by truncating it.
    gzip_bytes = next(csv_dir.glob("*.csv.gz")).read_bytes()
    truncated_path = tmp_path / "cut.csv.gz"
    truncated_path.write_bytes(gzip_bytes[: len(gzip_bytes) * 3 // 4])
    with pytest.raises(JobAborted):
        run_analytics(
            spark, str(truncated_path), results_dir, [COUNTIES], multiline=multiline
        )
    assert rows_of(stored_result(spark, results_dir, COUNTIES.name)) == [
        ("Alder", 20_000)
    ]
