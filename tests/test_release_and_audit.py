"""Tests for the anonymized registry release and the audit of published results."""

from fleetlens import schema
from fleetlens.cli import main
from fleetlens.jobs.analytics import analyse_registry
from fleetlens.jobs.audit import diff_results, run_audit
from fleetlens.jobs.release import run_release
from fleetlens.sources.tables import literal_table
from tests.support import assert_same_rows, rows_of, table, make_vehicle, write_parquet


def test_release_uses_finest_area_level_meeting_min_group_size(spark, tmp_path):
    locations = [
        {},
        {},
        {"city": "Brook"},
        {"city": None},
        {"county": "Birch"},
        {"county": None},
    ]
    locations += [{"state": "OR"}, {"state": None}]
    rare_rows = [make_vehicle(model="RARE")] * 3 + [
        make_vehicle(model="RARE", vehicle_id=None)
    ]
    rows = [
        make_vehicle(vehicle_id=i, **location) for i, location in enumerate(locations)
    ] + rare_rows

    run_release(table(spark, [make_vehicle(make="EARLIER")]), str(tmp_path))
    groups_df = run_release(table(spark, rows), str(tmp_path), min_vehicles=2)

    assert_same_rows(
        groups_df.drop("make", "model_year", "ev_type"),
        [
            ("city", "WA", "Alder", "Ashford", "SPRINT", 2, 2),
            ("county", "WA", "Alder", None, "SPRINT", 2, 2),
            ("state", "WA", None, None, "SPRINT", 2, 2),
            ("anywhere", None, None, None, "SPRINT", 2, 2),
            ("withheld", None, None, None, None, 4, 1),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/public"),
        groups_df.filter("area_level != 'withheld'"),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/withheld"), table(spark, rare_rows)
    )


def test_diff_compares_metrics_by_key_within_tolerance(spark):
    stored = [("A", 1.0), ("B", 1.0), (None, None), ("C", None), ("D", 4.0)]
    recomputed = [("A", 1 + 1e-12), ("B", 1.001), (None, None), ("C", 3.0), ("E", 5.0)]
    assert_same_rows(
        diff_results(
            *(
                literal_table(spark, rows, "make string, mean_range double")
                for rows in (stored, recomputed)
            )
        ),
        [
            ("B", 1, 1.0, 1, 1.001, 1, 0, 0),
            ("C", 1, None, 1, 3.0, 1, 0, 0),
            ("D", 1, 4.0, 0, None, 0, 0, 1),
            ("E", 0, None, 1, 5.0, 0, 1, 0),
        ],
    )


def test_audit_reports_stale_results_without_modifying_them(spark, tmp_path):
    results_dir = tmp_path / "results"
    report_dir = tmp_path / "report"
    registry_path = write_parquet(
        tmp_path / "edition.parquet", [make_vehicle()] * 3, schema.REGISTRY_SCHEMA
    )
    analyse_registry(spark.read.parquet(registry_path), str(results_dir))
    assert (
        main(["audit", registry_path, str(results_dir), str(report_dir), "--strict"])
        == 0
    )

    (results_dir / "volume_by_district" / "_SUCCESS").unlink()
    files_before = sorted(results_dir.rglob("*"))
    audit = run_audit(
        table(spark, [make_vehicle(), *[make_vehicle(county="Birch")] * 2]),
        str(results_dir),
        str(report_dir),
    )

    assert rows_of(audit.summary.filter("status = 'stale'").drop("status")) == [
        ("projected_registry", 1, 0, 2, 2),
        ("volume_by_county", 0, 1, 1, 0),
        ("volume_by_district", 0, 0, 1, 0),
    ]
    assert audit.stale == [
        "projected_registry",
        "volume_by_county",
        "volume_by_district",
    ]
    diff_df = spark.read.parquet(f"{report_dir}/differences/volume_by_county")
    assert_same_rows(
        diff_df.select("county", "stored_vehicles", "due_vehicles"),
        [("Alder", 3, 1), ("Birch", None, 2)],
    )
    assert sorted(results_dir.rglob("*")) == files_before
