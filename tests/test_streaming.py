"""Tests for streaming jobs with out-of-order input and a crash between a batch write and its checkpoint commit."""

import os
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import batched
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetlens import schema
from fleetlens.functions.dates import week_start
from fleetlens.plans.sql import ELIGIBLE_SHARE_BY_YEAR
from fleetlens.quality.quarantine import failing_rows
from fleetlens.quality.suite import ROW_CHECKS
from fleetlens.quality.validation import validate
from fleetlens.sources import tables
from fleetlens.streaming.daily_activity import DailyActivityStream
from fleetlens.streaming.eligible_share import EligibleShareStream
from fleetlens.streaming.extract_load import ExtractLoadStream
from fleetlens.streaming.latest_vehicle import LatestVehicleStream
from fleetlens.streaming.quality_monitor import QualityMonitorStream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    rows_of,
    update,
    make_vehicle,
    write_csv,
    write_parquet,
)


@pytest.fixture(scope="module")
def updates(awkward_dir):
    return read_rows(awkward_dir, "registry_updates")


@pytest.fixture
def new_job(spark, tmp_path):
    """Return a factory for jobs that share input and output paths and read one file per micro-batch."""
    (tmp_path / "landing").mkdir()
    return lambda job_class: job_class(
        spark, f"{tmp_path}/landing", f"{tmp_path}/tables", files_per_batch=1
    )


@pytest.fixture
def run_with_crash(new_job, tmp_path):
    """Return a runner that streams shuffled rows in three files, crashing and restarting after the second batch."""

    def run(job_class, rows, input_schema=schema.UPDATES):
        chunks = batched(random.Random(4).sample(rows, len(rows)), len(rows) // 3 + 1)
        for file_index, file_rows in enumerate(chunks):
            write_parquet(
                tmp_path / "landing" / f"{file_index}.parquet", file_rows, input_schema
            )
            if file_index == 1:
                crash_after_second_batch(new_job(job_class))
        job = new_job(job_class)
        job.catch_up()
        return job

    return run


def crash_after_second_batch(job):
    """Run the job until it writes its second batch, then fail before Spark commits that batch to the checkpoint."""
    write_batch = job.write_batch

    def write_then_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise ConnectionError("crash on purpose")

    job.write_batch = write_then_crash
    with pytest.raises(StreamingQueryException, match="crash on purpose"):
        job.catch_up()


def test_eligible_share_matches_batch_analysis(run_with_crash, awkward_dir):
    job = run_with_crash(
        EligibleShareStream,
        read_rows(awkward_dir, "registrations"),
        schema.REGISTRY_SCHEMA,
    )
    assert job.shares.batches() == [0, 1, 2]
    assert_matches_sql(job.result(), awkward_dir, ELIGIBLE_SHARE_BY_YEAR)


def test_daily_activity_deduplicates_updates(run_with_crash, updates):
    unique_updates = {row["update_id"]: row for row in updates}.values()
    counts, late_rows = defaultdict(Counter), []
    for row in unique_updates:
        if row["received_at"] - row["effective_at"] > timedelta(hours=168):
            category = "late"
            late_rows.append(tuple(row.values()))
        else:
            category = (
                row["update_kind"]
                if row["update_kind"] in ("add", "remove")
                else "change"
            )
        counts[row["effective_at"].date()][category] += 1

    job = run_with_crash(DailyActivityStream, updates + updates[:1] * 500)
    assert_same_rows(
        job.result(),
        [
            (day, n["add"], n["change"], n["remove"], n["late"])
            for day, n in counts.items()
        ],
    )
    assert_same_rows(job.late_updates.read(), late_rows)


def test_daily_activity_uses_rocksdb_state_store_without_changing_session_config(
    spark, new_job, tmp_path
):
    write_parquet(
        tmp_path / "landing" / "0.parquet",
        [update(1, "add", "2023-01-01")],
        schema.UPDATES,
    )
    query = new_job(DailyActivityStream).start()
    query.awaitTermination()
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_latest_vehicle_uses_event_time_instead_of_arrival_order(
    run_with_crash, updates
):
    first_effective_at, latest_by_id = {}, {}
    for row in sorted(updates, key=lambda row: (row["effective_at"], row["update_id"])):
        vehicle_id = row["vehicle_id"]
        effective_at = row["effective_at"]
        timestamps = (
            effective_at,
            first_effective_at.setdefault(vehicle_id, effective_at),
        )
        location = (row["state"], row["county"], row["electric_utility"])
        latest_by_id[vehicle_id] = (
            vehicle_id,
            row["update_id"],
            *timestamps,
            row["update_kind"] != "remove",
            *location,
        )
    del latest_by_id[None]
    assert_same_rows(
        run_with_crash(LatestVehicleStream, updates).result(),
        list(latest_by_id.values()),
    )


def test_running_job_processes_new_files(new_job, tmp_path):
    job = new_job(LatestVehicleStream)
    query = job.start("100 milliseconds")
    try:
        for update_id, county in enumerate(["Birch", "Cedar"]):
            county_update = update(update_id, "change", "2023-01-01", county=county)
            staged_path = write_parquet(
                tmp_path / "next.parquet", [county_update], schema.UPDATES
            )
            os.rename(staged_path, tmp_path / "landing" / f"{update_id}.parquet")
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows_of(job.result().select("county")) == [(county,)]
    finally:
        query.stop()


def test_quality_monitor_matches_weekly_batch_validation(
    spark, run_with_crash, updates, awkward_dir
):
    job = run_with_crash(QualityMonitorStream, updates)
    upserts_df = tables.registry_updates(spark, awkward_dir).filter(
        "update_kind != 'remove'"
    )
    assert_same_rows(job.quarantined.read(), failing_rows(upserts_df))

    arrival_dates = {
        row["received_at"].date() for row in updates if row["update_kind"] != "remove"
    }
    mondays = {day - timedelta(days=day.weekday()) for day in arrival_dates}
    results = rows_of(job.result())
    assert Counter(monday for monday, *_ in results) == dict.fromkeys(
        mondays, len(ROW_CHECKS)
    )
    for monday in (min(mondays), max(mondays)):
        expected = validate(
            upserts_df.filter(week_start("received_at") == monday), ROW_CHECKS
        ).drop("observed")
        assert_same_rows([row[1:] for row in results if row[0] == monday], expected)


def test_extract_load_ingests_each_file_exactly_once(new_job, tmp_path):
    write_csv(
        tmp_path / "landing" / "a.csv",
        [make_vehicle(), make_vehicle(), make_vehicle(electric_range="n/a")],
    )
    write_csv(
        tmp_path / "landing" / "b.csv",
        [{"range": 5, "make": "ACME"}],
        header="Electric Range,Make",
    )
    crash_after_second_batch(new_job(ExtractLoadStream))

    backdated_path = write_csv(
        tmp_path / "landing" / "c.csv", [make_vehicle()], header=""
    )
    os.utime(backdated_path, (1e9, 1e9))
    job = new_job(ExtractLoadStream)
    job.catch_up()
    assert_same_rows(
        [(Path(file_id).name, *counts) for file_id, *counts in rows_of(job.result())],
        [("a.csv", 2, 1, 400), ("b.csv", 1, 0, 5), ("c.csv", 0, 1, 0)],
    )


@pytest.mark.parametrize(
    "job_class",
    [
        EligibleShareStream,
        DailyActivityStream,
        LatestVehicleStream,
        QualityMonitorStream,
        ExtractLoadStream,
    ],
)
def test_job_without_input_returns_empty_result(new_job, job_class):
    job = new_job(job_class)
    job.catch_up()
    assert job.result().collect() == []
