"""Tests for keyed tables: upsert correctness, and cost proportional to the size of the changes."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sha2, when

from fleetlens.operators.joins import BROADCAST_BYTES_SETTING
from fleetlens.operators.timeline import latest_per_key
from fleetlens.session import session_settings
from fleetlens.sources import bucketed
from fleetlens.sources.keyed_tables import KeyedTable
from fleetlens.sources.tables import literal_table
from tests.support import assert_same_rows, final_plan, rows_of, shuffled_bytes

COLUMNS = "key bigint, version int, note string"
HOT_KEY = 7
STORED_ROWS = [
    (key, 1, "stored") for key in [*range(1, 400), *[HOT_KEY] * 200, None, None]
]


@pytest.fixture
def keyed(spark, tmp_path):
    def get_latest_records(df):
        return latest_per_key(df, ["key"], ["version"])

    return KeyedTable(
        spark,
        str(tmp_path / "it's a table"),
        COLUMNS,
        "key",
        get_latest_records,
        fold_every=4,
    )


@pytest.fixture
def started(spark, keyed):
    keyed.start_from(literal_table(spark, STORED_ROWS, COLUMNS))
    return keyed


def list_snapshots(tmp_path):
    return sorted(snapshot_dir.name for snapshot_dir in tmp_path.glob("*/snapshots/*"))


def expected_rows_after(changes):
    changed_keys = {key for key, _, _ in changes}
    candidates = sorted(row for row in STORED_ROWS + changes if row[0] in changed_keys)
    return [row for row in STORED_ROWS if row[0] not in changed_keys] + list(
        {row[0]: row for row in candidates}.values()
    )


@pytest.mark.usefixtures("as_if_huge")
def test_upsert_keeps_latest_version_and_uses_bucketed_join(spark, started, tmp_path):
    changes = [(key, 2 * (key % 2), "changed") for key in range(60)]
    started.apply(1, literal_table(spark, changes, COLUMNS))
    assert_same_rows(started.read(), expected_rows_after(changes))

    plan = final_plan(started.read())
    assert "SortMergeJoin" in plan
    assert re.findall(r"Bucketed: (\w+)", plan) == ["true", "true"]
    buckets_df = spark.read.parquet(str(next(tmp_path.glob("*/snapshots/*/buckets"))))
    assert buckets_df.filter(col("key") == HOT_KEY).isEmpty()


def test_small_batches_do_not_rewrite_snapshot(spark, started, tmp_path):
    changes = [(batch_id % 20, 1 + batch_id, "changed") for batch_id in range(1, 35)]
    for batch_id, row in enumerate(changes, 1):
        started.apply(batch_id, literal_table(spark, [row], COLUMNS))
    assert list_snapshots(tmp_path) == ["batch=0"]
    assert_same_rows(started.read(), expected_rows_after(changes))
    assert (
        len(
            {
                file.rpartition("/")[0]
                for file in started.read().inputFiles()
                if "snapshots" not in file
            }
        )
        == 4
    )


def test_large_changes_are_compacted_without_data_loss_on_failure_or_replay(
    spark, started, tmp_path
):
    batches = {
        batch_id: [(40 * batch_id + key, 2, "changed") for key in range(40)]
        for batch_id in range(1, 5)
    }
    for batch_id, rows in batches.items():
        started.apply(batch_id, literal_table(spark, rows, COLUMNS))
    assert list_snapshots(tmp_path) == ["batch=0", "batch=4"]

    expected = expected_rows_after(sum(batches.values(), []))
    marker = next(tmp_path.glob("*/snapshots/batch=4/_SUCCESS"))
    marker.unlink()
    assert_same_rows(started.read(), expected)
    started.apply(4, literal_table(spark, batches[4], COLUMNS))
    assert marker.exists()
    assert_same_rows(started.read(), expected)


def test_key_lookup_prunes_other_buckets(spark, started, tmp_path):
    keys_df = literal_table(spark, [[123]], "key bigint")
    bucket_suffix = f"_{keys_df.select(pmod(F.hash('key'), 16)).first()[0]:05}."
    other_files = [
        file
        for file in tmp_path.glob("*/snapshots/*/buckets/*.parquet")
        if bucket_suffix not in file.name
    ]
    for file in other_files:
        file.write_bytes(b"deliberately corrupted for the test")
    assert (len(other_files), rows_of(started.rows_of(keys_df))) == (
        15,
        [(123, 1, "stored")],
    )


def test_wide_rows_use_more_buckets_and_avoid_shuffling_repeated_strings(
    spark, keyed, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "BUCKET_BYTES", 2**20)
    note = when(col("id") % 9 > 0, sha2((col("id") % 2000).cast("string"), 512))
    df = (
        spark.range(120_000, numPartitions=2)
        .select("id", lit(1), note)
        .toDF("key", "version", "note")
    )

    baseline_bytes = shuffled_bytes(
        spark, df.repartition(16, "key").write.format("noop").mode("overwrite").save
    )
    assert shuffled_bytes(spark, lambda: keyed.start_from(df)) < baseline_bytes / 3
    assert len(list(tmp_path.glob("*/snapshots/*/buckets/*.parquet"))) == 19
    assert_same_rows(keyed.read(), df)
    assert_same_rows(
        keyed.rows_of(literal_table(spark, [[123]], "key bigint")),
        df.filter("key = 123"),
    )


def test_strings_round_trip_with_and_without_dictionary_encoding(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "BUCKET_BYTES", 2000)
    rows = [
        (f"key {i}", ["a", "A", "a ", "", None][i % 5], f"note {i}") for i in range(300)
    ]
    df = literal_table(
        spark, [*rows, (None, "b", None)], "key string, kind string, note string"
    )
    bucketed_table = bucketed.BucketedTable(spark, str(tmp_path), df.schema, "key")
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        bucketed_table.write(df)
    assert_same_rows(bucketed_table.read(), df)


def test_upserts_without_initial_snapshot(spark, keyed):
    assert rows_of(keyed.read()) == []
    for batch_id in range(5):
        keyed.apply(
            batch_id, literal_table(spark, [(batch_id % 2, batch_id, None)], COLUMNS)
        )
    assert_same_rows(keyed.read(), [(0, 4, None), (1, 3, None)])


def test_initializing_table_twice_raises(spark, started):
    with pytest.raises(FileExistsError):
        started.start_from(literal_table(spark, [], COLUMNS))
