"""Tests for I/O: session directories, the registry CSV, text files and stored tables."""

import gzip
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import input_file_name, raise_error

from fleetlens import schema
from fleetlens.extracts.lines import read_lines
from fleetlens.operators.aggregates import sum_by
from fleetlens.session import (
    CHECKPOINT_SETTING,
    run_together,
    new_scratch_path,
    session_settings,
    get_shared_folder,
)
from fleetlens.sources import tables
from fleetlens.sources.batch_tables import NO_BATCH, BatchTable, MergeOnReadTable
from fleetlens.sources.folders import list_entry_names, staging_folder, write_text
from fleetlens.sources.registry_csv import (
    read_registry,
    read_registry_text,
    write_registry,
)
from fleetlens.sources.results import read_result, store
from fleetlens.sources.tables import literal_table
from tests.awkward import BOM
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_line,
    rows_of,
    make_vehicle,
    write_csv,
)


class TestSession:
    @staticmethod
    def cluster_session(settings):
        return Mock(
            conf=settings,
            sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None),
        )

    def test_scratch_paths_are_unique_and_under_configured_folder(self):
        cluster = self.cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
        first = new_scratch_path(cluster, "work")
        second = new_scratch_path(cluster, "work")
        assert first.startswith("hdfs:///shared/work-")
        assert first != second

    def test_cluster_requires_shared_folder_setting(self):
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            get_shared_folder(self.cluster_session({}))

    def test_staging_cleanup_on_error_removes_only_its_own_folder(self, spark):
        with staging_folder(spark) as other_staging:
            write_text(spark, f"{other_staging}/table", "")
            with pytest.raises(KeyError), staging_folder(spark) as staging:
                write_text(spark, f"{staging}/table", "")
                raise KeyError
            assert (
                list_entry_names(spark, staging),
                list_entry_names(spark, other_staging),
            ) == ([], ["table"])

    def test_concurrent_actions_preserve_result_order_and_propagate_errors(self, spark):
        assert run_together(
            spark, [spark.range(num_rows).count for num_rows in (3, 1, 2)]
        ) == [3, 1, 2]
        with pytest.raises(PySparkException, match="on purpose"):
            run_together(
                spark, [spark.range(1).select(raise_error("on purpose")).collect]
            )


class TestRegistryCsv:
    def test_round_trip_preserves_values_except_empty_strings(
        self, spark, awkward_dir, tmp_path
    ):
        registrations = tables.registrations(spark, awkward_dir)
        write_registry(registrations, f"{tmp_path}/csv")
        expected = [
            tuple(None if value == "" else value for value in row)
            for row in rows_of(registrations)
        ]
        assert_same_rows(
            read_registry(spark, f"{tmp_path}/csv", multiline=True), expected
        )

    def test_compressed_write_preserves_rows_in_smaller_files(
        self, spark, awkward_dir, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(
            "fleetlens.sources.registry_csv.ROWS_PER_COMPRESSED_FILE", 500
        )
        registrations = tables.registrations(spark, awkward_dir)
        write_registry(registrations, f"{tmp_path}/plain")
        write_registry(registrations, f"{tmp_path}/packed", compressed=True)
        plain_df, gzip_df = (
            read_registry(spark, f"{tmp_path}/{name}", multiline=True)
            for name in ("plain", "packed")
        )
        assert_same_rows(gzip_df, plain_df)
        assert (
            max(
                row["count"]
                for row in gzip_df.groupBy(input_file_name()).count().collect()
            )
            == 500
        )

        sizes = [
            sum(file.stat().st_size for file in tmp_path.glob(pattern))
            for pattern in ("*/*.csv.gz", "*/*.csv")
        ]
        assert 0 < sizes[0] < sizes[1] / 3

    def test_resolves_columns_by_header_and_accepts_trailing_decimal_zeros(
        self, spark, tmp_path
    ):
        row = make_vehicle(
            postal_code="12345.0", base_msrp="40000.00", electric_range=" 200."
        )
        header = csv_line(["Note", *reversed(schema.CSV_HEADERS.values())])
        record = csv_line(["", *reversed(row.values())])
        (tmp_path / "registry.csv").write_text(f"{BOM}{header}\r\n{record}")
        assert [
            row.asDict() for row in read_registry(spark, str(tmp_path)).collect()
        ] == [make_vehicle()]

    def test_invalid_integers_raise_unless_lenient(self, spark, tmp_path):
        path = write_csv(
            tmp_path / "registry.csv",
            [make_vehicle(base_msrp="n/a", electric_range="10.5")],
        )
        with pytest.raises(Exception, match="base_msrp,electric_range"):
            read_registry(spark, path).select("county").collect()
        expected = make_vehicle(base_msrp=None, electric_range=None)
        assert [
            row.asDict() for row in read_registry(spark, path, lenient=True).collect()
        ] == [expected]

    def test_inferred_schema_matches_registry_schema(self, spark, tmp_path):
        path = write_csv(tmp_path / "registry.csv", [make_vehicle(vehicle_id=2**40)])
        assert (
            read_registry_text(spark, path, infer_types=True)
            .drop(schema.RAGGED_LINE)
            .schema
            == schema.REGISTRY_SCHEMA
        )

    def test_missing_column_error_includes_column_name(self, spark, tmp_path):
        (tmp_path / "registry.csv").write_text(HEADER.replace("Base MSRP", "Price"))
        with pytest.raises(ValueError, match="Base MSRP"):
            read_registry(spark, str(tmp_path))


class TestTextFiles:
    @staticmethod
    def lines_by_file(spark, folder):
        file_lines = {}
        for file_id, line_no, text in sorted(rows_of(read_lines(spark, str(folder)))):
            file_lines.setdefault(Path(file_id).name, []).append((line_no, text))
        return file_lines

    def test_preserves_line_numbers_across_input_splits(self, spark, tmp_path):
        lines = [BOM + "header", *("é" * (i % 23) for i in range(800)), "last"]
        (tmp_path / "long.csv").write_text("\n".join(lines) + "\n")
        (tmp_path / "short.csv").write_text("only")
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            actual = self.lines_by_file(spark, tmp_path)
        assert actual == {
            "long.csv": list(enumerate(lines, 1)),
            "short.csv": [(1, "only")],
        }

    def test_handles_line_endings_bom_and_gzip(self, spark, tmp_path):
        (tmp_path / "windows.csv").write_bytes(f"{BOM}a\r\nb\rc\r\n\r\nd".encode())
        (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
        assert self.lines_by_file(spark, tmp_path) == {
            "windows.csv": [(1, f"{BOM}a"), (2, "b\rc"), (3, ""), (4, "d")],
            "packed.csv.gz": [(1, "a"), (2, "b")],
        }


class TestResults:
    COLUMNS = "state string, n int"

    def test_partitioned_write_preserves_values_and_removes_stale_partitions(
        self, spark, tmp_path
    ):
        store(
            literal_table(spark, [("OLD", 0)], self.COLUMNS),
            str(tmp_path),
            folder_per="state",
        )
        rows = [("01", 1), ("", 2), (None, 3), ("a/b", 4)]
        assert_same_rows(
            store(
                literal_table(spark, rows, self.COLUMNS),
                str(tmp_path),
                folder_per="state",
            ),
            rows,
        )
        assert (tmp_path / "by_state=01").is_dir()
        assert not (tmp_path / "by_state=OLD").exists()

    def test_overwrites_and_writes_success_marker_regardless_of_session_config(
        self, spark, tmp_path
    ):
        conflicting_settings = {
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        with session_settings(spark, conflicting_settings):
            for row in [("OR", 1), ("WA", 2)]:
                store(
                    literal_table(spark, [row], self.COLUMNS),
                    str(tmp_path),
                    folder_per="state",
                )
        assert rows_of(read_result(spark, str(tmp_path), self.COLUMNS)) == [("WA", 2)]

    def test_read_returns_none_for_missing_or_incomplete_result(self, spark, tmp_path):
        assert read_result(spark, f"{tmp_path}/result", self.COLUMNS) is None
        store(literal_table(spark, [("WA", 1)], self.COLUMNS), f"{tmp_path}/result")
        (tmp_path / "result" / "_SUCCESS").unlink()
        assert read_result(spark, f"{tmp_path}/result", self.COLUMNS) is None


class TestBatchTables:
    COLUMNS = "key string, n bigint"

    def rows(self, spark, *rows):
        return literal_table(spark, rows, self.COLUMNS)

    def totals(self, spark, folder):
        def merge_totals(stored_df, changes_df):
            return sum_by(stored_df.union(changes_df), ["key"], "n")

        return MergeOnReadTable(
            spark, str(folder), self.COLUMNS, merge_totals, compact_every=2
        )

    def test_retry_overwrites_batch_and_reads_skip_incomplete_batches(
        self, spark, tmp_path
    ):
        table = BatchTable(spark, str(tmp_path), self.COLUMNS)
        assert (table.last_batch(), rows_of(table.read())) == (NO_BATCH, [])
        for batch_id, key in [
            (9, "first try"),
            (9, "a"),
            (10, "b"),
            (11, "half written"),
        ]:
            table.write(batch_id, self.rows(spark, (key, batch_id)))
        (tmp_path / "batch=11" / "_SUCCESS").unlink()
        assert_same_rows(table.read(), [("a", 9), ("b", 10)])
        assert rows_of(table.read_last()) == [("b", 10)]

    def test_batch_replay_is_idempotent_before_and_after_compaction(
        self, spark, tmp_path
    ):
        for batch_id in [0, 0, 1, 1, 2]:
            self.totals(spark, tmp_path).apply(
                batch_id, self.rows(spark, ("a", 10**batch_id))
            )
        assert (tmp_path / "snapshots" / "batch=1").is_dir()
        assert rows_of(self.totals(spark, tmp_path).read()) == [("a", 111)]

    def test_interrupted_compaction_does_not_lose_data(self, spark, tmp_path):
        for batch_id in [0, 1]:
            self.totals(spark, tmp_path).apply(batch_id, self.rows(spark, ("a", 1)))
        (tmp_path / "snapshots" / "batch=1" / "_SUCCESS").unlink()
        assert rows_of(self.totals(spark, tmp_path).read()) == [("a", 2)]
