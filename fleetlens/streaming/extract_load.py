"""Exactly-once streaming ingestion of CSV extracts into the registry table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, zeroifnull
from pyspark.sql.streaming import DataStreamReader

from fleetlens.extracts.lines import number_lines, scan_lines
from fleetlens.extracts.parsing import (
    select_loaded_rows,
    parse_lines,
    select_rejected_lines,
)
from fleetlens.schema import REGISTRY_SCHEMA
from fleetlens.session import run_together
from fleetlens.sources.batch_tables import BatchTable
from fleetlens.streaming.job import StreamingJob

_LINEAGE_SCHEMA = "file_id string, line_no bigint"


class ExtractLoadStream(StreamingJob):
    """Parses each file using its own header, as the batch load does. `file_id` is the file's path."""

    @property
    def loaded(self) -> BatchTable:
        """The typed registry rows, each with its source file and line number."""
        return BatchTable(
            self.spark,
            f"{self.output_dir}/loaded",
            f"{_LINEAGE_SCHEMA}, {REGISTRY_SCHEMA.toDDL()}",
        )

    @property
    def rejected(self) -> BatchTable:
        """The lines that failed to parse, with their raw text and rejection reason."""
        schema = f"{_LINEAGE_SCHEMA}, line_text string, status string, reason string"
        return BatchTable(self.spark, f"{self.output_dir}/rejected", schema)

    def stream(self, reader: DataStreamReader) -> DataFrame:
        return scan_lines(reader, self.landing_dir)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(number_lines(batch_df))
        write_actions = [
            partial(self.loaded.write, batch_id, select_loaded_rows(parsed)),
            partial(self.rejected.write, batch_id, select_rejected_lines(parsed)),
        ]
        run_together(batch_df.sparkSession, write_actions)

    def result(self) -> DataFrame:
        """Return loaded and rejected row counts per file, with the sum of `electric_range` as a control total.

        Files without data lines are omitted.
        """
        lines = self.loaded.read().unionByName(
            self.rejected.read(), allowMissingColumns=True
        )
        return lines.groupBy("file_id").agg(
            count_if(isnull("status")).alias("loaded"),
            count("status").alias("rejected"),
            zeroifnull(F.sum("electric_range")).alias("range_total"),
        )
