"""Named queries for CSV extracts. Each reads the `extract_lines` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.extracts import inspection, intake
from fleetlens.plans import charts
from fleetlens.session import new_scratch_path
from fleetlens.sources import tables


def load_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into the typed registry by header name, rejecting unparseable lines."""
    return intake.load_extracts(
        tables.extract_lines(spark, data_dir), new_scratch_path(spark, "load")
    )


def extract_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and deduplicate the files into an accepted table, and count each file's lines by outcome."""
    return intake.ingest_extracts(
        tables.extract_lines(spark, data_dir), new_scratch_path(spark, "intake")
    )


def extract_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against the expected columns, and count its data lines and malformed lines."""
    return inspection.check_files(tables.extract_lines(spark, data_dir))


def infer_extract_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values, and list them alongside the declared types."""
    return inspection.infer_column_types(tables.extract_lines(spark, data_dir))


def district_labels_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district chart table from files whose district column mixes integers, decimals and text."""
    return charts.district_chart_labels(
        inspection.count_lines_by_district(tables.extract_lines(spark, data_dir))
    )
