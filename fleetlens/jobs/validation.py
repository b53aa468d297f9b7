"""Validation job: run data quality checks on the registry CSV and write a results table and an HTML report."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from fleetlens.jobs.outputs import JobAborted
from fleetlens.quality.checks import Check, OfType, ReportedMetrics, RowCount
from fleetlens.quality.profile import schema_diff
from fleetlens.quality.report import render_report
from fleetlens.quality.suite import build_registry_suite
from fleetlens.quality.validation import RESULT_SCHEMA, unexpected_values, validate
from fleetlens.schema import INTEGER_COLUMNS, RAGGED_LINE, REGISTRY_SCHEMA
from fleetlens.session import session_settings
from fleetlens.sources.folders import write_text
from fleetlens.sources.registry_csv import read_registry_text, parse_error_conditions
from fleetlens.sources.results import store
from fleetlens.sources.tables import literal_table

logger = logging.getLogger(__name__)

# Whole-stage codegen can fuse many checks into a method too large to JIT-compile. This limit makes Spark fall back.
_COMPILED_METHODS_ONLY = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@dataclass(frozen=True)
class ValidationResult:
    """Result of a validation run. `results` is the stored table with one row per check.

    `faults` counts ragged lines and each column's unparseable numbers, which don't necessarily fail any check.
    """

    results: DataFrame
    n_rows: int
    n_checks: int
    failed_checks: list[str]
    faults: dict[str, int]


@dataclass(frozen=True)
class _ReadabilityCheck(Check):
    """Counts the rows that match one of the `parse_error_conditions`."""

    column: str
    fault: Column
    kind = "readable"
    reports = ReportedMetrics.COUNTS

    def verdict(self) -> Column:
        return ~self.fault


def run_validation(
    spark: SparkSession,
    input_path: str,
    report_dir: str,
    suite: Sequence[Check] | None = None,
    *,
    multiline: bool = False,
    list_values: bool = False,
) -> ValidationResult:
    """Read the registry CSV and run `validate_delivery` on it."""
    try:
        raw_df = read_registry_text(spark, input_path, multiline=multiline)
    except Exception as error:
        raise JobAborted(f"Can't read the registry at {input_path}: {error}") from error
    return validate_delivery(
        raw_df, input_path, report_dir, suite, list_values=list_values
    )


def validate_delivery(
    raw_df: DataFrame,
    input_path: str,
    report_dir: str,
    suite: Sequence[Check] | None = None,
    *,
    list_values: bool = False,
) -> ValidationResult:
    """Run every check in one scan, and overwrite `check_results` and `report.html` in `report_dir`.

    Checks run on the raw strings, so a non-numeric value in a numeric column fails a check instead of the job.
    `list_values` adds each check's twenty most frequent unexpected values to the report, at the cost of a second scan.
    """
    spark = raw_df.sparkSession
    suite = build_registry_suite() if suite is None else suite
    try:
        n_rows, inferred_schema, error_counts, results = _profile_and_run_checks(
            raw_df, suite
        )
    except Exception as error:
        raise JobAborted(
            f"Can't validate the registry at {input_path}: {error}"
        ) from error
    failed_checks = [result.check_name for result in results if not result.success]
    logger.info("%d rows with column types %s", n_rows, inferred_schema.simpleString())
    logger.info(
        "%d of %d checks failed: %s",
        len(failed_checks),
        len(results),
        ", ".join(failed_checks) or "none",
    )

    results_df = store(
        literal_table(spark, results, RESULT_SCHEMA).coalesce(1),
        f"{report_dir}/check_results",
    )
    top_unexpected = (
        unexpected_values(raw_df, suite).orderBy("check_name", "place").collect()
        if list_values
        else []
    )
    column_diff = schema_diff(inferred_schema, REGISTRY_SCHEMA)
    report_html = render_report(
        f"{input_path}, {n_rows:,} rows",
        results,
        column_diff,
        error_counts,
        top_unexpected,
    )
    write_text(spark, f"{report_dir}/report.html", report_html)
    return ValidationResult(
        results_df, n_rows, len(results), failed_checks, error_counts
    )


def _profile_and_run_checks(
    raw_df: DataFrame, suite: Sequence[Check]
) -> tuple[int, StructType, dict[str, int], list[Row]]:
    """Return the row count, the inferred schema, the parse error counts, and one result per check.

    The first three are computed as extra checks so that they share the suite's scan.
    """
    type_checks = [
        OfType(name, REGISTRY_SCHEMA[name].dataType) for name in INTEGER_COLUMNS
    ]
    parse_checks = [
        _ReadabilityCheck(name, condition)
        for name, condition in parse_error_conditions(raw_df).items()
    ]
    with session_settings(raw_df.sparkSession, _COMPILED_METHODS_ONLY):
        results = iter(
            validate(
                raw_df, [RowCount(), *type_checks, *parse_checks, *suite]
            ).collect()
        )

    n_rows = int(next(results).observed)
    valid_int_columns = {check.column for check in type_checks if next(results).success}
    error_counts = {check.column: next(results).unexpected for check in parse_checks}
    inferred_fields = [
        REGISTRY_SCHEMA[field.name] if field.name in valid_int_columns else field
        for field in raw_df.drop(RAGGED_LINE).schema
    ]
    return n_rows, StructType(inferred_fields), error_counts, list(results)
