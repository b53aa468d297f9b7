"""Subcommand handlers. Each function's name and docstring are used as its CLI command name and help text."""

import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlens.catalog import discover_queries
from fleetlens.extracts.intake import load_extracts, ingest_extracts
from fleetlens.extracts.lines import read_lines
from fleetlens.jobs.analytics import analyse_registry, run_analytics
from fleetlens.jobs.audit import run_audit
from fleetlens.jobs.charts import run_charts
from fleetlens.jobs.outputs import FAILED, JobAborted, Outcome, outcome_table
from fleetlens.jobs.refresh import run_export, run_refresh, stage_table
from fleetlens.jobs.release import run_release
from fleetlens.jobs.validation import run_validation
from fleetlens.models.estimation import estimate_eligibility, estimate_range
from fleetlens.operators.aggregates import count_by, sum_by
from fleetlens.quality.quarantine import split_and_store
from fleetlens.quality.suite import build_registry_suite
from fleetlens.schema import REGISTRY_SCHEMA, UPDATES
from fleetlens.sources.folders import qualify_path
from fleetlens.sources.results import store
from fleetlens.sources.tables import read_table
from fleetlens.streaming.daily_activity import DailyActivityStream
from fleetlens.streaming.eligible_share import EligibleShareStream
from fleetlens.streaming.extract_load import ExtractLoadStream
from fleetlens.streaming.latest_vehicle import LatestVehicleStream
from fleetlens.streaming.quality_monitor import QualityMonitorStream
from fleetlens.updates.editions import edition_diff, drop_unchanged_vehicles
from fleetlens.updates.stored_registry import StoredRegistry
from fleetlens.updates.yearly_figures import YearlyAggregates

logger = logging.getLogger(__name__)

STREAMS = {
    "extract_load": ExtractLoadStream,
    "eligible_share": EligibleShareStream,
    "daily_activity": DailyActivityStream,
    "latest_vehicle": LatestVehicleStream,
    "quality_monitor": QualityMonitorStream,
}

ESTIMATES = {"range": estimate_range, "eligibility": estimate_eligibility}

SUCCESS, FAILURE = 0, 1

_PREVIEW_ROWS = 40
_PREVIEW_WIDTH = 80


def validate(spark: SparkSession, args: Namespace) -> int:
    """Run the 29 data-quality checks on the registry CSV, and write their results and an HTML report."""
    suite = build_registry_suite(tuple(args.expected_rows))
    validation = run_validation(
        spark,
        args.input_path,
        args.report_dir,
        suite,
        multiline=args.multiline,
        list_values=args.list_values,
    )
    _preview(validation.results)
    return (
        FAILURE
        if args.strict and (validation.failed_checks or any(validation.faults.values()))
        else SUCCESS
    )


def analyse(spark: SparkSession, args: Namespace) -> int:
    """Write the projected registry and the eleven standard results."""
    options = {"min_year_rows": args.min_year_rows, "zero_as_null": args.zero_as_null}
    if args.parquet:
        outcomes = analyse_registry(
            _read_input_table(spark, args), args.output_dir, **options
        )
    else:
        outcomes = run_analytics(
            spark, args.input_path, args.output_dir, **_csv_options(args), **options
        )
    return _report_outcomes(spark, outcomes)


def export(spark: SparkSession, args: Namespace) -> int:
    """Copy the stored results to a second location."""
    return _report_outcomes(spark, run_export(spark, args.result_dir, args.export_dir))


def charts(spark: SparkSession, args: Namespace) -> int:
    """Write each chart's data table from the stored results."""
    return _report_outcomes(spark, run_charts(spark, args.result_dir, args.output_dir))


def refresh(spark: SparkSession, args: Namespace) -> int:
    """Validate, analyse, export and chart the registry CSV in one run."""
    suite = build_registry_suite(tuple(args.expected_rows))
    stages = run_refresh(
        spark,
        args.input_path,
        args.output_dir,
        args.export_dir,
        suite,
        **_csv_options(args),
    )
    _preview(stage_table(spark, stages))
    _, *output_stages = stages
    return FAILURE if any(stage.n_failed for stage in output_stages) else SUCCESS


def audit(spark: SparkSession, args: Namespace) -> int:
    """Compare the stored results with those recomputed from a Parquet registry, and write all mismatched rows."""
    options = {"min_year_rows": args.min_year_rows, "zero_as_null": args.zero_as_null}
    audit_result = run_audit(
        _read_input_table(spark, args), args.result_dir, args.output_dir, **options
    )
    _preview(audit_result.summary)
    return FAILURE if args.strict and audit_result.stale else SUCCESS


def release(spark: SparkSession, args: Namespace) -> int:
    """Aggregate a Parquet registry into publishable vehicle groups, and write suppressed rows separately."""
    groups = run_release(
        _read_input_table(spark, args), args.output_dir, args.min_vehicles
    )
    _preview(sum_by(groups, ["area_level"], "vehicles"))
    return SUCCESS


def load(spark: SparkSession, args: Namespace) -> int:
    """Load CSV files with any column order into a typed table, and write unparseable lines separately."""
    lines = load_extracts(read_lines(spark, args.input_path), args.output_dir)
    _preview(count_by(lines, ["status"], "lines"))
    return SUCCESS


def intake(spark: SparkSession, args: Namespace) -> int:
    """Ingest CSV files, keep the last valid row per vehicle, and record why each other data line was excluded."""
    _preview(
        ingest_extracts(read_lines(spark, args.input_path), args.output_dir).orderBy(
            "file_id"
        )
    )
    return SUCCESS


def quarantine(spark: SparkSession, args: Namespace) -> int:
    """Split a Parquet registry into the rows that pass every row check and those that don't, with reasons."""
    _, quarantined = split_and_store(_read_input_table(spark, args), args.output_dir)
    _preview(
        count_by(quarantined, ["failed_checks"], "n_rows").orderBy(
            "n_rows", ascending=False
        )
    )
    return SUCCESS


def estimate(spark: SparkSession, args: Namespace) -> int:
    """Train a range or eligibility model on a Parquet registry, and save it with its error metrics and predictions."""
    predictions = ESTIMATES[args.target](
        _read_input_table(spark, args), args.output_dir, args.held_out_year
    )
    _preview(store(predictions, f"{args.output_dir}/estimates"))
    return SUCCESS


def merge(spark: SparkSession, args: Namespace) -> int:
    """Merge a Parquet batch of updates into the stored registry."""
    registry = StoredRegistry(spark, args.registry_dir)
    if args.start_from and registry.is_started():
        logger.warning(
            "%s was started before, so %s isn't read",
            args.registry_dir,
            args.start_from,
        )
    elif args.start_from:
        registry.start_from(read_table(spark, args.start_from, REGISTRY_SCHEMA))
    registry.merge(read_table(spark, args.updates_path, UPDATES))
    if args.compact:
        registry.compact()
    return SUCCESS


def revise(spark: SparkSession, args: Namespace) -> int:
    """Apply a batch of updates to the stored yearly aggregates of a Parquet snapshot."""
    aggregates = YearlyAggregates(_read_input_table(spark, args), args.output_dir)
    aggregates.start()
    aggregates.revise(read_table(spark, args.updates_path, UPDATES))
    _preview(aggregates.read().orderBy("model_year", "ev_type"))
    return SUCCESS


def diff(spark: SparkSession, args: Namespace) -> int:
    """Write the vehicles added, removed or changed between two Parquet snapshots of the registry."""
    old, new = (
        read_table(spark, path, REGISTRY_SCHEMA)
        for path in (args.old_path, args.new_path)
    )
    changes = store(
        edition_diff(*drop_unchanged_vehicles(old, new)),
        f"{args.output_dir}/edition_diff",
    )
    _preview(count_by(changes, ["change_kind"], "vehicles"))
    return SUCCESS


def stream(spark: SparkSession, args: Namespace) -> int:
    """Update a streaming job's tables from the files in a landing directory, resuming from its checkpoint."""
    job = STREAMS[args.job](spark, args.landing_dir, args.output_dir)
    job.start(args.interval).awaitTermination()
    _preview(job.result())
    return SUCCESS


def query(spark: SparkSession, args: Namespace) -> int:
    """Run a named query on a directory of Parquet tables."""
    result = discover_queries()[args.name](spark, args.data_dir)
    _preview(
        store(result, f"{args.output_dir}/{args.name}") if args.output_dir else result
    )
    return SUCCESS


def _csv_options(args: Namespace) -> dict[str, bool]:
    return {"multiline": args.multiline, "lenient": args.lenient}


def _read_input_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the Parquet input. Reject paths under the output directory, which Spark could overwrite before reading."""
    if qualify_path(spark, args.input_path).startswith(
        qualify_path(spark, args.output_dir)
    ):
        raise JobAborted(
            f"The input {args.input_path} must lie outside the output folder {args.output_dir}"
        )
    return spark.read.parquet(args.input_path)


def _report_outcomes(spark: SparkSession, outcomes: Sequence[Outcome]) -> int:
    _preview(outcome_table(spark, outcomes))
    return FAILURE if any(outcome.status == FAILED for outcome in outcomes) else SUCCESS


def _preview(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=_PREVIEW_WIDTH)
