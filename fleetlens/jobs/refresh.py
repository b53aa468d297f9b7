"""Full refresh: validate the CSV, analyse it, export the results and build the chart tables."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs.analytics import (
    analyse_registry,
    check_data_loss,
    standard_outputs,
    stored_result,
    write_from_results,
)
from fleetlens.jobs.charts import run_charts
from fleetlens.jobs.outputs import FAILED, WRITTEN, JobAborted, Outcome, unchanged
from fleetlens.jobs.validation import validate_delivery
from fleetlens.quality.checks import Check
from fleetlens.sources.folders import staging_folder
from fleetlens.sources.registry_csv import read_registry_text, cast_to_registry_schema
from fleetlens.sources.results import store
from fleetlens.sources.tables import literal_table

STAGE_SCHEMA = "stage_no int, stage string, n_outputs int, n_rows bigint, n_failed int"


@dataclass(frozen=True)
class StageResult:
    """A stage's counts of tables, rows and failed writes; for validation, of checks, input rows and failed checks."""

    stage_no: int
    stage: str
    n_outputs: int
    n_rows: int
    n_failed: int


def run_refresh(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    export_dir: str | None = None,
    suite: Sequence[Check] | None = None,
    *,
    multiline: bool = False,
    lenient: bool = False,
) -> list[StageResult]:
    """Run the four stages, writing to `validation`, `results`, `export` and `charts` under `output_dir`.

    `export_dir` overrides the export location, e.g. to use another file system. Failed checks neither stop the run
    nor drop rows. A result that fails to write is left empty in the export and the charts, so they never mix data
    from two runs. A stage that can't run raises `JobAborted`. Unless `lenient` is set, malformed lines or unparseable
    numbers also abort the analysis, after the validation report is written. The CSV is parsed once.
    """
    result_dir = f"{output_dir}/results"
    export_dir = export_dir or f"{output_dir}/export"
    with staging_folder(spark) as staging_dir:
        try:
            raw_df = store(
                read_registry_text(spark, input_path, multiline=multiline),
                f"{staging_dir}/registry",
            )
        except Exception as error:
            raise JobAborted(
                f"Can't read the registry at {input_path}: {error}"
            ) from error
        validation = validate_delivery(
            raw_df, input_path, f"{output_dir}/validation", suite
        )
        try:
            check_data_loss(validation.faults, lenient)
            registry_df = cast_to_registry_schema(raw_df)
        except ValueError as error:
            raise JobAborted(
                f"Can't analyse the registry at {input_path}: {error}"
            ) from error
        analysis_outcomes = analyse_registry(registry_df, result_dir)
    return [
        StageResult(
            1,
            "validate",
            validation.n_checks,
            validation.n_rows,
            len(validation.failed_checks),
        ),
        _summarise_stage(2, "analyse", analysis_outcomes),
        _summarise_stage(3, "export", run_export(spark, result_dir, export_dir)),
        _summarise_stage(
            4, "charts", run_charts(spark, export_dir, f"{output_dir}/charts")
        ),
    ]


def run_export(spark: SparkSession, result_dir: str, export_dir: str) -> list[Outcome]:
    """Copy every stored result to `export_dir` on the executors, preserving the directory layout.

    Raises `JobAborted` if there are no results to copy, leaving any previous export intact.
    """
    export_specs = [
        replace(output, source=output.name, build=unchanged)
        for output in standard_outputs()
    ]
    if all(
        stored_result(spark, result_dir, spec.name) is None for spec in export_specs
    ):
        raise JobAborted(f"{result_dir} holds no results to export", export_specs)
    return write_from_results(spark, export_specs, result_dir, export_dir)


def stage_table(spark: SparkSession, stages: Sequence[StageResult]) -> DataFrame:
    """Return the stage results as a DataFrame with `STAGE_SCHEMA`."""
    return literal_table(spark, map(astuple, stages), STAGE_SCHEMA)


def _summarise_stage(
    stage_no: int, name: str, outcomes: Sequence[Outcome]
) -> StageResult:
    statuses = [outcome.status for outcome in outcomes]
    n_rows = sum(outcome.n_rows for outcome in outcomes)
    return StageResult(
        stage_no, name, statuses.count(WRITTEN), n_rows, statuses.count(FAILED)
    )
