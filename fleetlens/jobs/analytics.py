"""The analytics job: from the registry CSV to the projected registry and the eleven standard results."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

from fleetlens.jobs.outputs import (
    EMPTY,
    SKIPPED,
    JobAborted,
    Outcome,
    Output,
    is_from_last_run,
    unchanged,
    write_outputs,
)
from fleetlens.plans import analytics
from fleetlens.plans.tally import MIN_YEAR_ROWS, roll_up_grouping_sets, with_measures
from fleetlens.schema import PROJECTED_COLUMNS, REGISTRY_SCHEMA
from fleetlens.session import run_together
from fleetlens.sources.folders import qualify_path, staging_folder
from fleetlens.sources.registry_csv import (
    read_registry_text,
    parse_error_conditions,
    cast_to_registry_schema,
)
from fleetlens.sources.results import read_result, store
from fleetlens.sources.tables import literal_table

logger = logging.getLogger(__name__)

# The small roll-ups that the results are made from. The first serves eight of them.
SUMMARIES = {
    "summary": ("model_year", "state", "make", "ev_type", "cafv_eligibility"),
    "counties": ("county",),
    "districts": ("legislative_district",),
    "models": ("make", "model", "electric_utility", "ev_type"),
}

RESULT_SCHEMAS = {
    "projected_registry": StructType(
        [REGISTRY_SCHEMA[name] for name in PROJECTED_COLUMNS]
    ),
    "make_volume_by_state_year": "state string, model_year int, make string, vehicles bigint",
    "leading_makes_in_top_states": "state string, make string, make_vehicles bigint",
    "volume_by_year_type": "model_year int, ev_type string, vehicles bigint",
    "mean_range_by_year_type": "model_year int, ev_type string, mean_range double",
    "volume_by_county": "county string, vehicles bigint",
    "mean_price_by_year_make": "model_year int, make string, mean_price double",
    "mean_range_by_eligibility": "cafv_eligibility string, mean_range double",
    "volume_by_model_utility_type": (
        "make string, model string, electric_utility string, ev_type string, vehicles bigint"
    ),
    "volume_by_district": "legislative_district int, vehicles bigint",
    "recent_mean_range_by_make": "make string, mean_range double",
    "eligible_share_by_year": "model_year int, total bigint, eligible bigint, eligible_share double",
}


def standard_outputs(min_year_rows: int = MIN_YEAR_ROWS) -> list[Output]:
    """The job's twelve outputs. Their sources are the `projected` rows and their `SUMMARIES`."""

    def by_year(
        analysis: Callable[..., DataFrame], measure: str, folder_per: str | None = None
    ) -> Output:
        build = partial(analysis, min_year_rows=min_year_rows)
        return Output(analysis.__name__, "summary", build, measure, folder_per)

    def all_years(
        analysis: Callable[..., DataFrame], source: str, measure: str
    ) -> Output:
        return Output(analysis.__name__, source, analysis, measure)

    return [
        Output("projected_registry", "projected", unchanged, "electric_range"),
        by_year(analytics.make_volume_by_state_year, "vehicles"),
        by_year(
            analytics.leading_makes_in_top_states, "make_vehicles", folder_per="state"
        ),
        by_year(analytics.volume_by_year_type, "vehicles"),
        by_year(analytics.mean_range_by_year_type, "mean_range"),
        all_years(analytics.volume_by_county, "counties", "vehicles"),
        by_year(analytics.mean_price_by_year_make, "mean_price"),
        all_years(analytics.mean_range_by_eligibility, "summary", "mean_range"),
        all_years(analytics.volume_by_model_utility_type, "models", "vehicles"),
        all_years(analytics.volume_by_district, "districts", "vehicles"),
        by_year(analytics.recent_mean_range_by_make, "mean_range"),
        by_year(analytics.eligible_share_by_year, "eligible_share"),
    ]


def run_analytics(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    outputs: Sequence[Output] | None = None,
    *,
    min_year_rows: int = MIN_YEAR_ROWS,
    zero_as_null: bool = False,
    multiline: bool = False,
    lenient: bool = False,
) -> list[Outcome]:
    """`analyse_registry` for the registry CSV.

    The CSV is parsed once, to its end, before any folder is touched. If that fails or loses data, the job raises
    `JobAborted` and earlier results stay as they were. `lenient` goes on with nulls for what can't be read.
    """
    outputs = standard_outputs(min_year_rows) if outputs is None else outputs
    with staging_folder(spark) as staging:
        try:
            text = read_registry_text(spark, input_path, multiline=multiline)
            faults = Observation()
            counts = (
                count_if(fault).alias(name)
                for name, fault in parse_error_conditions(text).items()
            )
            registry = cast_to_registry_schema(text.observe(faults, *counts))
            staged = store(
                analytics.select_analysis_columns(registry), f"{staging}/registry"
            )
            check_data_loss(faults.get, lenient)
        except Exception as error:
            raise JobAborted(
                f"Can't read the registry at {input_path}: {error}", outputs
            ) from error
        logger.info("Source schema: %s", registry.schema.simpleString())
        return analyse_registry(
            staged,
            output_dir,
            outputs,
            min_year_rows=min_year_rows,
            zero_as_null=zero_as_null,
        )


def check_data_loss(faults: Mapping[str, int], lenient: bool) -> None:
    """Raise `ValueError` if any `reading_faults` were counted, or only warn if `lenient`."""
    if found := ", ".join(
        f"{name} in {n_rows:,} rows" for name, n_rows in faults.items() if n_rows
    ):
        if not lenient:
            raise ValueError(f"Unreadable: {found}")
        logger.warning("Unreadable, and taken as null: %s", found)


def analyse_registry(
    registrations: DataFrame,
    output_dir: str,
    outputs: Sequence[Output] | None = None,
    *,
    min_year_rows: int = MIN_YEAR_ROWS,
    zero_as_null: bool = False,
) -> list[Outcome]:
    """Replace one Parquet folder per output in `output_dir`. A failing output is reported and the others go on.

    `registrations` is scanned twice: for the projected rows, and for all the results together.
    """
    outputs = standard_outputs(min_year_rows) if outputs is None else outputs
    sources = build_output_sources(registrations, zero_as_null=zero_as_null)
    logger.info("Projected schema: %s", sources["projected"].schema.simpleString())

    counts = analytics.year_filter_summary(sources["summary"], min_year_rows).first()
    logger.info(
        "%d rows before the year filter, %d after it",
        counts.n_rows,
        counts.supported_rows,
    )
    return write_outputs(registrations.sparkSession, outputs, sources, output_dir)


def build_output_sources(
    registrations: DataFrame, *, zero_as_null: bool = False
) -> dict[str, DataFrame]:
    """What the `standard_outputs` are built from, by name."""
    projected = analytics.select_analysis_columns(registrations)
    return {"projected": projected} | roll_up_grouping_sets(
        with_measures(projected, zero_as_null=zero_as_null), SUMMARIES
    )


def stored_result(spark: SparkSession, result_dir: str, name: str) -> DataFrame | None:
    """One of the job's results by name, or None unless the last run into `result_dir` delivered it whole."""
    if not is_from_last_run(spark, result_dir, name):
        return None
    return read_result(spark, f"{result_dir}/{name}", RESULT_SCHEMAS[name])


def write_from_results(
    spark: SparkSession,
    outputs: Sequence[Output],
    result_dir: str,
    output_dir: str,
    without_rows: str = EMPTY,
) -> list[Outcome]:
    """`write_outputs` for outputs whose sources are this job's stored results.

    An output whose result is missing is skipped. It is written without rows, so that no earlier edition stays.
    """
    if qualify_path(spark, result_dir) == qualify_path(spark, output_dir):
        raise JobAborted(
            f"Writing to {output_dir} would replace the results there before they are read",
            outputs,
        )
    names = list({output.source for output in outputs})
    sources = dict(
        zip(
            names,
            run_together(
                spark,
                [partial(stored_result, spark, result_dir, name) for name in names],
            ),
        )
    )
    skipped = [output for output in outputs if sources[output.source] is None]
    for output in skipped:
        logger.warning("%s is missing, so %s is skipped", output.source, output.name)
        sources[output.source] = literal_table(spark, [], RESULT_SCHEMAS[output.source])
    return write_outputs(
        spark,
        outputs,
        sources,
        output_dir,
        lambda each: SKIPPED if each in skipped else without_rows,
    )
