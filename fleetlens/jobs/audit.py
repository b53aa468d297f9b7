"""Audit job: reconcile stored results against the registry and report row-level differences."""

import logging
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField

from fleetlens.jobs.analytics import (
    build_output_sources,
    standard_outputs,
    stored_result,
)
from fleetlens.jobs.outputs import Output
from fleetlens.plans.tally import MIN_YEAR_ROWS
from fleetlens.session import run_together
from fleetlens.sources.results import store
from fleetlens.sources.tables import literal_table

logger = logging.getLogger(__name__)

CURRENT, STALE = "current", "stale"

# Relative tolerance for means and shares, since floating-point summation order is non-deterministic.
TOLERANCE = 1e-9

# Result columns that hold metrics. All other columns are treated as keys.
METRIC_COLUMNS = (
    "vehicles",
    "make_vehicles",
    "mean_range",
    "mean_price",
    "total",
    "eligible",
    "eligible_share",
)

_DIFF_COUNT_COLUMNS = ("changed_rows", "missing_rows", "surplus_rows")
_SUMMARY_SCHEMA = f"output_name string, status string, equal_rows bigint, {' bigint, '.join(_DIFF_COUNT_COLUMNS)} bigint"


@dataclass(frozen=True)
class AuditResult:
    """Result of an audit: the stored `summary` with one row per output, and the names of the `stale` outputs."""

    summary: DataFrame
    stale: list[str]


def run_audit(
    registrations: DataFrame,
    result_dir: str,
    report_dir: str,
    *,
    min_year_rows: int = MIN_YEAR_ROWS,
    zero_as_null: bool = False,
) -> AuditResult:
    """Compare the results in `result_dir`, without modifying them, to results recomputed from `registrations`.

    Overwrites `summary` in `report_dir`, plus one table per output under `differences` with the stored (`stored_*`)
    and expected (`due_*`) metrics of each mismatched row. A missing or partially written result is treated as empty.
    """
    spark = registrations.sparkSession
    sources = build_output_sources(registrations, zero_as_null=zero_as_null)

    def audit_output(output: Output) -> tuple:
        expected_df = output.build(sources[output.source])
        stored_df = stored_result(spark, result_dir, output.name) or expected_df.limit(
            0
        )
        diff_df = store(
            diff_results(stored_df, expected_df),
            f"{report_dir}/differences/{output.name}",
        )
        n_changed, n_missing, n_surplus = diff_df.agg(
            *(zeroifnull(F.sum(name)) for name in _DIFF_COUNT_COLUMNS)
        ).first()
        status = STALE if n_changed or n_missing or n_surplus else CURRENT
        return (
            output.name,
            status,
            stored_df.count() - n_changed - n_surplus,
            n_changed,
            n_missing,
            n_surplus,
        )

    summary_rows = run_together(
        spark,
        [partial(audit_output, output) for output in standard_outputs(min_year_rows)],
    )
    stale = [name for name, status, *_ in summary_rows if status == STALE]
    logger.info(
        "%d of %d results are stale: %s",
        len(stale),
        len(summary_rows),
        ", ".join(stale) or "none",
    )
    return AuditResult(
        store(
            literal_table(spark, summary_rows, _SUMMARY_SCHEMA).coalesce(1),
            f"{report_dir}/summary",
        ),
        stale,
    )


def diff_results(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return the keys whose metrics or row counts differ. With no `METRIC_COLUMNS`, the whole row is the key.

    Uses a union and aggregation instead of a join, so null keys match and duplicates are combined before the shuffle.
    """
    metric_fields = [
        field for field in expected_df.schema if field.name in METRIC_COLUMNS
    ]
    keys = [name for name in expected_df.columns if name not in METRIC_COLUMNS]
    combined_df = stored_df.withColumn("side", lit("stored")).unionByName(
        expected_df.withColumn("side", lit("due"))
    )

    def aggregate_side(side: str) -> list[Column]:
        is_side = col("side") == side
        metrics = (
            F.min(when(is_side, col(field.name))).alias(f"{side}_{field.name}")
            for field in metric_fields
        )
        return [count_if(is_side).alias(f"{side}_rows"), *metrics]

    n_matched = least("stored_rows", "due_rows")
    diff_counts = {
        "changed_rows": when(
            reduce(and_, map(_is_within_tolerance, metric_fields), lit(True)), 0
        ).otherwise(n_matched),
        "missing_rows": col("due_rows") - n_matched,
        "surplus_rows": col("stored_rows") - n_matched,
    }
    compared_df = (
        combined_df.groupBy(*keys)
        .agg(*aggregate_side("stored"), *aggregate_side("due"))
        .withColumns(diff_counts)
    )
    return compared_df.filter(greatest(*_DIFF_COUNT_COLUMNS) > 0)


def _is_within_tolerance(figure: StructField) -> Column:
    stored = col(f"stored_{figure.name}")
    expected = col(f"due_{figure.name}")
    tolerance = TOLERANCE if figure.dataType == DoubleType() else 0
    return coalesce(
        F.abs(stored - expected)
        <= tolerance * greatest(F.abs(stored), F.abs(expected)),
        stored.eqNullSafe(expected),
    )
