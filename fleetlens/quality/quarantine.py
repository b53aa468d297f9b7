"""Split rows into accepted and quarantined sets using row checks. Pass-rate thresholds (`mostly`) are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, least, lit, try_divide, when

from fleetlens.operators.filters import filter_without_pushdown
from fleetlens.plans.tally import MIN_YEAR_ROWS, roll_up, with_measures
from fleetlens.quality.checks import RowCheck
from fleetlens.quality.suite import ROW_CHECKS
from fleetlens.sources.results import store_all


def passes_all(checks: Sequence[RowCheck] = ROW_CHECKS) -> Column:
    """Return a predicate that is true if a row fails no check. It is never null, since `least` skips nulls."""
    return (
        least(lit(True), *(check.verdict() for check in checks))
        if checks
        else lit(True)
    )


def failed_checks(checks: Sequence[RowCheck] = ROW_CHECKS) -> Column:
    """Return the sorted, comma-separated names of the checks a row fails, or an empty string if there are none."""
    sorted_checks = sorted(checks, key=lambda check: check.name)
    return concat_ws(
        ",", *(when(~check.verdict(), check.name) for check in sorted_checks)
    )


def passing_rows(df: DataFrame, checks: Sequence[RowCheck] = ROW_CHECKS) -> DataFrame:
    """Return the rows that fail no check."""
    return filter_without_pushdown(df, passes_all(checks))


def failing_rows(df: DataFrame, checks: Sequence[RowCheck] = ROW_CHECKS) -> DataFrame:
    """Return the rows that fail any check, with the check names added in `failed_checks`."""
    return filter_without_pushdown(df, ~passes_all(checks)).withColumn(
        "failed_checks", failed_checks(checks)
    )


def split_and_store(
    df: DataFrame, output_dir: str, checks: Sequence[RowCheck] = ROW_CHECKS
) -> list[DataFrame]:
    """Overwrite and return the `accepted` and `quarantined` tables in `output_dir`. Each row goes to exactly one."""
    return store_all(
        output_dir,
        accepted=passing_rows(df, checks),
        quarantined=failing_rows(df, checks),
    )


def quarantine_effect_by_year(
    registrations: DataFrame,
    checks: Sequence[RowCheck] = ROW_CHECKS,
    min_year_rows: int = MIN_YEAR_ROWS,
) -> DataFrame:
    """Compare each model year's row count, eligible share and mean range before and after quarantine.

    Only years with at least `min_year_rows` rows before quarantine are included.
    """
    totals = roll_up(
        with_measures(registrations).withColumn("accepted", passes_all(checks)),
        "model_year",
        "accepted",
    )

    def sum_accepted(measure: str) -> Column:
        return F.sum(when(col("accepted"), col(measure)).otherwise(0))

    return (
        totals.groupBy("model_year")
        .agg(
            F.sum("vehicles").alias("total"),
            try_divide(F.sum("eligible"), F.sum("vehicles")).alias("eligible_share"),
            try_divide(F.sum("range_sum"), F.sum("range_count")).alias("mean_range"),
            sum_accepted("vehicles").alias("accepted_total"),
            try_divide(sum_accepted("eligible"), sum_accepted("vehicles")).alias(
                "accepted_share"
            ),
            try_divide(sum_accepted("range_sum"), sum_accepted("range_count")).alias(
                "accepted_range"
            ),
        )
        .filter(col("model_year").isNotNull() & (col("total") >= min_year_rows))
        .withColumn("still_supported", col("accepted_total") >= min_year_rows)
    )
