"""Run any number of checks in a single table scan.

Rows are first counted by their combination of check results. Almost all rows share a handful of combinations, so
partial aggregation reduces each task's rows to a few counts, from which all per-check metrics are derived.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fleetlens.operators.aggregates import count_by
from fleetlens.operators.filters import filter_not_null
from fleetlens.operators.ranking import top_k_per_group
from fleetlens.quality.checks import (
    Check,
    NotNull,
    ReportedMetrics,
    RowCheck,
    UniqueShare,
)
from fleetlens.quality.quarantine import failing_rows
from fleetlens.sources.tables import literal_table

RESULT_SCHEMA = "check_name string, evaluated bigint, unexpected bigint, observed double, success boolean"


def validate(df: DataFrame, suite: Sequence[Check]) -> DataFrame:
    """Return one result row per check, in suite order. A check on a missing column fails; the others still run."""
    return validate_with_check_numbers(df, suite).orderBy("check_no").drop("check_no")


def validate_with_check_numbers(df: DataFrame, suite: Sequence[Check]) -> DataFrame:
    """Return validation results with each check's index as `check_no`, for suites with duplicate check names."""
    reported_metrics = col("reports")
    fits_schema = col("fits")
    observed = when(
        reported_metrics == ReportedMetrics.ROWS.value, zeroifnull("evaluated")
    ).otherwise(passing_share())
    out_of_bounds = (observed < col("low")) | (observed > col("high"))
    has_counts = fits_schema & (reported_metrics == ReportedMetrics.COUNTS.value)
    checks = _build_check_metadata(df, suite).join(
        _compute_suite_counts(df, suite), "check_no", "left"
    )
    return checks.select(
        "check_no",
        "check_name",
        when(has_counts, zeroifnull("evaluated")).alias("evaluated"),
        when(has_counts, zeroifnull("unexpected")).alias("unexpected"),
        when(reported_metrics != ReportedMetrics.NOTHING.value, observed).alias(
            "observed"
        ),
        (fits_schema & ~out_of_bounds.eqNullSafe(True)).alias("success"),
    )


def check_counts(
    df: DataFrame, checks: Sequence[RowCheck], keys: Sequence[str]
) -> DataFrame:
    """Count `evaluated` and `unexpected` rows per group and check, with the group's `n_rows` and `failing_rows`."""
    verdict_counts = count_by(df, [*keys, _evaluate_row_checks(df, checks)], "n_rows")
    failing_count = _row_count_if(array_contains("verdicts", False)).alias(
        "failing_rows"
    )
    check_name = lit([check.name for check in checks])[col("check_no")].alias(
        "check_name"
    )
    return (
        verdict_counts.select(
            *keys,
            "n_rows",
            failing_count,
            posexplode("verdicts").alias("check_no", "verdict"),
        )
        .groupBy(*keys, check_name)
        .agg(
            F.sum(_row_count_if(isnotnull("verdict"))).alias("evaluated"),
            F.sum(_row_count_if(~col("verdict"))).alias("unexpected"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("failing_rows").alias("failing_rows"),
        )
    )


def passing_share() -> Column:
    """Return the pass rate among evaluated rows, or null if no rows were evaluated."""
    return try_divide(col("evaluated") - col("unexpected"), "evaluated")


def meets_required_share(checks: Sequence[RowCheck]) -> Column:
    """Return whether a `check_counts` row meets its check's pass-rate threshold or had nothing to evaluate."""
    thresholds = map_from_arrays(
        lit([c.name for c in checks]), lit([float(c.mostly) for c in checks])
    )
    return coalesce(passing_share() >= thresholds[col("check_name")], lit(True))


def quality_by_group(
    df: DataFrame, checks: Sequence[RowCheck], keys: Sequence[str]
) -> DataFrame:
    """Count rows, failing rows and failed checks per group, and identify the check with the most failures."""
    failure_sort_key = when(
        col("unexpected") > 0, struct(-col("unexpected"), "check_name")
    )
    return (
        check_counts(df, checks, keys)
        .groupBy(*keys)
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.max("failing_rows").alias("failing_rows"),
            count_if(~meets_required_share(checks)).cast("int").alias("checks_failed"),
            F.min(failure_sort_key)["check_name"].alias("worst_check"),
        )
    )


def unexpected_values(
    df: DataFrame, checks: Sequence[Check], limit_per_check: int = 20
) -> DataFrame:
    """Return the most frequent unexpected values for each row check, to help diagnose failures."""
    value_checks = [
        c
        for c in checks
        if isinstance(c, RowCheck) and not isinstance(c, NotNull) and c.fits(df.schema)
    ]
    failing_values = array(
        *(when(~c.verdict(), col(c.column).cast("string")) for c in value_checks)
    )
    values = failing_rows(df, value_checks).select(
        posexplode(failing_values.cast("array<string>")).alias("check_no", "value_text")
    )
    check_name = lit([check.name for check in value_checks]).cast("array<string>")[
        col("check_no")
    ]
    counts = count_by(
        filter_not_null(values, "value_text"),
        [check_name.alias("check_name"), "value_text"],
        "n_rows",
    )
    return top_k_per_group(
        counts, ["check_name"], [desc("n_rows"), "value_text"], limit_per_check
    )


def _evaluate_row_checks(df: DataFrame, checks: Sequence[Check]) -> Column:
    """Return an array of a row's results in check order, with null for checks incompatible with the schema."""
    verdicts = (
        check.verdict() if check.fits(df.schema) else lit(None) for check in checks
    )
    return array(*verdicts).cast("array<boolean>").alias("verdicts")


def _row_count_if(condition: Column) -> Column:
    return when(condition, col("n_rows")).otherwise(0)


def _build_check_metadata(df: DataFrame, suite: Sequence[Check]) -> DataFrame:
    """Build one metadata row per check without scanning the data."""
    schema = "check_no int, check_name string, reports string, fits boolean, low double, high double"
    rows = [
        (i, c.name, c.reports.value, c.fits(df.schema), *c.limits())
        for i, c in enumerate(suite)
    ]
    return literal_table(df.sparkSession, rows, schema)


def _compute_suite_counts(df: DataFrame, suite: Sequence[Check]) -> DataFrame:
    """Count `evaluated` and `unexpected` rows per `check_no`, returning at most one row per check.

    Each uniqueness check runs in the same scan as a separate grouping set. All rows with a given non-null value
    count as evaluated and all but one as unexpected, so the pass rate equals the distinct ratio.
    """
    unique_columns = {
        i: c.column
        for i, c in enumerate(suite)
        if isinstance(c, UniqueShare) and c.fits(df.schema)
    }
    keys_df = df.select(
        _evaluate_row_checks(df, suite),
        *(col(name).alias(f"value_{i}") for i, name in unique_columns.items()),
    )
    group_counts = keys_df.groupingSets(
        [[key] for key in keys_df.columns], *keys_df.columns
    ).agg(count("*").alias("n_rows"))

    # Each group is either a combination of results (one position per check) or a value checked for uniqueness.
    is_value_group = isnull("position")
    check_no = coalesce(
        "position", *(when(isnotnull(f"value_{i}"), i) for i in unique_columns)
    )
    evaluated = _row_count_if(is_value_group | isnotnull("verdict"))
    unexpected = when(is_value_group, col("n_rows") - 1).otherwise(
        _row_count_if(~col("verdict"))
    )
    return (
        group_counts.select(
            "*", posexplode_outer("verdicts").alias("position", "verdict")
        )
        .groupBy(check_no.alias("check_no"))
        .agg(F.sum(evaluated).alias("evaluated"), F.sum(unexpected).alias("unexpected"))
    )
