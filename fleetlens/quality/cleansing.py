"""Cleanse the registry by correcting or nulling invalid values instead of quarantining entire rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, col, lit, lower, nullif, struct, when

from fleetlens.functions.labels import concat_matching_names
from fleetlens.operators.aggregates import sum_by, value_counts
from fleetlens.operators.filters import drop_duplicate_rows, filter_not_null
from fleetlens.operators.joins import Lookup
from fleetlens.operators.reuse import checkpoint
from fleetlens.quality.checks import RowCheck
from fleetlens.quality.quarantine import passes_all
from fleetlens.quality.suite import ROW_CHECKS

# Categorical columns, whose canonical spellings can be inferred from the registry itself.
NAME_COLUMNS = (
    "state",
    "county",
    "city",
    "make",
    "model",
    "ev_type",
    "cafv_eligibility",
)

WHITE_SPACE = " \t\r\n\N{NO-BREAK SPACE}"


def cleanse(
    registrations: DataFrame, checks: Sequence[RowCheck] = ROW_CHECKS
) -> DataFrame:
    """Return the cleansed registry, listing each row's changed columns in `repaired_columns`.

    Names that differ only in case or surrounding whitespace are normalized to their most frequent valid spelling,
    and blank names become null. Values that still fail a strict check (`mostly` >= 1) also become null. Rows with
    the same vehicle id that are identical after cleansing are deduplicated, preferring a row that needed no repair.
    """
    columns = registrations.columns
    strict_checks = [check for check in checks if check.mostly >= 1]
    df = registrations.withColumn("original", struct(*columns))

    corrections = Lookup(
        spelling_corrections(registrations, NAME_COLUMNS, strict_checks),
        ["column_name", "value"],
    )
    for name in NAME_COLUMNS:
        df = _apply_spelling_corrections(df, name, corrections)

    is_valid = {
        name: passes_all([check for check in strict_checks if check.column == name])
        for name in columns
    }
    df = df.withColumns({name: when(is_valid[name], col(name)) for name in columns})

    repaired = concat_matching_names(
        {name: ~col(name).eqNullSafe(col("original")[name]) for name in columns}
    )
    df = df.select(
        *columns,
        repaired.alias("repaired_columns"),
        col("original.vehicle_id").alias("given_id")
    )
    return drop_duplicate_rows(df, "given_id", ["repaired_columns"]).drop("given_id")


def spelling_corrections(
    df: DataFrame, columns: Sequence[str], checks: Sequence[RowCheck] = ()
) -> DataFrame:
    """Map each non-canonical `value` to its canonical `spelling`, per `column_name`.

    Spellings that pass the column's `checks` are preferred, then the most frequent. Ties break lexicographically.
    """
    group_keys = ["column_name", "folded"]
    variants = checkpoint(
        filter_not_null(value_counts(df, columns), "value")
        .withColumn("spelling", btrim("value", lit(WHITE_SPACE)))
        .withColumn("folded", lower("spelling"))
    )
    violations = (
        (col("column_name") == check.column) & ~check.holds(col("spelling"))
        for check in checks
    )
    is_invalid = reduce(or_, violations, lit(False))
    best_spelling = F.min(struct(is_invalid, -col("n_rows"), "spelling"))[
        "spelling"
    ].alias("spelling")
    canonical_spellings = (
        sum_by(variants, [*group_keys, "spelling"], "n_rows")
        .groupBy(*group_keys)
        .agg(best_spelling)
    )
    return (
        variants.drop("spelling")
        .join(canonical_spellings, group_keys)
        .filter(col("spelling") != col("value"))
        .select("column_name", "value", "spelling")
    )


def _apply_spelling_corrections(
    df: DataFrame, column: str, corrections: Lookup
) -> DataFrame:
    joined = corrections.join(
        df.withColumns({"column_name": lit(column), "value": col(column)}), "left"
    )
    corrected_value = nullif(coalesce("spelling", column), lit(""))
    return joined.withColumn(column, corrected_value).select(*df.columns)
