"""Table-driven validation rules that data stewards can edit without code changes."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    isnull,
    lit,
    nanvl,
    try_reflect,
    when,
)
from pyspark.sql.types import NumericType, StructType

from fleetlens.quality.checks import Between, InSet, Length, NotNull, Pattern, RowCheck
from fleetlens.quality.validation import validate_with_check_numbers
from fleetlens.sources.tables import literal_table

# Maximum number of rules compiled into one query plan. Each additional batch costs another scan.
RULES_PER_SCAN = 250


def evaluate_rules(
    df: DataFrame, rules: DataFrame, rules_per_scan: int = RULES_PER_SCAN
) -> DataFrame:
    """Return one row per rule with its counts and `status`: 'passed', 'failed' or 'invalid'.

    A rule that can't be applied is marked invalid, has null counts and doesn't affect the others. Rules are
    configuration: they are fetched to the driver and compiled into checks, which the executors run on `df`.
    """
    batches = list(
        batched(_normalize_rule_arguments(rules).toLocalIterator(), rules_per_scan)
    ) or [()]
    return reduce(
        DataFrame.unionByName, (_evaluate_rule_batch(df, batch) for batch in batches)
    )


def _normalize_rule_arguments(rules: DataFrame) -> DataFrame:
    """Replace NaNs and invalid regexes with null, drop null allowed values and default `mostly` to 1.0."""

    def nan_to_null(name: str) -> Column:
        return nanvl(name, lit(None))

    # Validate the regex in Java, since Spark will run it and Python's regex dialect differs.
    compiled_regex = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), "regex_text"
    )
    return rules.withColumns(
        {
            "min_value": nan_to_null("min_value"),
            "max_value": nan_to_null("max_value"),
            "allowed_values": array_compact("allowed_values"),
            "regex_text": when(compiled_regex.isNotNull(), col("regex_text")),
            "mostly": coalesce(nan_to_null("mostly"), lit(1.0)),
        }
    )


def _build_check(rule: Row, schema: StructType) -> RowCheck | None:
    """Build the check for a rule, or return None if the rule is malformed or incompatible with the schema."""
    column = rule.column_name
    if column not in schema.names:
        return None
    match rule.rule_kind:
        case NotNull.kind:
            return NotNull(column, mostly=rule.mostly)
        case Length.kind:
            return Length(column, rule.min_value, rule.max_value, mostly=rule.mostly)
        case Between.kind if isinstance(schema[column].dataType, NumericType):
            return Between(column, rule.min_value, rule.max_value, mostly=rule.mostly)
        case InSet.kind if rule.allowed_values is not None:
            return InSet(column, tuple(rule.allowed_values), mostly=rule.mostly)
        case Pattern.kind if rule.regex_text is not None:
            return Pattern(column, rule.regex_text, mostly=rule.mostly)
    return None


def _evaluate_rule_batch(df: DataFrame, rules: Sequence[Row]) -> DataFrame:
    checks = {
        rule.rule_id: check
        for rule in rules
        if (check := _build_check(rule, df.schema))
    }
    check_numbers = {rule_id: i for i, rule_id in enumerate(checks)}
    mapping_rows = [(rule.rule_id, check_numbers.get(rule.rule_id)) for rule in rules]
    status = (
        when(isnull("check_no"), "invalid")
        .when(col("success"), "passed")
        .otherwise("failed")
    )
    return (
        literal_table(df.sparkSession, mapping_rows, "rule_id bigint, check_no int")
        .join(
            validate_with_check_numbers(df, list(checks.values())), "check_no", "left"
        )
        .select("rule_id", status.alias("status"), "evaluated", "unexpected")
    )
