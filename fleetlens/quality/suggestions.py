"""Suggest validation rules from the data, using the schema of the data stewards' rule table.

Outliers are excluded so that existing bad data doesn't loosen the rules. Each pass-rate threshold is then set
slightly below the observed pass rate. All rules are derived from one histogram per column.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    max_by,
    regexp_replace,
    sort_array,
    sqrt,
    trim,
    when,
)

from fleetlens.operators.aggregates import sum_by, value_counts
from fleetlens.operators.filters import filter_not_null
from fleetlens.operators.reuse import checkpoint
from fleetlens.quality.checks import Between, InSet, Length, NotNull, Pattern
from fleetlens.schema import (
    CHECK_RULES_SCHEMA,
    INTEGER_COLUMNS,
    REGISTRY_COLUMNS,
    TEXT_COLUMNS,
)
from fleetlens.session import run_together

# Bounds exclude TAIL_SHARE of the values at each end. Numeric bounds are then padded by a fraction of their range.
TAIL_SHARE = 0.005
BOUNDS_MARGIN = 0.1

# Value sets and patterns include the most frequent alternatives until only TAIL_SHARE of the values remains, plus
# any that are nearly as frequent as the last one included. Each must occur at least MIN_SUPPORT times. A rule is
# suggested only if it reaches MIN_COVERAGE, since lower coverage would reject valid values too.
SIMILAR_FREQUENCY_RATIO = 2 / 3
MIN_SUPPORT = 5
MIN_COVERAGE = 0.99

# Treat an integer column as a fixed-length code if CODE_SHARE of its values have one length of at least CODE_DIGITS.
CODE_SHARE = 0.9
CODE_DIGITS = 4

# Candidate pass-rate thresholds. A rule gets the strictest that allows FAILURE_SLACK times the observed failure rate.
REQUIRED_SHARES = (1.0, 0.9999, 0.999, 0.995, 0.99, 0.98, 0.95, 0.9, 0.8, 0.7, 0.5)
FAILURE_SLACK = 1.5

_RULE_KINDS = (NotNull.kind, Length.kind, Between.kind, InSet.kind, Pattern.kind)

# Integers are binned by this many leading bits: years stay exact, and even IDs produce only a few thousand bins.
_BIN_BITS = 12

# Replacements that generalize a string into a regex: escape punctuation, reduce each word to a placeholder
# (a: any Latin letters, A: uppercase letters and digits, 0: digits), then expand each into a character class.
_WORD = "[A-Za-z0-9À-ɏ]"
_PATTERN_REPLACEMENTS = (
    (r"[\\^$.|?*+()\[\]{}]", r"\\$0"),
    (rf"(?<!{_WORD})[A-Z0-9]*+{_WORD}++", "a"),
    (rf"(?<!{_WORD})[0-9]*+[A-Z][A-Z0-9]*+", "A"),
    (r"[0-9]++", "[0-9]+"),
    (r"A", "[A-Z0-9]+"),
    (r"a", f"{_WORD}+"),
)


def suggest_rules(registrations: DataFrame) -> DataFrame:
    """Suggest rules that the registry currently passes, in the format expected by `evaluate_rules`.

    `passing_share` is a lower bound on each rule's pass rate. A rule's ID depends only on its column and kind,
    so suggestions can be compared across snapshots.
    """
    histograms = (
        value_counts(registrations, TEXT_COLUMNS),
        _bin_integer_columns(registrations),
    )
    text_counts, integer_bins = run_together(
        registrations.sparkSession, [partial(checkpoint, df) for df in histograms]
    )
    length_bins = sum_by(
        text_counts, ["column_name", length("value").alias("low")], "n_rows"
    ).withColumn("high", col("low"))
    bins = integer_bins.drop("digits").unionByName(length_bins)
    non_null_counts = filter_not_null(text_counts, "value")

    bounds = _suggest_bounds(_compute_trimmed_ranges(filter_not_null(bins, "low")))
    proposals = [
        _suggest_not_null(bins),
        bounds,
        _suggest_code_lengths(integer_bins),
        _suggest_value_sets(non_null_counts),
        _suggest_patterns(non_null_counts),
    ]
    return _proposals_to_rules(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), proposals)
    )


def _proposals_to_rules(proposals: DataFrame) -> DataFrame:
    """Assign each proposal a rule ID and pass-rate threshold, and drop those whose pass rate is too low."""
    column_no = array_position(lit(list(REGISTRY_COLUMNS)), col("column_name"))
    kind_no = array_position(lit(list(_RULE_KINDS)), col("rule_kind"))
    max_threshold = 1 - FAILURE_SLACK * (1 - col("passing_share"))
    threshold = coalesce(
        *(when(max_threshold >= share, share) for share in REQUIRED_SHARES)
    )
    rules = proposals.withColumns(
        {"rule_id": 10 * column_no + kind_no, "mostly": threshold}
    )
    return rules.filter(max_threshold >= min(REQUIRED_SHARES)).select(
        *CHECK_RULES_SCHEMA.names, "passing_share"
    )


def _bin_integer_columns(registrations: DataFrame) -> DataFrame:
    """Build a histogram of each integer column. `digits`, `low` and `high` are null for the bin of null values."""
    value = col("value")
    dropped_bits = greatest(
        floor(log2(F.abs(value.cast("double")))) + 1 - _BIN_BITS, lit(0)
    ).cast("int")
    return (
        registrations.unpivot([], list(INTEGER_COLUMNS), "column_name", "value")
        .withColumns(
            {"dropped_bits": dropped_bits, "digits": length(value.cast("string"))}
        )
        .groupBy(
            "column_name",
            "digits",
            "dropped_bits",
            call_function("shiftright", value, col("dropped_bits")),
        )
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count("*").alias("n_rows"),
        )
        .select("column_name", "digits", "low", "high", "n_rows")
    )


def _suggest_not_null(bins: DataFrame) -> DataFrame:
    """Suggest a not-null rule for each column."""
    non_null_count = F.sum(when(isnotnull("low"), col("n_rows")).otherwise(0))
    pass_rates = bins.groupBy("column_name").agg(
        (non_null_count / F.sum("n_rows")).alias("passing_share")
    )
    return pass_rates.withColumn("rule_kind", lit(NotNull.kind))


def _compute_trimmed_ranges(bins: DataFrame) -> DataFrame:
    """Compute each column's range and its row coverage, excluding bins that lie entirely within a tail."""
    window = Window.partitionBy("column_name")
    row_count = col("n_rows")
    cumulative_count = col("up_to")
    total = col("total")
    return (
        bins.withColumns(
            {
                "up_to": F.sum(row_count).over(window.orderBy("low")),
                "total": F.sum(row_count).over(window),
            }
        )
        .filter(
            (cumulative_count > TAIL_SHARE * total)
            & (cumulative_count - row_count < (1 - TAIL_SHARE) * total)
        )
        .groupBy("column_name")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            (F.sum(row_count) / F.max(total)).alias("passing_share"),
        )
    )


def _suggest_bounds(trimmed_ranges: DataFrame) -> DataFrame:
    """Suggest padded value bounds for integer columns and length bounds for string columns."""
    low = col("low").cast("double")
    high = col("high").cast("double")
    is_numeric = col("column_name").isin(*INTEGER_COLUMNS)
    margin = when(is_numeric, ceil(BOUNDS_MARGIN * (high - low))).otherwise(0)
    # Clamp the padded lower bound to 1 for positive columns and to 0 for non-negative columns.
    min_allowed = when(low >= 0, least(low, lit(1.0)))
    return trimmed_ranges.select(
        "column_name",
        "passing_share",
        when(is_numeric, Between.kind).otherwise(Length.kind).alias("rule_kind"),
        greatest(low - margin, min_allowed).alias("min_value"),
        (high + margin).alias("max_value"),
    )


def _suggest_code_lengths(integer_bins: DataFrame) -> DataFrame:
    """Suggest a fixed length for each code column, since padded bounds wouldn't detect a missing digit."""
    length_counts = sum_by(
        filter_not_null(integer_bins, "digits"), ["column_name", "digits"], "n_rows"
    )
    most_common_length = max_by("digits", "n_rows").cast("double")
    return (
        length_counts.groupBy("column_name")
        .agg(
            most_common_length.alias("min_value"),
            most_common_length.alias("max_value"),
            (F.max("n_rows") / F.sum("n_rows")).alias("passing_share"),
        )
        .filter(
            (col("passing_share") >= CODE_SHARE) & (col("min_value") >= CODE_DIGITS)
        )
        .withColumn("rule_kind", lit(Length.kind))
    )


def _suggest_value_sets(counts: DataFrame) -> DataFrame:
    """Suggest a set of allowed values for each low-cardinality column."""
    value_sets = _collect_common_values(counts).withColumnRenamed(
        "alternatives", "allowed_values"
    )
    return value_sets.withColumn("rule_kind", lit(InSet.kind))


def _suggest_patterns(counts: DataFrame) -> DataFrame:
    """Suggest a regex for each column with few formats, e.g. '[A-Z0-9]+-[0-9]+' for 'AB-12' and 'C3-456'."""
    pattern = reduce(
        lambda text, step: regexp_replace(text, *step),
        _PATTERN_REPLACEMENTS,
        col("value"),
    )
    pattern_counts = sum_by(counts, ["column_name", pattern.alias("value")], "n_rows")
    regex = concat(lit("^(?:"), array_join("alternatives", "|"), lit(")$"))
    patterns = (
        _collect_common_values(checkpoint(pattern_counts))
        .withColumn("regex_text", regex)
        .drop("alternatives")
    )
    return patterns.withColumn("rule_kind", lit(Pattern.kind))


def _collect_common_values(counts: DataFrame) -> DataFrame:
    """Collect each column's frequent values into a sorted list, if they cover at least MIN_COVERAGE of its rows.

    Values with leading or trailing spaces are treated as invalid regardless of frequency. A column is skipped as
    non-categorical (names or codes) if its list would have more entries than the average row count per entry.
    """
    row_count, total = col("n_rows"), col("total")
    is_candidate = (col("value") == trim("value")) & (row_count >= MIN_SUPPORT)
    # Group by frequency first, so the windows process far fewer rows than one per distinct value.
    frequency_counts = counts.groupBy("column_name", "n_rows").agg(
        count_if(is_candidate).alias("values"), F.sum(row_count).alias("all")
    )
    window = Window.partitionBy("column_name")
    covered_rows = row_count * col("values")
    is_needed = (
        F.sum(covered_rows).over(window.orderBy(desc("n_rows"))) - covered_rows
        < (1 - TAIL_SHARE) * total
    )
    cutoffs = (
        frequency_counts.withColumn("total", F.sum("all").over(window))
        .withColumn("needed", is_needed)
        .withColumn(
            "least_rows",
            SIMILAR_FREQUENCY_RATIO
            * F.min(when(col("needed"), row_count)).over(window),
        )
        .filter(row_count >= col("least_rows"))
        .groupBy("column_name", "least_rows", "total")
        .agg(
            F.sum("values").alias("entries"),
            (F.sum(covered_rows) / total).alias("passing_share"),
        )
        .filter(
            (col("passing_share") >= MIN_COVERAGE) & (col("entries") <= sqrt(total))
        )
    )
    return (
        counts.join(broadcast(cutoffs), "column_name")
        .filter(is_candidate & (row_count >= col("least_rows")))
        .groupBy("column_name", "passing_share")
        .agg(sort_array(collect_list("value")).alias("alternatives"))
    )
