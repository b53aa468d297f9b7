"""Parse lines into typed registry rows using each file's own header.

Line 1 is the header. If it is missing, empty or not a valid CSV record, the file has no header. All other lines are
data lines, except for empty lines and duplicates of line 1. A data line is well-formed if it is a valid record with
the same number of fields as the header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    format_string,
    get,
    isnull,
    lit,
    nullif,
    regexp_replace,
    transform,
    when,
)

from fleetlens.extracts.lines import BYTE_ORDER_MARK
from fleetlens.functions.labels import concat_matching_names
from fleetlens.functions.numbers import parse_integer
from fleetlens.functions.records import split_record, unescape
from fleetlens.operators.joins import Lookup
from fleetlens.operators.reuse import with_columns_once
from fleetlens.schema import (
    CSV_HEADERS,
    INTEGER_COLUMNS,
    REGISTRY_SCHEMA,
    REGISTRY_COLUMNS,
)

LOADED = "loaded"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"


def file_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct file IDs, including files with no header or data lines."""
    return lines.select("file_id").distinct()


def get_file_layouts(lines: DataFrame) -> Lookup:
    """Return a lookup of each file's `first_line` and, for valid headers, the column names, count and positions."""
    record = regexp_replace("line_text", f"^{BYTE_ORDER_MARK}", "")
    names = when(record != "", transform(split_record(record), unescape))
    positions = transform(
        lit(list(CSV_HEADERS.values())), lambda name: array_position("names", name) - 1
    )
    layouts = (
        lines.filter(col("line_no") == 1)
        .select("file_id", col("line_text").alias("first_line"), names.alias("names"))
        .withColumns(
            {"width": array_size("names"), "positions": positions.cast("array<int>")}
        )
    )
    return Lookup(layouts, ["file_id"])


def extract_data_lines(lines: DataFrame, layouts: Lookup) -> DataFrame:
    """Return the data lines with their file's layout and a `fields` array, which is null for malformed lines."""
    text = col("line_text")
    candidates = lines.filter((col("line_no") != 1) & (text != ""))
    data_lines = layouts.join(candidates, "left").filter(
        ~text.eqNullSafe(col("first_line"))
    )
    split_lines = with_columns_once(data_lines, {"fields": split_record(text)})
    return split_lines.withColumn(
        "fields", when(array_size("fields") == col("width"), col("fields"))
    )


def registry_field(column: str) -> Column:
    """Return a registry column's string value from an `extract_data_lines` row, or null if the file lacks it."""
    return unescape(get("fields", get("positions", REGISTRY_COLUMNS.index(column))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return every data line with its `status`, any rejection `reason`, and the values that could be parsed."""
    data_lines = extract_data_lines(lines, get_file_layouts(lines)).withColumn(
        "malformed", isnull("fields")
    )
    raw = with_columns_once(
        data_lines, {name: registry_field(name) for name in REGISTRY_COLUMNS}
    )
    typed = with_columns_once(
        raw,
        {
            f"{name}_number": parse_integer(col(name), REGISTRY_SCHEMA[name].dataType)
            for name in INTEGER_COLUMNS
        },
    )
    invalid_columns = concat_matching_names(
        {name: (col(name) != "") & isnull(f"{name}_number") for name in INTEGER_COLUMNS}
    )
    validated = with_columns_once(typed, {"unreadable": invalid_columns})

    is_malformed = col("malformed")
    has_bad_number = col("unreadable") != ""
    status = (
        when(is_malformed, MALFORMED).when(has_bad_number, BAD_NUMBER).otherwise(LOADED)
    )
    reason = (
        when(isnull("width"), "the file has no header")
        .when(is_malformed, format_string("not a record of %d fields", "width"))
        .when(has_bad_number, concat(lit("not an integer: "), "unreadable"))
    )

    values = (
        (
            col(f"{name}_number") if name in INTEGER_COLUMNS else nullif(name, lit(""))
        ).alias(name)
        for name in REGISTRY_COLUMNS
    )
    return validated.select(
        "file_id",
        "line_no",
        "line_text",
        status.alias("status"),
        reason.alias("reason"),
        *values,
    )


def select_loaded_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows from `parse_lines`, with their source file and line number."""
    return parsed.filter(col("status") == LOADED).select(
        "file_id", "line_no", *REGISTRY_COLUMNS
    )


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines from `parse_lines`, with their raw text and rejection reason."""
    return parsed.filter(col("status") != LOADED).select(
        "file_id", "line_no", "line_text", "status", "reason"
    )
