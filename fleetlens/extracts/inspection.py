"""Profile CSV extracts before loading them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    size,
    sort_array,
    zeroifnull,
)

from fleetlens.extracts.parsing import (
    extract_data_lines,
    file_ids,
    get_file_layouts,
    registry_field,
)
from fleetlens.functions.numbers import TYPE_WIDENING_ORDER, narrowest_type
from fleetlens.operators.aggregates import count_by
from fleetlens.operators.filters import filter_not_null
from fleetlens.schema import CSV_HEADERS, REGISTRY_SCHEMA


def check_files(lines: DataFrame) -> DataFrame:
    """Return each file's data and malformed line counts, and its missing and extra header columns."""
    layouts = get_file_layouts(lines)
    line_counts = (
        extract_data_lines(lines, layouts)
        .groupBy("file_id")
        .agg(
            count("*").alias("data_lines"),
            count_if(isnull("fields")).alias("malformed_lines"),
        )
    )
    expected = lit(list(CSV_HEADERS.values()))
    actual = coalesce("names", array().cast("array<string>"))
    missing = array_except(expected, actual)
    extra = array_except(actual, expected)

    def format_column_names(names: Column) -> Column:
        return array_join(sort_array(names), "|")

    return (
        file_ids(lines)
        .join(layouts.table, "file_id", "left")
        .join(line_counts, "file_id", "left")
        .select(
            "file_id",
            zeroifnull("data_lines").alias("data_lines"),
            zeroifnull("malformed_lines").alias("malformed_lines"),
            format_column_names(missing).alias("missing_columns"),
            format_column_names(extra).alias("extra_columns"),
            (size(missing) + size(extra) == 0).alias("columns_match"),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, and include the declared type."""
    layouts = get_file_layouts(lines)
    column_stats = (
        extract_data_lines(lines, layouts)
        .select("file_id", posexplode("fields").alias("position", "value"))
        .filter(col("value") != "")
        .groupBy("file_id", "position")
        .agg(
            count("*").alias("n_values"),
            F.max(narrowest_type(col("value"))).alias("widest"),
        )
    )
    declared_types = map_from_arrays(
        lit(list(CSV_HEADERS.values())),
        lit([field.dataType.simpleString() for field in REGISTRY_SCHEMA]),
    )
    return (
        layouts.table.select(
            "file_id", posexplode("names").alias("position", "header_name")
        )
        .join(column_stats, ["file_id", "position"], "left")
        .select(
            "file_id",
            (col("position") + 1).alias("field_no"),
            "header_name",
            zeroifnull("n_values").alias("n_values"),
            coalesce(
                get(lit(list(TYPE_WIDENING_ORDER)), "widest"), lit("string")
            ).alias("inferred_type"),
            declared_types[col("header_name")].alias("declared_type"),
        )
    )


def count_lines_by_district(lines: DataFrame) -> DataFrame:
    """Count well-formed lines by raw district value, which may be an integer, a decimal or non-numeric text."""
    well_formed = filter_not_null(
        extract_data_lines(lines, get_file_layouts(lines)), "fields"
    )
    district = nullif(registry_field("legislative_district"), lit("")).alias(
        "legislative_district"
    )
    return count_by(well_formed.select(district), ["legislative_district"], "vehicles")
