"""Read and write the registry in its published format: CSV files with identical headers.

For extracts with varying layouts or malformed lines, see `fleetlens.extracts`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, isnotnull, isnull, lit

from fleetlens.functions.labels import concat_matching_names
from fleetlens.functions.numbers import parse_whole_number
from fleetlens.operators.filters import filter_without_pushdown
from fleetlens.schema import (
    CSV_HEADERS,
    INTEGER_COLUMNS,
    RAGGED_LINE,
    REGISTRY_SCHEMA,
    SHORT_NAMES,
)

# RFC 4180: quotes are escaped by doubling, and spaces and backslashes are literal characters.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip files aren't splittable, so cap the number of rows per compressed file.
ROWS_PER_COMPRESSED_FILE = 50_000


def read_registry_text(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read the raw CSV columns, in any order, with empty fields as null.

    Only official headers are mapped to registry column names. Other headers are wrapped in quotes, so that 'county'
    isn't mistaken for 'County'. Lines with too few or too many fields are copied verbatim to `RAGGED_LINE`.

    Values are read as strings unless `infer_types` is set, which costs a second pass. `multiline` allows line breaks
    inside quoted values, but makes files non-splittable. A file whose header differs from the others fails the read
    instead of having its columns mismatched by position.
    """
    # Disable column pruning, or the parser would skip unused fields and not detect missing ones.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, enforceSchema=False, columnPruning=False
    )
    source_schema = reader.csv(path, inferSchema=infer_types).schema
    column_names = [
        SHORT_NAMES.get(header, f'"{header}"') for header in source_schema.names
    ]
    raw_df = reader.csv(
        path,
        source_schema.add(RAGGED_LINE, "string"),
        columnNameOfCorruptRecord=RAGGED_LINE,
    )
    return raw_df.toDF(*column_names, RAGGED_LINE)


def parse_error_conditions(raw_df: DataFrame) -> dict[str, Column]:
    """Map `RAGGED_LINE` and each integer column to a condition that is true where casting would lose data.

    `raw_df` is the output of `read_registry_text`.
    """
    integer_columns = (name for name in INTEGER_COLUMNS if name in raw_df.columns)
    cast_errors = {
        name: isnotnull(name) & isnull(_cast_column(name)) for name in integer_columns
    }
    return {RAGGED_LINE: isnotnull(RAGGED_LINE)} | cast_errors


def cast_to_registry_schema(raw_df: DataFrame) -> DataFrame:
    """Cast the 17 registry columns to their declared types. Values flagged by `parse_error_conditions` become null."""
    if missing := [
        header for name, header in CSV_HEADERS.items() if name not in raw_df.columns
    ]:
        raise ValueError(f"The columns {missing} are missing")
    return raw_df.select(
        *(_cast_column(name).alias(name) for name in REGISTRY_SCHEMA.names)
    )


def read_registry(
    spark: SparkSession, path: str, *, multiline: bool = False, lenient: bool = False
) -> DataFrame:
    """Read the 17 registry columns with their declared types. Spreadsheet-style '12.00' is parsed as 12.

    A line with the wrong field count, or a value that isn't a valid integer of its column's type, fails the query
    that reads it. With `lenient`, invalid values and missing fields become null instead, and extra fields are ignored.
    """
    raw_df = read_registry_text(spark, path, multiline=multiline)
    if not lenient:
        error_columns = concat_matching_names(parse_error_conditions(raw_df))
        assertion = assert_true(
            error_columns == "", concat(lit(f"Unreadable in {path}: "), error_columns)
        )
        raw_df = filter_without_pushdown(raw_df, assertion.isNull())
    return cast_to_registry_schema(raw_df)


def write_registry(
    registrations: DataFrame, folder: str, *, compressed: bool = False
) -> None:
    """Write the registry to a new directory as CSV files with the official headers.

    Set `compressed` to gzip the files, which makes them much smaller. All fleetlens readers handle gzip transparently.
    """
    output_df = registrations.select(*CSV_HEADERS).toDF(*CSV_HEADERS.values())
    compression_options = (
        {"compression": "gzip", "maxRecordsPerFile": ROWS_PER_COMPRESSED_FILE}
        if compressed
        else {}
    )
    output_df.write.options(**_CSV_OPTIONS, **compression_options).csv(folder)


def _cast_column(name: str) -> Column:
    return (
        parse_whole_number(col(name), REGISTRY_SCHEMA[name].dataType)
        if name in INTEGER_COLUMNS
        else col(name)
    )
