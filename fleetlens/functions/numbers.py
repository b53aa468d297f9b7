"""Strict numeric parsing for string columns. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import DataType

# Column types from narrowest to widest. Each type accepts all values of the preceding types.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse digits with an optional sign as `data_type`. Return null for any other format or on overflow."""
    return when(text.rlike(_INTEGER), text).try_cast(data_type)


def parse_whole_number(text: Column, data_type: DataType | str) -> Column:
    """Parse an integer, allowing surrounding spaces and an all-zero fractional part. Return null for other values."""
    normalized = when(
        text.contains("."), regexp_replace(text, r"\.0*\s*\z", "")
    ).otherwise(text)
    return normalized.try_cast(data_type)


def narrowest_type(text: Column) -> Column:
    """Return the index in `TYPE_WIDENING_ORDER` of the narrowest type that fits `text`, or null for null input."""
    as_bigint = parse_integer(text, "bigint")
    return (
        when(~text.rlike(_DECIMAL), TYPE_WIDENING_ORDER.index("string"))
        .when(as_bigint.between(-(2**31), 2**31 - 1), TYPE_WIDENING_ORDER.index("int"))
        .when(as_bigint.isNotNull(), TYPE_WIDENING_ORDER.index("bigint"))
        .when(text.isNotNull(), TYPE_WIDENING_ORDER.index("double"))
    )
