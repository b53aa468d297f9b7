"""Null-safe row comparison: null equals null and differs from every non-null value."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from fleetlens.functions.labels import concat_matching_names


def row_hash(columns: Sequence[str | Column]) -> Column:
    """Return a 64-bit hash of the row. `xxhash64` skips nulls, so each column's null flag is hashed too."""
    return xxhash64(*columns, *(isnull(column) for column in columns))


def conflicting_columns(columns: Sequence[str]) -> Column:
    """Return an aggregate expression listing the columns that differ within a group, sorted and comma-separated."""

    def has_conflict(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return is_partially_null | (F.min(name) != F.max(name))

    return concat_matching_names({name: has_conflict(name) for name in columns})
