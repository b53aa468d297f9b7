"""Check types for building a data quality suite.

A check evaluates each row to true, false, or null if there is nothing to evaluate. It passes if the table's schema
is compatible and the observed metric is within its limits. All bounds are inclusive, and None means unbounded.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from enum import StrEnum
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, lit, when
from pyspark.sql.types import DataType, IntegralType, StructType

from fleetlens.functions.numbers import parse_integer
from fleetlens.schema import RAGGED_LINE

Limits = tuple[float | None, float | None]


class ReportedMetrics(StrEnum):
    """The metrics a check reports in the validation results."""

    COUNTS = "counts"  # evaluated and unexpected counts, with the pass rate as the observed value
    SHARE = "share"  # only the pass rate
    ROWS = "rows"  # the table's row count as the observed value
    NOTHING = "nothing"  # only success or failure


class Check:
    """Base class defining the interface that validation requires of every check."""

    column: str | None
    kind: ClassVar[str]
    reports: ClassVar[ReportedMetrics] = ReportedMetrics.NOTHING

    @property
    def name(self) -> str:
        """The check's identifier: `column:kind`, or `table:kind` for a table-level check."""
        return f"{self.column or 'table'}:{self.kind}"

    def fits(self, schema: StructType) -> bool:
        """Return whether the schema is compatible with this check."""
        return self.column is None or self.column in schema.names

    def verdict(self) -> Column:
        """Return the check's per-row result as a boolean column."""
        return lit(True)

    def limits(self) -> Limits:
        """Return the bounds on the pass rate, or on the row count for `ReportedMetrics.ROWS`."""
        return 1.0, None


@dataclass(frozen=True)
class RowCheck(Check, ABC):
    """Check that at least a fraction `mostly` of a column's non-null values satisfy a condition."""

    column: str
    mostly: float = field(default=1.0, kw_only=True)
    reports = ReportedMetrics.COUNTS

    @abstractmethod
    def holds(self, value: Column) -> Column:
        """Return whether the value satisfies the condition, or null if there is nothing to evaluate."""

    def verdict(self) -> Column:
        return self.holds(col(self.column))

    def limits(self) -> Limits:
        return self.mostly, None


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the value is not null. This is the only row check that fails on nulls."""

    kind = "not_null"

    def holds(self, value: Column) -> Column:
        return value.isNotNull()


@dataclass(frozen=True)
class Length(RowCheck):
    """Check that the value's string length is between `low` and `high`."""

    low: float | None = None
    high: float | None = None
    kind = "length"

    def holds(self, value: Column) -> Column:
        return _is_within_bounds(length(value.cast("string")), self.low, self.high)


@dataclass(frozen=True)
class Between(RowCheck):
    """Check that the value is a number between `low` and `high`. Non-numeric strings fail."""

    low: float | None = None
    high: float | None = None
    kind = "between"

    def holds(self, value: Column) -> Column:
        return coalesce(
            _is_within_bounds(value.try_cast("double"), self.low, self.high),
            when(value.isNotNull(), False),
        )


@dataclass(frozen=True)
class InSet(RowCheck):
    """Check that the value, cast to string, exactly matches one of `values`."""

    values: tuple[str, ...]
    kind = "in_set"

    def holds(self, value: Column) -> Column:
        # With an empty set, `isin` would return false even for null input.
        return when(value.isNotNull(), value.cast("string").isin(list(self.values)))


@dataclass(frozen=True)
class Pattern(RowCheck):
    """Check that the value, cast to string, contains a match for the Java regular expression `regex`."""

    regex: str
    kind = "pattern"

    def holds(self, value: Column) -> Column:
        return value.cast("string").rlike(self.regex)


@dataclass(frozen=True)
class OfType(Check):
    """Check that the column has type `data_type` or, for integer types, that every value parses as that type."""

    column: str
    data_type: DataType
    kind = "type"

    def fits(self, schema: StructType) -> bool:
        return super().fits(schema) and (
            self._is_integer() or schema[self.column].dataType == self.data_type
        )

    def verdict(self) -> Column:
        if not self._is_integer():
            return super().verdict()
        text = col(self.column).cast("string")
        return text.isNull() | parse_integer(text, self.data_type).isNotNull()

    def _is_integer(self) -> bool:
        return isinstance(self.data_type, IntegralType)


@dataclass(frozen=True)
class UniqueShare(Check):
    """Check that the column's ratio of distinct to non-null values is between `low` and `high`."""

    column: str
    low: float | None = None
    high: float | None = None
    kind = "unique_share"
    reports = ReportedMetrics.SHARE

    def verdict(self) -> Column:
        """Return null, since uniqueness cannot be evaluated from a single row."""
        return lit(None).cast("boolean")

    def limits(self) -> Limits:
        return self.low, self.high


@dataclass(frozen=True)
class RowCount(Check):
    """Check that the table's row count is between `low` and `high`."""

    low: int | None = None
    high: int | None = None
    column = None
    kind = "row_count"
    reports = ReportedMetrics.ROWS

    def limits(self) -> Limits:
        return self.low, self.high


@dataclass(frozen=True)
class ColumnSet(Check):
    """Check that the table has exactly the given columns, in any order."""

    names: tuple[str, ...]
    column = None
    kind = "columns"

    def fits(self, schema: StructType) -> bool:
        return sorted(name for name in schema.names if name != RAGGED_LINE) == sorted(
            self.names
        )


def _is_within_bounds(value: Column, low: float | None, high: float | None) -> Column:
    return value.between(
        float("-inf") if low is None else low, float("inf") if high is None else high
    )
