"""Column expressions that derive vehicle attributes from registry rows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    split,
    transform,
    trim,
    when,
)

from fleetlens.schema import BATTERY


def is_eligible() -> Column:
    """Return whether `cafv_eligibility` contains 'Eligible'. Case-sensitive so that 'Not eligible' doesn't match."""
    return col("cafv_eligibility").contains("Eligible")


def is_battery_electric() -> Column:
    """Return whether the vehicle is a battery electric vehicle (BEV)."""
    return col("ev_type") == BATTERY


def known(column: str) -> Column:
    """Return the range or price if positive, otherwise null. The registry uses 0 as a sentinel for 'not researched'."""
    return when(col(column) > 0, col(column))


def parse_utility_companies(utility: Column) -> Column:
    """Split a utility list delimited by `|` or `||` into an array of distinct company names."""
    return array_distinct(
        array_remove(transform(split(utility, r"\|"), lambda name: trim(name)), "")
    )
