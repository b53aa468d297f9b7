"""Format and parse labels for chart axes and reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    substring,
    when,
)

_DECIMAL_LABEL = r"\A *(-?[0-9]{1,9})(?:\.[0-9]+)? *\z"


def truncate_text(text: Column, width: int) -> Column:
    """Truncate `text` to `width` characters, appending '...' only if it was truncated."""
    return when(
        length(text) > width, concat(substring(text, 1, width), lit("..."))
    ).otherwise(text)


def label_or_default(value: Column, default: str) -> Column:
    """Cast `value` to a string, replacing null with `default`."""
    return coalesce(value.cast("string"), lit(default))


def parse_label_number(label: Column) -> Column:
    """Parse a label such as '07' or '10.0' as an integer, truncating towards zero. Return null if it is non-numeric."""
    return when(
        label.rlike(_DECIMAL_LABEL),
        regexp_extract(label, _DECIMAL_LABEL, 1).try_cast("int"),
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )
