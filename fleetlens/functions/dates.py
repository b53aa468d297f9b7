"""Truncate timezone-naive timestamps to calendar periods.

Values are cast to dates and then truncated, because `date_trunc` would convert through the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(col(timestamp).cast("date"), "month")


def week_start(timestamp: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(col(timestamp).cast("date"), "week")
