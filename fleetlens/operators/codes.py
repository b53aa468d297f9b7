"""Dictionary encoding that replaces repeated strings with integer codes during shuffles and aggregations."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id

from fleetlens.operators.filters import filter_not_null
from fleetlens.operators.joins import Lookup
from fleetlens.session import run_together


class Codebook:
    """A mapping from each distinct value of `column` in `df` to a unique integer code. Nulls are preserved."""

    def __init__(self, df: DataFrame, column: str):
        values = filter_not_null(df, column).select(column).distinct()
        self._column = column
        self._codes = Lookup(
            values.withColumn("_code", monotonically_increasing_id()), [column]
        )
        self.fits_broadcast = self._codes.fits_broadcast

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace values with their codes. The rows must come from the DataFrame used to build the codebook."""
        return (
            self._codes.join(df, "left")
            .withColumn(self._column, col("_code"))
            .select(*df.columns)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace codes with their original values."""
        values = self._codes.table.toDF("_value", self._column)
        decoded = df.join(
            broadcast(values) if self.fits_broadcast else values, self._column, "left"
        )
        return decoded.withColumn(self._column, col("_value")).select(*df.columns)


def build_codebooks(df: DataFrame, columns: Sequence[str]) -> list[Codebook]:
    """Build one `Codebook` per column, each from a single-column scan."""
    return run_together(
        df.sparkSession, [partial(Codebook, df, name) for name in columns]
    )
