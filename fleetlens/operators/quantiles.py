"""Exact quantiles of an integer column, without collecting a group's values into a single buffer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, shiftright, struct, when

from fleetlens.operators.aggregates import sum_by

_BAND_BITS = 16


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with each named quantile of `value_col`, using linear interpolation.

    `counts` holds non-null values with their frequencies in `count_col`. Spark's `percentile` would keep all of a
    group's distinct values in one buffer. Here the cumulative count is computed in two stages, across and within
    buckets of 65,536 consecutive integers, so for 32-bit values no window partition exceeds that many rows.
    """
    histogram = sum_by(counts, [struct(*keys).alias("_group"), value_col], count_col)
    histogram = histogram.withColumn("_band", shiftright(value_col, _BAND_BITS))

    group_window = Window.partitionBy("_group")
    buckets = sum_by(histogram, ["_group", "_band"], count_col).select(
        "_group",
        "_band",
        (F.sum(count_col).over(group_window.orderBy("_band")) - col(count_col)).alias(
            "_below_band"
        ),
        F.sum(count_col).over(group_window).alias("_total"),
    )
    running_count = F.sum(count_col).over(
        Window.partitionBy("_group", "_band").orderBy(value_col)
    )
    ranked = histogram.join(buckets, ["_group", "_band"]).withColumn(
        "_up_to", col("_below_band") + running_count
    )

    def quantile(probability: float) -> Column:
        position = (col("_total") - 1) * float(probability)
        lower = F.min(when(col("_up_to") > floor(position), col(value_col))).cast(
            "double"
        )
        upper = F.min(when(col("_up_to") > ceil(position), col(value_col))).cast(
            "double"
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    quantile_exprs = (
        quantile(probability).alias(name) for name, probability in quantiles.items()
    )
    return ranked.groupBy("_group").agg(*quantile_exprs).select("_group.*", *quantiles)
