"""Heavy-hitter detection with a fixed-size sketch, for keys whose cardinality is too high for exact counts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    from_json,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
)

# The frequent-items sketch's count error is at most this factor * total rows / items tracked.
_ERROR_FACTOR = 3.5

# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return each `value` found in at least `min_share` of the rows, with its estimated `n_rows`.

    `value` must be non-null. There are no false negatives, no value below `min_share` / 2 is reported, and the
    estimation error is under `min_share` / 4 of the total row count. The result therefore has at most
    2 / `min_share` rows. This takes one pass, and the shuffle size doesn't grow with cardinality.
    """
    tolerance = min_share / 4
    max_items_tracked = lit(math.ceil(_ERROR_FACTOR / tolerance))
    max_results = lit(math.ceil(2 / min_share))

    sketches = df.groupBy(pmod(spark_partition_id(), _MERGE_GROUPS)).agg(
        count("*").alias("total"),
        call_function("approx_top_k_accumulate", value, max_items_tracked).alias(
            "sketch"
        ),
    )
    # Without a grouping key, an empty partition would emit an untyped sketch, which Spark can't merge.
    merged = sketches.groupBy(lit("all")).agg(
        F.sum("total").alias("total"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    candidates = call_function("approx_top_k_estimate", col("sketch"), max_results)
    return (
        merged.select("total", inline(candidates).alias("value", "n_rows"))
        .filter(col("n_rows") >= (min_share - tolerance) * col("total"))
        .drop("total")
    )


def frequent_combinations(
    df: DataFrame, keys: Sequence[str], min_share: float, output_col: str
) -> DataFrame:
    """Apply `frequent_values` to a composite key, returning the estimated row count in `output_col`."""
    heavy_hitters = frequent_values(df, to_json(struct(*keys)), min_share)
    parsed = heavy_hitters.withColumn(
        "value", from_json("value", df.select(*keys).schema)
    )
    return parsed.select("value.*", col("n_rows").alias(output_col))
