"""Top-k and ranking operators. Include a tie-breaker in every ordering so results don't depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetlens.operators.reuse import checkpoint

Order = Sequence[str | Column]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows with their rank in `place`. Each task emits at most `k` rows; only `k` are ranked."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    k: int,
    *,
    dense: bool = False,
    out: str = "place"
) -> DataFrame:
    """Return the top `k` rows per group or, if `dense` is set, all rows with a dense rank of at most `k`.

    Spark also applies the rank limit before the shuffle, so large groups are pruned on the map side.
    """
    rank = dense_rank() if dense else F.row_number()
    return df.withColumn(
        out, rank.over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(col(out) <= k)


def restrict_to_top(df: DataFrame, key: str, score: Column, k: int) -> DataFrame:
    """Keep the rows of the `k` keys with the highest aggregate `score`, breaking ties by ascending key.

    A null key is ranked but matches no rows; filter it out first if it shouldn't count towards `k`.
    """
    top_keys = (
        df.groupBy(key).agg(score.alias("_score")).orderBy(desc("_score"), key).limit(k)
    )
    # A semi-join would be pushed below an aggregate in `df`, and both sides would then scan its source.
    return df.join(broadcast(top_keys.select(key)), key)


def with_global_row_number(df: DataFrame, order_by: Order) -> DataFrame:
    """Add `place`, a 1-based row number in the given order, without moving all rows to a single partition.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding ones.
    Only the offset table, with one row per partition, is collected and broadcast.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    last_row_number = F.sum("_rows").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (last_row_number - col("_last")).alias("_shift")
    )
    row_number = (col("_serial") + col("_shift")).cast("int")
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, row_number.alias("place")
    )
