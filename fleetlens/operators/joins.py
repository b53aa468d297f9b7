"""Broadcast and salted joins between a large, skewed table and a derived table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructType

from fleetlens.operators.reuse import checkpoint, checkpoint_and_measure
from fleetlens.operators.sketches import frequent_values

BROADCAST_BYTES_SETTING = "spark.fleetlens.lookup.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.fleetlens.lookup.hotKeyRows"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
DEFAULT_HOT_KEY_ROWS = 1_000_000

# The list of salted keys is broadcast, so it is limited to this many of the most frequent keys. Milder skew is
# left to adaptive query execution.
_MAX_HOT_KEYS = 20_000


class Lookup:
    """A lookup table with at most one row per key, materialized and sized before it is joined.

    Spark can't estimate the size of an aggregate, so by default it would shuffle the large side first. A lookup
    within the broadcast threshold is broadcast instead, which avoids that shuffle. A larger one uses a shuffle
    join, with the large side's hot keys salted to spread each across multiple tasks. Both strategies return the
    same rows.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        conf = table.sparkSession.conf
        broadcast_bytes = int(
            conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self.keys = list(keys)
        self.table, metrics = checkpoint_and_measure(
            table, bytes=F.sum(estimate_row_bytes(table.schema))
        )
        self.fits_broadcast = (metrics["bytes"] or 0) <= broadcast_bytes

    def join(
        self, df: DataFrame, how: str = "inner", counted_in: str | None = None
    ) -> DataFrame:
        """Join `df` to the lookup; `how` is 'inner', 'left', 'left_semi' or 'left_anti'.

        Detecting hot keys requires an extra scan of `df`. If the lookup already holds every frequent key with its
        row count, pass the name of the count column as `counted_in` to skip that scan.
        """
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how, counted_in)


def salted_join(
    large_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Run `Lookup.join` as a salted shuffle join, for a `lookup_df` that grows with `large_df`.

    Each hot key gets salt buckets in proportion to its row count, and its `lookup_df` row is replicated to each.
    The salt is derived from the input partition ID, so even identical rows are spread out and a retried task
    assigns the same salts. If there are no hot keys, the salt is omitted to avoid shuffling and sorting by it.
    """
    hot_key_rows = int(
        large_df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    key_hash = xxhash64(
        *(col(key).try_cast(lookup_df.schema[key].dataType) for key in keys)
    )
    if counted_in is None:
        top_keys = frequent_values(large_df, key_hash, 2 / _MAX_HOT_KEYS)
    else:
        skewed_keys = lookup_df.filter(col(counted_in) > hot_key_rows)
        key_counts = skewed_keys.groupBy(key_hash.alias("value")).agg(
            F.sum(counted_in).alias("n_rows")
        )
        top_keys = key_counts.orderBy(desc("n_rows")).limit(_MAX_HOT_KEYS)
    salts_needed = ceil(col("n_rows") / hot_key_rows).alias("_salts")
    hot_keys = checkpoint(
        top_keys.select(col("value").alias("_hash"), salts_needed).filter(
            col("_salts") > 1
        )
    )
    if hot_keys.isEmpty():
        return large_df.join(lookup_df.hint("merge"), list(keys), how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_keys), key_hash == col("_hash"), "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    n_salts = coalesce("_salts", lit(1))
    salted_df = with_salt(large_df, pmod(spark_partition_id(), n_salts))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in a hash table or sort: entry overhead, a slot per column, and variable-length data."""
    fixed_bytes = lit(24 + 8 * len(schema)).cast("bigint")
    non_numeric_cols = (
        field.name for field in schema if not isinstance(field.dataType, NumericType)
    )
    return sum(
        (
            zeroifnull(octet_length(col(name).cast("string")))
            for name in non_numeric_cols
        ),
        fixed_bytes,
    )
