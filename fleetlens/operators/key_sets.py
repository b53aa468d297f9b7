"""Semi- and anti-joins of a large table against a key set that is selective but may be too large to broadcast."""

import math
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from fleetlens.operators.filters import filter_not_null
from fleetlens.operators.joins import Lookup
from fleetlens.operators.reuse import checkpoint

# A key sets one bit in each 64-bit word of its block. At this load, the false positive rate is about 1 in 200.
_WORDS = tuple(f"_word_{i}" for i in range(8))
_KEYS_PER_BLOCK = 44

# The blocks are broadcast, so they are capped at 48 MiB. Overfilling them only sends more rows to the exact join.
_MAX_BLOCKS = 2**19


class KeySet:
    """The distinct non-null values of the `key` column in `df`.

    A set within the broadcast threshold is broadcast. For a larger set, a broadcast Bloom filter rules out most
    non-matching rows without a shuffle. The remaining rows are shuffle-joined to the set, so results are always exact.
    """

    def __init__(self, df: DataFrame, key: str):
        self._key = key
        self._lookup = Lookup(filter_not_null(df, key).select(key).distinct(), [key])

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. `df` may be scanned more than once."""
        candidates = df if self._lookup.fits_broadcast else self._sift(df)[0]
        return self._lookup.join(candidates, "left_semi").select(*df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set. `df` may be scanned more than once."""
        if self._lookup.fits_broadcast:
            return self._lookup.join(df, "left_anti").select(*df.columns)
        candidates, unmatched = self._sift(df)
        return unmatched.unionByName(self._lookup.join(candidates, "left_anti"))

    def _sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches using the Bloom filter."""
        joined = df.join(
            broadcast(self._blocks), self._block_no() == col("_block"), "left"
        )
        bits_set = (
            col(word).bitwiseAND(mask) != 0 for word, mask in self._bits().items()
        )
        might_contain = reduce(and_, bits_set, isnotnull(self._key)).eqNullSafe(True)
        return joined.filter(might_contain).select(*df.columns), joined.filter(
            ~might_contain
        ).select(*df.columns)

    @cached_property
    def _blocks(self) -> DataFrame:
        words = (bit_or(mask).alias(word) for word, mask in self._bits().items())
        return checkpoint(
            self._lookup.table.groupBy(self._block_no().alias("_block")).agg(*words)
        )

    @cached_property
    def _n_blocks(self) -> int:
        return min(
            max(math.ceil(self._lookup.table.count() / _KEYS_PER_BLOCK), 1), _MAX_BLOCKS
        )

    def _block_no(self) -> Column:
        return pmod(self._hash(), self._n_blocks)

    def _bits(self) -> dict[str, Column]:
        offsets = (
            shiftright(xxhash64(self._hash()), 6 * i).bitwiseAND(63)
            for i in range(len(_WORDS))
        )
        one = lit(1).cast("bigint")
        return {
            word: call_function("shiftleft", one, offset.cast("int"))
            for word, offset in zip(_WORDS, offsets)
        }

    def _hash(self) -> Column:
        return xxhash64(
            col(self._key).try_cast(self._lookup.table.schema[self._key].dataType)
        )
