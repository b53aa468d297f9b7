"""A keyed, format-preserving permutation implemented as a Spark SQL expression."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from fleetlens.llm.expressions import let

_ROUNDS = 10


class FeistelNetwork:
    """An alternating Feistel network over mixed-radix digits.

    The digits are split into halves by even and odd position. Each round adds a keyed hash of one half to the other.
    Rounds are invertible, so pseudonyms never collide. Every digit stays below its radix, so the output is always
    valid and no cycle walking is needed. Set `backwards` for the inverse permutation.
    """

    def __init__(self, secret: str, backwards: bool = False):
        if not secret:
            raise ValueError("Pseudonyms need a secret")
        self._key = "feistel-key-" + hashlib.sha256(secret.encode()).hexdigest()
        self._direction = -1 if backwards else 1

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Map `digits` to its pseudonym, an integer array. Each `tweak` selects a different permutation."""

        def apply_round(state: Column, round_no: Column, radix: Column) -> Column:
            def is_active(position: Column) -> Column:
                return (position + round_no) % 2 == 0

            def shift_digits(digest: Column) -> Column:
                def get_shift(position: Column) -> Column:
                    return when(
                        is_active(position),
                        pmod(xxhash64(digest, position), radix[position]),
                    ).otherwise(0)

                return transform(
                    state,
                    lambda digit, i: pmod(
                        digit + self._direction * get_shift(i), radix[i]
                    ),
                )

            inactive_half = F.filter(
                state, lambda _, position: ~is_active(position)
            ).cast("array<string>")
            message = concat_ws(
                "|", lit(self._key), tweak, size(state), round_no, inactive_half
            )
            return let(sha2(message, 256), shift_digits)

        rounds = lit(list(range(_ROUNDS))[:: self._direction])
        initial_state = digits.cast("array<bigint>")
        return let(
            radices,
            lambda radix: aggregate(
                rounds, initial_state, lambda state, i: apply_round(state, i, radix)
            ),
        )
