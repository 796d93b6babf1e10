"""A keyed permutation of mixed-radix numbers, implemented with native Spark expressions.

Uses an alternating Feistel network (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002)
with SHA-256 as the round function. Every digit stays below its own radix, so any format that can be
encoded as mixed-radix digits is preserved without cycle walking.
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.llm.columns import let, named_struct

FEISTEL_ROUNDS = 10


def digit(value: Column, radix: Column | int) -> Column:
    """Build a struct for one mixed-radix digit, with ``value`` from 0 to ``radix`` - 1."""
    return named_struct(value=value.cast("int"), radix=F.lit(radix).cast("int"))


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher with a secret key. Set ``inverse`` to decrypt."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, domain: str, digits: Column) -> Column:
        """Return the permuted values of a :func:`digit` array. Each ``domain`` uses a separate permutation."""
        domain_key = hashlib.sha256(f"{domain}:{self.key}".encode()).hexdigest()
        rounds, sign = (
            (range(FEISTEL_ROUNDS)[::-1], -1)
            if self.inverse
            else (range(FEISTEL_ROUNDS), 1)
        )

        def apply_round(state: Column, round_index: Column) -> Column:
            """Shift the digits at even or odd positions, depending on the round, by a hash of the other half."""

            def shift_digit(digest: Column, current: Column, pos: Column) -> Column:
                shift = F.when(
                    pos % 2 == round_index % 2, F.xxhash64(digest, pos) % current.radix
                ).otherwise(0)
                return digit(
                    F.pmod(current.value + sign * shift, current.radix), current.radix
                )

            fixed_half = F.filter(
                state.value, lambda _, pos: pos % 2 != round_index % 2
            ).cast("array<string>")
            message = F.concat_ws(
                ",",
                F.lit(domain_key),
                round_index.cast("string"),
                F.size(state).cast("string"),
                fixed_half,
            )
            return let(
                F.sha2(message, 256),
                lambda digest: F.transform(
                    state, lambda d, i: shift_digit(digest, d, i)
                ),
            )

        initial_state = digits.cast("array<struct<value: int, radix: int>>")
        return F.aggregate(
            F.sequence(F.lit(rounds[0]), F.lit(rounds[-1])), initial_state, apply_round
        ).value
