"""A keyed permutation of mixed-radix numbers, as a native column expression.

It is an alternating Feistel network with place-wise addition, as in Bellare, Rogaway and Spies,
"The FFX Mode of Operation for Format-Preserving Encryption" (2010), with keyed SHA-256 as its round
function. It is not the standardized FF1 cipher.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    floor,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return transform(array(value), body)[0]


@dataclass(frozen=True)
class Cipher:
    """One permutation for each list of radices, or with ``inverse`` the one that undoes it."""

    key: str
    inverse: bool = False

    @classmethod
    def derived(cls, secret: str, purpose: str, inverse: bool = False) -> Self:
        """A cipher that is unrelated to those of the same secret for other purposes."""
        return cls(hashlib.sha256(f"{purpose}:{secret}".encode()).hexdigest(), inverse)

    def permute(self, digits: Column, radices: Column) -> Column:
        """Permute an array of whole numbers, each of which is and stays below its radix.

        Each round adds to every second place a keyed hash of the places in between.
        """
        first, last = (ROUNDS - 1, 0) if self.inverse else (0, ROUNDS - 1)

        def run(bases: Column) -> Column:
            def one_round(state: Column, number: Column) -> Column:
                other_half = F.filter(state, lambda _, place: (place + number) % 2 == 1)
                parts = (part.cast("string") for part in (number, bases, other_half))
                seed = sha2(concat_ws("|", lit(self.key), *parts), 256)
                return let(
                    seed, lambda seed: self._shift_half(state, number, seed, bases)
                )

            rounds = sequence(lit(first), lit(last))
            return aggregate(rounds, digits.cast("array<bigint>"), one_round)

        return let(radices, run)

    def permute_below(self, number: Column, size: int) -> Column:
        """Permute the numbers below a small ``size``, by walking cycles in a larger square."""
        width = round(size**0.5)
        height = -(-size // width)

        def step(value: Column) -> Column:
            pair = array(floor(value / width), value % width)
            return let(
                self.permute(pair, lit([height, width])),
                lambda to: to[0] * width + to[1],
            )

        # One step more than there are numbers outside the range always gets back into it.
        steps = sequence(lit(0), lit(width * height - size))
        return aggregate(
            steps,
            number.cast("bigint"),
            lambda value, done: when((done > 0) & (value < size), value).otherwise(
                step(value)
            ),
        )

    def _shift_half(
        self, state: Column, number: Column, seed: Column, radices: Column
    ) -> Column:
        def shift(digit: Column, place: Column) -> Column:
            hashed = sha2(concat(seed, place.cast("string")), 256)
            amount = conv(substring(hashed, 1, 12), 16, 10).cast("bigint")
            shifted = pmod(
                digit - amount if self.inverse else digit + amount, radices[place]
            )
            return when((place + number) % 2 == 0, shifted).otherwise(digit)

        return transform(state, shift)
