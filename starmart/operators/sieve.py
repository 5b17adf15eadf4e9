"""Bloom filter for dropping rows that cannot match before they reach a join."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starmart.sources.scratch import materialize

# Number of 64-bit words. Gives a false positive rate of about 2% with three million keys.
WORDS = 2**19


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter stored as a table of at most ``WORDS`` rows, so it can always be broadcast.

    It has no false negatives. More keys only let more rows through to the exact join.
    """

    key: str
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "Sieve":
        """Build a Bloom filter from the ``key`` column of ``rows``."""
        words = rows.groupBy(_word(key).alias("_word")).agg(
            bit_or(_bits(key)).alias("_bits")
        )
        return cls(key, materialize(words, "sieve"))

    def candidates(self, rows: DataFrame, also: Column | bool = False) -> DataFrame:
        """Return the rows whose key may be in the filter, plus any that satisfy ``also``.

        The result is materialized, or the optimizer would push a semi or anti join below the
        Bloom filter.
        """
        return materialize(self._sifted(rows, self._passes() | also), "candidates")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sifted(rows, ~self._passes())

    def _passes(self) -> Column:
        mask = _bits(self.key)
        return col("_bits").bitwiseAND(mask).eqNullSafe(mask)

    def _sifted(self, rows: DataFrame, condition: Column) -> DataFrame:
        joined = rows.join(
            broadcast(self.words), _word(self.key) == col("_word"), "left"
        )
        return joined.filter(condition).select(*rows.columns)


def _word(key: str) -> Column:
    return pmod(xxhash64(key), lit(WORDS))


def _bits(key: str) -> Column:
    """Return a bitmask for three bit positions taken from the high bits of the key's hash."""
    positions = (
        shiftright(xxhash64(key), n).bitwiseAND(63).cast("int") for n in (40, 46, 52)
    )
    one = lit(1).cast("bigint")
    first, second, third = (
        call_function("shiftleft", one, position) for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
