"""Deterministic, hash-based random value generation."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    get,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from starmart.functions.dates import date_literal

DEFAULT_SEED = 42


@dataclass(frozen=True)
class SeededRandom:
    """Generate pseudorandom values by hashing a seed, a row key and a salt.

    Unlike ``rand(seed)``, the values do not depend on partitioning or row order, so a task that
    is retried after executor loss produces the same values. Different salts produce independent
    values.
    """

    key: str
    seed: int = DEFAULT_SEED

    def bits(self, salt: str) -> Column:
        """Sample a signed 64-bit integer uniformly."""
        return xxhash64(self.key, lit(f"{self.seed}:{salt}"))

    def below(self, salt: str, limit: Column | int) -> Column:
        """Sample an integer uniformly from ``[0, limit)``."""
        return pmod(self.bits(salt), limit)

    def between(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer uniformly from ``[low, high]``."""
        return self.below(salt, high - low + 1) + low

    def day(self, salt: str, start: date, end: date) -> Column:
        """Sample a date uniformly from ``[start, end)``."""
        offset = self.below(salt, (end - start).days).cast("int")
        return date_add(date_literal(start), offset)

    def one_of(self, salt: str, values: Column) -> Column:
        """Sample an element uniformly from a non-empty array."""
        return get(values, self.below(salt, size(values)).cast("int"))

    def weighted(self, salt: str, weights: Mapping[str | int, int]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        sample = self.below(salt, sum(weights.values()))
        bounds = zip(weights, accumulate(weights.values()))
        return coalesce(*(when(sample < bound, value) for value, bound in bounds))
