"""Reproducible exact-size sampling, which ``DataFrame.sample`` does not support."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright

from starmart.functions.draws import SeededRandom

BUCKET_BITS = 12
MAX_TOP_ROWS = 1_000


def chosen(rows: DataFrame, size: int, dice: SeededRandom, purpose: str) -> Column:
    """Return a predicate matching exactly ``size`` uniformly sampled rows, or all rows if fewer.

    Selects the rows with the smallest random values; ``dice.key`` must be unique. The cutoff is
    found without sorting or shuffling the rows: each histogram pass narrows it down to one of
    4,096 buckets, until a small top-k query can find the exact value.
    """
    if size <= 0:
        return lit(False)
    random_value = dice.bits(purpose)
    key = col(dice.key)
    candidates = rows.select(random_value.alias("draw"), key.alias("key"))

    for shift in range(64 - BUCKET_BITS, 0, -BUCKET_BITS):
        if size <= MAX_TOP_ROWS:
            break
        bucket = shiftright("draw", shift)
        for bucket_id, count in sorted(candidates.groupBy(bucket).count().collect()):
            if size <= count:
                candidates = candidates.filter(bucket == bucket_id)
                break
            size -= count
        else:
            return lit(True)

    smallest = candidates.orderBy("draw", "key").take(size)
    if not smallest:
        return lit(False)
    cutoff = smallest[-1]
    return (random_value < cutoff.draw) | (
        (random_value == cutoff.draw) & (key <= cutoff.key)
    )


def sample_exact(rows: DataFrame, size: int, dice: SeededRandom) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if fewer."""
    return rows.filter(chosen(rows, size, dice, "sample"))
