"""Bounded-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch."""
    # Hash each value first, because the sketch would otherwise skip empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), REGISTER_BITS)
