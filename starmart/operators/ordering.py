"""Skew-tolerant running aggregates, row numbers and top-N selection for groups of any size.

A plain window sorts each group in a single task, which fails on a hot key such as a large customer
or zone, and always on a global ranking. ``with_running_aggregates`` range-partitions the rows into
similarly sized blocks along the sort order and evaluates the window per block. When a group spans
several blocks, each block's result is combined with the aggregate of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)

from starmart.functions.measures import zero_if_null

ROWS_PER_BLOCK = 500_000
BLOCKS_PER_CORE = 4
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 8


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows, with a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, giving 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def running_count() -> RunningAggregate:
    """Count the preceding rows, giving a zero-based row number within the group."""
    return total(lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Take the maximum ``value`` over the preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Take the minimum ``value`` over the preceding rows, or null if there are none."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    known_rows: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per keyword argument, aggregated over the preceding rows in the group.

    ``group`` may be empty, and its columns must not contain nulls. ``order`` is ascending and must
    have no ties within a group. The data is shuffled once, but a few columns are scanned first to
    choose block boundaries, so materialize inputs that are expensive to compute. Passing the row
    count, or a slight overestimate, as ``known_rows`` saves one of these scans.
    """
    num_rows = df.count() if known_rows is None else known_rows
    is_split, block = _plan_blocks(df, group, order, num_rows)
    with_block = df.withColumn("_block", when(is_split, block).otherwise(0))

    # Only groups that contain a boundary span multiple blocks, so the broadcast table has at most
    # two rows per boundary regardless of input size.
    block_aggs = (
        with_block.filter(is_split)
        .groupBy(*group, "_block")
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    preceding_blocks = _preceding_window(group, ["_block"])
    prefix_aggs = block_aggs.select(
        *group,
        "_block",
        *(
            spec.aggregate(col(name)).over(preceding_blocks).alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ),
    )

    preceding_rows = _preceding_window([*group, "_block"], order)
    local_aggs = with_block.withColumns(
        {
            name: spec.aggregate(spec.value).over(preceding_rows)
            for name, spec in aggregates.items()
        }
    )
    return local_aggs.join(broadcast(prefix_aggs), [*group, "_block"], "left").select(
        *df.columns,
        *(
            spec.combine(col(f"_carried_{name}"), col(name)).alias(name)
            for name, spec in aggregates.items()
        ),
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based rank in ``place``.

    Each task applies the per-group limit before the shuffle, so hot keys do not cause skew. If
    ``group`` is empty, the whole table is treated as one group.
    """
    if not group:
        df = df.orderBy(*order).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _preceding_window(
    group: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _plan_blocks(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], num_rows: int
) -> tuple[Column, Column]:
    """Return expressions for whether a row's group is split into blocks and for its block index.

    Boundaries are evenly spaced over a bounded sample. They only affect how the work is
    distributed, never the result.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(
        max(num_rows // ROWS_PER_BLOCK, num_cores * BLOCKS_PER_CORE), MAX_BLOCKS
    )
    fraction = min(1.0, num_blocks * SAMPLES_PER_BLOCK / max(num_rows, 1))

    group_hash = f"xxhash64({', '.join(['0', *group])})"
    sort_key = struct(expr(group_hash).alias("_group"), *order)
    sample = df.sample(fraction, seed=0).select(sort_key.alias("position"))
    sorted_keys = sort_array(collect_list("position"))
    quantiles = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_BLOCK == 0
    )
    boundaries_df = sample.agg(F.slice(quantiles, 1, num_blocks).alias("cuts"))

    # Round-trip the boundaries as JSON to get one literal and avoid Python's time zone conversions.
    boundaries_json, boundary_groups = boundaries_df.select(
        to_json("cuts"), "cuts._group"
    ).first()
    boundaries = from_json(lit(boundaries_json), boundaries_df.schema["cuts"].dataType)
    is_split = expr(
        f"{group_hash} IN ({', '.join(map(str, boundary_groups)) or 'NULL'})"
    )
    return is_split, _count_boundaries_below(boundaries, len(boundary_groups), sort_key)


def _count_boundaries_below(
    boundaries: Column, num_boundaries: int, sort_key: Column
) -> Column:
    """Count the boundaries less than ``sort_key`` using binary search."""
    steps = [2**power for power in reversed(range(max(num_boundaries, 1).bit_length()))]

    def advance(acc: Column, step: Column) -> Column:
        is_below = try_element_at(boundaries, acc + step) < sort_key
        return when(is_below, acc + step).otherwise(acc)

    return F.aggregate(lit(steps), lit(0), advance)
