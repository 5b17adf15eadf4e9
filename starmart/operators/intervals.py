"""Sweep-line algorithms for time intervals.

Intervals are half-open, ``[start, end)`` with ``start < end``, so adjacent ones do not overlap.
The cost is independent of interval length, and no group has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from starmart.operators.ordering import running_max, total, with_running_aggregates
from starmart.sources.scratch import materialize, materialize_with_metric

INTERVALS_PER_PAGE = 32
PAGES_PER_CHUNK = 4_096
PAIRS_PER_TASK = 4_000_000


def count_active_at_starts(intervals: DataFrame, group: str) -> DataFrame:
    """Count the ``started`` and ``running`` intervals per group at each start ``instant``."""
    deltas = (
        intervals.select(group, _boundary_events())
        .groupBy(group, "instant")
        .agg(
            F.sum("is_start").alias("started"),
            F.sum(col("is_start") * 2 - 1).alias("change"),
        )
    )
    cumulative = with_running_aggregates(
        materialize(deltas, "load-changes"),
        [group],
        ["instant"],
        before=total(col("change")),
    )
    active = col("before") + col("change")
    return cumulative.filter("started > 0").select(
        group, "instant", "started", active.alias("running")
    )


def overlapping_pairs(intervals: DataFrame, group: str, key: str) -> DataFrame:
    """Return each overlapping pair within a group once, with the overlap's ``start`` and ``end``.

    ``first`` is the unique ``key`` of the interval that starts earlier (the smaller key on ties),
    and ``second`` is the other key. With a group's intervals numbered in that order, the later
    intervals overlapping a given one form a contiguous range, from the next number up to the count
    of starts before its end. This range join runs as an equi-join on small bins of numbers (pages),
    so the cost scales with the number of pairs found.
    """
    events = _filter_overlapping(intervals, group, key).select(
        group, key, "end", _boundary_events()
    )
    order = ["instant", "is_start", key]
    cumulative = with_running_aggregates(
        events, [group], order, starts=total(col("is_start"))
    )
    number = col("number")
    last = col("last_partner")
    numbered, num_pairs = materialize_with_metric(
        cumulative.groupBy(group, key, "end").agg(
            F.min("instant").alias("start"),
            F.min("starts").alias("number"),
            (F.max("starts") - 1).alias("last_partner"),
        ),
        "numbered-intervals",
        F.sum(last - number),
    )

    left = _with_pages(
        numbered.filter(last > number), number + 1, last, num_pairs
    ).select(
        group,
        "page",
        col(key).alias("first"),
        col("end").alias("first_end"),
        number,
        last,
    )
    right = numbered.select(
        group,
        _page_number(number),
        col(key).alias("second"),
        "start",
        "end",
        number.alias("partner"),
    )
    return (
        left.join(right, [group, "page"])
        .filter(col("partner").between(number + 1, last))
        .select(
            group, "first", "second", "start", least("first_end", "end").alias("end")
        )
    )


def _with_pages(
    rows: DataFrame, first: Column, last: Column, num_pairs: int
) -> DataFrame:
    """Explode each row into one row per ``page`` covering the numbers ``first`` through ``last``.

    One long interval can overlap most of its group, so its pages are spread across tasks in chunks.
    """
    chunk = col("chunk")
    chunks = sequence(_page_number(first), _page_number(last), lit(PAGES_PER_CHUNK))
    pages = sequence(chunk, least(chunk + PAGES_PER_CHUNK - 1, _page_number(last)))
    chunked = rows.withColumn("chunk", explode(chunks)).repartition(
        num_pairs // PAIRS_PER_TASK + 1
    )
    return chunked.withColumn("page", explode(pages))


def _page_number(number: Column) -> Column:
    return floor(number / INTERVALS_PER_PAGE).alias("page")


def _filter_overlapping(intervals: DataFrame, group: str, key: str) -> DataFrame:
    """Keep the intervals that overlap another (usually few), using a single sorted pass.

    An interval qualifies if it starts before an earlier one ends or ends after the next one starts.
    """
    current = struct("start", key, "end")
    start = col("start")
    cumulative = with_running_aggregates(
        intervals,
        [group],
        ["start", key],
        busy_until=running_max(col("end")),
        previous=running_max(current),
    )
    pair = array(current, when(col("previous.end") > start, col("previous")))
    overlapping = cumulative.filter(col("busy_until") > start).select(
        group, inline(pair)
    )
    return materialize(overlapping.dropna().distinct(), "overlapping-intervals")


def _boundary_events() -> Column:
    """Explode an interval into start and end events, with ``instant`` and ``is_start`` (1 or 0)."""
    start, end = (
        struct(col(boundary).alias("instant"), lit(is_start).alias("is_start"))
        for boundary, is_start in (("start", 1), ("end", 0))
    )
    return inline(array(start, end))
