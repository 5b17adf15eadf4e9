"""Tests for running aggregates and top-N per group against plain Python reference results."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count_if, desc, least, lit, spark_partition_id

from starmart.operators.ordering import (
    top_n_per_group,
    running_max,
    running_count,
    running_min,
    total,
    with_running_aggregates,
)
from tests.support import collect_multiset, create_dataframe, get_physical_plan

SCHEMA = "owner string, at timestamp_ntz, id int, value int"


def generate_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    owners = (
        ["hot"] * 20
        + ["", 'quo"te', "😀", "line\nbreak"]
        + [f"o{n}" for n in range(30)]
    )
    return [
        (
            rng.choice(owners),
            datetime(2025, 3, 30, 2) + timedelta(microseconds=rng.randrange(3_000)),
            row_id,
            rng.choice([None, rng.randint(-50, 50)]),
        )
        for row_id in range(count)
    ]


@pytest.mark.parametrize("count", [0, 1, 9, 1_500])
@pytest.mark.parametrize("group", [["owner"], []], ids=["grouped", "whole table"])
def test_running_aggregates_match_sequential_reference(spark, group, count):
    rows = generate_skewed_rows(count)
    value_col = col("value")
    result_df = with_running_aggregates(
        create_dataframe(spark, rows, SCHEMA).repartition(5),
        group,
        ["at", "id"],
        count=running_count(),
        sum=total(value_col),
        max=running_max(value_col),
        min=running_min(value_col),
    )

    expected = []
    sorted_rows = sorted(rows, key=lambda row: (row[: len(group)], row[1:3]))
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[: len(group)]):
        preceding_values = []
        for index, row in enumerate(group_rows):
            extrema = max(preceding_values, default=None), min(
                preceding_values, default=None
            )
            expected.append((*row, index, sum(preceding_values), *extrema))
            preceding_values += [] if row[3] is None else [row[3]]
    assert collect_multiset(result_df) == collect_multiset(expected)


def test_skewed_group_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(40_000).withColumn("owner", least(col("id"), lit(4_000)))
    numbered_df = with_running_aggregates(
        skewed_df, ["owner"], ["id"], earlier=running_count()
    )
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("earlier") >= 0)
    )
    assert max(count for _, count in partition_counts_df.collect()) < 40_000 * 0.35


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    rows = generate_skewed_rows(500)
    top_df = top_n_per_group(
        create_dataframe(spark, rows, SCHEMA).repartition(4), ["owner"], [desc("id")], 3
    )
    expected = [
        (*row, rank)
        for owner in {row[0] for row in rows}
        for rank, row in zip(
            (1, 2, 3), (row for row in reversed(rows) if row[0] == owner)
        )
    ]
    assert collect_multiset(top_df) == collect_multiset(expected)
    assert "row_number(), 3, Partial" in get_physical_plan(top_df)
