"""Test the seeded permutation and the shard assignment derived from it."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.support import (
    create_documents,
    with_clashing_columns,
    create_documents_with_ids,
)
from tests.support import assert_plausible, collect_multiset


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    indices = np.arange(size)
    permutation = Permutation(size, seed=-5)
    positions = permutation.position_of(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.number_at(positions), indices)
    with pytest.raises(ValueError, match="Only the numbers"):
        permutation.position_of([size])


def test_positions_are_uniform_and_serially_uncorrelated():
    first_positions = (
        Permutation(20, seed).position_of([0])[0] for seed in range(2_000)
    )
    assert_plausible(first_positions, dict.fromkeys(range(20), 100))
    positions = Permutation(10**12).position_of(np.arange(10_000))
    assert abs(np.corrcoef(positions[:-1], positions[1:])[0, 1]) < 0.04


def test_shards_match_permutation_and_are_balanced_contiguous_and_deterministic(
    spark, tmp_path
):
    docs_df = spark.range(1_000).selectExpr("id * id AS doc_id")
    sharded_df = assign_shards(docs_df, 24, seed=3)
    positions = Permutation(1_000, 3).position_of(np.arange(1_000))
    assert collect_multiset(sharded_df) == collect_multiset(
        (n * n, n, p % 24, p // 24) for n, p in enumerate(positions)
    )
    assert set(Counter(positions % 24).values()) == {41, 42}
    assert collect_multiset(
        assign_shards(docs_df.repartition(5), 24, seed=3)
    ) == collect_multiset(sharded_df)

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=7").glob("*.parquet"))
    assert [
        slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()
    ] == list(range(42))


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "x" * 2_000_000),
        (3, "a"),
        (3, "b"),
        *[(4, "same")] * 95,
    ]
    docs_df = with_clashing_columns(
        create_documents_with_ids(spark, rows), "shard", "key", "position", "row"
    )
    sharded_df = assign_shards(docs_df, 7)
    assert collect_multiset(sharded_df.select("shard", "slot")) == collect_multiset(
        (n % 7, n // 7) for n in range(100)
    )
    assert collect_multiset(
        sharded_df.drop("row_number", "shard", "slot")
    ) == collect_multiset(docs_df.drop("shard"))
    assert collect_multiset(
        assign_shards(docs_df.repartition(3), 7)
    ) == collect_multiset(sharded_df)
    assert assign_shards(create_documents(spark, []), 7).count() == 0
