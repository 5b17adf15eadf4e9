"""Pairwise comparison within hash buckets of any size, without emitting a row per pair.

A large bucket is split into blocks, and each pair of blocks forms a *tile* that one task compares
as a matrix. A tile emits one row per member, so per-task memory and output size are independent of
the bucket size. No member or pair is dropped.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.arrays import (
    list_values,
    counts_to_offsets,
    counts_to_row_indices,
    run_length_encode,
)
from starmart.operators.components import connected_components
from starmart.sources.scratch import materialize

TILE_KEYS = ("bucket", "low_block", "high_block")

_CELLS_PER_MATMUL = 2**21


def content_digest(value: Column) -> Column:
    """Return a 128-bit digest of ``value`` for grouping exact duplicates."""
    return substring(unhex(sha2(value.cast("string"), 256)), 1, 16)


def random_node_id() -> Column:
    """Return a unique, randomly ordered id per row. Materialize the rows to keep the ids stable."""
    return xxhash64(monotonically_increasing_id())


def drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep (``bucket``, ``node``) rows of multi-member buckets and add each one's ``first_node``."""
    multi_member_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("first_node"), count("*").alias("members"))
        .where("members > 1")
    )
    return materialize(
        entries.join(multi_member_buckets.drop("members"), "bucket"), "buckets"
    )


def deal_into_tiles(members: DataFrame, rows_per_block: int) -> DataFrame:
    """Assign each (``bucket``, ``node``, ``label``) row a ``block`` and replicate it per tile.

    Tiles are identified by ``TILE_KEYS``. Nodes with the same label need no comparison, so blocks
    of a bucket's most frequent label are paired only with the remaining blocks, and single-label
    buckets produce no tiles. Buckets with identical members are deduplicated to the smallest id.
    """
    buckets = (
        members.groupBy("bucket", "label")
        .agg(count("*").alias("rows"), bit_xor(xxhash64("node")).alias("roll"))
        .groupBy("bucket")
        .agg(
            F.sum("rows").alias("rows"),
            bit_xor("roll").alias("roll"),
            F.max(struct("rows", "label")).alias("common"),
        )
        .where("rows > common.rows")
        .groupBy("roll", "rows", "common")
        .agg(F.min("bucket").alias("bucket"))
    )
    is_split = col("rows") > rows_per_block
    common_rows = when(is_split, col("common.rows")).otherwise(0)
    common_blocks = ceil(common_rows / rows_per_block)
    mixed_blocks = ceil((col("rows") - common_rows) / rows_per_block)
    is_common = is_split & (col("label") == col("common.label"))
    block = when(is_common, mixed_blocks + pmod("node", common_blocks)).otherwise(
        pmod("node", mixed_blocks)
    )
    num_partners = mixed_blocks + when(is_common, 0).otherwise(common_blocks)
    return (
        members.join(buckets, "bucket")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select(
            "bucket",
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
            "block",
            "node",
            "label",
        )
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to each bounded-size group. It must return the ``schema`` columns by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def component_min_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its component's minimum ``first_id`` as ``smallest_id``."""
    linked = connected_components(links).join(nodes.select("node", "first_id"), "node")
    min_ids = linked.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    return linked.join(materialize(min_ids, "smallest"), "component").select(
        "node", "smallest_id"
    )


def split_tile_blocks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, identical if a block is paired with itself."""
    blocks = tile["block"].to_numpy()
    return tuple(
        np.flatnonzero(blocks == tile[key][0].as_py()) for key in TILE_KEYS[1:]
    )


def to_adjacency_matrix(
    size: int, low: np.ndarray, high: np.ndarray, is_linked: np.ndarray
) -> np.ndarray:
    """Build a symmetric adjacency matrix over a tile's rows from the links between its blocks."""
    adjacency = np.zeros((size, size), bool)
    adjacency[np.ix_(low, high)] = is_linked
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def shares_earlier_bucket(tile: pa.Table, buckets_col: str) -> np.ndarray:
    """Return a mask of the row pairs that share a bucket with a smaller id than the tile's.

    ``buckets_col`` lists all buckets of a row. Skipping the masked pairs ensures that every pair
    is counted exactly once.
    """
    buckets, counts = list_values(tile[buckets_col])
    is_earlier = buckets < tile["bucket"][0].as_py()
    counts = np.bincount(counts_to_row_indices(counts)[is_earlier], minlength=len(tile))
    return intersection_weights(buckets[is_earlier], np.ones(counts.sum()), counts) > 0


def min_reachable_nodes(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the smallest of ``nodes`` reachable from each row of a symmetric adjacency matrix."""
    min_nodes = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_nodes[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_nodes


def intersection_weights(
    elements: np.ndarray, weights: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the total weight of the shared elements for each pair of distinct rows.

    Elements must be unique within a row, and an element must have the same weight in every row.
    """
    order = np.argsort(elements)
    _, freqs = run_length_encode(elements[order])
    order = order[np.repeat(freqs > 1, freqs)]
    freqs = freqs[freqs > 1]
    rows = counts_to_row_indices(counts)[order]
    columns = counts_to_row_indices(freqs)
    sqrt_weights = np.sqrt(weights[order])

    shared_weights = np.zeros((len(counts), len(counts)))
    offsets = counts_to_offsets(freqs)
    chunk_width = _CELLS_PER_MATMUL // max(len(counts), 1)
    for start in range(0, len(freqs), chunk_width):
        end = min(start + chunk_width, len(freqs))
        cells = slice(offsets[start], offsets[end])
        incidence = np.zeros((len(counts), end - start))
        incidence[rows[cells], columns[cells] - start] = sqrt_weights[cells]
        shared_weights += incidence @ incidence.T
    return shared_weights
