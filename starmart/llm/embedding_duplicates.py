"""Find near-duplicate embeddings by joining on spherical-cap filters and verifying exact cosines.

Identical vectors are deduplicated into one *node*. Nodes within half the threshold angle of a
common centre form a *ball*. By the triangle inequality they are all linked, so their links are
counted without pairwise comparison. All other pairs in a cap are compared in tiles.
"""

from collections.abc import Iterable, Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from starmart.llm.arrays import list_array, list_values
from starmart.llm.cap_filters import SphericalCapFilters, Decoder
from starmart.llm.frames import id_column
from starmart.llm.tiles import (
    TILE_KEYS,
    to_adjacency_matrix,
    deal_into_tiles,
    content_digest,
    map_groups,
    shares_earlier_bucket,
    random_node_id,
    drop_singleton_buckets,
    split_tile_blocks,
    component_min_ids,
    min_reachable_nodes,
)
from starmart.sources.scratch import materialize, stores_result

_VECTORS_PER_BATCH = 512
_EPSILON = 1e-9


@stores_result
def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    filters: SphericalCapFilters = SphericalCapFilters(),
    block_rows: int = 1024,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors are linked if they share a filter and their double-precision cosine similarity is at
    least ``threshold``. The default filters have over 99% recall at exactly 0.95 and find nearly
    all closer pairs, regardless of table size. Each connected component is identified by its
    smallest id, and that vector is kept.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite element, has no links.
    Vectors of different dimensions are never linked. Duplicate rows link to each other. A component
    id is null only if the component has no non-null id. ``block_rows`` bounds per-task memory.
    """
    vector = col("embedding")
    if dict(embeddings.select(vector).dtypes)["embedding"] != "array<float>":
        vector = vector.cast("array<double>")
    rows = embeddings.select(
        id_column("vec_id"),
        vector.alias("vector"),
        content_digest(vector).alias("digest"),
    )
    is_valid = _is_finite_nonzero(col("vector"))

    distinct_vectors = (
        rows.filter(is_valid)
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    nodes = _with_filters(distinct_vectors, filters).withColumn(
        "node", random_node_id()
    )
    nodes = materialize(nodes, "vectors")
    members = drop_singleton_buckets(
        nodes.select("node", explode("filters").alias("bucket"))
    )
    balls = materialize(_assign_balls(members, nodes, threshold), "balls")
    labelled_members = members.join(balls.select("node", "label"), "node")
    cross_ball_links = _links_across_balls(
        deal_into_tiles(labelled_members, block_rows), nodes, threshold
    )
    links = materialize(
        _links_within_balls(balls).unionByName(cross_ball_links), "links"
    )

    link_counts = links.groupBy(col("source").alias("node")).agg(
        F.sum("found").alias("found")
    )
    components = (
        nodes.join(link_counts, "node", "left")
        .join(component_min_ids(nodes, links), "node", "left")
        .select(
            "digest",
            (zeroifnull("found") + col("copies") - 1).alias("n_links"),
            coalesce("smallest_id", "first_id").alias("component_id"),
        )
    )
    valid_rows = rows.filter(is_valid).join(components, "digest")
    invalid_rows = rows.filter(~is_valid).select(
        "vec_id", lit(0), col("vec_id").alias("own")
    )
    return (
        valid_rows.select("vec_id", "n_links", "component_id")
        .union(invalid_rows)
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = list_values(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    # Rescale first to avoid overflow and underflow when the elements are squared.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_filters(vectors: DataFrame, filters: SphericalCapFilters) -> DataFrame:
    def append_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoders = {}
        for batch in batches:
            _, dimensions = list_values(batch["vector"])
            for dimension in np.unique(dimensions).tolist():
                if dimension not in decoders:
                    decoders = {dimension: Decoder(filters, dimension)}
                dimension_batch = batch.filter(dimensions == dimension)
                for start in range(0, len(dimension_batch), _VECTORS_PER_BATCH):
                    chunk = dimension_batch.slice(start, _VECTORS_PER_BATCH)
                    rows, filter_ids = decoders[dimension].filters_of(
                        _normalize_vectors(chunk["vector"])
                    )
                    row_filters = list_array(
                        filter_ids[np.argsort(rows, kind="stable")], np.bincount(rows)
                    )
                    yield chunk.append_column("filters", row_filters)

    schema = vectors.withColumn("filters", lit(None).cast("array<long>")).schema
    return vectors.mapInArrow(append_filters, schema)


def _assign_balls(members: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Return each ``node`` that shares a cap, with its ``copies`` and its ball centre as ``label``.

    The centre is the lowest node id across its caps if close enough, otherwise the node itself.
    """

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    norm_product = F.sqrt(dot("vector", "vector") * dot("centre", "centre"))
    half_angle_cosine = sqrt((1 + threshold) / 2) + _EPSILON
    is_close = try_divide(dot("vector", "centre"), norm_product).between(
        half_angle_cosine, 2
    )
    return (
        members.groupBy("node")
        .agg(F.min("first_node").alias("leader"))
        .join(nodes, "node")
        .join(nodes.select("node", "vector").toDF("leader", "centre"), "leader")
        .withColumn("label", when(is_close, col("leader")).otherwise(col("node")))
        .select("node", "copies", "label")
    )


def _links_within_balls(balls: DataFrame) -> DataFrame:
    """Link each ``source`` to its centre (``target``); ``found`` counts the ball's other vectors."""
    sizes = materialize(
        balls.groupBy("label").agg(F.sum("copies").alias("vectors")), "ball-sizes"
    )
    return balls.join(sizes, "label").selectExpr(
        "node AS source", "label AS target", "vectors - copies AS found"
    )


def _links_across_balls(
    tile_members: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Find the cross-ball links in each tile, with the same schema as ``_links_within_balls``."""

    def verify_pairs(tile: pa.Table) -> dict:
        vectors, (left, right) = _normalize_vectors(tile["vector"]), split_tile_blocks(
            tile
        )
        labels = tile["label"].to_numpy()
        is_close = (vectors[left] @ vectors[right].T >= threshold) & (
            labels[left, None] != labels[right]
        )
        adjacency = to_adjacency_matrix(len(tile), left, right, is_close)
        if adjacency.any():
            adjacency &= ~shares_earlier_bucket(tile, "filters")
        node_ids = tile["node"].to_numpy()
        is_linked = adjacency.any(axis=1)
        return {
            "source": node_ids[is_linked],
            "target": min_reachable_nodes(adjacency, node_ids)[is_linked],
            "found": adjacency[is_linked] @ tile["copies"].to_numpy(),
        }

    tile_vectors = tile_members.join(
        nodes.select("node", "copies", "vector", "filters"), "node"
    )
    return map_groups(
        tile_vectors, TILE_KEYS, verify_pairs, "source long, target long, found long"
    )
