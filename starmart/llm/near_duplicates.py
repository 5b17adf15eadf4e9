"""Cluster near-duplicate documents using DartMinHash LSH and exact verification.

Exact duplicates are collapsed into one *node*. Nodes whose signatures match in an entire band are
candidates, and are verified in two passes that never materialise all pairs in a bucket:

1. Each node's ``leader`` is the first node that it shares any bucket with. Nodes with the same
   leader are compared exactly, in size-bounded groups (the ``party`` column) that each include the
   leader. This links a cluster of near duplicates of any size with a single shuffle of its texts.
2. In buckets whose members are not yet all linked, signatures are compared in tiles. Nodes that may
   have a match in another group are compared exactly with that group's candidates. Where a common
   passage creates an oversized bucket, nodes with too much unique text to match are pruned first.
"""

from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    first,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    xxhash64,
)

from starmart.llm.arrays import binary_array, binary_values, list_array
from starmart.llm.darts import ShingleSets
from starmart.llm.frames import (
    select_id_and_text,
    id_column,
    split_batches,
    materialize_for_join,
    map_text_batches,
    text_column,
)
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
from starmart.sources.scratch import materialize, materialize_with_metric, stores_result

_BYTES_PER_VALUE = 2
# Fixed per-text overhead when sizing comparison groups, which bounds the texts per group.
_BYTES_PER_TEXT = 4096
# Signature similarity may fall at most this many standard errors below the threshold.
_STANDARD_ERRORS = 4.5
_EPSILON = 1e-10


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and partitioning settings for near-duplicate detection.

    With the default bands, the false negative rate is about 1 in 15,000 at the threshold and 1 in
    two million at a similarity of 0.85. ``party_bytes`` and ``block_rows`` only bound task memory.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    values_per_band: int = 5
    party_bytes: int = 4 * 1024**2
    block_rows: int = 512


@stores_result
def near_duplicate_classes(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id``, ``kept`` flag and text ``digest``.

    A class is a connected component of pairs at or above the threshold; pairs below it are never
    linked directly. Its id is its smallest ``doc_id``, and that document is kept. Null, empty and
    blank texts form one class. A text shorter than a shingle only matches the same words. Duplicate
    rows get the same result. A class id is null only if the class has no non-null ids.
    """
    texts = select_id_and_text(documents).withColumn(
        "digest", content_digest(col("text"))
    )
    signatures = materialize(_compute_signatures(texts, settings), "signatures")
    nodes = materialize(
        signatures.groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            *(first(c).alias(c) for c in signatures.columns[2:])
        )
        .withColumn("node", random_node_id()),
        "nodes",
    )
    members = drop_singleton_buckets(
        nodes.select("node", explode(_lsh_buckets(settings)).alias("bucket"))
    )

    assignments = materialize(
        _initial_group_assignments(members, nodes, settings), "seats"
    )
    links = _exact_links(assignments.drop("is_home"), nodes, texts, settings)
    labels = links.groupBy(col("source").alias("node")).agg(
        F.min("target").alias("label")
    )
    labelled_members = members.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    candidates = _prune_unmatchable_nodes(labelled_members, nodes, texts, settings)
    remaining_assignments = _remaining_group_assignments(
        candidates, nodes, assignments.filter("is_home"), settings
    )
    links = links.union(_exact_links(remaining_assignments, nodes, texts, settings))

    classes = nodes.join(component_min_ids(nodes, links), "node", "left").select(
        "digest", coalesce("smallest_id", "first_id").alias("class_id")
    )
    is_representative = col("doc_id").eqNullSafe(col("class_id"))
    return signatures.join(classes, "digest").select(
        "doc_id", "class_id", is_representative.alias("kept"), "digest"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each class's representative document with all its columns, dropping duplicate rows."""
    dedup_status = (
        near_duplicate_classes(documents, settings)
        .groupBy("doc_id", "digest", "kept")
        .agg(F.count("*").alias("rows"))
    )
    keyed_rows = documents.select(
        struct("*").alias("row"),
        id_column("doc_id"),
        content_digest(text_column("text")).alias("digest"),
    )
    duplicate_keys, _ = materialize_for_join(
        dedup_status.filter("NOT kept OR rows > 1"), "surplus"
    )
    unique_rows = _join_on_document(keyed_rows, duplicate_keys, "left_anti")
    repeated_representatives, count = materialize_for_join(
        duplicate_keys.filter("kept"), "repeated"
    )
    if count:
        deduplicated = _join_on_document(
            keyed_rows, repeated_representatives, "left_semi"
        ).dropDuplicates(["doc_id", "digest"])
        unique_rows = unique_rows.union(deduplicated)
    return unique_rows.select("row.*")


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    num_hashes = settings.bands * settings.values_per_band
    shingle_size = settings.shingle_words

    def add_signatures(batches):
        for batch in split_batches(batches):
            signatures = ShingleSets.of(batch["text"], shingle_size).signatures(
                num_hashes
            )
            offsets = np.arange(len(batch) + 1) * num_hashes * _BYTES_PER_VALUE
            signature_batch = batch.append_column(
                "signature", binary_array(signatures, offsets)
            )
            yield signature_batch.drop_columns("text")

    texts_with_size = texts.withColumn("bytes", octet_length("text"))
    return texts_with_size.mapInArrow(
        add_signatures, "doc_id long, digest binary, bytes int, signature binary"
    )


def _lsh_buckets(settings: MinHashSettings) -> Column:
    band_bytes = settings.values_per_band * _BYTES_PER_VALUE
    bands = (
        substring("signature", 1 + band * band_bytes, band_bytes)
        for band in range(settings.bands)
    )
    return array(*(xxhash64(lit(index), band) for index, band in enumerate(bands)))


def _initial_group_assignments(
    members: DataFrame, nodes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign each node a primary group (``party``, ``is_home``) and add each group's leader."""
    node_leaders = (
        members.groupBy("node")
        .agg(F.min("first_node").alias("leader"))
        .join(nodes.select("node", "bytes"), "node")
    )
    num_groups = ceil(
        F.sum(col("bytes").cast("long") + _BYTES_PER_TEXT) / settings.party_bytes
    )
    group_counts = materialize(
        node_leaders.groupBy("leader").agg(num_groups.alias("parties")), "parties"
    )
    assigned_nodes = node_leaders.join(group_counts, "leader").withColumn(
        "party", xxhash64("leader", pmod("node", "parties"))
    )
    node_and_leader = array(
        struct("node", lit(True).alias("is_home")),
        struct(col("leader").alias("node"), lit(False).alias("is_home")),
    )
    assignments = assigned_nodes.select("party", inline(node_and_leader))
    return assignments.groupBy("party", "node").agg(F.max("is_home").alias("is_home"))


def _prune_unmatchable_nodes(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Drop nodes from oversized buckets if they cannot match any node with a different ``label``.

    The fraction of a node's shingle weight shared with such nodes is an upper bound on similarity.
    """
    label_counts = members.groupBy("bucket").agg(
        count_distinct("label").alias("labels")
    )
    oversized_buckets = label_counts.filter(col("labels") > settings.block_rows)
    oversized_buckets, count = materialize_with_metric(
        oversized_buckets, "crowded", F.count("*")
    )
    if not count:
        return members

    def compute_shingle_weights(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], settings.shingle_words)
        weights = sets.weights()
        counts = np.bincount(sets.rows)
        return {
            "node": batch["node"],
            "label": batch["label"],
            "shingle": list_array(sets.shingles.view(np.int64), counts),
            "part": list_array(
                weights / np.bincount(sets.rows, weights)[sets.rows], counts
            ),
        }

    oversized_members = members.join(oversized_buckets, "bucket", "left_semi")
    candidate_texts = _with_texts(
        oversized_members.select("node", "label").distinct(), nodes, texts
    )
    schema = "node long, label long, shingle array<long>, part array<double>"
    shingles = materialize(
        map_text_batches(candidate_texts, compute_shingle_weights, schema), "shingles"
    ).select("node", "label", inline(arrays_zip("shingle", "part")))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("is_shared")
    )
    matchable_nodes = (
        shingles.join(
            materialize(shingle_flags.filter("is_shared"), "shared-shingles"), "shingle"
        )
        .groupBy("node")
        .agg(F.sum("part").alias("part"))
        .filter(col("part") >= settings.threshold - _EPSILON)
    )
    matchable_members = oversized_members.join(
        materialize(matchable_nodes, "viable"), "node", "left_semi"
    )
    return members.join(oversized_buckets, "bucket", "left_anti").unionByName(
        matchable_members
    )


def _remaining_group_assignments(
    members: DataFrame,
    nodes: DataFrame,
    primary_assignments: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return group assignments (``party``, ``node``) that cover all unresolved candidate pairs."""
    node_details = primary_assignments.select("node", "party").join(
        nodes.select("node", "signature"), "node"
    )
    tiled_members = deal_into_tiles(members, settings.block_rows).join(
        node_details, "node"
    )
    tiled_members = tiled_members.withColumn("buckets", _lsh_buckets(settings))

    num_hashes = settings.bands * settings.values_per_band
    threshold = settings.threshold
    min_matches = num_hashes * threshold - _STANDARD_ERRORS * sqrt(
        num_hashes * threshold * (1 - threshold)
    )

    def assign_groups(tile: pa.Table) -> dict:
        signatures = (
            binary_values(tile["signature"])[0].view(np.uint16).reshape(-1, num_hashes)
        )
        node_ids, labels, group_ids = (
            tile[name].to_numpy() for name in ("node", "label", "party")
        )
        left, right = split_tile_blocks(tile)
        candidate_mask = (labels[left, None] != labels[right]) & (
            group_ids[left, None] != group_ids[right]
        )
        right_signatures = signatures[right]
        for mask_row, left_signature in zip(candidate_mask, signatures[left]):
            mask_row &= (right_signatures == left_signature).sum(axis=1) >= min_matches
        graph = to_adjacency_matrix(len(tile), left, right, candidate_mask)
        if graph.any():
            graph &= ~shares_earlier_bucket(tile, "buckets")

        unique_groups, group_indices = np.unique(group_ids, return_inverse=True)
        rows, neighbours = np.nonzero(graph)
        has_candidate_in_group = np.zeros((len(tile), len(unique_groups)), bool)
        has_candidate_in_group[rows, group_indices[neighbours]] = True
        rows, neighbour_groups = np.nonzero(has_candidate_in_group)
        return {
            "node": node_ids[rows],
            "party": group_ids[rows] ^ unique_groups[neighbour_groups],
        }

    return map_groups(
        tiled_members, TILE_KEYS, assign_groups, "node long, party long"
    ).distinct()


def _exact_links(
    assignments: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return links (``source``, ``target``) connecting similar nodes in each comparison group."""

    def link_similar_nodes(group: pa.Table) -> dict:
        node_ids = group["node"].to_numpy()
        similarities = ShingleSets.of(
            group["text"], settings.shingle_words
        ).similarities()
        targets = min_reachable_nodes(
            similarities >= settings.threshold - _EPSILON, node_ids
        )
        return {
            "source": node_ids[targets != node_ids],
            "target": targets[targets != node_ids],
        }

    assigned_texts = _with_texts(assignments, nodes, texts)
    return materialize(
        map_groups(
            assigned_texts, ["party"], link_similar_nodes, "source long, target long"
        ),
        "links",
    )


def _with_texts(rows: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the ``text`` of each ``node`` onto ``rows``, which must be distinct and numeric."""
    node_keys = nodes.select("node", "digest", col("first_id").alias("doc_id"))
    keyed_rows, count = materialize_for_join(rows.join(node_keys, "node"), "wanted")
    joined = _join_on_document(texts if count else texts.limit(0), keyed_rows, "inner")
    # Duplicate document rows are combined map-side, before the shuffle.
    return joined.select(*rows.columns, "text").dropDuplicates(rows.columns)


def _join_on_document(rows: DataFrame, other_rows: DataFrame, how: str) -> DataFrame:
    join_condition = expr(
        "rows.doc_id <=> others.doc_id AND rows.digest = others.digest"
    )
    return rows.alias("rows").join(other_rows.alias("others"), join_condition, how)
