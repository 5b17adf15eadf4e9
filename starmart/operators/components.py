"""Connected components of an undirected graph, given as a DataFrame of links between ids."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from starmart.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
    stores_result,
)


def link_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Return links (``source``, ``target``) connecting all nodes with the same ``value_col``.

    Each node links only to the smallest in its group, so n nodes yield n - 1 links, not all pairs.
    """
    hubs = (
        df.groupBy(value_col)
        .agg(F.min(node_col).alias("target"), count("*").alias("sharers"))
        .filter(col("sharers") > 1)
        .drop("sharers")
    )
    links = df.join(materialize(hubs, "hubs"), value_col)
    return links.select(col(node_col).alias("source"), "target").filter(
        "source != target"
    )


@stores_result
def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by an arbitrary member node.

    The first iteration merges each node into its smallest neighbor, which resolves the star graphs
    produced by ``link_by_shared_value`` and similar functions. Later iterations merge each node
    into the neighbor with the smallest hash, contracting the graph by a constant fraction
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The number of
    iterations is therefore logarithmic in component size, even for long chains, and each processes
    less data than the last. An iteration's links are retained until the next iteration's are
    materialized, so losing an executor costs at most the current iteration.
    """
    mappings = []
    links, num_links, cleanup = _materialize_links(links)
    while num_links:
        with cleanup:
            mapping = materialize(
                _choose_merge_targets(links, salt=len(mappings)), "merges"
            )
            mappings.append(mapping)
            relabeled = _relabel_nodes(
                _relabel_nodes(links, "source", mapping), "target", mapping
            )
            links, num_links, cleanup = _materialize_links(relabeled)
    cleanup.close()

    if not mappings:
        return links.limit(0).toDF("node", "component")
    # Compose the mappings in reverse so that each join is only as large as its own iteration.
    return reduce(
        lambda acc, earlier: _relabel_nodes(earlier, "component", acc), mappings[::-1]
    )


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``. An isolated node is its own component."""
    return _relabel_nodes(
        df.withColumn("component", col(node_col)), "component", components
    )


def _materialize_links(links: DataFrame) -> tuple[DataFrame, int, ExitStack]:
    """Return the distinct links, their count, and an ``ExitStack`` that drops their table on close."""
    endpoints = ("source", "target")
    ordered = links.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    with scratch_scope() as scope:
        distinct_links = ordered.filter("source != target").distinct()
        return (
            *materialize_with_metric(distinct_links, "links", count("*")),
            scope.pop_all(),
        )


def _choose_merge_targets(links: DataFrame, salt: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into: either itself or a neighbor."""
    source, target = (
        struct(
            (xxhash64(endpoint, lit(salt)) if salt else lit(0)).alias("rank"),
            col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    )
    candidates = links.select(
        explode(array("source", "target")).alias("node"),
        least(source, target).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` using ``mapping``, leaving unmapped ids unchanged."""
    joined = df.join(mapping.toDF("old", "new"), col(column) == col("old"), "left")
    return joined.withColumn(column, coalesce("new", column)).select(*df.columns)
