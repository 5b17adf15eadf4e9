"""Precomputed panel tables for every selection, so that applying filters is only a lookup.

Table size depends on the number of zones, months and services, not on the number of requests.
"""

import operator
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from starmart.operators.frames import union_all
from starmart.operators.partitions import limit_task_size
from starmart.operators.star import NO_FILTERS, SLICE_COLUMNS, Selection
from starmart.plans.reporting.dashboard import assemble_panels, build_dashboard_view
from starmart.plans.reporting.indicators import (
    INDICATORS,
    fact_indicators,
    indicator_cube,
)
from starmart.plans.reporting.panel_counts import counts_per_slice
from starmart.plans.reporting.suppliers import top_earners_per_slice
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.tables import Tables
from starmart.sources.warehouse import Release, Warehouse

FACT_INDICATORS = "fact_indicators"
SLICE_INDICATORS = "slice_indicators"
SLICE_COUNTS = "slice_counts"
SLICE_TOP_SUPPLIERS = "slice_top_suppliers"


def store_by_slice(warehouse: Warehouse, table_name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as ``table_name``, clustered by its slice columns, and return the table."""
    draft = warehouse.draft()
    with limit_task_size(df):
        draft.replace(table_name, _cluster_by_slice(df))
    return draft.publish().table(table_name)


def lookup_slice(table: DataFrame, selection: Selection) -> DataFrame:
    """Return the rows of a precomputed table for one selection."""
    return table.filter(_slice_predicate(asdict(selection))).drop(*SLICE_COLUMNS)


@scratch_scope()
def publish_panels(warehouse: Warehouse, source: Tables | None = None) -> Release:
    """Publish the tables for ``stored_panels``, built from ``source`` (default: the warehouse)."""
    draft = warehouse.draft()
    source = draft if source is None else source
    requests = source.table("requests")
    joined = build_dashboard_view(source)
    with limit_task_size(joined):
        view = materialize(joined, "view")
    tables = {
        FACT_INDICATORS: fact_indicators(requests),
        SLICE_INDICATORS: _cluster_by_slice(indicator_cube(view)),
        SLICE_COUNTS: _cluster_by_slice(counts_per_slice(view)),
        SLICE_TOP_SUPPLIERS: _cluster_by_slice(top_earners_per_slice(view)),
    }
    with limit_task_size(requests, view):
        run_concurrently(
            warehouse.spark,
            [partial(draft.replace, *table) for table in tables.items()],
        )
    return draft.publish(panels_as_of=draft.number)


def is_up_to_date(release: Release) -> bool:
    """Return whether the release has precomputed panels and no data has been loaded since."""
    return release.notes.get("panels_as_of") == release.number


def stored_panels(release: Release, selection: Selection = NO_FILTERS) -> DataFrame:
    """Return the same rows as ``dashboard.panels`` without scanning the requests table."""
    cube = release.table(SLICE_INDICATORS)
    # An empty selection has no row in the cube, so default its indicators to zero.
    indicator_aggs = (
        when(count("*") == 0, 0).otherwise(F.max(n)).alias(n) for n in INDICATORS
    )
    counts = [
        lookup_slice(release.table(SLICE_COUNTS), selection),
        _breakdown(cube, selection, "zone", panel="zone"),
        _breakdown(cube, selection, "service_category", panel="category"),
    ]
    return assemble_panels(
        release.table(FACT_INDICATORS),
        lookup_slice(cube, selection).agg(*indicator_aggs),
        lookup_slice(release.table(SLICE_TOP_SUPPLIERS), selection),
        union_all(counts),
    )


def _breakdown(
    cube: DataFrame, selection: Selection, column: str, panel: str
) -> DataFrame:
    """Return a selection's request counts by ``column`` from the cube's drill-down slices."""
    other_filters = {
        name: value for name, value in asdict(selection).items() if name != column
    }
    drilldown = cube.filter(
        _slice_predicate(other_filters) & isnotnull(column) & selection.matches_slice()
    )
    return drilldown.select(
        lit(panel).alias("panel"), col(column).alias("label"), "requests"
    )


def _slice_predicate(filters: Mapping[str, str | None]) -> Column:
    return reduce(
        operator.and_, (col(name).eqNullSafe(value) for name, value in filters.items())
    )


def _cluster_by_slice(df: DataFrame) -> DataFrame:
    """Cluster rows by the slice columns so that lookups can skip non-matching row groups."""
    return df.hint("rebalance", *SLICE_COLUMNS).sortWithinPartitions(*SLICE_COLUMNS)
