"""Supplier rankings by revenue.

Suppliers that share a name are branches of one business and are ranked together. Only served
requests are included, and ties are broken by name in ascending order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, try_divide

from starmart.functions.measures import is_served, sum_amounts, request_count, revenue
from starmart.operators.ordering import (
    top_n_per_group,
    running_count,
    total,
    with_running_aggregates,
)
from starmart.operators.star import (
    NO_FILTERS,
    SLICE_COLUMNS,
    Selection,
    cube_by_slice,
    with_date_columns,
)
from starmart.schema import REVENUE_TYPE
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

TOP_COUNT = 5


def aggregate_by_supplier_name(
    tables: Tables, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute ``suppliers``, ``requests`` and ``revenue`` by ``supplier_name`` for a selection.

    Requests are pre-aggregated by supplier ID to keep the suppliers join small and avoid skew.
    """
    per_supplier = (
        with_date_columns(tables.table("requests"))
        .join(tables.table("operators"), "operator_id")
        .filter(is_served() & selection.matches())
        .groupBy("supplier_id")
        .agg(request_count(), revenue())
    )
    return (
        per_supplier.join(tables.table("suppliers"), "supplier_id")
        .groupBy("supplier_name")
        .agg(
            F.count("*").alias("suppliers"),
            F.sum("requests").alias("requests"),
            sum_amounts("revenue").alias("revenue"),
        )
    )


def revenue_per_name(view: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``revenue`` from the analysis view by ``keys`` and ``supplier_name``."""
    return view.filter(is_served()).groupBy(*keys, "supplier_name").agg(revenue())


def top_suppliers_by_revenue(
    revenue_df: DataFrame, *keys: str, count: int = TOP_COUNT
) -> DataFrame:
    """Return the top supplier names by ``revenue`` per ``keys`` group, with ``place`` as rank."""
    ranked = top_n_per_group(
        revenue_df, keys, [desc("revenue"), "supplier_name"], count
    )
    return ranked.select(*keys, "place", "supplier_name", "revenue")


def top_earners_per_slice(view: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top supplier names for every selection. A null slice column means all values."""
    base_revenue = revenue_per_name(view, *SLICE_COLUMNS)
    revenue_cube = cube_by_slice(base_revenue, "supplier_name").agg(
        sum_amounts("revenue").alias("revenue")
    )
    return top_suppliers_by_revenue(revenue_cube, *SLICE_COLUMNS, count=count)


def revenue_concentration(revenue_df: DataFrame) -> DataFrame:
    """Rank all supplier names, adding cumulative revenue and its share of total revenue."""
    revenue_df = materialize(revenue_df, "earnings")
    revenue_col = col("revenue")
    ranked = with_running_aggregates(
        revenue_df,
        [],
        [-revenue_col, "supplier_name"],
        ahead=running_count(),
        earned_ahead=total(revenue_col),
    )
    running_revenue = (col("earned_ahead") + revenue_col).cast(REVENUE_TYPE)
    total_revenue = revenue_df.agg(F.sum(revenue_col).cast("double")).scalar()
    return ranked.select(
        *revenue_df.columns,
        (col("ahead") + 1).alias("place"),
        running_revenue.alias("running_revenue"),
        try_divide(running_revenue.cast("double"), total_revenue).alias(
            "running_share"
        ),
    )
