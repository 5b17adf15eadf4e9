"""Operator scorecards and operator pools based on shared customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, median, try_divide

from starmart.functions import measures
from starmart.functions.measures import is_served, zero_if_null
from starmart.operators.components import (
    connected_components,
    link_by_shared_value,
    with_component,
)
from starmart.operators.ordering import total, with_running_aggregates
from starmart.schema import LATE
from starmart.sources.scratch import materialize

PEER_GROUP_COLUMNS = ("zone", "service_category")
REGULAR_CUSTOMER_MIN_VISITS = 3


def build_scorecard(operators: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each operator's volume, revenue, late rate, median duration and peer revenue rank."""
    operator_metrics = requests.groupBy("operator_id").agg(
        measures.request_count(),
        count_if(is_served()).alias("served"),
        count_if(col("status") == LATE).alias("late"),
        measures.revenue(),
        # The exact median buffers one count per distinct whole-minute duration, not every request.
        median(measures.served_duration()).alias("median_duration"),
    )
    scorecards = operators.join(operator_metrics, "operator_id", "left").select(
        "operator_id",
        *PEER_GROUP_COLUMNS,
        *(
            zero_if_null(name).alias(name)
            for name in ("requests", "served", "late", "revenue")
        ),
        try_divide("late", "served").alias("late_rate"),
        "median_duration",
    )
    return _with_revenue_rank(materialize(scorecards, "scorecards"))


def assign_pools(operators: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign operators to pools: the connected components formed by shared regular customers.

    Pools have no regular customers in common, so each can be scheduled independently. ``pool_id``
    is the pool's smallest operator id.
    """
    operator_ids = operators.select("operator_id")
    visit_counts = (
        requests.filter(is_served()).groupBy("customer_id", "operator_id").count()
    )
    frequent_pairs = visit_counts.filter(col("count") >= REGULAR_CUSTOMER_MIN_VISITS)
    regular_pairs = materialize(
        frequent_pairs.join(operator_ids, "operator_id", "left_semi"), "regulars"
    )
    components = connected_components(
        link_by_shared_value(regular_pairs, "operator_id", "customer_id")
    )

    # A regular customer's operators share a pool, so count the customer once, under the lowest id.
    customer_counts = (
        regular_pairs.groupBy("customer_id")
        .agg(F.min("operator_id").alias("operator_id"))
        .groupBy("operator_id")
        .count()
    )
    members = with_component(operator_ids, "operator_id", components)
    pool_sizes = (
        members.join(customer_counts, "operator_id", "left")
        .groupBy("component")
        .agg(
            F.min("operator_id").alias("pool_id"),
            count("*").alias("pool_operators"),
            zero_if_null(F.sum("count")).alias("pool_customers"),
        )
    )
    return members.join(materialize(pool_sizes, "pools"), "component").drop("component")


def _with_revenue_rank(scorecards: DataFrame) -> DataFrame:
    rank_keys = [*PEER_GROUP_COLUMNS, "revenue"]
    revenue_counts = scorecards.groupBy(*rank_keys).count()
    cumulative_counts = with_running_aggregates(
        revenue_counts, PEER_GROUP_COLUMNS, [-col("revenue")], ahead=total(col("count"))
    )
    ranks = cumulative_counts.select(
        *rank_keys, (col("ahead") + 1).alias("revenue_rank")
    )
    return scorecards.join(ranks, rank_keys).select(*scorecards.columns, "revenue_rank")
