"""Reports maintained incrementally from a stream of typed requests and static dimensions.

Each job aggregates one micro-batch at a time and appends the result to a keyed table, so cost
scales with batch size rather than history. The streaming queries are stateless, which lets adaptive
query execution handle skewed join keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from starmart.functions.dates import truncate_to_hour
from starmart.functions.measures import is_served, request_count, revenue, zero_if_null
from starmart.operators.ordering import top_n_per_group
from starmart.operators.star import star_join
from starmart.plans.reporting import indicators
from starmart.plans.reporting.suppliers import top_suppliers_by_revenue
from starmart.schema import CANCELLED, LATE
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Draft, Release, Warehouse
from starmart.streaming.sinks import (
    KeyedTable,
    StreamJob,
    cached,
    create_warehouse_sink,
)

ZONE_BUCKETS = 64

_SLICE = ("month", "zone")


def _sum_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.groupBy(*key).agg(
        *indicators.sum_totals(*(c for c in rows.columns if c not in key))
    )


def _merge_first_two_requests(stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge per-batch results into each customer's two earliest requests and total count.

    Only the first request carries its batch's count, to avoid double counting.
    """
    schema = "struct<request_id: string, requested_at: timestamp_ntz, requests: bigint>"
    first = struct("first_request_id", "first_at", "requests").cast(schema)
    second = struct("second_request_id", "returned_at", lit(0)).cast(schema)
    return _first_two_requests(
        stored.select(*key, inline(array(first, second))).dropna()
    )


HOURLY_DEMAND = KeyedTable("hourly_demand", ("zone", "hour_start"), combine=_sum_by_key)
FIRST_REQUESTS = KeyedTable(
    "first_requests", ("customer_id",), combine=_merge_first_two_requests
)
SUPPLIER_REVENUE = KeyedTable(
    "earnings", ("bucket", "zone", "supplier_name"), "bucket", _sum_by_key
)
TOP_SUPPLIERS = "top_suppliers"
MONTHLY_TOTALS = "monthly_totals"
MONTHLY_VISITORS = KeyedTable("monthly_visitors", (*_SLICE, "customer_id"), "month")


def track_hourly_demand(
    requests: DataFrame, operators: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Maintain total, cancelled and late request counts per zone and hour in ``HOURLY_DEMAND``."""

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        counts_df = (
            batch.join(operators, "operator_id")
            .groupBy("zone", truncate_to_hour(col("requested_at")).alias("hour_start"))
            .agg(
                request_count(),
                count_if(col("status") == CANCELLED).alias("cancelled"),
                count_if(col("status") == LATE).alias("late"),
            )
        )
        HOURLY_DEMAND.update(draft, counts_df)

    projected_df = requests.select("operator_id", "requested_at", "status")
    return create_warehouse_sink(
        projected_df, warehouse, HOURLY_DEMAND.name, write_batch
    )


def track_top_suppliers(
    requests: DataFrame,
    suppliers: DataFrame,
    operators: DataFrame,
    warehouse: Warehouse,
) -> StreamJob:
    """Maintain each zone's top five supplier names by revenue in ``TOP_SUPPLIERS``.

    A refund can drop a name from the top five, so ``SUPPLIER_REVENUE`` tracks every name's revenue.
    It is hash-partitioned by zone, and each batch reads and reranks only the affected zones.
    """

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        revenue_delta_df = materialize(
            batch.join(operators, "operator_id")
            .groupBy("zone", "supplier_id")
            .agg(revenue())
            .join(suppliers.drop("zone"), "supplier_id")
            .withColumn("bucket", pmod(xxhash64("zone"), lit(ZONE_BUCKETS)))
            .groupBy(*SUPPLIER_REVENUE.key)
            .agg(*indicators.sum_totals("revenue")),
            "gains",
        )
        SUPPLIER_REVENUE.update(draft, revenue_delta_df)
        affected_df = revenue_delta_df.select("bucket", "zone").distinct()
        ranking_df = top_suppliers_by_revenue(
            SUPPLIER_REVENUE.read(draft, affected_df), "zone"
        )
        if TOP_SUPPLIERS in draft:
            unchanged_df = draft.table(TOP_SUPPLIERS).join(
                affected_df, "zone", "left_anti"
            )
            ranking_df = ranking_df.unionByName(unchanged_df)
        draft.replace(TOP_SUPPLIERS, ranking_df)

    served_df = requests.filter(is_served()).select(
        "operator_id", "supplier_id", "amount", "status"
    )
    return create_warehouse_sink(served_df, warehouse, TOP_SUPPLIERS, write_batch)


def track_monthly_indicators(
    requests: DataFrame,
    suppliers: DataFrame,
    operators: DataFrame,
    warehouse: Warehouse,
) -> StreamJob:
    """Maintain the running totals used by ``monthly_indicators``."""
    view = star_join(requests, suppliers, operators)
    return create_warehouse_sink(
        view, warehouse, MONTHLY_TOTALS, _update_monthly_totals
    )


def monthly_indicators(release: Release) -> DataFrame:
    """Return the four KPIs per month and zone from a release of ``track_monthly_indicators``."""
    kpis_df = indicators.finalize_indicators(release.table(MONTHLY_TOTALS), *_SLICE)
    return kpis_df.select(*_SLICE, *indicators.INDICATORS)


def track_returning_customers(requests: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain each customer's request count and two earliest requests in ``FIRST_REQUESTS``."""
    projected_df = requests.select("customer_id", "request_id", "requested_at")
    return create_warehouse_sink(
        projected_df, warehouse, FIRST_REQUESTS.name, _update_first_requests
    )


def returning_customers(release: Release) -> DataFrame:
    """Return customers with multiple requests from a release of ``track_returning_customers``."""
    return FIRST_REQUESTS.read(release).filter(col("requests") > 1)


def _update_monthly_totals(draft: Draft, view: DataFrame) -> None:
    """Upsert customer request counts per month and zone, and add the deltas to the totals."""
    key = list(MONTHLY_VISITORS.key)
    metrics = (*indicators.TOTALS, *indicators.CUSTOMER_COUNTS)
    totals_df = materialize(
        view.groupBy(*key).agg(*indicators.request_totals()), "visits"
    )
    previous_count = lit(0)
    if MONTHLY_VISITORS.name in draft:
        totals_df = totals_df.join(MONTHLY_VISITORS.read(draft, totals_df), key, "left")
        previous_count = zero_if_null("requests_so_far")
    new_count = previous_count + col("requests")

    def crosses_threshold(threshold: int) -> Column:
        return ((previous_count < threshold) & (new_count >= threshold)).cast("bigint")

    with cached(totals_df):
        MONTHLY_VISITORS.update(
            draft, totals_df.select(*key, new_count.alias("requests_so_far"))
        )
        deltas = {
            "active_customers": crosses_threshold(1),
            "returning_customers": crosses_threshold(2),
        }
        partials_df = totals_df.withColumns(deltas).select(*_SLICE, *metrics)
        if MONTHLY_TOTALS in draft:
            partials_df = partials_df.unionByName(draft.table(MONTHLY_TOTALS))
        draft.replace(
            MONTHLY_TOTALS,
            partials_df.groupBy(*_SLICE).agg(*indicators.sum_totals(*metrics)),
        )


def _update_first_requests(draft: Draft, batch: DataFrame) -> None:
    with cached(batch.withColumn("requests", lit(1).cast("bigint"))) as candidates_df:
        FIRST_REQUESTS.update(draft, _first_two_requests(candidates_df))


def _first_two_requests(candidates_df: DataFrame) -> DataFrame:
    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    earliest_df = top_n_per_group(
        candidates_df, ["customer_id"], ["requested_at", "request_id"], 2
    )
    pivoted_df = earliest_df.groupBy("customer_id").agg(
        value_at_rank(1, "request_id").alias("first_request_id"),
        value_at_rank(1, "requested_at").alias("first_at"),
        value_at_rank(2, "request_id").alias("second_request_id"),
        value_at_rank(2, "requested_at").alias("returned_at"),
    )
    counts_df = candidates_df.groupBy("customer_id").agg(
        F.sum("requests").alias("requests")
    )
    return pivoted_df.join(counts_df, "customer_id")
