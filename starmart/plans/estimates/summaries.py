"""Estimates from sketches and samples whose size does not grow with the number of requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from starmart.functions.draws import SeededRandom
from starmart.functions.measures import request_count, served_duration
from starmart.functions.sketches import distinct_sketch
from starmart.operators.frames import stack, union_all
from starmart.operators.star import SLICE_COLUMNS, cube_by_slice
from starmart.schema import DIMENSIONS
from starmart.sources.scratch import materialize, materialize_with_metric
from starmart.sources.tables import Tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many counters, the error in an id's count is less than 0.04% of all requests.
MAX_TRACKED_IDS = 10_000
# A sample of this many customers gives a standard error of at most 0.32 percentage points.
PANEL_SIZE = 25_000
# Only used for the initial estimate of a zone's size. Too low a value costs an extra pass.
TYPICAL_REQUESTS_PER_CUSTOMER = 10
# Per-task sketches are merged into this many groups before the final merge.
SKETCH_GROUPS = 512


def customer_sketches(view: DataFrame) -> DataFrame:
    """Return the request count and an HLL sketch of ``customers`` per zone, month and service."""
    sketch = distinct_sketch(col("customer_id")).alias("customers")
    return view.groupBy(*SLICE_COLUMNS).agg(request_count(), sketch)


def active_customers(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into request counts and estimated customers per filter combination."""
    return cube_by_slice(sketches).agg(
        F.sum("requests").alias("requests"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
    )


def returning_rate(tables: Tables, panel_size: int = PANEL_SIZE) -> DataFrame:
    """Return exact request counts and estimated ``returning_pct`` per zone and overall (null zone).

    Samples at least ``panel_size`` customers per zone by hashing their id, and keeps all of their
    requests. Sampling requests instead would miss repeat visits. A zone with fewer customers is
    included in full, so its result is exact.

    Each zone's sampling fraction is estimated from its operator count, so one pass over the
    requests is usually enough. Undersized samples are retried with a larger fraction.
    """
    operators = tables.table("operators")
    requests_per_operator = max(tables.table("requests").count(), 1) / max(
        operators.count(), 1
    )
    expected_customers = (
        count("*") * requests_per_operator / TYPICAL_REQUESTS_PER_CUSTOMER
    )
    fractions = operators.rollup("zone").agg(
        (panel_size / expected_customers).alias("share")
    )

    is_sufficient = (col("share") >= 1) | (col("customers") >= panel_size)
    next_fraction = col("share") * 2 * panel_size / greatest("customers", lit(1))
    results, num_undersized = [], True
    while num_undersized:
        sample_stats, num_undersized = materialize_with_metric(
            _aggregate_sampled_customers(tables, materialize(fractions, "shares")),
            "panels",
            count_if(~is_sufficient),
        )
        results.append(sample_stats.filter(is_sufficient))
        fractions = sample_stats.filter(~is_sufficient).select(
            "zone", next_fraction.alias("share")
        )
    returning_pct = 100 * col("returning") / col("customers")
    return union_all(results).select(
        "zone", "requests", returning_pct.alias("returning_pct")
    )


def _aggregate_sampled_customers(tables: Tables, fractions: DataFrame) -> DataFrame:
    """Count each zone's total ``requests``, sampled ``customers`` and the ``returning`` subset."""
    (overall_fraction,) = fractions.filter("zone IS NULL").select("share").first() or (
        0.0,
    )
    operators = tables.table("operators").join(
        fractions, "zone", "left" if overall_fraction else "inner"
    )
    random_value = SeededRandom("customer_id").below("panel", 2**53) / 2**53
    # Unsampled requests are only counted, so they collapse to one row per zone before the shuffle.
    sampled_id = when(
        random_value < greatest("share", lit(overall_fraction)), col("customer_id")
    )
    zone_group = struct("zone", "share")
    overall_group = struct(
        lit(None).alias("zone"), lit(overall_fraction).alias("share")
    )
    is_sampled = col("customer_id").isNotNull() & (random_value < col("share"))
    return (
        tables.table("requests")
        .join(
            materialize(operators.select("operator_id", "zone", "share"), "staff"),
            "operator_id",
        )
        .join(tables.table("suppliers").select("supplier_id"), "supplier_id")
        .groupBy("zone", "share", sampled_id.alias("customer_id"))
        .count()
        .select("customer_id", "count", inline(array(zone_group, overall_group)))
        .filter("share > 0")
        .groupBy("zone", "share", when(is_sampled, col("customer_id")).alias("member"))
        .agg(F.sum("count").alias("count"))
        .groupBy("zone", "share")
        .agg(
            F.sum("count").alias("requests"),
            count("member").alias("customers"),
            count_if(col("member").isNotNull() & (col("count") > 1)).alias("returning"),
        )
    )


def duration_percentiles(view: DataFrame) -> DataFrame:
    """Return the count and approximate percentiles of served durations per zone and service."""
    quantiles = percentile_approx(
        "duration_min", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        view.filter(served_duration().isNotNull())
        .groupBy("zone", "service_category")
        .agg(
            count("*").alias("durations"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_hitters(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the customers, suppliers and operators with at least ``min_share`` of all requests.

    A single pass builds a frequent-items sketch per entity and task. These are merged in two
    stages, so the final task receives at most ``SKETCH_GROUPS`` of them. The reporting threshold
    is 75% of ``min_share``, so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    top_k = int(2 / threshold)
    max_tracked = max(MAX_TRACKED_IDS, 40 * top_k)
    partial_aggs = [request_count()]
    merge_aggs = [F.sum("requests").alias("all_requests")]
    top_items = {}
    for spec in DIMENSIONS:
        partial_aggs.append(
            expr(f"approx_top_k_accumulate({spec.key}, {max_tracked})").alias(spec.key)
        )
        merge_aggs.append(
            expr(f"approx_top_k_combine({spec.key}, {max_tracked})").alias(spec.key)
        )
        estimate = expr(f"approx_top_k_estimate({spec.key}, {top_k})")
        top_items[spec.entity] = [estimate.alias("leaders")]
    grouped = requests.withColumn(
        "group", spark_partition_id() % SKETCH_GROUPS
    ).groupBy("group")
    # Spark fails when combining zero sketches; a constant grouping key avoids this on empty input.
    merged = grouped.agg(*partial_aggs).groupBy(col("group") >= 0).agg(*merge_aggs)
    return (
        merged.select("all_requests", stack("entity", top_items))
        .select(
            "entity", "all_requests", inline("leaders").alias("entity_id", "requests")
        )
        .filter(col("requests") >= threshold * col("all_requests"))
        .drop("all_requests")
    )
