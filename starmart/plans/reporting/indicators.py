"""The four headline indicators: requests, revenue, mean service time and returning customers.

A customer is returning if they have more than one request *within the rows being aggregated*. That
metric is not additive across slices, so rows are first aggregated by customer and slice. This one
aggregation uses a map-side combine and supplies all four indicators.
"""

import operator
from collections.abc import Sequence
from dataclasses import astuple
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from starmart.functions import measures
from starmart.functions.measures import zero_if_null
from starmart.operators.frames import literal_rows
from starmart.operators.star import (
    SLICE_COLUMNS,
    Selection,
    cube_by_slice,
    group_by_finest_slice,
)
from starmart.schema import CANCELLED, REVENUE_TYPE

INDICATORS = ("requests", "revenue", "avg_duration", "returning_pct")

# Additive measures from which ``finalize_indicators`` derives the indicators.
TOTALS = ("requests", "served", "revenue", "minutes", "timed")
CUSTOMER_COUNTS = ("active_customers", "returning_customers")

FACT_INDICATORS_SQL = """
WITH per_customer AS (
  SELECT count(*) AS requests,
         sum(amount) FILTER (WHERE status != :cancelled) AS revenue,
         sum(duration_min) FILTER (WHERE status != :cancelled) AS minutes,
         count(duration_min) FILTER (WHERE status != :cancelled) AS timed
  FROM {requests}
  GROUP BY customer_id
)
SELECT coalesce(sum(requests), 0) AS requests,
       sum(revenue)::DECIMAL(28, 2) AS revenue,
       try_divide(sum(minutes)::DECIMAL(19, 0), sum(timed))::DECIMAL(18, 2) AS avg_duration,
       count(*) AS active_customers,
       count_if(requests > 1) AS returning_customers,
       try_divide(100.0 * count_if(requests > 1), count(*))::DECIMAL(18, 2) AS returning_pct
FROM per_customer
"""


def request_totals() -> list[Column]:
    """Return the aggregate expressions that compute ``TOTALS`` from requests."""
    return [
        measures.request_count(),
        count_if(measures.is_served()).alias("served"),
        measures.revenue(),
        zero_if_null(F.sum(measures.served_duration())).alias("minutes"),
        count(measures.served_duration()).alias("timed"),
    ]


def sum_totals(*columns: str) -> list[Column]:
    """Return aggregate expressions that sum the given totals, preserving names and types."""
    return [
        (
            measures.sum_amounts(name)
            if name == "revenue"
            else zero_if_null(F.sum(name))
        ).alias(name)
        for name in columns
    ]


def finalize_indicators(totals: DataFrame, *keys: str) -> DataFrame:
    """Derive the indicators and ``active_customers`` from ``TOTALS`` and ``CUSTOMER_COUNTS``.

    The mean duration is 0 if there are no served requests, and null (unknown) if there are served
    requests but none has a duration.
    """
    avg_duration = measures.safe_divide(col("minutes"), col("timed"))
    returning_pct = measures.percentage(
        col("returning_customers"), col("active_customers")
    )
    return totals.select(
        *keys,
        zero_if_null("requests").alias("requests"),
        zero_if_null("revenue").alias("revenue"),
        when(col("served") > 0, avg_duration).otherwise(0).alias("avg_duration"),
        zero_if_null("active_customers").alias("active_customers"),
        zero_if_null(returning_pct).alias("returning_pct"),
    )


def compute_indicators(view: DataFrame, *keys: str) -> DataFrame:
    """Compute indicators by ``keys``. With no keys, return one row (all zeros for empty input)."""
    per_customer = view.groupBy(*keys, "customer_id").agg(*request_totals())
    return finalize_indicators(_roll_up_customers(per_customer, *keys), *keys)


def indicators_per_selection(
    view: DataFrame, selections: Sequence[Selection]
) -> DataFrame:
    """Compute indicators for each selection, including empty ones, in one pass over the view."""
    predicates = [selection.matches() for selection in selections]
    selection_ids = array(
        *(when(predicate, index) for index, predicate in enumerate(predicates))
    )
    filtered = view.filter(reduce(operator.or_, predicates, lit(False)))
    tagged = filtered.withColumn("selection", explode(selection_ids.cast("array<int>")))
    per_customer = (
        tagged.filter(isnotnull("selection"))
        .groupBy("selection", "customer_id")
        .agg(*request_totals())
    )
    selections_df = literal_rows(
        view.sparkSession,
        [(index, *astuple(selection)) for index, selection in enumerate(selections)],
        "selection int, zone string, month string, service_category string",
    )
    totals = selections_df.join(
        _roll_up_customers(per_customer, "selection"), "selection", "left"
    )
    return finalize_indicators(totals, *SLICE_COLUMNS)


def indicator_cube(view: DataFrame) -> DataFrame:
    """Compute indicators for every non-empty selection. A null slice column means all values."""
    base_totals = group_by_finest_slice(view, "customer_id").agg(*request_totals())
    per_customer = cube_by_slice(base_totals, "customer_id").agg(*sum_totals(*TOTALS))
    return finalize_indicators(
        _roll_up_customers(per_customer, *SLICE_COLUMNS), *SLICE_COLUMNS
    )


def fact_indicators(requests: DataFrame) -> DataFrame:
    """Compute indicators from the fact table alone, with null where there is nothing to measure.

    Uses plain SQL and shares no code with ``compute_indicators``, so the two can be cross-checked.
    """
    spark = requests.sparkSession
    return spark.sql(FACT_INDICATORS_SQL, {"cancelled": CANCELLED}, requests=requests)


def unpivot_indicators(kpis: DataFrame) -> DataFrame:
    """Unpivot a single row of indicators into four rows of ``metric`` and ``value``."""
    values = kpis.select(*(col(name).cast(REVENUE_TYPE) for name in INDICATORS))
    return values.unpivot([], list(INDICATORS), "metric", "value")


def reconcile(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Compare the fact table's indicators with the view's. They differ if joins drop requests."""
    fact_kpis = unpivot_indicators(fact_indicators(requests)).toDF(
        "metric", "fact_value"
    )
    view_kpis = unpivot_indicators(compute_indicators(view)).toDF(
        "metric", "view_value"
    )
    is_match = zero_if_null("fact_value") == zero_if_null("view_value")
    return fact_kpis.join(view_kpis, "metric").withColumn("is_match", is_match)


def _roll_up_customers(per_customer: DataFrame, *keys: str) -> DataFrame:
    return per_customer.groupBy(*keys).agg(
        count("*").alias("active_customers"),
        count_if(col("requests") > 1).alias("returning_customers"),
        *sum_totals(*TOTALS),
    )
