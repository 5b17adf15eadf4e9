"""Approximate queries that run on the typed tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.star import build_analysis_view
from starmart.plans.estimates import summaries
from starmart.plans.reporting.precomputed import store_by_slice
from starmart.sources.scratch import create_scratch_warehouse
from starmart.sources.tables import DataFolder


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches at the finest grain and estimate distinct customers per filter combination."""
    sketches = summaries.customer_sketches(
        build_analysis_view(DataFolder(spark, data_dir))
    )
    stored_sketches = store_by_slice(
        create_scratch_warehouse(spark), "customer_sketches", sketches
    )
    return summaries.active_customers(stored_sketches)


def approx_returning_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's percentage of returning customers from a customer sample."""
    return summaries.returning_rate(DataFolder(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations per zone and service, which the mean does not show."""
    return summaries.duration_percentiles(
        build_analysis_view(DataFolder(spark, data_dir))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, suppliers and operators that account for at least 1% of all requests."""
    return summaries.heavy_hitters(DataFolder(spark, data_dir).table("requests"))
