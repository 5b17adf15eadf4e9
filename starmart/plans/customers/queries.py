"""Customer reports that run on the typed tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.customers import journeys, retention
from starmart.plans.customers.segments import segment_customers
from starmart.sources.tables import DataFolder


def requests_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active customer's request count, revenue and returning-customer flag."""
    return journeys.customer_totals(DataFolder(spark, data_dir).table("requests"))


def customer_return_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's sequence number and the time since its customer's previous request."""
    return journeys.inter_request_gaps(DataFolder(spark, data_dir).table("requests"))


def cancellation_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cancellation's next served request, if any, wait time and same-operator flag."""
    return journeys.rebookings(DataFolder(spark, data_dir).table("requests"))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each monthly signup cohort that is active in each later month."""
    data = DataFolder(spark, data_dir)
    return retention.cohort_retention(data.table("customers"), data.table("requests"))


def new_and_returning_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month."""
    return retention.monthly_growth_accounting(
        DataFolder(spark, data_dir).table("requests")
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and returning customers over a rolling 30-day window."""
    return retention.rolling_activity(DataFolder(spark, data_dir).table("requests"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active customers into five segments by recency, frequency and revenue (RFM)."""
    return segment_customers(DataFolder(spark, data_dir).table("requests"))
