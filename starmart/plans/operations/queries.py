"""Entry points for running the operations reports on the typed tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.star import build_analysis_view
from starmart.plans.operations import schedule, staff, supplies
from starmart.sources.tables import DataFolder


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's metrics and revenue rank within their zone and service category."""
    data = DataFolder(spark, data_dir)
    return staff.build_scorecard(data.table("operators"), data.table("requests"))


def operator_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group operators into pools connected by shared regular customers."""
    data = DataFolder(spark, data_dir)
    return staff.assign_pools(data.table("operators"), data.table("requests"))


def operator_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of served requests that overlap in time for the same operator."""
    return schedule.double_bookings(DataFolder(spark, data_dir).table("requests"))


def zone_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent jobs per zone and day, for staff capacity planning."""
    data = DataFolder(spark, data_dir)
    return schedule.peak_load(data.table("requests"), data.table("operators"))


def supply_service_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the supply categories each service uses with its preferred categories."""
    data = DataFolder(spark, data_dir)
    return supplies.compute_affinity(
        build_analysis_view(data), data.table("service_types")
    )
