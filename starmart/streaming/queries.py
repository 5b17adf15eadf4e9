"""Entry points that replay a data folder through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import REQUESTS
from starmart.sources.scratch import create_scratch_warehouse
from starmart.sources.tables import DataFolder
from starmart.streaming import intake, live_reports
from starmart.streaming.feeds import replay_as_stream


def stream_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request export into staging and return the valid, deduplicated records."""
    data = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    intake.stage_requests(_replay_raw_requests(data), warehouse).catch_up()
    return intake.staged_requests(warehouse.current())


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running defect counts per request date for the request export."""
    data = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    intake.monitor_quality(_replay_raw_requests(data), warehouse).catch_up()
    return intake.DAILY_DEFECTS.read(warehouse.current())


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs per month and zone, updating them after every batch."""
    data = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    sources = (
        _replay_fact_requests(data),
        data.table("suppliers"),
        data.table("operators"),
    )
    live_reports.track_monthly_indicators(*sources, warehouse).catch_up()
    return live_reports.monthly_indicators(warehouse.current())


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, cancelled and late requests per zone and hour, including late-arriving data."""
    data = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    sources = _replay_fact_requests(data), data.table("operators")
    live_reports.track_hourly_demand(*sources, warehouse).catch_up()
    return live_reports.HOURLY_DEMAND.read(warehouse.current())


def stream_top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's top five supplier names by revenue, reranked after every batch."""
    data = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    sources = (
        _replay_fact_requests(data),
        data.table("suppliers"),
        data.table("operators"),
    )
    live_reports.track_top_suppliers(*sources, warehouse).catch_up()
    return warehouse.current().table(live_reports.TOP_SUPPLIERS)


def stream_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each returning customer's second request by event time, regardless of arrival order."""
    data = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    live_reports.track_returning_customers(
        _replay_fact_requests(data), warehouse
    ).catch_up()
    return live_reports.returning_customers(warehouse.current())


def _replay_raw_requests(data: DataFolder) -> DataFrame:
    return replay_as_stream(
        data.export(REQUESTS), stored_in=data.path_of("raw_requests")
    )


def _replay_fact_requests(data: DataFolder) -> DataFrame:
    return replay_as_stream(
        data.table("requests"), stored_in=data.path_of("fact_requests")
    )
