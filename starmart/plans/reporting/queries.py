"""Report queries over the typed tables of a data folder."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from starmart.functions.dates import request_day
from starmart.operators.star import NO_FILTERS, Selection, build_analysis_view
from starmart.plans.reporting import adhoc, breakdowns, dashboard, indicators, suppliers
from starmart.plans.reporting.panel_counts import counts_per_slice
from starmart.plans.reporting.precomputed import (
    SLICE_COUNTS,
    SLICE_INDICATORS,
    SLICE_TOP_SUPPLIERS,
    publish_panels,
    store_by_slice,
    stored_panels,
)
from starmart.sources.csv_files import ExportFolder
from starmart.sources.scratch import create_scratch_folder, create_scratch_warehouse
from starmart.sources.tables import DataFolder

# Default filter selections for the reports.
HOME_ZONE = Selection(zone="Valdorsia")
FOCUS_MONTH = Selection(month="2025-05")
FOCUS = Selection("Valdorsia", "2025-05", "Hedge care")
WATCHLIST = tuple(
    Selection(*filter_values)
    for filter_values in product(
        ("Valdorsia", "Capo Zefrino", None), ("2025-05", None), ("Hedge care", None)
    )
)

EXPORTED_COLUMNS = (
    "request_id",
    "requested_at",
    "supplier_name",
    "supply_category",
    "zone",
    "amount",
    "duration_min",
    "status",
)

WEEKEND_BUSINESS_BY_CUSTOMER_ZONE = """
SELECT customers.zone AS customer_zone, calendar.year, calendar.is_weekend,
       count(*) AS requests,
       count(CASE WHEN operators.zone = customers.zone THEN 1 END) AS served_locally,
       count(CASE WHEN suppliers.zone = customers.zone THEN 1 END) AS supplied_locally,
       sum(CASE WHEN status <> 'annullata' THEN amount END)::DECIMAL(28, 2) AS revenue
FROM requests
JOIN calendar USING (date_key)
JOIN operators USING (operator_id)
JOIN suppliers USING (supplier_id)
JOIN customers USING (customer_id)
GROUP BY customers.zone, calendar.year, calendar.is_weekend
"""


def analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a known supplier and operator, enriched with names, service and zone."""
    return build_analysis_view(DataFolder(spark, data_dir))


def slice_requests(
    spark: SparkSession, data_dir: str, *, selection: Selection = FOCUS
) -> DataFrame:
    """Return the requests that match a dashboard selection."""
    return analysis_view(spark, data_dir).filter(selection.matches())


def kpi_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline indicators for the entire fact table, without joining dimensions."""
    return indicators.fact_indicators(DataFolder(spark, data_dir).table("requests"))


def kpi_slices(
    spark: SparkSession, data_dir: str, *, selections: Sequence[Selection] = WATCHLIST
) -> DataFrame:
    """Compute the indicators for each given selection, with zeros for empty selections."""
    view = analysis_view(spark, data_dir)
    return indicators.indicators_per_selection(view, selections).drop(
        "active_customers"
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and store the indicators for every selection."""
    cube = indicators.indicator_cube(analysis_view(spark, data_dir))
    return store_by_slice(create_scratch_warehouse(spark), SLICE_INDICATORS, cube)


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each indicator between the fact table and the joined view."""
    tables = DataFolder(spark, data_dir)
    return indicators.reconcile(tables.table("requests"), build_analysis_view(tables))


def dashboard_overview(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the panels shown when the dashboard first loads."""
    return dashboard.Dashboard(lambda: DataFolder(spark, data_dir)).panels(selection)


def dashboard_month_drilldown(
    spark: SparkSession, data_dir: str, *, selection: Selection = FOCUS
) -> DataFrame:
    """Return the panels for a single-month selection, with a daily trend."""
    return dashboard.panels(DataFolder(spark, data_dir), selection)


def dashboard_counts_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and store the trend, hour and status panels for every selection."""
    counts = counts_per_slice(analysis_view(spark, data_dir))
    return store_by_slice(create_scratch_warehouse(spark), SLICE_COUNTS, counts)


def dashboard_from_stored_panels(
    spark: SparkSession, data_dir: str, *, selection: Selection = HOME_ZONE
) -> DataFrame:
    """Precompute all panels for every selection, then look up the given selection."""
    release = publish_panels(
        create_scratch_warehouse(spark), DataFolder(spark, data_dir)
    )
    return stored_panels(release, selection)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone, month and service category filter options with their display order."""
    return dashboard.filter_choices(analysis_view(spark, data_dir))


def top_suppliers(
    spark: SparkSession, data_dir: str, *, selection: Selection = HOME_ZONE
) -> DataFrame:
    """Return the top five supplier names by revenue for a selection."""
    return suppliers.top_suppliers_by_revenue(
        suppliers.aggregate_by_supplier_name(DataFolder(spark, data_dir), selection)
    )


def top_suppliers_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and store the top five supplier names by revenue for every selection."""
    rankings = suppliers.top_earners_per_slice(analysis_view(spark, data_dir))
    return store_by_slice(
        create_scratch_warehouse(spark), SLICE_TOP_SUPPLIERS, rankings
    )


def revenue_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all supplier names by revenue, with a running total to show revenue concentration."""
    return suppliers.revenue_concentration(
        suppliers.aggregate_by_supplier_name(DataFolder(spark, data_dir))
    )


def monthly_trend(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Count requests by month."""
    return breakdowns.count_requests_by(
        slice_requests(spark, data_dir, selection=selection), "month"
    )


def daily_drilldown(
    spark: SparkSession, data_dir: str, *, selection: Selection = FOCUS_MONTH
) -> DataFrame:
    """Count requests by day for the selected month."""
    requests = slice_requests(spark, data_dir, selection=selection)
    return breakdowns.count_requests_by(requests, request_day().alias("calendar_date"))


def requests_by_zone(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Count requests by the zone where the service is provided."""
    return breakdowns.count_requests_by(
        slice_requests(spark, data_dir, selection=selection), "zone"
    )


def requests_by_category(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Count requests by service category, with each category's percentage of the total."""
    requests = slice_requests(spark, data_dir, selection=selection)
    return breakdowns.with_percentage(
        breakdowns.count_requests_by(requests, "service_category")
    )


def requests_by_hour(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Count requests by hour of day."""
    requests = slice_requests(spark, data_dir, selection=selection)
    return breakdowns.count_requests_by(
        requests, hour("requested_at").alias("hour_of_day")
    )


def status_counts(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Count completed, cancelled and late requests."""
    return breakdowns.status_counts(
        slice_requests(spark, data_dir, selection=selection)
    )


def monthly_trend_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's monthly trend with month-over-month and year-over-year comparisons."""
    return breakdowns.zone_trend(analysis_view(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average demand by weekday and hour."""
    return breakdowns.weekly_profile(DataFolder(spark, data_dir).table("requests"))


def export_view_csv(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Export the analysis view as CSV, by default to a scratch folder, and read it back."""
    export = ExportFolder(spark, folder or create_scratch_folder(spark, "export"))
    export.write(
        {"analysis_view": analysis_view(spark, data_dir).select(*EXPORTED_COLUMNS)}
    )
    return export.read("analysis_view")


def warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = WEEKEND_BUSINESS_BY_CUSTOMER_ZONE
) -> DataFrame:
    """Run a SQL query against the warehouse tables. The default query joins all five."""
    return adhoc.run_sql(DataFolder(spark, data_dir), statement)
