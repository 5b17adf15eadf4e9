"""Entry points for running load jobs on a data folder, each with its own scratch warehouse."""

import logging
from contextlib import suppress
from dataclasses import astuple, fields

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from starmart.functions.measures import sum_amounts, zero_if_null
from starmart.operators.cleaning import has_valid_status, is_parseable, tally
from starmart.operators.frames import literal_rows, observe_metrics, union_all
from starmart.operators.star import build_analysis_view
from starmart.operators.validation import TableReport
from starmart.plans.loading import rebuild as jobs
from starmart.plans.loading.layout import adopt, quarantine_table_name
from starmart.plans.loading.staging import STAGED_FILES, stage_delivery
from starmart.plans.reporting.indicators import INDICATORS, compute_indicators
from starmart.schema import (
    CALENDAR,
    CUSTOMERS,
    EXPORTED_TABLES,
    OPERATORS,
    REQUESTS,
    REVENUE_TYPE,
    STAR_TABLES,
    SUPPLIERS,
    TableSpec,
)
from starmart.sources.csv_files import ExportFolder
from starmart.sources.deliveries import parse_file_records
from starmart.sources.scratch import create_scratch_folder, create_scratch_warehouse
from starmart.sources.tables import DataFolder
from starmart.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)


def clean_requests(
    spark: SparkSession, data_dir: str, *, report: Observation | None = None
) -> DataFrame:
    """Clean and cast the exported requests; ``readable`` is false if a value failed to parse.

    Rows dropped for an invalid status are counted in the same pass and recorded in the
    ``invalid_status`` metric of ``report``.
    """
    counted_df = tally(DataFolder(spark, data_dir).export(REQUESTS), REQUESTS)
    dropped_count = zero_if_null(F.sum(when(~has_valid_status(), col("copies"))))
    cleaned_df = observe_metrics(
        counted_df, report, invalid_status=dropped_count
    ).filter(has_valid_status())
    return cleaned_df.select(
        *REQUESTS.columns, is_parseable(REQUESTS).alias("readable")
    )


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exports as CSV, rebuild the star schema from them, and return the fact table."""
    landing = _land_exports(DataFolder(spark, data_dir), *EXPORTED_TABLES)
    report = jobs.rebuild_from_csv(
        spark, landing.path, create_scratch_folder(spark, "warehouse")
    )
    return report.release.table(REQUESTS.name).drop("month")


def warehouse_strict_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict, all-or-nothing rebuild and return the outcome for each table."""
    data = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    initial_release = adopt(warehouse, data)
    try:
        table_reports = jobs.rebuild(warehouse, data.exports(), strict=True).tables
    except jobs.LoadRefused as error:
        log.warning("%s", error)
        table_reports = error.tables

    current_release = warehouse.current()
    return union_all(
        current_release.table(report.table_name).agg(
            lit(report.table_name).alias("table_name"),
            lit(report.cleaned_rows).cast("bigint").alias("cleaned_rows"),
            lit(report.rejected_rows).cast("bigint").alias("violating_rows"),
            lit(current_release.number > initial_release.number).alias("published"),
            count("*").alias("stored_rows"),
        )
        for report in table_reports
    )


def warehouse_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before the fact write, rerun the rebuild, and audit the five tables."""
    data = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    initial_release = adopt(warehouse, data)
    with suppress(_SimulatedFailure):
        jobs.rebuild(warehouse, data.exports(), on_progress=_fail_after_dimensions)

    reopened_warehouse = Warehouse(spark, warehouse.location)
    if reopened_warehouse.current() != initial_release:
        raise RuntimeError("The stopped rebuild changed the published warehouse")
    jobs.rebuild(reopened_warehouse, data.exports())
    release = reopened_warehouse.current()
    return union_all(_audit_table(release, spec) for spec in STAR_TABLES)


def load_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer export and return the dimension table."""
    return _load_dimension(DataFolder(spark, data_dir).export(CUSTOMERS), CUSTOMERS)


def load_supplier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supplier export via CSV, including quoted names, and return the dimension table."""
    landing = _land_exports(DataFolder(spark, data_dir), SUPPLIERS)
    return _load_dimension(landing.export(SUPPLIERS), SUPPLIERS)


def load_operator_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the operator export and return the dimension table."""
    return _load_dimension(DataFolder(spark, data_dir).export(OPERATORS), OPERATORS)


def load_calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar from the exported requests and return the dimension table."""
    raw_df = DataFolder(spark, data_dir).export(REQUESTS)
    return jobs.load_calendar(create_scratch_warehouse(spark), raw_df).release.table(
        CALENDAR.name
    )


def load_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each export that a load drops, deduplicates, rejects and accepts."""
    validated = jobs.validate_exports(DataFolder(spark, data_dir).exports()).values()
    name_column, *count_columns = (field.name for field in fields(TableReport))
    schema = ", ".join(
        [f"{name_column} string", *(f"{column} bigint" for column in count_columns)]
    )
    return literal_rows(
        spark, map(astuple, jobs.row_accounting(spark, validated)), schema
    )


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected requests and return them with all of their rejection reasons."""
    exports = DataFolder(spark, data_dir).exports()
    release = jobs.refresh_quarantine(create_scratch_warehouse(spark), exports)
    return release.table(quarantine_table_name(REQUESTS.name)).select(
        *REQUESTS.columns, "reasons"
    )


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and return the new release's indicators by month and zone."""
    release = jobs.rebuild(
        create_scratch_warehouse(spark), DataFolder(spark, data_dir).exports()
    ).release
    return compute_indicators(build_analysis_view(release), "month", "zone").select(
        "month", "zone", *INDICATORS
    )


def read_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered request files into string columns, allowing headers to vary by file."""
    return parse_file_records(
        DataFolder(spark, data_dir).table("request_files"), REQUESTS
    )


def stage_files_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered request files and return the staging table."""
    files = DataFolder(spark, data_dir).table("request_files")
    return stage_delivery(create_scratch_warehouse(spark), files).table(STAGED_FILES)


class _SimulatedFailure(Exception):
    """Raised to deliberately interrupt a rebuild."""


def _fail_after_dimensions(step: str) -> None:
    if step == "dimensions":
        raise _SimulatedFailure


def _land_exports(data: DataFolder, *specs: TableSpec) -> ExportFolder:
    landing = ExportFolder(data.spark, create_scratch_folder(data.spark, "landing"))
    landing.write({spec.name: data.export(spec) for spec in specs})
    return landing


def _load_dimension(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    report = jobs.load_dimension(
        create_scratch_warehouse(raw_df.sparkSession), raw_df, spec
    )
    return report.release.table(spec.name)


def _audit_table(release: Release, spec: TableSpec) -> DataFrame:
    """Return one row of control totals for detecting missing, duplicate or stale rows."""
    amount = col("amount") if spec is REQUESTS else lit(None).cast(REVENUE_TYPE)
    key_totals = (
        release.table(spec.name)
        .groupBy(col(spec.key).cast("string").alias("key"))
        .agg(count("*").alias("rows"), F.sum(amount).alias("amount"))
    )
    return key_totals.agg(
        lit(spec.name).alias("table_name"),
        zero_if_null(F.sum("rows")).alias("stored_rows"),
        count("key").alias("distinct_keys"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
        when(lit(spec is REQUESTS), sum_amounts("amount")).alias("amount_total"),
    )
