"""Incremental load jobs that apply a data folder's exports to its typed tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.operators.changes import UNCHANGED
from starmart.operators.validation import ValidatedExport, check_export
from starmart.plans.incremental import dimensions, requests
from starmart.plans.incremental.whole_export import merge_export, compare_releases
from starmart.plans.loading.layout import adopt, changes_table_name
from starmart.schema import CUSTOMERS, OPERATORS, REQUESTS, SUPPLIERS, TableSpec
from starmart.session import run_concurrently
from starmart.sources.scratch import create_scratch_warehouse
from starmart.sources.tables import DataFolder
from starmart.sources.warehouse import Draft, Release


def warehouse_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all four exports into the star schema in one release and return change counts."""
    source = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    initial_release = adopt(warehouse, source)
    return compare_releases(initial_release, merge_export(warehouse, source.exports()))


def append_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export twice to simulate a retry, and return the fact table.

    ``appended`` flags the rows that were not in the initial table.
    """
    draft, export = _prepare_draft_and_export(spark, data_dir, REQUESTS)
    requests.append_requests(draft, export)
    draft.publish()

    retry_draft = draft.warehouse.draft()
    requests.append_requests(retry_draft, export)
    fact_df = retry_draft.publish().table_with_origin(REQUESTS.name)
    return fact_df.select(
        *REQUESTS.columns, (col("written_in") >= draft.number).alias("appended")
    )


def upsert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export and return the fact table with each row's merge ``action``."""
    draft, export = _prepare_draft_and_export(spark, data_dir, REQUESTS)
    merged_df = requests.merge_requests(draft, export)
    draft.publish()
    return merged_df.select(*REQUESTS.columns, "action")


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export and return the customer dimension with each row's merge ``action``."""
    draft, export = _prepare_draft_and_export(spark, data_dir, CUSTOMERS)
    dimensions.merge_dimension(draft, export)
    return _with_actions(draft.publish(), CUSTOMERS)


def supplier_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes a supplier reload would make and the number of requests affected."""
    source = DataFolder(spark, data_dir)
    export = check_export(source.export(SUPPLIERS), SUPPLIERS)
    return dimensions.supplier_changes(
        source.table("suppliers"), export, source.table("requests")
    )


def operator_history(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_as_of: date = date(2025, 12, 31),
    export_as_of: date = date(2026, 9, 30),
) -> DataFrame:
    """Build the SCD Type 2 history of operator zones and services from the table and the export."""
    source = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    initial_draft = warehouse.draft()
    dimensions.start_history(
        initial_draft, OPERATORS, source.table("operators"), stored_as_of
    )
    initial_draft.publish()

    draft = warehouse.draft()
    dimensions.extend_history(
        draft, check_export(source.export(OPERATORS), OPERATORS), export_as_of
    )
    return draft.publish().table(dimensions.history_table_name(OPERATORS))


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary per supplier after refreshing it with the request export."""
    source = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    fact_df = source.table("requests")
    initial_draft = warehouse.draft()
    jobs = [
        partial(requests.build_summary, initial_draft, fact_df),
        partial(check_export, source.export(REQUESTS), REQUESTS),
    ]
    _, export = run_concurrently(spark, jobs)
    initial_draft.publish()

    draft = warehouse.draft()
    requests.refresh_summary(draft, fact_df, export)
    return draft.publish().table(requests.MONTHLY_SUMMARY)


def _prepare_draft_and_export(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[Draft, ValidatedExport]:
    """Seed a scratch warehouse with the typed table and return a draft and the validated export."""
    source = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    jobs = [
        partial(adopt, warehouse, source, [spec]),
        partial(check_export, source.export(spec), spec),
    ]
    _, export = run_concurrently(spark, jobs)
    return warehouse.draft(), export


def _with_actions(release: Release, spec: TableSpec) -> DataFrame:
    merged_df = release.table(spec.name).select(*spec.columns)
    changes_df = release.table(changes_table_name(spec.name))
    return merged_df.join(changes_df, spec.key, "left").fillna({"action": UNCHANGED})
