"""The standard incremental load: merge a full export into the star schema in one release."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from starmart.functions.measures import sum_amounts
from starmart.operators.frames import union_all
from starmart.operators.validation import check_export
from starmart.plans.incremental.dimensions import merge_dimension
from starmart.plans.incremental.requests import merge_requests
from starmart.plans.loading.layout import create_star_schema, quarantine_table_name
from starmart.plans.loading.rebuild import quarantine_malformed
from starmart.schema import DIMENSIONS, REQUESTS, REVENUE_TYPE, STAR_TABLES, TableSpec
from starmart.session import run_concurrently
from starmart.sources.scratch import scratch_scope
from starmart.sources.warehouse import Release, Warehouse


@scratch_scope()
def merge_export(
    warehouse: Warehouse, exports: Mapping[TableSpec, DataFrame]
) -> Release:
    """Merge the dimensions and then the requests into a warehouse, which may be empty.

    A request may reference any customer, supplier or operator that is stored or in the export.
    Rejected rows and malformed CSV records are quarantined, as in a full rebuild.
    """
    draft = warehouse.draft()
    create_star_schema(draft)

    def validate_and_merge(spec: TableSpec) -> None:
        merge_dimension(draft, check_export(exports[spec], spec))

    run_concurrently(
        warehouse.spark, [partial(validate_and_merge, spec) for spec in DIMENSIONS]
    )
    dimension_dfs = {spec: draft.table(spec.name) for spec in DIMENSIONS}
    merge_requests(draft, check_export(exports[REQUESTS], REQUESTS, dimension_dfs))
    quarantine_malformed(draft, exports)
    return draft.publish()


def compare_releases(before: Release, after: Release) -> DataFrame:
    """Return per-table change counts between two releases, with totals for the later release."""
    return union_all(_compare_table(before, after, spec) for spec in STAR_TABLES)


def _compare_table(before: Release, after: Release, spec: TableSpec) -> DataFrame:
    old_df = _prepare_for_comparison(before, after, spec).toDF(
        spec.key, "old", "is_old"
    )
    new_df = _prepare_for_comparison(after, before, spec).toDF(
        spec.key, "new", "is_new"
    )
    is_changed = coalesce(col("old") != col("new"), lit(True))
    rejected_count = lit(0)
    if quarantine_table_name(spec.name) in after:
        rejected_count = (
            after.table(quarantine_table_name(spec.name)).agg(count("*")).scalar()
        )
    amount = lit(None).cast(REVENUE_TYPE)
    if spec is REQUESTS:
        amount = after.table(spec.name).agg(sum_amounts("amount")).scalar()
    counts_df = old_df.join(new_df, spec.key, "full").agg(
        lit(spec.name).alias("table_name"),
        count_if(isnull("is_old")).alias("inserted_rows"),
        count_if(col("is_old") & col("is_new") & is_changed).alias("updated_rows"),
        count_if(isnull("is_new")).alias("removed_rows"),
        count("is_new").alias("stored_rows"),
    )
    *change_cols, stored_col = counts_df.columns
    rejected_count = rejected_count.cast("bigint").alias("rejected_rows")
    return counts_df.select(
        *change_cols, rejected_count, stored_col, amount.alias("amount_total")
    )


def _prepare_for_comparison(
    release: Release, other: Release, spec: TableSpec
) -> DataFrame:
    """Select each row's key, a struct of its values, and a presence flag for the outer join.

    Rows in a month partition missing from ``other`` cannot equal any row there, so their values
    are set to null.
    """
    values = struct(*spec.columns[1:])
    table = release.tables[spec.name]
    other_table = other.tables[spec.name]
    if table.partition_by == other_table.partition_by == "month":
        other_months = sorted(set(map(other_table.partition_of, other_table.folders)))
        values = when(isnull("month") | col("month").isin(other_months), values)
    return release.table(spec.name).select(spec.key, values, lit(True))
