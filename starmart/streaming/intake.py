"""Streaming ingestion and data quality monitoring for raw request records."""

import operator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, xxhash64

from starmart.functions.dates import request_day
from starmart.functions.text import trim_cell
from starmart.operators import cleaning
from starmart.operators.sieve import Sieve
from starmart.operators.star import with_date_columns
from starmart.operators.validation import (
    is_accepted,
    row_error_conditions,
    with_rejection_reasons,
)
from starmart.plans.loading.layout import quarantine_table_name
from starmart.schema import REQUESTS
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Draft, Release, Warehouse
from starmart.streaming.sinks import KeyedTable, StreamJob, create_warehouse_sink

STAGED_REQUESTS = "staged_requests"
DAILY_DEFECTS = KeyedTable("daily_defects", ("calendar_date",))


def stage_requests(raw_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Clean and deduplicate records, then append them to the staging or quarantine table.

    Each batch is deduplicated against both tables, so duplicates are dropped however late they
    arrive, without streaming state. The staging table is partitioned by month, and a batch reads
    only the months it contains. Small appends are compacted as they accumulate.
    """

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        deduplicated_df = materialize(batch.dropDuplicates(), "batch")
        validated_df = with_rejection_reasons(
            deduplicated_df, row_error_conditions(REQUESTS)
        )
        accepted_df = with_date_columns(
            validated_df.filter(is_accepted()).select(*REQUESTS.columns)
        )
        rejected_df = validated_df.filter(~is_accepted())
        jobs = [
            partial(_append_new_rows, draft, STAGED_REQUESTS, accepted_df, "month"),
            partial(
                _append_new_rows,
                draft,
                quarantine_table_name(STAGED_REQUESTS),
                rejected_df,
            ),
        ]
        run_concurrently(draft.spark, jobs)

    return create_warehouse_sink(
        cleaning.parse(raw_df, REQUESTS), warehouse, STAGED_REQUESTS, write_batch
    )


def staged_requests(release: Release) -> DataFrame:
    """Read the typed records from ``stage_requests``, with ``date_key``, as of ``release``."""
    return release.table(STAGED_REQUESTS).drop("month")


def monitor_quality(raw_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain defect counts by type and request date. Undated records count under a null date."""
    raw_columns = {
        "sent_status": trim_cell(col("status")),
        "sent_amount": col("amount"),
    }
    standardized_df = cleaning.standardize(raw_df.withColumns(raw_columns), REQUESTS)

    id_columns = [REQUESTS.key, *(parent.key for parent in REQUESTS.parents)]
    defect_checks = {
        "recased_status": col("status") != col("sent_status"),
        "comma_amounts": isnotnull("amount") & col("sent_amount").contains(","),
        "unreadable_rows": ~cleaning.is_parseable(REQUESTS),
        "missing_ids": reduce(operator.or_, map(isnull, id_columns)),
    }
    is_valid_status = cleaning.has_valid_status()
    counts_df = standardized_df.groupBy(request_day().alias("calendar_date")).agg(
        count("*").alias("rows_seen"),
        count_if(~is_valid_status).alias("invalid_status"),
        *(
            count_if(is_valid_status & check).alias(name)
            for name, check in defect_checks.items()
        ),
    )
    return create_warehouse_sink(
        counts_df, warehouse, DAILY_DEFECTS.name, DAILY_DEFECTS.update, "update"
    )


def _append_new_rows(
    draft: Draft, name: str, rows: DataFrame, partition_by: str | None = None
) -> None:
    if name in draft:
        existing_df = draft.table(name)
        if partition_by:
            partition_values = [
                row[0] for row in rows.select(partition_by).distinct().collect()
            ]
            existing_df = existing_df.filter(col(partition_by).isin(partition_values))
        rows = _exclude_stored_rows(rows, existing_df)
    draft.append(name, rows, partition_by, gather=False)
    draft.merge_appends(name)


def _exclude_stored_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows that are not in ``existing_df``, using null-safe equality.

    Row hashes are matched first. Only rows whose hash may be on both sides are compared in full.
    """
    row_hash = xxhash64(*rows.columns).alias("digest")
    source_df, target_df = (
        df.select(*rows.columns, row_hash) for df in (rows, existing_df)
    )
    # A semi join would be pushed below the hash projection and shuffle the full existing rows.
    hash_filter = Sieve.of(
        target_df.select("digest").join(source_df.select("digest"), "digest"), "digest"
    )
    left_df = hash_filter.candidates(source_df)
    right_df = hash_filter.candidates(target_df)
    is_duplicate = [left_df[name].eqNullSafe(right_df[name]) for name in rows.columns]
    return (
        left_df.join(right_df, is_duplicate, "anti")
        .unionByName(hash_filter.others(source_df))
        .drop("digest")
    )
