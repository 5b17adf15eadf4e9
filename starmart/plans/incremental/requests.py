"""Incrementally load a request export into the fact table and its monthly summary.

A *batch* is the accepted rows of an export, whose foreign keys the caller may or may not have
validated. Applying a batch is idempotent. If the warehouse has a calendar or summary table, it is
updated in the same draft as the fact table.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, col, count_if, explode, lit

from starmart.functions.dates import month_label
from starmart.functions.measures import request_count, revenue
from starmart.operators.changes import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    detect_changes,
    unmatched_stored_rows,
)
from starmart.operators.cleaning import passes_cleaning
from starmart.operators.frames import observe_metrics, union_all
from starmart.operators.partitions import limit_task_size
from starmart.operators.sieve import Sieve
from starmart.operators.star import build_calendar, with_date_columns
from starmart.operators.validation import ValidatedExport, is_accepted
from starmart.plans.loading.layout import changes_table_name, quarantine_table_name
from starmart.schema import CALENDAR, REQUESTS
from starmart.session import default_settings, run_concurrently
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.warehouse import UNSORTED_WRITES, Draft

log = logging.getLogger(__name__)

MONTHLY_SUMMARY = "monthly_summary"


@dataclass(frozen=True)
class AppendReport:
    """Row counts from an append. Rows are skipped if their ID already exists."""

    appended: int
    skipped: int
    rejected: int


@dataclass(frozen=True)
class ChangeSet:
    """The changes a batch makes to the fact table.

    Attributes:
        changes: The inserted and updated requests, with their ``action``.
        months: The affected month partitions, including those that updated rows move out of.
        kept: The unchanged stored requests in those partitions.
    """

    changes: DataFrame
    months: list[str]
    kept: DataFrame

    @property
    def actions(self) -> DataFrame:
        """The ID and ``action`` of each inserted or updated request."""
        return self.changes.select(REQUESTS.key, "action")

    @property
    def requests(self) -> DataFrame:
        """All requests in the affected months after the merge."""
        return self.kept.unionByName(self.changes.drop("action"))


def compute_change_set(stored_df: DataFrame, export: ValidatedExport) -> ChangeSet:
    """Compute the month partitions a batch affects and their contents after the merge.

    IDs are matched first, so full rows are shuffled only if their ID may exist on both sides.
    """
    stored_df, batch_df = with_date_columns(stored_df), export.accepted
    key_filter = Sieve.of(export.counterparts(stored_df), REQUESTS.key)
    jobs = [partial(key_filter.candidates, df) for df in (batch_df, stored_df)]
    batch_candidates_df, stored_candidates_df = run_concurrently(
        stored_df.sparkSession, jobs
    )

    detected_df = detect_changes(batch_candidates_df, stored_candidates_df, REQUESTS)
    moved_from = col("stored.requested_at").alias("moved_from")
    diff_df = materialize(
        detected_df.select(*REQUESTS.columns, "action", moved_from), "changes"
    )
    new_df = key_filter.others(batch_df).withColumn("action", lit(INSERTED))
    changes_df = union_all([diff_df, new_df], fill_missing=True)
    days = explode(array("requested_at", "moved_from").cast("array<date>")).alias("day")
    months = _months(
        changes_df.select(days).withColumn("month", month_label(col("day")))
    )

    unchanged_df = unmatched_stored_rows(
        stored_candidates_df, diff_df, REQUESTS
    ).unionByName(key_filter.others(stored_df))
    unchanged_df = unchanged_df.filter(col("month").isin(months)).select(
        *REQUESTS.columns
    )
    return ChangeSet(
        with_date_columns(changes_df.drop("moved_from")),
        months,
        with_date_columns(unchanged_df),
    )


@scratch_scope()
def append_requests(draft: Draft, export: ValidatedExport) -> AppendReport:
    """Append the batch's requests with new IDs, without rewriting existing files."""
    new_df, rejected_df = _find_new_requests(draft.table(REQUESTS.name), export)
    jobs = [
        partial(draft.append, REQUESTS.name, with_date_columns(new_df), gather=False),
        partial(draft.replace, quarantine_table_name(REQUESTS.name), rejected_df),
    ]
    appended, rejected = run_concurrently(draft.spark, jobs)
    _update_derived_tables(draft)

    report = AppendReport(
        appended, export.report(rejected).loaded_rows - appended, rejected
    )
    log.info(
        "Appended %d requests, skipped %d, rejected %d",
        appended,
        report.skipped,
        rejected,
    )
    return report


@scratch_scope()
def merge_requests(draft: Draft, export: ValidatedExport) -> DataFrame:
    """Upsert the batch into the fact table.

    Only affected month partitions are rewritten. Returns the full fact table after the merge, with
    each row's ``action``.
    """
    change_set = compute_change_set(draft.table(REQUESTS.name), export)
    jobs = [
        partial(_store_change_set, draft, change_set),
        partial(draft.replace, quarantine_table_name(REQUESTS.name), export.rejected),
        partial(draft.replace, changes_table_name(REQUESTS.name), change_set.actions),
    ]
    merged_df, rejected, changed = run_concurrently(draft.spark, jobs)
    _update_derived_tables(draft, change_set.months)
    log.info(
        "Changed %d requests in %s, rejected %d", changed, change_set.months, rejected
    )
    return merged_df


def monthly_summary(requests: DataFrame) -> DataFrame:
    """Aggregate request count and revenue by month and supplier ID."""
    dated_df = with_date_columns(requests)
    return dated_df.groupBy("month", "supplier_id").agg(request_count(), revenue())


def build_summary(draft: Draft, requests: DataFrame) -> None:
    """Write the monthly summary of ``requests``, partitioned by month."""
    draft.replace(MONTHLY_SUMMARY, monthly_summary(requests), partition_by="month")


@scratch_scope()
def refresh_summary(draft: Draft, requests: DataFrame, export: ValidatedExport) -> None:
    """Apply a batch to the monthly summary of an externally stored fact table.

    ``requests`` is that fact table with all previous batches applied, but not this one. Affected
    months are recomputed rather than adjusted, to avoid double counting.
    """
    change_set = compute_change_set(requests, export)
    draft.replace_partitions(
        MONTHLY_SUMMARY, monthly_summary(change_set.requests), change_set.months
    )
    log.info("Refreshed the summary of %s", change_set.months)


def _find_new_requests(
    stored_df: DataFrame, export: ValidatedExport
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's requests with new IDs and the rejected rows found in the same pass.

    IDs are matched first. Full rows are then shuffled only for the existing IDs or the new IDs,
    whichever set is smaller: existing IDs for a fresh export, new IDs for a replayed one.
    """
    key = REQUESTS.key
    keys_df, existing_count = _match_ids(stored_df, export)
    is_mostly_new = 2 * existing_count <= export.tally.report.cleaned_rows
    minority_keys_df = keys_df.filter(col("is_known") == is_mostly_new).select(key)

    key_filter = Sieve.of(minority_keys_df, key)
    cleaned_df = export.labelled.filter(passes_cleaning(REQUESTS))
    candidates = replace(
        export, labelled=key_filter.candidates(cleaned_df, also=~is_accepted())
    )
    if is_mostly_new:
        new_df = candidates.accepted.join(minority_keys_df, key, "anti").unionByName(
            key_filter.others(export.accepted)
        )
    else:
        new_df = candidates.accepted.join(minority_keys_df, key, "semi")
    return new_df, candidates.rejected


def _match_ids(stored_df: DataFrame, export: ValidatedExport) -> tuple[DataFrame, int]:
    """Return the export's IDs, partitioned by ``is_known``, and the number that already exist."""
    key, observation = REQUESTS.key, Observation()
    existing_keys_df = export.counterparts(stored_df).select(
        key, lit(True).alias("is_known")
    )
    keys_df = export.unique_keys.join(existing_keys_df, key, "left").fillna(
        {"is_known": False}
    )
    observed_df = observe_metrics(keys_df, observation, known=count_if("is_known"))
    with limit_task_size(keys_df), default_settings(
        stored_df.sparkSession, UNSORTED_WRITES
    ):
        return (
            materialize(observed_df, "matched-ids", "is_known"),
            observation.get["known"],
        )


def _store_change_set(draft: Draft, revision: ChangeSet) -> DataFrame:
    """Write each action's rows to separate folders, so the action is recoverable without a join."""
    name = REQUESTS.name
    draft.replace_partitions(name, revision.kept, revision.months, gather=False)
    dfs_by_action = {UNCHANGED: draft.table(name)}
    for action in (UPDATED, INSERTED):
        previous_state = draft.tables[name]
        df = revision.changes.filter(col("action") == action).drop("action")
        draft.append(name, df, gather=False)
        dfs_by_action[action] = draft.added_since(name, previous_state)
    return union_all(
        df.withColumn("action", lit(action)) for action, df in dfs_by_action.items()
    )


def _update_derived_tables(draft: Draft, replaced_months: Sequence[str] = ()) -> None:
    """Propagate this draft's fact table changes to the calendar and summary, if they exist."""
    fact_df = draft.table_with_origin(REQUESTS.name)
    written_df = fact_df.filter(col("written_in") == draft.number)
    if CALENDAR.name in draft:
        is_replaced = month_label(col("calendar_date")).isin(*replaced_months)
        calendar_df = (
            draft.table(CALENDAR.name)
            .filter(~is_replaced)
            .unionByName(build_calendar(written_df))
        )
        draft.replace(CALENDAR.name, calendar_df.distinct())
    if MONTHLY_SUMMARY in draft:
        months = sorted({*replaced_months, *_months(written_df)})
        summary_df = monthly_summary(fact_df.filter(col("month").isin(months)))
        draft.replace_partitions(MONTHLY_SUMMARY, summary_df, months)


def _months(df: DataFrame) -> list[str]:
    """Collect the distinct ``month`` values. Their number is bounded by the calendar range."""
    return sorted(row.month for row in df.select("month").dropna().distinct().collect())
