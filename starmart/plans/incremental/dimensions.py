"""Change detection, upserts and SCD Type 2 history for dimension tables.

Rejected rows are unreliable, so their keys are treated as neither updated nor deleted.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starmart.functions.dates import date_literal
from starmart.functions.measures import zero_if_null
from starmart.operators.changes import INSERTED, UPDATED, detect_changes, upsert
from starmart.operators.validation import ValidatedExport, is_accepted
from starmart.plans.loading.layout import (
    changes_table_name,
    quarantine_table_name,
    write_table,
)
from starmart.schema import TableSpec
from starmart.session import run_concurrently
from starmart.sources.warehouse import Draft

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Row counts from merging an export into a dimension."""

    inserted: int
    updated: int
    rejected: int


def merge_dimension(draft: Draft, export: ValidatedExport) -> MergeReport:
    """Upsert the export's accepted rows. Stored keys missing from the export are retained."""
    spec = export.spec
    stored_df = draft.table(spec.name)
    actions_df = detect_changes(export.accepted, stored_df, spec).select(
        spec.key, "action"
    )
    jobs = [
        partial(draft.replace, quarantine_table_name(spec.name), export.rejected),
        partial(draft.replace, changes_table_name(spec.name), actions_df),
        partial(write_table, draft, spec, upsert(stored_df, export.accepted, spec)),
    ]
    rejected, *_ = run_concurrently(draft.spark, jobs)
    counts = dict(
        draft.table(changes_table_name(spec.name)).groupBy("action").count().collect()
    )
    inserted = counts.get(INSERTED, 0)
    updated = counts.get(UPDATED, 0)
    log.info(
        "%s: inserted %d, updated %d, rejected %d",
        spec.name,
        inserted,
        updated,
        rejected,
    )
    return MergeReport(inserted, updated, rejected)


def snapshot_diff(stored_df: DataFrame, export: ValidatedExport) -> DataFrame:
    """Return the ``old`` row, ``new`` row and ``change_type`` for each stored or accepted key.

    ``change_type`` is ``added``, ``changed``, ``removed`` (missing from the export), ``rejected``
    (only in rejected rows) or null if unchanged. ``old`` contains all columns of ``stored_df``.
    """
    key = export.spec.key
    value_cols = export.spec.columns[1:]
    old_df = stored_df.select(key, struct(*stored_df.columns).alias("old"))
    incoming_df = export.labelled.select(
        key, when(is_accepted(), struct(*value_cols)).alias("new")
    )
    new_df = (
        incoming_df.filter(isnotnull(key)).distinct().withColumn("listed", lit(True))
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("listed"), "removed")
        .when(isnull("new"), "rejected")
        .when(struct(*(f"old.{name}" for name in value_cols)) != col("new"), "changed")
    )
    return (
        old_df.join(new_df, key, "full")
        .filter(isnotnull("old") | isnotnull("new"))
        .select(key, change_type.alias("change_type"), "old", "new")
    )


def supplier_changes(
    stored_df: DataFrame, export: ValidatedExport, requests: DataFrame
) -> DataFrame:
    """Return the suppliers a reload would add, change or drop, with a ``stored_requests`` count."""
    request_counts_df = requests.groupBy("supplier_id").count()
    aliases = {"supplier_name": "name", "supply_category": "category", "zone": "zone"}
    return (
        snapshot_diff(stored_df, export)
        .filter(isnotnull("change_type"))
        .join(request_counts_df, "supplier_id", "left")
        .select(
            "supplier_id",
            "change_type",
            *(
                col(side)[name].alias(f"{side}_{alias}")
                for name, alias in aliases.items()
                for side in ("old", "new")
            ),
            zero_if_null("count").alias("stored_requests"),
        )
    )


def history_table_name(spec: TableSpec) -> str:
    """Return the name of a dimension's SCD Type 2 history table."""
    return f"{spec.entity}_history"


def start_history(draft: Draft, spec: TableSpec, rows: DataFrame, as_of: date) -> None:
    """Initialize a dimension's history table with one current version per row."""
    versions_df = rows.select(
        spec.key, _open_version(spec, struct("*"), as_of).alias("version")
    )
    draft.replace(history_table_name(spec), versions_df.select(spec.key, "version.*"))
    draft.notes[history_table_name(spec)] = as_of.isoformat()


def extend_history(draft: Draft, export: ValidatedExport, as_of: date) -> None:
    """Apply a full snapshot effective ``as_of``, closing outdated versions and opening new ones.

    ``valid_to`` is exclusive, so a version opened on the same date is replaced rather than closed.

    Raises:
        ValueError: A later export has already been applied to the history.
    """
    spec = export.spec
    name = history_table_name(export.spec)
    history_df = draft.table(name)
    if as_of < date.fromisoformat(draft.notes[name]):
        raise ValueError(
            f"{name} is already as of {draft.notes[name]}, later than {as_of}"
        )

    old = col("old").dropFields(spec.key)
    change_type = col("change_type")
    closed = old.withField("valid_to", date_literal(as_of)).withField(
        "is_current", lit(False)
    )
    versions = array(
        when(change_type.isin("changed", "removed"), closed).otherwise(old),
        when(
            change_type.isin("added", "changed"), _open_version(spec, col("new"), as_of)
        ),
    )
    latest_df = (
        snapshot_diff(history_df.filter("is_current"), export)
        .select(spec.key, inline(array_compact(versions)))
        .filter("is_current OR valid_from < valid_to")
    )
    jobs = [
        partial(
            draft.replace,
            name,
            history_df.filter("NOT is_current").unionByName(latest_df),
        ),
        partial(draft.replace, quarantine_table_name(name), export.rejected),
    ]
    log.info(
        "%s: %d versions, %d rows rejected", name, *run_concurrently(draft.spark, jobs)
    )
    draft.notes[name] = as_of.isoformat()


def _open_version(spec: TableSpec, row: Column, as_of: date) -> Column:
    return struct(
        date_literal(as_of).alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        *(row[name].alias(name) for name in spec.columns[1:]),
        lit(True).alias("is_current"),
    )
