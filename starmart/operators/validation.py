"""Validate the star schema's constraints, which Parquet does not enforce.

Rows that violate a constraint are kept and labelled with all of their rejection ``reasons``.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, count, isnotnull, lit, when

from starmart.functions.measures import zero_if_null
from starmart.functions.sizes import MAX_BROADCAST_BYTES, estimate_memory_bytes
from starmart.operators.cleaning import (
    passes_cleaning,
    is_missing,
    tally,
    unparsed_column_name,
)
from starmart.operators.frames import observe_metrics, stack, union_all
from starmart.operators.partitions import limit_task_size
from starmart.schema import TableSpec
from starmart.sources.scratch import materialize, materialize_with_metric

_PARSE_ERROR_REASONS = {
    "signup_date": "bad_date",
    "requested_at": "bad_time",
    "amount": "bad_amount",
    "duration_min": "bad_duration",
}


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return primary key violations: each duplicated ``key_value`` with its ``row_count``."""
    counts = rows.groupBy(col(key).alias("key_value")).agg(
        count(key).alias("row_count")
    )
    return counts.filter(col("row_count") > 1)


def find_orphan_keys(
    rows: DataFrame, parents: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return foreign key violations: each ``column_name`` and ``key_value`` with no parent row.

    Both sides are reduced to one row per value first, so hot keys cannot skew the join.
    """
    key_cols = {
        spec.key: [col(spec.key).cast("string").alias("key_value")] for spec in parents
    }
    foreign_keys = rows.select(stack("column_name", key_cols)).dropna()
    parent_keys = union_all(
        parent.select(lit(spec.key).alias("column_name"), *key_cols[spec.key])
        for spec, parent in parents.items()
    )
    counts = foreign_keys.groupBy(*foreign_keys.columns).agg(
        count("*").alias("row_count")
    )
    return counts.join(parent_keys.distinct(), foreign_keys.columns, "left_anti")


def row_error_conditions(spec: TableSpec) -> dict[str, Column]:
    """Return the row-level error conditions for typed rows, keyed by rejection reason."""
    missing = reduce(operator.or_, (is_missing(spec, name) for name in spec.required))
    return {
        "missing_value": missing,
        **{
            _PARSE_ERROR_REASONS[n]: isnotnull(unparsed_column_name(n))
            for n in spec.formatted
        },
    }


def with_rejection_reasons(
    rows: DataFrame, error_conditions: Mapping[str, Column]
) -> DataFrame:
    """Add ``reasons``: a comma-separated list of the row's failed checks, or ``''`` if none."""
    reasons = (
        when(condition, reason) for reason, condition in error_conditions.items()
    )
    return rows.withColumn("reasons", concat_ws(",", *reasons))


def is_accepted() -> Column:
    """Return a predicate matching rows with no rejection ``reasons``."""
    return col("reasons") == ""


@dataclass(frozen=True)
class TableReport:
    """Row counts by outcome for one export. The last five counts sum to ``rows_read``."""

    table_name: str
    rows_read: int
    invalid_status: int
    empty_rows: int
    duplicate_rows: int
    rejected_rows: int
    loaded_rows: int

    @property
    def cleaned_rows(self) -> int:
        return self.rejected_rows + self.loaded_rows


@dataclass(frozen=True)
class StoredTally:
    """An export's materialized ``tally``, with a preliminary report that assumes no rejections.

    Attributes:
        measured: Additional metrics observed during materialization.
    """

    rows: DataFrame
    report: TableReport
    measured: dict


@dataclass(frozen=True)
class ValidatedExport:
    """A cleaned and validated export.

    Attributes:
        labelled: The ``tally`` rows with their rejection ``reasons``.
        unique_keys: Keys that occur in exactly one cleaned row. Includes every accepted row's key.
    """

    spec: TableSpec
    tally: StoredTally
    labelled: DataFrame
    unique_keys: DataFrame

    @property
    def cleaned(self) -> DataFrame:
        """The deduplicated rows that pass cleaning, whether valid or not."""
        return self.tally.rows.filter(passes_cleaning(self.spec)).drop("copies")

    @property
    def accepted(self) -> DataFrame:
        """The cleaned rows that pass validation, projected to the table's columns."""
        return self.labelled.filter(passes_cleaning(self.spec) & is_accepted()).select(
            *self.spec.columns
        )

    @property
    def rejected(self) -> DataFrame:
        """The cleaned rows that fail validation, with their reasons and raw unparseable values."""
        return self.labelled.filter(passes_cleaning(self.spec) & ~is_accepted()).drop(
            "copies"
        )

    def counterparts(self, existing: DataFrame) -> DataFrame:
        """Return the rows of ``existing`` whose key is in the export's ``unique_keys``.

        An outer or anti join from the export would shuffle all of ``existing``. This semi join,
        which Spark broadcasts when the export is small, filters out most of it first.
        """
        return existing.join(self.unique_keys, self.spec.key, "left_semi")

    def report(self, rejected_rows: int | None = None) -> TableReport:
        """Return the final row counts, computing ``rejected_rows`` unless known from a write."""
        rejected = self.rejected.count() if rejected_rows is None else rejected_rows
        report = self.tally.report
        return replace(
            report, rejected_rows=rejected, loaded_rows=report.cleaned_rows - rejected
        )


def check_export(
    raw: DataFrame,
    spec: TableSpec,
    parents: Mapping[TableSpec, DataFrame] | None = None,
) -> ValidatedExport:
    """Clean and validate an export."""
    return validate(store_tally(raw, spec), spec, parents or {})


def store_tally(raw: DataFrame, spec: TableSpec, **metrics: Column) -> StoredTally:
    """Read an export once and materialize its ``tally`` for downstream checks and writes.

    Args:
        metrics: Additional named aggregates to observe during materialization.
    """
    is_clean = passes_cleaning(spec)
    copies = col("copies")
    # An all-null request has no valid status, so it counts as an invalid status, not an empty row.
    has_status_col = lit("status" in spec.types)
    count_exprs = {
        "rows_read": copies,
        "invalid_status": when(~is_clean & has_status_col, copies),
        "empty_rows": when(~is_clean & ~has_status_col, copies),
        "duplicate_rows": when(is_clean, copies - 1),
        "loaded_rows": when(is_clean, 1),
    }
    totals = {name: zero_if_null(F.sum(expr)) for name, expr in count_exprs.items()}
    observation = Observation()
    rows = observe_metrics(
        tally(raw.select(*spec.columns), spec), observation, **totals, **metrics
    )
    with limit_task_size(raw):
        materialized = materialize(rows, f"cleaned-{spec.name}")
    observed = observation.get
    report = TableReport(
        spec.name, rejected_rows=0, **{name: observed[name] for name in totals}
    )
    return StoredTally(materialized, report, {name: observed[name] for name in metrics})


def validate(
    stored_tally: StoredTally, spec: TableSpec, parents: Mapping[TableSpec, DataFrame]
) -> ValidatedExport:
    """Validate a materialized tally's primary key, values, and foreign keys to ``parents``.

    All rows with a duplicate key are rejected, since there is no way to tell which is correct. The
    key checks read only key columns and produce a table of violations. Usually it is small and is
    broadcast back to the rows. Otherwise the shuffle joins run once and the result is materialized.
    """
    rows = stored_tally.rows
    cleaned = stored_tally.rows.filter(passes_cleaning(spec))
    violations = find_duplicate_keys(cleaned, spec.key).withColumn(
        "column_name", lit(spec.key)
    )
    if parents:
        violations = violations.unionByName(find_orphan_keys(cleaned, parents))
    size_metric = estimate_memory_bytes("key_value")
    with limit_task_size(violations):
        invalid_keys, size = materialize_with_metric(
            violations, f"offending-{spec.name}", size_metric
        )
    can_broadcast = size <= MAX_BROADCAST_BYTES

    def get_invalid_keys(key: str, alias: str) -> DataFrame:
        values = (
            invalid_keys.filter(col("column_name") == key)
            .select("key_value")
            .toDF(alias)
        )
        return broadcast(values) if can_broadcast else values

    foreign_key_checks = {f"unknown_{parent.entity}": parent.key for parent in parents}
    key_checks = {"duplicate_key": spec.key, **foreign_key_checks}
    for reason, key in key_checks.items():
        rows = rows.join(get_invalid_keys(key, reason), col(key) == col(reason), "left")

    error_conditions = {
        "duplicate_key": isnotnull("duplicate_key"),
        **row_error_conditions(spec),
        **{reason: isnotnull(reason) for reason in foreign_key_checks},
    }
    labelled = with_rejection_reasons(rows, error_conditions).drop(*key_checks)
    if can_broadcast:
        unique = cleaned.join(
            get_invalid_keys(spec.key, spec.key), spec.key, "left_anti"
        )
    else:
        with limit_task_size(labelled):
            labelled = materialize(labelled, f"labelled-{spec.name}")
        unique = labelled.filter(
            passes_cleaning(spec) & ~col("reasons").contains("duplicate_key")
        )
    unique_keys = unique.select(spec.key).filter(isnotnull(spec.key))
    return ValidatedExport(spec, stored_tally, labelled, unique_keys)
