"""Full refresh jobs for warehouse tables.

Every job validates first, writes to a draft and publishes once. A rejected or interrupted load
therefore leaves the warehouse unchanged, and an interrupted job can simply be rerun.
"""

import logging
from collections import ChainMap
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_set,
    count_if,
    date_from_unix_date,
    explode,
    unix_date,
    when,
)

from starmart.functions.dates import is_before, request_day
from starmart.operators.cleaning import passes_cleaning, parse
from starmart.operators.frames import literal
from starmart.operators.star import build_calendar
from starmart.operators.validation import (
    ValidatedExport,
    StoredTally,
    TableReport,
    check_export,
    store_tally,
    validate,
)
from starmart.plans.loading.layout import (
    malformed_table_name,
    quarantine_table_name,
    write_table,
)
from starmart.schema import CALENDAR, DIMENSIONS, REQUESTS, TableSpec
from starmart.session import run_concurrently
from starmart.sources.csv_files import CsvExport, ExportFolder
from starmart.sources.csv_reader import CsvCounts
from starmart.sources.scratch import scratch_scope
from starmart.sources.warehouse import Draft, Release, Warehouse

log = logging.getLogger(__name__)

# Only dates in this range are collected while counting requests, so the set stays small.
TRACKED_DATE_RANGE = (date(1900, 1, 1), date(2100, 1, 1))


@dataclass(frozen=True)
class LoadReport:
    """The outcome of a published load.

    Attributes:
        written: Number of rows written per warehouse table.
        files: CSV record counts per table; ``tables`` covers only the well-formed records.
    """

    release: Release
    tables: list[TableReport]
    written: dict[str, int]
    files: dict[str, CsvCounts]


class LoadRefused(Exception):
    """A strict load found constraint violations or malformed records, and changed nothing."""

    def __init__(self, tables: list[TableReport], files: dict[str, CsvCounts]):
        violations = {report.table_name: report.rejected_rows for report in tables}
        malformed = {
            name: counts.malformed for name, counts in files.items() if counts.malformed
        }
        super().__init__(
            f"Load refused; rows that violate a constraint: {violations};"
            f" malformed records: {malformed or 'none'}"
        )
        self.tables, self.files = tables, files


def validate_exports(
    exports: Mapping[TableSpec, DataFrame], *, strict: bool = False
) -> dict[TableSpec, ValidatedExport]:
    """Clean and validate the four exports.

    A request must reference an accepted customer, supplier and operator. Strict mode checks
    foreign keys against all cleaned rows instead, so that an invalid dimension row is not counted
    again for every request that references it.
    """

    def validate_dimension(spec: TableSpec) -> ValidatedExport:
        return check_export(exports[spec], spec)

    jobs = [partial(validate_dimension, spec) for spec in DIMENSIONS]
    jobs.append(lambda: _tally_requests(exports[REQUESTS]))
    spark = (
        exports.spark
        if isinstance(exports, CsvExport)
        else exports[REQUESTS].sparkSession
    )
    *validated, request_tally = run_concurrently(spark, jobs)
    parents = {
        export.spec: export.cleaned if strict else export.accepted
        for export in validated
    }
    validated.append(validate(request_tally, REQUESTS, parents))
    return {export.spec: export for export in validated}


def row_accounting(
    spark: SparkSession, checked: Iterable[ValidatedExport]
) -> list[TableReport]:
    """Return the row counts a load would report for each export, without writing any rows."""
    return run_concurrently(spark, [export.report for export in checked])


def file_counts(exports: Mapping[TableSpec, DataFrame]) -> dict[str, CsvCounts]:
    """Return the CSV record counts per table, or an empty dict for non-CSV exports."""
    specs = exports if isinstance(exports, CsvExport) else ()
    return {spec.name: exports.scanned(spec).counts for spec in specs}


def quarantine_malformed(draft: Draft, exports: Mapping[TableSpec, DataFrame]) -> None:
    """Write malformed records to ``malformed_<table>``, which exists only if there are any."""
    csv_counts = file_counts(exports)
    for spec in exports:
        draft.drop(malformed_table_name(spec.name))
        if spec.name in csv_counts and csv_counts[spec.name].malformed:
            count = draft.replace(
                malformed_table_name(spec.name), exports.scanned(spec).malformed
            )
            log.warning(
                "Set %d malformed records aside in %s",
                count,
                malformed_table_name(spec.name),
            )


def rebuild_from_csv(
    spark: SparkSession,
    source: str,
    location: str,
    *,
    strict: bool = False,
    null_tokens: Collection[str] = (),
) -> LoadReport:
    """Rebuild the warehouse at ``location`` from the four CSV exports in ``source``."""
    exports = ExportFolder(spark, source, null_tokens).exports()
    return rebuild(Warehouse(spark, location), exports, strict=strict)


@scratch_scope()
def rebuild(
    warehouse: Warehouse,
    exports: Mapping[TableSpec, DataFrame],
    *,
    strict: bool = False,
    on_progress: Callable[[str], None] = lambda step: None,
) -> LoadReport:
    """Overwrite the entire warehouse with a star schema built from ``exports``.

    Rows that violate a constraint go to each table's quarantine with their rejection reasons.
    Malformed CSV records go to ``malformed_<table>``.

    Args:
        strict: Abort the load if any row violates a constraint or any record is malformed.
        on_progress: Called with ``"checked"``, ``"dimensions"`` and ``"fact"`` as these steps end.

    Raises:
        LoadRefused: A strict load found a constraint violation or a malformed record.
    """
    validated = validate_exports(exports, strict=strict)
    csv_counts = file_counts(exports)
    if strict:
        reports = row_accounting(warehouse.spark, validated.values())
        if any(r.rejected_rows for r in reports) or any(
            c.malformed for c in csv_counts.values()
        ):
            raise LoadRefused(reports, csv_counts)
    on_progress("checked")

    draft = warehouse.draft()
    draft.drop_all()
    quarantine_malformed(draft, exports)
    jobs = [partial(_store_export, draft, validated[spec]) for spec in DIMENSIONS]
    jobs.append(partial(_store_calendar, draft, _request_days(validated[REQUESTS])))
    rows_written = dict(ChainMap(*run_concurrently(warehouse.spark, jobs)))
    on_progress("dimensions")
    rows_written |= _store_export(draft, validated[REQUESTS])
    on_progress("fact")
    return _publish(draft, validated.values(), rows_written, csv_counts)


@scratch_scope()
def load_dimension(warehouse: Warehouse, raw: DataFrame, spec: TableSpec) -> LoadReport:
    """Overwrite one dimension and its quarantine from its export. Other tables are unchanged."""
    validated = check_export(raw, spec)
    draft = warehouse.draft()
    return _publish(draft, [validated], _store_export(draft, validated), {})


def load_calendar(warehouse: Warehouse, raw_requests: DataFrame) -> LoadReport:
    """Rebuild the calendar from the dates of the exported requests that pass cleaning."""
    draft = warehouse.draft()
    return _publish(
        draft, [], _store_calendar(draft, parse(raw_requests, REQUESTS)), {}
    )


@scratch_scope()
def refresh_quarantine(
    warehouse: Warehouse, exports: Mapping[TableSpec, DataFrame]
) -> Release:
    """Overwrite only the request quarantine, so rows can be fixed upstream before a load."""
    rejected_df = validate_exports(exports)[REQUESTS].rejected
    draft = warehouse.draft()
    log.info(
        "Set %d requests aside",
        draft.replace(quarantine_table_name(REQUESTS.name), rejected_df),
    )
    return draft.publish()


def _tally_requests(raw: DataFrame) -> StoredTally:
    """Materialize the request tally and collect the calendar dates in the same pass."""
    start, end = TRACKED_DATE_RANGE
    is_retained = passes_cleaning(REQUESTS)
    in_range = ~is_before(start) & is_before(end)
    days = collect_set(when(is_retained & in_range, unix_date(request_day())))
    return store_tally(
        raw, REQUESTS, days=days, outside_span=count_if(is_retained & ~in_range)
    )


def _request_days(requests: ValidatedExport) -> DataFrame:
    """Return ``requested_at`` values covering every date in the cleaned requests.

    The requests are rescanned only if some dates fall outside ``TRACKED_DATE_RANGE``.
    """
    metrics = requests.tally.measured
    spark = requests.tally.rows.sparkSession
    if metrics["outside_span"]:
        return requests.cleaned
    days = spark.range(1, numPartitions=1).select(
        explode(literal(metrics["days"], "array<int>")).alias("day")
    )
    return days.select(date_from_unix_date("day").alias("requested_at"))


def _store_export(draft: Draft, checked: ValidatedExport) -> dict[str, int]:
    table_name = checked.spec.name
    quarantine_name = quarantine_table_name(checked.spec.name)
    jobs = [
        partial(write_table, draft, checked.spec, checked.accepted),
        partial(draft.replace, quarantine_name, checked.rejected),
    ]
    return dict(zip((table_name, quarantine_name), run_concurrently(draft.spark, jobs)))


def _store_calendar(draft: Draft, requests: DataFrame) -> dict[str, int]:
    return {CALENDAR.name: write_table(draft, CALENDAR, build_calendar(requests))}


def _publish(
    draft: Draft,
    checked: Iterable[ValidatedExport],
    rows_written: dict[str, int],
    files: dict[str, CsvCounts],
) -> LoadReport:
    reports = [
        export.report(rows_written[quarantine_table_name(export.spec.name)])
        for export in checked
    ]
    for report in reports:
        log.info("Loaded %s", report)
    load_metadata = {
        "checked": [asdict(report) for report in reports],
        "written": rows_written,
        "files": {name: asdict(counts) for name, counts in files.items()},
    }
    return LoadReport(
        draft.publish(last_load=load_metadata), reports, rows_written, files
    )
