"""Tests for full loads: stored tables, load reports, and state after a rejection or interruption.

The invalid rows are synthetic test data.
"""

import re
from dataclasses import astuple
from datetime import date
from functools import partial

import pytest

from starmart.crosscheck import statement
from starmart.operators import validation
from starmart.operators.cleaning import has_valid_status
from starmart.operators.star import with_date_columns
from starmart.plans.loading.layout import create_star_schema
from starmart.plans.loading.rebuild import (
    LoadRefused,
    validate_exports,
    load_calendar,
    load_dimension,
    rebuild,
    rebuild_from_csv,
    refresh_quarantine,
)
from starmart.plans.quality.integrity import constraint_violations
from starmart.schema import CUSTOMERS, ITALIAN_NAMES, OPERATORS, REQUESTS, STAR_TABLES
from starmart.session import run_concurrently
from starmart.sources.csv_files import ExportFolder
from starmart.sources.tables import DataFolder
from tests.costs import measured
from tests.sample_export import FILES, write_sample_export
from tests.support import (
    collect_multiset,
    exported,
    create_dataframe,
    make_request,
    run_in_duckdb,
    collect_tuples,
    write_folder,
)

VALID_REQUEST = "RQ0006,CL0004,FR0004,OP0001,2026-03-29 02:30,20.25"


def collect_star_tables(release) -> dict:
    return {
        spec.name: collect_multiset(release.table(spec.name)) for spec in STAR_TABLES
    }


@pytest.fixture
def old_release(spark, warehouse):
    draft = warehouse.draft()
    draft.replace("requests", spark.range(3))
    draft.replace("left_over", spark.range(1))
    return draft.publish()


def test_load_report_accounts_for_every_row(sample_load):
    assert [astuple(table) for table in sample_load.tables] == [
        ("customers", 7, 0, 1, 1, 0, 5),
        ("suppliers", 4, 0, 0, 0, 0, 4),
        ("operators", 3, 0, 0, 0, 0, 3),
        ("requests", 11, 3, 0, 2, 0, 6),
    ]
    assert [sample_load.written[spec.name] for spec in STAR_TABLES] == [5, 4, 3, 5, 6]


def test_tables_match_declared_schemas(sample_load):
    for spec in STAR_TABLES:
        derived_columns = (
            [("date_key", "int"), ("month", "string")] if spec is REQUESTS else []
        )
        assert sample_load.release.table(spec.name).dtypes == [
            *spec.types.items(),
            *derived_columns,
        ]


def test_calendar_contains_only_dates_with_requests(sample_load):
    calendar_df = sample_load.release.table("calendar")
    assert collect_multiset(
        calendar_df.select("date_key", "weekday_name", "is_weekend")
    ) == collect_multiset(
        [
            (20260105, "Lunedì", 0),
            (20260110, "Sabato", 1),
            (20260201, "Domenica", 1),
            (20260203, "Martedì", 0),
            (20260329, "Domenica", 1),
        ]
    )


def test_rebuild_does_not_rescan_requests_for_calendar(spark, warehouse, tmp_path):
    row_count = 2000
    raw_rows = [
        exported(make_request(n, at=f"2025-05-{n % 20 + 10} 10:00"))
        for n in range(row_count)
    ]
    data = DataFolder(spark, write_folder(tmp_path / "data", raw_requests=raw_rows))
    with measured(spark, tmp_path) as metrics:
        report = rebuild(warehouse, data.exports())
    assert report.written["calendar"] == 20
    # One scan each for the row counts, the two key checks, the fact table and the quarantine.
    assert metrics.rows_read < 5.5 * row_count


@pytest.mark.parametrize(
    "times",
    [
        [],
        [
            "1900-01-01 00:00",
            "1969-12-31 23:59",
            "2026-03-29 02:30",
            "2099-12-31 23:59",
        ],
        [
            "0001-01-01 00:00",
            "1899-12-31 23:59",
            "2026-03-29 02:30",
            "2100-01-01 00:00",
        ],
    ],
)
def test_calendar_includes_dates_of_invalid_requests(spark, warehouse, tmp_path, times):
    null_key_rows = [
        (*[None] * 4, time, None, None, "completata") for time in [*times, None, "soon"]
    ]
    raw_rows = [
        *null_key_rows,
        *null_key_rows,
        exported(make_request(1, status="lost")),
        (None,) * 8,
    ]
    data = DataFolder(spark, write_folder(tmp_path / "data", raw_requests=raw_rows))
    calendar_df = rebuild(warehouse, data.exports()).release.table("calendar")
    assert collect_multiset(calendar_df.select("date_key")) == collect_multiset(
        (int(t[:10].replace("-", "")),) for t in times
    )


def test_italian_file_and_column_names_produce_same_tables(
    spark, warehouse, tmp_path, sample_load
):
    for name, content in FILES.items():
        header, body = content.split("\n", 1)
        italian_header = re.sub(r"\w+", lambda match: ITALIAN_NAMES[match[0]], header)
        (tmp_path / f"{ITALIAN_NAMES[name]}.csv").write_text(
            f"{italian_header}\n{body}", "utf-8-sig"
        )
    release = rebuild_from_csv(spark, str(tmp_path), warehouse.location).release
    assert collect_star_tables(release) == collect_star_tables(sample_load.release)


def test_strict_load_fails_on_any_single_violation(
    spark, warehouse, old_release, tmp_path
):
    def count_rejected_rows(valid_value: str, invalid_value: str) -> list[int]:
        requests_csv = FILES["requests"].replace(
            VALID_REQUEST, VALID_REQUEST.replace(valid_value, invalid_value)
        )
        source = write_sample_export(tmp_path / valid_value, requests=requests_csv)
        with pytest.raises(LoadRefused) as exc_info:
            rebuild_from_csv(spark, source, warehouse.location, strict=True)
        return [table.rejected_rows for table in exc_info.value.tables]

    replacements = {
        "RQ0006": "RQ0001",
        "CL0004": "",
        "FR0004": "FR9999",
        "20.25": '"1.234,56"',
        "2026-03-29": "2026-02-30",
    }
    rejected_counts = run_concurrently(
        spark, [partial(count_rejected_rows, *pair) for pair in replacements.items()]
    )
    assert rejected_counts == [[0, 0, 0, count] for count in (2, 1, 1, 1, 1)]
    assert warehouse.current() == old_release


def test_malformed_records_are_quarantined_or_fail_strict_load(
    spark, warehouse, old_release, tmp_path, sample_load
):
    source = write_sample_export(
        tmp_path / "export",
        suppliers=FILES["suppliers"] + "FR0009,Rossi, Figli,Tools,Lazio\n",
        requests=FILES["requests"].replace("RQ0002,", '"never closed\nRQ0002,'),
    )
    with pytest.raises(
        LoadRefused, match="malformed records: {'suppliers': 1, 'requests': 1}"
    ):
        rebuild_from_csv(spark, source, warehouse.location, strict=True)
    assert warehouse.current() == old_release

    report = rebuild_from_csv(spark, source, warehouse.location)
    assert collect_star_tables(report.release) == collect_star_tables(
        sample_load.release
    )
    assert astuple(report.files["requests"]) == (12, 1, 0, 0)
    assert collect_multiset(
        report.release.table("malformed_suppliers")
    ) == collect_multiset(
        [("suppliers.csv", "surplus_fields", "FR0009,Rossi, Figli,Tools,Lazio")]
    )


def test_rebuild_can_be_rerun_after_interruption_at_any_step(
    spark, warehouse, old_release, tmp_path, sample_load
):
    exports = ExportFolder(spark, write_sample_export(tmp_path / "export")).exports()

    def run_interrupted_rebuild(last_step: str) -> None:
        def interrupt(step):
            if step == last_step:
                raise InterruptedError

        with pytest.raises(InterruptedError):
            rebuild(warehouse, exports, on_progress=interrupt)

    run_concurrently(
        spark,
        [
            partial(run_interrupted_rebuild, step)
            for step in ("checked", "dimensions", "fact")
        ],
    )
    assert warehouse.current() == old_release

    rebuild(warehouse, exports)
    assert collect_star_tables(warehouse.current()) == collect_star_tables(
        sample_load.release
    )
    assert "left_over" not in warehouse.current()


def test_quarantine_stores_reasons_and_raw_text_and_is_overwritten(
    spark, warehouse, tmp_path
):
    requests_csv = (
        FILES["requests"] + "RQ0001,cl0001,FR0001,,soon,n.d.,47.5,completata\n"
    )
    source = write_sample_export(tmp_path / "dirty", requests=requests_csv)
    release = refresh_quarantine(warehouse, ExportFolder(spark, source).exports())
    quarantine_df = release.table("quarantine_requests").select(
        "unreadable_amount", "reasons"
    )
    all_reasons = (
        "duplicate_key,missing_value,bad_time,bad_amount,bad_duration,unknown_customer"
    )
    assert collect_multiset(quarantine_df) == collect_multiset(
        [(None, "duplicate_key"), ("n.d.", all_reasons)]
    )

    corrected_exports = ExportFolder(
        spark, write_sample_export(tmp_path / "corrected")
    ).exports()
    assert (
        refresh_quarantine(warehouse, corrected_exports)
        .table("quarantine_requests")
        .count()
        == 0
    )


def test_validation_labels_are_unchanged_when_invalid_keys_exceed_broadcast_limit(
    spark, folders, monkeypatch, configure
):
    monkeypatch.setattr(validation, "MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    labelled_df = validate_exports(DataFolder(spark, folders["awkward"]).exports())[
        REQUESTS
    ].labelled
    expected = run_in_duckdb(folders["awkward"], statement("labelled_requests"))
    assert collect_multiset(
        labelled_df.filter(has_valid_status()).select(*expected.column_names)
    ) == collect_multiset(expected)


def test_loaded_warehouse_has_no_constraint_violations(sample_load):
    assert (
        constraint_violations(sample_load.release)
        .filter("violating_rows > 0")
        .isEmpty()
    )


def test_audit_detects_each_violation_type(spark, warehouse):
    draft = warehouse.draft()
    create_star_schema(draft)
    operator_rows = [("OP1", "Lazio", "Care"), ("OP1", None, "Care")]
    draft.append("operators", create_dataframe(spark, operator_rows, OPERATORS.schema))
    request_rows = [
        make_request(1, customer=None),
        make_request(2, customer=None),
        make_request(3),
    ]
    draft.append(
        "requests",
        with_date_columns(create_dataframe(spark, request_rows, REQUESTS.schema)),
    )
    create_star_schema(draft)

    violations_df = constraint_violations(draft.publish())
    assert {row[:3]: row[3] for row in collect_tuples(violations_df) if row[3]} == {
        ("operators", "primary_key", "operator_id"): 2,
        ("operators", "not_null", "zone"): 1,
        ("requests", "not_null", "customer_id"): 2,
        ("requests", "foreign_key", "customer_id"): 1,
        ("requests", "foreign_key", "supplier_id"): 3,
        ("requests", "foreign_key", "date_key"): 3,
    }


def test_single_table_loads_leave_other_tables_unchanged(spark, warehouse, old_release):
    customer_rows = [
        ("CL1", " ", "2026-01-02"),
        ("CL2", "Lazio", "2026-02-30"),
        (None, "Lazio", ""),
    ]
    report = load_dimension(
        warehouse,
        create_dataframe(spark, customer_rows, CUSTOMERS.text_schema),
        CUSTOMERS,
    )
    assert astuple(*report.tables) == ("customers", 3, 0, 0, 0, 2, 1)

    raw_request = (
        None,
        None,
        None,
        None,
        "2026-01-05 08:15",
        "n.d.",
        None,
        "completata",
    )
    release = load_calendar(
        warehouse, create_dataframe(spark, [raw_request], REQUESTS.text_schema)
    ).release
    assert release.notes["last_load"]["written"] == {"calendar": 1}
    assert collect_multiset(release.table("customers")) == collect_multiset(
        [("CL1", "", date(2026, 1, 2))]
    )
    reasons_df = release.table("quarantine_customers").select("reasons")
    assert collect_multiset(reasons_df) == collect_multiset(
        [("bad_date",), ("missing_value",)]
    )
    assert release.tables["requests"] == old_release.tables["requests"]
