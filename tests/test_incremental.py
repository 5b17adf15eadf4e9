"""Test that incremental loads are idempotent and rewrite only changed data."""

from datetime import date
from decimal import Decimal

import pytest

from starmart.operators import validation
from starmart.operators.validation import check_export
from starmart.plans.incremental import dimensions, requests
from starmart.plans.incremental.whole_export import merge_export, compare_releases
from starmart.plans.loading.layout import adopt
from starmart.schema import CALENDAR, CUSTOMERS, OPERATORS, REQUESTS, STAR_TABLES
from starmart.sources.csv_files import ExportFolder
from starmart.sources.tables import DataFolder
from tests.sample_export import FILES, write_sample_export
from tests.support import (
    collect_multiset,
    exported,
    create_dataframe,
    make_request,
    write_folder,
)

EXISTING_REQUESTS = [
    make_request(1, at="2025-01-10 10:00"),
    make_request(2, at="2025-02-10 10:00"),
    make_request(3, at="2025-03-10 10:00"),
    make_request(4, at="2025-03-11 10:00"),
]
MOVED_REQUEST = make_request(2, at="2025-03-10 10:00")
NULL_AMOUNT_REQUEST = make_request(3, at="2025-03-10 10:00", amount=None)
NEW_REQUEST = make_request(5, at="2025-04-10 10:00")
CONFLICTING_REQUESTS = [make_request(4, amount="1"), make_request(4, amount="2")]
MERGED_SUMMARY = [
    ("2025-01", "FR1", 1, Decimal(10)),
    ("2025-03", "FR1", 3, Decimal(20)),
    ("2025-04", "FR1", 1, Decimal(10)),
]


def validate_rows(spark, spec, rows):
    return check_export(
        create_dataframe(spark, map(exported, rows), spec.text_schema), spec
    )


def publish(warehouse, step, *args):
    """Run a step on a new draft and publish it. Returns the release and the step's report."""
    draft = warehouse.draft()
    report = step(draft, *args)
    return draft.publish(), report


def get_shared_month_partitions(before, after, table_name) -> list[str]:
    shared_folders = set(before.tables[table_name].folders) & set(
        after.tables[table_name].folders
    )
    return sorted(folder.rpartition("=")[2] for folder in shared_folders)


@pytest.fixture(scope="module")
def export(spark):
    return validate_rows(
        spark,
        REQUESTS,
        [
            EXISTING_REQUESTS[0],
            MOVED_REQUEST,
            NULL_AMOUNT_REQUEST,
            NEW_REQUEST,
            NEW_REQUEST,
            *CONFLICTING_REQUESTS,
        ],
    )


@pytest.fixture
def start(spark, warehouse, tmp_path):
    source = DataFolder(
        spark, write_folder(tmp_path / "data", fact_requests=EXISTING_REQUESTS)
    )
    adopt(warehouse, source, [REQUESTS, CALENDAR])
    return publish(warehouse, requests.build_summary, source.table("requests"))[0]


def test_append_is_idempotent_and_preserves_existing_files(warehouse, start, export):
    _, first_report = publish(warehouse, requests.append_requests, export)
    release, rerun_report = publish(warehouse, requests.append_requests, export)
    assert (first_report.appended, first_report.skipped, first_report.rejected) == (
        1,
        3,
        2,
    )
    assert (rerun_report.appended, rerun_report.skipped, rerun_report.rejected) == (
        0,
        4,
        2,
    )

    assert collect_multiset(
        release.table("requests").select(*REQUESTS.columns)
    ) == collect_multiset([*EXISTING_REQUESTS, NEW_REQUEST])
    assert get_shared_month_partitions(start, release, "requests") == [
        "2025-01",
        "2025-02",
        "2025-03",
    ]
    assert collect_multiset(release.table("monthly_summary")) == collect_multiset(
        requests.monthly_summary(release.table("requests"))
    )
    assert release.table("calendar").count() == 5


@pytest.mark.parametrize("broadcast_limit", [validation.MAX_BROADCAST_BYTES, 0])
def test_append_with_null_and_duplicate_ids(
    spark, warehouse, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(validation, "MAX_BROADCAST_BYTES", broadcast_limit)
    # The invalid rows are synthetic.
    null_id_row = (None, *NEW_REQUEST[1:])
    null_customer_row = make_request(2, customer=None)
    existing_rows = [
        *EXISTING_REQUESTS,
        EXISTING_REQUESTS[0],
        EXISTING_REQUESTS[0],
        null_id_row,
    ]
    adopt(
        warehouse,
        DataFolder(spark, write_folder(tmp_path, fact_requests=existing_rows)),
        [REQUESTS],
    )
    dropped_rows = [make_request(5, status="lost"), (None,) * len(NEW_REQUEST)]
    invalid_rows = [null_id_row, null_customer_row, *CONFLICTING_REQUESTS]
    export = validate_rows(
        spark,
        REQUESTS,
        [EXISTING_REQUESTS[0], NEW_REQUEST, NEW_REQUEST, *dropped_rows, *invalid_rows],
    )

    for expected in [(1, 1, 4), (0, 2, 4)]:
        release, report = publish(warehouse, requests.append_requests, export)
        assert report == requests.AppendReport(*expected)
        assert collect_multiset(
            release.table("requests").select(*REQUESTS.columns)
        ) == collect_multiset([*existing_rows, NEW_REQUEST])
        assert collect_multiset(
            release.table("quarantine_requests").select(*REQUESTS.columns)
        ) == collect_multiset(invalid_rows)
    assert collect_multiset(release.table("quarantine_requests")) == collect_multiset(
        export.rejected
    )


@pytest.mark.parametrize(
    ("stored", "sent"), [([], []), ([], [NEW_REQUEST]), (EXISTING_REQUESTS, [])]
)
def test_append_with_empty_source_or_target(spark, warehouse, tmp_path, stored, sent):
    adopt(
        warehouse,
        DataFolder(spark, write_folder(tmp_path, fact_requests=stored)),
        [REQUESTS],
    )
    release, report = publish(
        warehouse, requests.append_requests, validate_rows(spark, REQUESTS, sent)
    )
    assert report == requests.AppendReport(len(sent), 0, 0)
    assert collect_multiset(
        release.table("requests").select(*REQUESTS.columns)
    ) == collect_multiset([*stored, *sent])


def test_merge_is_retryable_and_rewrites_only_changed_partitions(
    warehouse, start, export
):
    requests.merge_requests(warehouse.draft(), export)
    assert warehouse.current() == start

    release, _ = publish(warehouse, requests.merge_requests, export)
    expected = [
        EXISTING_REQUESTS[0],
        MOVED_REQUEST,
        NULL_AMOUNT_REQUEST,
        EXISTING_REQUESTS[3],
        NEW_REQUEST,
    ]
    assert collect_multiset(
        release.table("requests").select(*REQUESTS.columns)
    ) == collect_multiset(expected)
    assert collect_multiset(release.table("monthly_summary")) == collect_multiset(
        MERGED_SUMMARY
    )
    assert release.table("requests").join(
        release.table("calendar"), "date_key"
    ).count() == len(expected)
    assert release.table("quarantine_requests").count() == 2
    assert get_shared_month_partitions(start, release, "requests") == ["2025-01"]

    rerun_release, _ = publish(warehouse, requests.merge_requests, export)
    assert rerun_release.tables["requests"] == release.tables["requests"]


def test_refresh_summary_is_idempotent(warehouse, start, export):
    for _ in range(2):
        release, _ = publish(
            warehouse, requests.refresh_summary, start.table("requests"), export
        )
        assert collect_multiset(release.table("monthly_summary")) == collect_multiset(
            MERGED_SUMMARY
        )
        assert get_shared_month_partitions(start, release, "monthly_summary") == [
            "2025-01"
        ]


def test_merge_dimension_reports_upsert_counts(spark, warehouse, tmp_path):
    day = date(2025, 1, 1)
    existing_rows = [(f"CL{i}", "Lazio", day) for i in range(4)]
    adopt(
        warehouse,
        DataFolder(spark, write_folder(tmp_path, dim_customers=existing_rows)),
        [CUSTOMERS],
    )
    upserts = [("CL1", "LAZIO", day), ("CL9", "Lazio", day)]
    export = validate_rows(
        spark, CUSTOMERS, [existing_rows[0], ("CL2", None, day), *upserts]
    )

    for expected in [(1, 1, 1), (0, 0, 1)]:
        release, report = publish(warehouse, dimensions.merge_dimension, export)
        assert (report.inserted, report.updated, report.rejected) == expected
        assert collect_multiset(release.table("customers")) == collect_multiset(
            [existing_rows[0], *existing_rows[2:], *upserts]
        )


def test_merge_into_empty_warehouse_matches_full_load(
    spark, warehouse, tmp_path, sample_load
):
    exports = ExportFolder(spark, write_sample_export(tmp_path / "export")).exports()
    release = merge_export(warehouse, exports)
    assert release.number == 1
    for spec in STAR_TABLES:
        assert collect_multiset(release.table(spec.name)) == collect_multiset(
            sample_load.release.table(spec.name)
        )


def test_merge_removes_unreferenced_calendar_dates(warehouse, start, export):
    release, _ = publish(warehouse, requests.merge_requests, export)
    date_keys = sorted(row.date_key for row in release.table("calendar").collect())
    assert date_keys == [20250110, 20250310, 20250311, 20250410]


def test_merge_quarantines_malformed_records_until_corrected(
    spark, warehouse, tmp_path
):
    malformed_dir = write_sample_export(
        tmp_path / "faulty", operators=FILES["operators"] + "a,b,c,d\n"
    )
    first_release = merge_export(
        warehouse, ExportFolder(spark, malformed_dir).exports()
    )
    assert first_release.table("malformed_operators").first().record == "a,b,c,d"

    valid_dir = write_sample_export(tmp_path / "sound")
    second_release = merge_export(warehouse, ExportFolder(spark, valid_dir).exports())
    assert "malformed_operators" not in second_release
    assert {
        row[1:5] for row in compare_releases(first_release, second_release).collect()
    } == {(0, 0, 0, 0)}


def test_scd2_history_across_multiple_exports(spark, warehouse):
    january, february, march = (date(2026, month, 1) for month in (1, 2, 3))
    initial_rows = [
        (operator_id, "Lazio", "Care") for operator_id in ("moves", "leaves", "garbled")
    ]
    initial_df = create_dataframe(spark, initial_rows, OPERATORS.schema)
    publish(warehouse, dimensions.start_history, OPERATORS, initial_df, january)

    def apply_snapshot(effective_date, *rows):
        export = validate_rows(spark, OPERATORS, [("garbled", None, "Care"), *rows])
        release, _ = publish(
            warehouse, dimensions.extend_history, export, effective_date
        )
        history_df = release.table("operator_history")
        return collect_multiset(
            history_df.select("operator_id", "zone", "valid_from", "valid_to")
        )

    updated_row = ("moves", "Veneto", "Care")
    assert apply_snapshot(february, updated_row) == apply_snapshot(
        february, updated_row
    )
    apply_snapshot(march, updated_row, ("leaves", "Typo", "Care"))
    assert apply_snapshot(
        march, updated_row, ("leaves", "Umbria", "Care")
    ) == collect_multiset(
        [
            ("moves", "Lazio", january, february),
            ("moves", "Veneto", february, None),
            ("leaves", "Lazio", january, february),
            ("leaves", "Umbria", march, None),
            ("garbled", "Lazio", january, None),
        ]
    )
    with pytest.raises(ValueError, match="already as of 2026-03-01"):
        apply_snapshot(february)
