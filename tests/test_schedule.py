"""Boundary tests for interval overlaps and peak load."""

from datetime import date, datetime

from starmart.operators import intervals
from starmart.plans.operations.schedule import double_bookings, peak_load
from starmart.schema import OPERATORS, REQUESTS
from tests.support import collect_multiset, create_dataframe, make_request


def test_adjacent_jobs_do_not_overlap_and_overnight_jobs_carry_over(spark):
    rows = [
        make_request(1, at="2025-05-05 23:00", minutes=120),
        make_request(2, at="2025-05-06 00:30", minutes=30),
        make_request(3, at="2025-05-06 01:00", minutes=30),
        make_request(10, at="2025-05-06 01:00", minutes=10),
        make_request(4, at="2025-05-06 01:00", minutes=0),
        make_request(5, at="2025-05-06 01:00", status="annullata"),
    ]
    requests_df = create_dataframe(spark, rows, REQUESTS.schema)
    expected_overlaps = [("RQ1", "RQ2", "OP1", 30), ("RQ10", "RQ3", "OP1", 10)]
    assert collect_multiset(double_bookings(requests_df)) == collect_multiset(
        expected_overlaps
    )
    assert collect_multiset(
        peak_load(
            requests_df,
            create_dataframe(spark, [("OP1", "Z", "Care")], OPERATORS.schema),
        )
    ) == collect_multiset(
        [
            ("Z", date(2025, 5, 5), 1, 1, datetime(2025, 5, 5, 23)),
            ("Z", date(2025, 5, 6), 3, 2, datetime(2025, 5, 6, 0, 30)),
        ]
    )


def test_finds_all_overlaps_of_long_job_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(intervals, "PAGES_PER_CHUNK", 2)
    start_times = [
        f"2025-05-06 {hour}:{minute:02d}"
        for hour in (10, 11, 12)
        for minute in range(50)
    ]
    short_requests = [
        make_request(n, at=time, minutes=1)
        for n, time in enumerate(start_times, start=1)
    ]
    requests_df = create_dataframe(
        spark, [make_request(0, minutes=2**31 - 1), *short_requests], REQUESTS.schema
    )
    assert collect_multiset(double_bookings(requests_df)) == collect_multiset(
        ("RQ0", row[0], "OP1", 1) for row in short_requests
    )
