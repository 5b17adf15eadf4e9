"""Test queries on a small synthetic dataset against hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.sql import Observation

from starmart.catalog import QUERIES
from starmart.schema import CALENDAR, REQUESTS
from starmart.session import run_concurrently
from tests.support import (
    collect_multiset,
    exported,
    create_dataframe,
    make_request,
    collect_tuples,
    write_folder,
)

HOME = "Valdorsia"
AWAY = "Umbria"
HEDGES = "Hedge care"
LAWNS = "Lawns"
OFF, LATE = "annullata", "in ritardo"

TABLES = {
    "service_zones": [(HOME,), (AWAY,), ("Molise",)],
    "service_types": [(HEDGES, 20, 40, ["Tools"])],
    "dim_customers": [
        ("CL1", HOME, date(2025, 5, 1)),
        ("CL2", AWAY, date(2025, 5, 20)),
        ("CL3", "Molise", date(2025, 5, 31)),
    ],
    "dim_suppliers": [
        ("FR1", "Alfa", "Tools", HOME),
        ("FR2", "Alfa", "Soil", HOME),
        ("FR3", "Beta", "Soil", HOME),
        ("FR4", "Gamma", "Soil", "UMBRIA"),
    ],
    "dim_operators": [
        ("OP1", HOME, HEDGES),
        ("OP2", AWAY, LAWNS),
        ("OP3", HOME, HEDGES),
    ],
    # 5 May and 7 July 2025 are Mondays, and 31 May and 5 April are Saturdays.
    "fact_requests": [
        make_request(1, "CL1", "FR1", "OP1", "2025-05-05 10:00", "100", 30),
        make_request(2, "CL1", "FR4", "OP1", "2025-05-05 10:00", "7", None, OFF),
        make_request(3, "CL1", "FR2", "OP1", "2025-05-31 09:00", "50", 45),
        make_request(4, "CL2", "FR3", "OP1", "2025-04-05 10:00", "150", 81, LATE),
        make_request(5, "CL2", "FR3", "OP2", "2025-07-07 10:30", "100", None),
        make_request(6, "CL9", "FR9", "OP1", "2025-05-05 11:00", None, 41, LATE),
    ],
    "raw_customers": [
        ("CL1", " ", "2025-02-30"),
        (" CL1", HOME, None),
        (None, None, ""),
    ],
    "raw_suppliers": [
        ("FR1 ", "Alfa", "Tools", HOME),
        ("FR2", "alfa", "Soil", HOME),
        ("FR3", None, "Soil", HOME),
        ("FR5", "Delta", "Soil", AWAY),
    ],
    "raw_operators": [("OP1", HOME, HEDGES)] * 2,
    "raw_requests": [
        exported(make_request(1)),
        exported(make_request(1, status=" COMPLETATA")),
        exported(make_request(1, amount="11")),
        *[("RQ2", "cl1", None, "OP7", "soon", "1.234,56", "47.5", LATE)] * 2,
        *(
            ("RQ3", "CL8", *["x"] * 5, status)
            for status in ("Sospesa", "sospesa ", " ", None)
        ),
    ],
}

# Expected results for queries where row order matters.
EXPECTED_SERIES = {
    "monthly_trend": [("2025-04", 1), ("2025-05", 3), ("2025-07", 1)],
    "daily_drilldown": [(date(2025, 5, 5), 2), (date(2025, 5, 31), 1)],
    "requests_by_hour": [(9, 1), (10, 4)],
    "requests_by_zone": [(AWAY, 1), (HOME, 4)],
    "requests_by_category": [(HEDGES, 4, 80), (LAWNS, 1, 20)],
}

EXPECTED_RESULTS = {
    "status_counts": [(3, 1, 1)],
    "supplier_snapshot_diff": [
        ("FR2", "changed", "Alfa", "alfa", "Soil", "Soil", HOME, HOME, 1),
        ("FR3", "rejected", "Beta", None, "Soil", None, HOME, None, 2),
        ("FR4", "removed", "Gamma", None, "Soil", None, "UMBRIA", None, 1),
        ("FR5", "added", None, "Delta", None, "Soil", None, AWAY, 0),
    ],
    "invalid_status_counts": [("sospesa", 2), ("", 1), (None, 1)],
    "check_primary_keys": [("customers", "CL1", 2), ("requests", "RQ1", 2)],
    "check_required_values": [
        ("customers", "customer_id", 2, 0, 0),
        ("customers", "zone", 2, 0, 1),
        ("customers", "signup_date", 2, 1, 0),
        *(
            ("suppliers", name, 4, 0, 0)
            for name in ("supplier_id", "supply_category", "zone")
        ),
        ("suppliers", "supplier_name", 4, 1, 0),
        *(
            ("operators", name, 1, 0, 0)
            for name in ("operator_id", "zone", "service_category")
        ),
        *(
            ("requests", name, 3, name == "supplier_id", 0)
            for name in REQUESTS.required
        ),
    ],
    "check_foreign_keys": [("customer_id", "cl1", 1), ("operator_id", "OP7", 1)],
    "check_value_formats": [
        ("signup_date", "2025-02-30", 1),
        ("requested_at", "soon", 2),
        ("amount", "1.234,56", 2),
        ("duration_min", "47.5", 2),
    ],
    "idle_dimension_rows": [
        ("customer", "CL3", "Molise", 0),
        ("supplier", "FR4", "UMBRIA", 1),
        ("operator", "OP3", HOME, 0),
    ],
    "check_zone_coherence": [
        (HOME, HOME, HOME, True, 2, 150),
        (HOME, HOME, "UMBRIA", False, 1, 0),
        (AWAY, HOME, HOME, False, 1, 150),
        (AWAY, AWAY, HOME, False, 1, 100),
        (None, HOME, None, False, 1, 0),
    ],
    "check_outcome_rules": [
        ("RQ2", "cancelled_with_amount", OFF, 7, None, 20, 40),
        ("RQ3", "completed_out_of_range", "completata", 50, 45, 20, 40),
        ("RQ4", "late_out_of_range", LATE, 150, 81, 20, 40),
        ("RQ5", "no_bounds", "completata", 100, None, None, None),
        ("RQ5", "missing_duration", "completata", 100, None, None, None),
    ],
    "uncovered_zones": [
        (AWAY, "supplier", 1),
        ("Molise", "supplier", 1),
        ("Molise", "operator", 1),
    ],
    "top_suppliers": [(1, "Alfa", 150), (2, "Beta", 150)],
    "revenue_by_supplier": [
        ("Beta", 1, 2, 250, 1, 250, 0.625),
        ("Alfa", 2, 2, 150, 2, 400, 1),
    ],
    "monthly_trend_by_zone": [
        (HOME, "2025-04", 1, 150, 0, 0, None),
        (HOME, "2025-05", 3, 150, 1, 0, 2),
        (AWAY, "2025-07", 1, 100, 0, 0, None),
    ],
    "weekday_hour_profile": [
        ("Lunedì", 10, 0, 3, 2, 1.5),
        ("Lunedì", 11, 0, 1, 2, 0.5),
        ("Sabato", 9, 1, 1, 2, 0.5),
        ("Sabato", 10, 1, 1, 2, 0.5),
    ],
    "requests_per_customer": [
        ("CL1", 3, True, 150, datetime(2025, 5, 5, 10), datetime(2025, 5, 31, 9)),
        ("CL2", 2, True, 250, datetime(2025, 4, 5, 10), datetime(2025, 7, 7, 10, 30)),
        ("CL9", 1, False, 0, datetime(2025, 5, 5, 11), datetime(2025, 5, 5, 11)),
    ],
    "customer_return_gaps": [
        ("RQ1", "CL1", 1, None, None, 100),
        ("RQ2", "CL1", 2, "RQ1", 0, 100),
        ("RQ3", "CL1", 3, "RQ2", 26 * 1440 - 60, 150),
        ("RQ4", "CL2", 1, None, None, 150),
        ("RQ5", "CL2", 2, "RQ4", 93 * 1440 + 30, 250),
        ("RQ6", "CL9", 1, None, None, 0),
    ],
    "cancellation_rebooking": [("RQ2", "CL1", "RQ3", 26 * 1440 - 60, True)],
    "signup_cohort_retention": [
        ("2025-05", -1, 3, 1, 1, 1 / 3),
        ("2025-05", 0, 3, 1, 3, 1 / 3),
        ("2025-05", 2, 3, 1, 1, 1 / 3),
    ],
    "new_and_returning_by_month": [
        ("2025-04", 1, 1, 0, 0, 0),
        ("2025-05", 2, 2, 0, 0, 1),
        ("2025-07", 1, 0, 0, 1, 0),
    ],
    "rolling_active_customers": [
        (date(2025, 4, 5), 1, 1, 0, 0),
        (date(2025, 5, 5), 3, 2, 1, 50),
        (date(2025, 5, 31), 4, 2, 1, 50),
        (date(2025, 7, 7), 1, 1, 0, 0),
    ],
    "operator_scorecard": [
        ("OP1", HOME, HEDGES, 5, 4, 2, 300, 0.5, 43, 1),
        ("OP2", AWAY, LAWNS, 1, 1, 0, 100, 0, None, 1),
        ("OP3", HOME, HEDGES, 0, 0, 0, 0, None, None, 2),
    ],
    "supply_service_affinity": [
        (HEDGES, "Tools", 1, 0.25, 1.25, True),
        (HEDGES, "Soil", 3, 0.75, 0.9375, False),
        (LAWNS, "Soil", 1, 1, 1.25, False),
    ],
}


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory) -> dict[str, list[tuple]]:
    folder = write_folder(tmp_path_factory.mktemp("by hand"), **TABLES)
    query_names = [*EXPECTED_SERIES, *EXPECTED_RESULTS]
    jobs = [
        lambda name=name: collect_tuples(QUERIES[name](spark, folder))
        for name in query_names
    ]
    return dict(zip(query_names, run_concurrently(spark, jobs)))


@pytest.mark.parametrize("name", EXPECTED_SERIES)
def test_query_returns_expected_rows_in_order(found, name):
    assert found[name] == EXPECTED_SERIES[name]


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows_in_any_order(found, name):
    assert collect_multiset(found[name]) == collect_multiset(EXPECTED_RESULTS[name])


def test_clean_requests_reports_invalid_status_count(spark, tmp_path):
    observation = Observation()
    cleaned_df = QUERIES["clean_requests"](
        spark, write_folder(tmp_path, **TABLES), report=observation
    )
    assert (len(cleaned_df.collect()), observation.get) == (3, {"invalid_status": 4})


def test_restored_warehouse_audit_uses_stored_date_keys(spark, tmp_path):
    folder = write_folder(tmp_path, **TABLES)
    request_rows = [
        (*make_request(1), 20250505),
        (*make_request(1), 20250506),
        (*make_request(2, "cl1"), 0),
    ]
    calendar_rows = [
        (key, date(2025, 5, 5), 2025, 5, 5, None, 0) for key in (20250505, 20250506)
    ]
    restored_df = create_dataframe(
        spark, request_rows, f"{REQUESTS.schema}, date_key bigint"
    )
    restored_df.write.parquet(f"{folder}/restored_requests.parquet")
    create_dataframe(spark, calendar_rows, CALENDAR.schema).write.parquet(
        f"{folder}/restored_calendar.parquet"
    )
    violations_df = QUERIES["check_restored_warehouse"](spark, folder).filter(
        "violating_rows > 0"
    )
    assert collect_multiset(violations_df) == collect_multiset(
        [
            ("requests", "primary_key", "request_id", 2),
            ("requests", "foreign_key", "customer_id", 1),
            ("requests", "foreign_key", "date_key", 1),
            ("requests", "derived", "date_key", 2),
            ("calendar", "not_null", "weekday_name", 2),
        ]
    )
