"""Test that approximate aggregates match the exact values within their stated error bounds."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr

from starmart.crosscheck import statement
from starmart.plans.estimates import queries, summaries
from starmart.plans.quality.queries import profile_raw_columns
from starmart.schema import DIMENSIONS, EXPORTED_TABLES, OPERATORS, REQUESTS, SUPPLIERS
from tests.support import (
    collect_multiset,
    create_dataframe,
    get_physical_plan,
    make_request,
    run_in_duckdb,
    parametrize_queries,
    read_table,
    collect_tuples,
)


@pytest.fixture
def exact_slices(folder):
    cube = run_in_duckdb(folder, statement("kpi_cube")).to_pylist()
    return {(row["zone"], row["month"], row["service_category"]): row for row in cube}


@parametrize_queries(queries.approx_active_customers)
def test_active_customers(result, exact_slices):
    actual = {row[:3]: row[3:] for row in collect_tuples(result)}
    assert actual == {
        key: (row["requests"], pytest.approx(row["active_customers"], rel=0.04, abs=1))
        for key, row in exact_slices.items()
    }


def test_empty_customer_id_is_counted(spark):
    schema = "zone string, month string, service_category string, customer_id string"
    sketches_df = summaries.customer_sketches(
        create_dataframe(spark, [("Z", "2025-01", "Care", "")], schema)
    )
    assert {
        row[-1] for row in collect_tuples(summaries.active_customers(sketches_df))
    } == {1}


@parametrize_queries(queries.approx_returning_rate)
def test_returning_rate_is_exact_in_small_zones(result, exact_slices):
    actual = {row[0]: row[1:] for row in collect_tuples(result)}
    assert actual == {
        zone: (row["requests"], pytest.approx(float(row["returning_pct"]), abs=0.0051))
        for (zone, month, service), row in exact_slices.items()
        if month is None and service is None
    }


def test_returning_rate_when_zone_exceeds_sample_size(spark, warehouse):
    draft = warehouse.draft()
    draft.replace(
        "suppliers",
        create_dataframe(spark, [("FR1", "Alfa", "Tools", "Z")], SUPPLIERS.schema),
    )
    draft.replace(
        "operators", create_dataframe(spark, [("OP1", "Z", "Care")], OPERATORS.schema)
    )
    replicated_df = create_dataframe(
        spark, [make_request(1)], REQUESTS.schema
    ).crossJoin(spark.range(300_000))
    requests_df = replicated_df.withColumn(
        "customer_id", (col("id") % 200_000).cast("string")
    )
    draft.replace("requests", requests_df)
    estimates = collect_tuples(summaries.returning_rate(draft))
    assert [row[1:] for row in estimates] == [(300_000, pytest.approx(50, abs=1.5))] * 2
    draft.replace("requests", requests_df.repartition(3))
    assert collect_multiset(summaries.returning_rate(draft)) == collect_multiset(
        estimates
    )


def test_returning_rate_expands_undersized_samples(spark, warehouse):
    draft = warehouse.draft()
    draft.replace(
        "suppliers",
        create_dataframe(spark, [("FR1", "Alfa", "Tools", "Z")], SUPPLIERS.schema),
    )
    operators = [("OP1", "Z", "Care"), ("OP2", "Y", "Care"), ("OP3", "Idle", "Care")]
    draft.replace("operators", create_dataframe(spark, operators, OPERATORS.schema))
    # Zone Z is skewed: one customer has all but 99 requests. Zone Y has no returning customers.
    columns = {
        "operator_id": expr("if(id < 50000, 'OP1', 'OP2')"),
        "customer_id": expr("string(if(id < 50000, least(id, 99), id))"),
    }
    replicated_df = create_dataframe(
        spark, [make_request(1)], REQUESTS.schema
    ).crossJoin(spark.range(60_000))
    draft.replace("requests", replicated_df.withColumns(columns))
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(summaries.returning_rate(draft, panel_size=200))
    }
    expected_overall = (60_000, pytest.approx(0, abs=0.5))
    assert actual == {"Z": (50_000, 1.0), "Y": (10_000, 0.0), None: expected_overall}


@parametrize_queries(queries.approx_duration_percentiles)
def test_duration_percentiles(folder, result):
    durations = defaultdict(list)
    for row in run_in_duckdb(folder, statement("analysis_view")).to_pylist():
        if row["status"] != "annullata" and row["duration_min"] is not None:
            durations[row["zone"], row["service_category"]].append(row["duration_min"])

    actual = collect_tuples(result)
    assert {row[:2]: row[2] for row in actual} == {
        key: len(values) for key, values in durations.items()
    }
    for zone, service, count, *estimates in actual:
        ranked = list(enumerate(sorted(durations[zone, service]), start=1))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank_tolerance = 0.002 * count + 1
            acceptable_values = {
                value
                for rank, value in ranked
                if abs(rank - quantile * count) <= rank_tolerance
            }
            assert estimate in acceptable_values


@parametrize_queries(queries.approx_heavy_hitters)
def test_heavy_hitters(folder, result):
    requests = read_table(folder, "fact_requests")
    exact_counts = Counter(
        (spec.entity, row[spec.key]) for row in requests for spec in DIMENSIONS
    )
    expected = [
        (*key, count)
        for key, count in exact_counts.items()
        if count >= 0.0075 * len(requests)
    ]
    assert collect_multiset(result) == collect_multiset(expected)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ids = (
        ["hot"] * 30_000
        + [""] * 1_000
        + ["mild"] * 499
        + [str(n) for n in range(68_501)]
    )
    random.Random(0).shuffle(ids)
    schema = "customer_id string, supplier_id string, operator_id string"
    actual_df = summaries.heavy_hitters(
        create_dataframe(spark, zip(ids, ids, ids), schema).repartition(2)
    )
    assert {
        row[1]: row[2]
        for row in collect_tuples(actual_df.filter("entity = 'supplier'"))
    } == {
        "hot": pytest.approx(30_000, abs=40),
        "": pytest.approx(1_000, abs=40),
    }
    assert "Exchange hashpartitioning(group" in get_physical_plan(actual_df)


@parametrize_queries(profile_raw_columns)
def test_column_profile(folder, result):
    expected = {}
    for spec in EXPORTED_TABLES:
        rows = read_table(folder, f"raw_{spec.name}")
        for column in spec.columns:
            values = [row[column] for row in rows if row[column]]
            expected[spec.name, column] = (
                len(rows),
                len(rows) - len(values),
                sum(value != value.strip() for value in values),
                max(map(len, values)),
                pytest.approx(len(set(values)), rel=0.04, abs=1),
            )
    assert {row[:2]: row[2:] for row in collect_tuples(result)} == expected
