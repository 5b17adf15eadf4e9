"""Tests for synthetic data: exact constraints, plausible distributions and seed determinism."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from math import ceil

import pytest
from pyspark.sql import Observation

from starmart.functions.draws import SeededRandom
from starmart.operators import sampling
from starmart.operators.cleaning import clean
from starmart.operators.star import build_analysis_view
from starmart.plans.loading.rebuild import rebuild_from_csv
from starmart.plans.quality.plausibility import (
    outcome_rule_violations,
    coverage_gaps,
    zone_coherence,
)
from starmart.plans.reporting.indicators import reconcile
from starmart.plans.synthetic import queries
from starmart.plans.synthetic.dataset import Recipe, write_dataset
from starmart.plans.synthetic.defects import DefectCounts, spoil
from starmart.plans.synthetic.dimensions import plan_coverage, sequence_ids
from starmart.plans.synthetic.profile import RequestProfile, measure_profile
from starmart.schema import REQUESTS
from starmart.sources.tables import DataFolder
from tests.support import (
    assert_plausible,
    collect_multiset,
    exported,
    create_dataframe,
    parametrize_queries,
    read_table,
    collect_tuples,
)

STATUS_SHARES = {"completata": 0.75, "annullata": 0.15, "in ritardo": 0.10}
BASE_DAYS = [date(2026, 1, 1) + timedelta(offset) for offset in range(272)]


def read_table_by_key(folder: str, table_name: str) -> dict[str, dict]:
    return {next(iter(row.values())): row for row in read_table(folder, table_name)}


def sorted_ids(prefix: str, count: int) -> list[str]:
    return sorted(prefix + str(i + 1).zfill(4) for i in range(count))


def expected_uniform_counts(values, sample_size: float) -> dict:
    return {value: sample_size / len(values) for value in values}


def expected_draws(group_counts: Counter, get_weights) -> Counter:
    """Return each member's expected count under weighted sampling, given row counts per group."""
    expected = Counter()
    for group, row_count in group_counts.items():
        weights = get_weights(group) or {None: 1}
        for member, weight in weights.items():
            expected[member] += row_count * weight / sum(weights.values())
    return expected


def check_suppliers(folder: str, requests: list[dict]) -> None:
    suppliers = read_table_by_key(folder, "dim_suppliers")
    service_types = read_table_by_key(folder, "service_types")

    def get_weights(group):
        zone, service = group
        preferred = (
            service_types[service]["preferred_supplies"]
            if service in service_types
            else []
        )
        zone_suppliers = (row for row in suppliers.values() if row["zone"] == zone)
        return {
            (*group, row["supply_category"], row["supplier_id"]): (
                5 if row["supply_category"] in preferred else 1
            )
            for row in zone_suppliers
        }

    columns = ("zone", "service_category", "supply_category", "supplier_id")
    enriched_rows = (suppliers.get(row["supplier_id"], {}) | row for row in requests)
    assignments = [tuple(row[name] for name in columns) for row in enriched_rows]
    expected = expected_draws(
        Counter(assignment[:2] for assignment in assignments), get_weights
    )
    assert_plausible(
        (assignment if assignment[3] else None for assignment in assignments), expected
    )

    expected_by_category = Counter()
    for assignment, expected_count in expected.items():
        expected_by_category[assignment and assignment[1:3]] += expected_count
    assert_plausible(
        (assignment[1:3] if assignment[3] else None for assignment in assignments),
        expected_by_category,
    )


def check_times(requests: list[dict]) -> None:
    timestamps = [row["requested_at"] for row in requests]
    count = len(requests)
    expected_by_day = Counter()
    for base_day, (weekday, weight) in product(
        BASE_DAYS, enumerate((3, 3, 3, 3, 3, 1, 0))
    ):
        day = min(
            base_day + timedelta((weekday - base_day.weekday()) % 7), date(2026, 9, 30)
        )
        expected_by_day[day] += count * weight / 16 / len(BASE_DAYS)
    hour_weights = dict(
        enumerate((4, 5, 4, 3, 3, 3, 3, 3, 4, 5, 5, 4, 3, 2, 2), start=7)
    )
    assert_plausible((ts.date() for ts in timestamps), expected_by_day)
    assert_plausible(
        (ts.hour for ts in timestamps),
        {h: count * w / 53 for h, w in hour_weights.items()},
    )
    assert_plausible(
        (ts.minute + ts.second / 60 for ts in timestamps),
        expected_uniform_counts(range(60), count),
    )


def check_outcomes(folder: str, requests: list[dict]) -> None:
    for service, bounds in read_table_by_key(folder, "service_types").items():
        rows = [row for row in requests if row["service_category"] == service]
        min_minutes = bounds["min_minutes"]
        max_minutes = bounds["max_minutes"]
        duration_ranges = {
            "completata": range(min_minutes, max_minutes + 1),
            "annullata": [None],
            "in ritardo": range(max_minutes + 1, 2 * max_minutes + 1),
        }
        expected_by_status = {
            status: share * len(rows) for status, share in STATUS_SHARES.items()
        }
        assert_plausible((row["status"] for row in rows), expected_by_status)
        for status, minutes in duration_ranges.items():
            durations = (row["duration_min"] for row in rows if row["status"] == status)
            assert_plausible(
                durations, expected_uniform_counts(minutes, expected_by_status[status])
            )

    amounts = [row["amount"] for row in requests if row["status"] != "annullata"]
    assert max(amounts) <= 500
    assert_plausible(
        (min(a // 10, 49) for a in amounts),
        expected_uniform_counts(range(2, 50), len(amounts)),
    )
    assert all(row["amount"] == 0 for row in requests if row["status"] == "annullata")


def test_ids_grow_past_four_digits(spark):
    ids = [row[0] for row in collect_tuples(sequence_ids(spark, REQUESTS, 10_000))]
    assert (ids[0], ids[-2], ids[-1]) == ("RQ0001", "RQ9999", "RQ10000")


@parametrize_queries(queries.assign_random_customer)
def test_customers_are_sampled_uniformly(folder, result):
    requests = result.to_pylist()
    customers = read_table_by_key(folder, "dim_customers")
    assert sorted(row["request_id"] for row in requests) == sorted(
        read_table_by_key(folder, "fact_requests")
    )
    customer_zones = [(id_, row["zone"]) for id_, row in customers.items()]
    assert_plausible(
        ((r["customer_id"], r["zone"]) for r in requests),
        expected_uniform_counts(customer_zones, len(requests)),
    )


@parametrize_queries(queries.assign_operator_in_zone)
def test_operators_are_sampled_uniformly_within_customer_zone(folder, result):
    requests = collect_tuples(result)
    customers = read_table_by_key(folder, "dim_customers")
    operators = read_table(folder, "dim_operators")
    assert collect_multiset(row[:2] for row in requests) == collect_multiset(
        (row["request_id"], customers.get(row["customer_id"], {}).get("zone"))
        for row in read_table(folder, "fact_requests")
    )

    def get_weights(zone):
        zone_operators = (row for row in operators if row["zone"] == zone)
        return {
            (zone, row["operator_id"], row["service_category"]): 1
            for row in zone_operators
        }

    expected = expected_draws(Counter(row[1] for row in requests), get_weights)
    assert_plausible((row[1:] if row[2] else None for row in requests), expected)


@parametrize_queries(queries.assign_supplier_weighted)
def test_preferred_suppliers_are_sampled_five_times_as_often(folder, result):
    requests = result.to_pylist()
    assert sorted(row["request_id"] for row in requests) == sorted(
        read_table_by_key(folder, "fact_requests")
    )
    check_suppliers(folder, requests)


@parametrize_queries(queries.draw_request_times, on=["medium"])
def test_timestamps_follow_weekday_and_hour_weights(result):
    check_times(result.to_pylist())


@parametrize_queries(queries.draw_request_outcomes)
def test_outcomes_follow_service_type_distributions(folder, result):
    check_outcomes(folder, result.to_pylist())


def test_requests_without_duration_bounds_are_reported(spark, folders):
    observation = Observation()
    output_count = queries.draw_request_outcomes(
        spark, folders["awkward"], report=observation
    ).count()
    assert observation.get == {"left_out": 600 - output_count} and output_count < 600


@parametrize_queries(queries.generate_requests)
def test_generated_requests_use_operators_and_suppliers_in_customer_zone(
    folder, result
):
    requests = result.to_pylist()
    count = len(read_table(folder, "fact_requests"))
    assert sorted(row["request_id"] for row in requests) == sorted_ids("RQ", count)

    operator_weights = defaultdict(dict)
    service_types = read_table_by_key(folder, "service_types")
    for row in read_table(folder, "dim_operators"):
        if row["service_category"] in service_types:
            operator_weights[row["zone"]][row["zone"], row["operator_id"]] = 1
    covered_zones = set(operator_weights) & {
        row["zone"] for row in read_table(folder, "dim_suppliers")
    }
    customers = [
        (r["zone"], r["customer_id"]) for r in read_table(folder, "dim_customers")
    ]
    eligible_customers = [
        customer for customer in customers if customer[0] in covered_zones
    ]

    assert_plausible(
        ((r["zone"], r["customer_id"]) for r in requests),
        expected_uniform_counts(eligible_customers, count),
    )
    expected = expected_draws(
        Counter(row["zone"] for row in requests), operator_weights.get
    )
    assert_plausible(((row["zone"], row["operator_id"]) for row in requests), expected)
    check_suppliers(folder, requests)
    check_times(requests)
    check_outcomes(folder, requests)


@parametrize_queries(queries.generate_dimensions)
def test_generated_dimensions_sample_from_lookup_tables(folder, result):
    rows_by_entity = defaultdict(list)
    for row in result.to_pylist():
        rows_by_entity[row["entity"]].append(row)
    for entity, prefix in {
        "customer": "CL",
        "supplier": "FR",
        "operator": "OP",
    }.items():
        rows, count = rows_by_entity[entity], len(read_table(folder, f"dim_{entity}s"))
        assert sorted(r["entity_id"] for r in rows) == sorted_ids(prefix, count)
        assert_plausible(
            (r["zone"] for r in rows),
            expected_uniform_counts(read_table_by_key(folder, "service_zones"), count),
        )

    customers = rows_by_entity["customer"]
    suppliers = rows_by_entity["supplier"]
    operators = rows_by_entity["operator"]
    assert_plausible(
        (row["signup_date"] for row in customers),
        expected_uniform_counts(BASE_DAYS, len(customers)),
    )
    service_types = read_table_by_key(folder, "service_types")
    assert_plausible(
        (row["category"] for row in operators),
        expected_uniform_counts(service_types, len(operators)),
    )

    words = read_table(folder, "name_words")
    word_lists = (
        [w for w in words if w["kind"] == k]
        for k in ("prefix", "surname", "legal_form")
    )
    possible_names = {
        (
            parts[0]["supply_category"],
            " ".join(part["word"] for part in parts).replace('"', ""),
        )
        for parts in product(*word_lists)
    }
    generated_names = ((row["category"], row["supplier_name"]) for row in suppliers)
    assert_plausible(
        generated_names, expected_uniform_counts(possible_names, len(suppliers))
    )


@parametrize_queries(queries.ensure_zone_coverage)
def test_coverage_reassigns_one_supplier_to_each_empty_zone(folder, result):
    rows = result.to_pylist()
    service_zones = set(read_table_by_key(folder, "service_zones"))
    empty_zones = service_zones - {row["old_zone"] for row in rows}
    assert empty_zones and sorted(
        row["zone"] for row in rows if row["moved"]
    ) == sorted(empty_zones)
    assert service_zones <= {row["zone"] for row in rows}


def test_coverage_with_too_few_rows_preserves_covered_zones(spark):
    rows = [("1", "a"), ("2", "a"), ("3", "b"), ("4", "unlisted")]
    df = create_dataframe(spark, rows, "id string, zone string")
    zones = list("abcde")
    rng = SeededRandom("id")
    plan = plan_coverage(df, zones, rng)
    reassigned_df = df.withColumn("zone", plan.zone)
    assert sorted(zone for _, zone in collect_tuples(reassigned_df)) == list("abcd")
    assert plan.uncovered == ["e"]
    assert collect_multiset(
        reassigned_df.withColumn("zone", plan_coverage(reassigned_df, zones, rng).zone)
    ) == collect_multiset(reassigned_df)


@parametrize_queries(queries.generate_lookalike_requests)
def test_lookalike_requests_follow_measured_profile(spark, folder, result):
    source_rows = read_table(folder, "fact_requests")
    generated_rows = result.to_pylist()
    non_cancelled_amounts = (
        row["amount"] for row in source_rows if row["status"] != "annullata"
    )
    amounts = sorted(amount for amount in non_cancelled_amounts if amount is not None)
    p05, p95 = (amounts[ceil(len(amounts) * k / 20) - 1] for k in (1, 19))
    profile = RequestProfile(
        Counter(row["requested_at"].weekday() for row in source_rows),
        Counter(row["requested_at"].hour for row in source_rows),
        Counter(row["status"] for row in source_rows if row["status"] in STATUS_SHARES),
        p05,
        p95,
    )
    assert measure_profile(DataFolder(spark, folder).table("requests")) == profile

    def to_expected_counts(weights: Counter) -> dict:
        return {
            value: len(source_rows) * weight / weights.total()
            for value, weight in weights.items()
        }

    day_weights = Counter()
    for base_day, (weekday, weight) in product(BASE_DAYS, profile.weekdays.items()):
        day_weights[
            min(
                base_day + timedelta((weekday - base_day.weekday()) % 7),
                date(2026, 9, 30),
            )
        ] += weight
    assert_plausible(
        (row["requested_at"].date() for row in generated_rows),
        to_expected_counts(day_weights),
    )
    assert_plausible(
        (row["requested_at"].hour for row in generated_rows),
        to_expected_counts(profile.hours),
    )
    assert_plausible(
        (row["status"] for row in generated_rows), to_expected_counts(profile.statuses)
    )
    generated_amounts = [
        row["amount"] for row in generated_rows if row["status"] != "annullata"
    ]
    assert p05 <= min(generated_amounts) and max(generated_amounts) <= p95
    amount_bins = (
        min(10 * (amount - p05) // (p95 - p05), 9) for amount in generated_amounts
    )
    assert_plausible(
        amount_bins, expected_uniform_counts(range(10), len(generated_amounts))
    )


def test_custom_profile_is_applied_and_validated(spark, folders):
    amount = Decimal("-9999999999.99")
    profile = RequestProfile({2: 1}, {3: 1, 4: 0}, {"in ritardo": 1}, amount, amount)
    generated_df = queries.generate_requests(spark, folders["awkward"], profile=profile)
    attributes_df = generated_df.selectExpr(
        "weekday(requested_at)", "hour(requested_at)", "status", "amount"
    )
    assert set(collect_tuples(attributes_df)) == {(2, 3, "in ritardo", amount)}
    for invalid_kwargs in (
        {"hours": {24: 1}},
        {"weekdays": {0: 0}},
        {"min_amount": Decimal(501)},
    ):
        with pytest.raises(ValueError):
            RequestProfile(**invalid_kwargs)


@parametrize_queries(queries.sample_requests_exact, on=["medium"])
def test_samples_ten_percent_of_rows_uniformly(folder, result):
    rows = [tuple(row.values()) for row in read_table(folder, "fact_requests")]
    sample = collect_tuples(result)
    assert len(set(sample)) == len(sample) == len(rows) // 10
    assert set(sample) <= set(rows)
    for key_fn in (lambda row: row[4].month, lambda row: row[2], lambda row: row[7]):
        expected = {value: n / 10 for value, n in Counter(map(key_fn, rows)).items()}
        assert_plausible(map(key_fn, sample), expected)


@pytest.mark.parametrize("bucket_bits", [12, 2])
def test_samples_have_exact_size_and_are_nested(spark, monkeypatch, bucket_bits):
    monkeypatch.setattr(sampling, "BUCKET_BITS", bucket_bits)
    df, previous_sample = spark.range(20_000), set()
    for size in (0, 1, 1_000, 1_001, 14_321, 20_000, 20_001):
        sample = set(
            collect_tuples(sampling.sample_exact(df, size, SeededRandom("id")))
        )
        assert len(sample) == min(size, 20_000) and previous_sample <= sample
        previous_sample = sample


@parametrize_queries(queries.inject_defects, on=["small"])
def test_injected_defect_counts_are_exact(folder, result):
    original_rows = [
        exported(row.values()) for row in read_table(folder, "fact_requests")
    ]
    dirty_rows = collect_tuples(result)
    normalized_rows = [
        (*r[:5], r[5] and r[5].replace(",", "."), r[6], r[7].lower())
        for r in dirty_rows
    ]
    assert collect_multiset(normalized_rows) == collect_multiset(original_rows)
    assert sum(row[7].isupper() for row in dirty_rows) == 12
    assert sum("," in (row[5] or "") for row in dirty_rows) == 8
    assert Counter(row[8] for row in dirty_rows) == {1: len(original_rows) - 4, 2: 4}


def test_cleaning_reverts_defects_in_every_row(spark, folders):
    requests_df = DataFolder(spark, folders["small"]).table("requests")
    dirty_df = spoil(requests_df, DefectCounts(10**6, 10**6, 10**6), seed=1)
    assert dirty_df.count() == 2 * requests_df.count()
    assert collect_multiset(
        clean(dirty_df, REQUESTS).select(*REQUESTS.columns)
    ) == collect_multiset(requests_df)


def test_generated_export_loads_in_strict_mode_and_passes_quality_checks(
    spark, folders, tmp_path
):
    lookups = DataFolder(spark, folders["small"])
    export_dir = str(tmp_path / "export")
    record_counts = write_dataset(
        spark, export_dir, lookups, Recipe(suppliers=20, operators=21)
    ).records
    assert record_counts == {
        "customers": 500,
        "suppliers": 20,
        "operators": 21,
        "requests": 604,
    }

    release = rebuild_from_csv(
        spark, export_dir, str(tmp_path / "warehouse"), strict=True
    ).release
    requests_df = release.table("requests")
    operators_df = release.table("operators")
    assert requests_df.count() == 600
    assert (
        reconcile(requests_df, build_analysis_view(release))
        .filter("NOT is_match")
        .isEmpty()
    )
    assert zone_coherence(release).filter("NOT coherent").isEmpty()
    assert coverage_gaps(release, lookups.table("service_zones")).isEmpty()
    assert outcome_rule_violations(
        requests_df, operators_df, lookups.table("service_types")
    ).isEmpty()


@parametrize_queries(queries.generate_dataset, on=["awkward"])
def test_generated_export_matches_source_row_counts(result):
    assert collect_multiset(result) == collect_multiset(
        [
            ("customers", 119, 119, 119, 0),
            ("suppliers", 59, 59, 59, 0),
            ("operators", 59, 59, 59, 0),
            ("requests", 604, 600, 600, 0),
        ]
    )


@parametrize_queries(
    queries.generate_dimensions,
    queries.generate_requests,
    queries.generate_lookalike_requests,
    queries.assign_random_customer,
    queries.assign_operator_in_zone,
    queries.assign_supplier_weighted,
    queries.ensure_zone_coverage,
    queries.sample_requests_exact,
    queries.inject_defects,
    on=["reshuffled"],
)
def test_output_is_independent_of_row_order_and_partitioning(result, result_on):
    assert collect_multiset(result) == collect_multiset(result_on("awkward"))


@parametrize_queries(queries.generate_requests, on=["awkward"])
def test_output_is_independent_of_join_strategy(
    spark, configure, query, folder, result
):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert collect_multiset(query(spark, folder)) == collect_multiset(result)


@parametrize_queries(
    queries.generate_dimensions,
    queries.generate_requests,
    queries.ensure_zone_coverage,
    queries.sample_requests_exact,
    queries.inject_defects,
    on=["awkward"],
)
def test_different_seed_produces_different_rows(spark, query, folder, result):
    assert collect_multiset(query(spark, folder, seed=7)) != collect_multiset(result)
