"""Tests that loads shuffle only IDs, except where full request rows must be compared."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, nullif, sha2, when

from starmart.operators import sieve
from starmart.operators.validation import check_export
from starmart.plans.incremental import requests
from starmart.plans.incremental.whole_export import compare_releases
from starmart.plans.loading import layout
from starmart.schema import REQUESTS
from starmart.sources.scratch import materialize
from starmart.streaming import feeds, intake
from tests.costs import measured
from tests.support import collect_multiset

COUNT = 10_000


def create_fact_df(spark, start: int, end: int, day: str = "2025-01-10") -> DataFrame:
    """Create requests with long, pseudorandom foreign keys so rows are much larger than their IDs."""
    foreign_keys = (sha2(concat("id", lit(spec.key)), 256) for spec in REQUESTS.parents)
    literals = (lit(value) for value in (f"{day} 10:00", "10", "30", "completata"))
    ids_df = spark.range(start, end, numPartitions=1)
    return ids_df.select(concat(lit("RQ"), "id"), *foreign_keys, *literals).toDF(
        *REQUESTS.columns
    )


def get_reference_bytes(row_count: int) -> int:
    """Return the total size in bytes of the foreign keys in `row_count` requests."""
    return row_count * 3 * 64


def publish_rows(warehouse, df: DataFrame):
    draft = warehouse.draft()
    layout.write_table(draft, REQUESTS, df)
    return draft.publish()


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_undersized_key_filter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 4)
    df = spark.range(1000).select(nullif("id", lit(0)).alias("id"))
    key_filter = sieve.Sieve.of(df.filter("id IS NULL OR id < 100"), "id")
    candidates = collect_multiset(key_filter.candidates(df))
    non_candidates = collect_multiset(key_filter.others(df))
    assert candidates + non_candidates == collect_multiset(df)
    assert len(candidates) > 100 and min(non_candidates)[0] >= 100


def test_merge_shuffles_only_requests_in_both_source_and_target(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 4)
    publish_rows(warehouse, create_fact_df(spark, 0, COUNT))
    source_df = create_fact_df(spark, 0, 5, "2025-02-10").union(
        create_fact_df(spark, COUNT - 20, 2 * COUNT)
    )
    export = check_export(source_df, REQUESTS)
    draft = warehouse.draft()
    with measured(spark, tmp_path) as metrics:
        merged_df = materialize(requests.merge_requests(draft, export), "merged")
    assert metrics.shuffled < get_reference_bytes(COUNT) / 2
    actions = ["updated"] * 5 + ["unchanged"] * (COUNT - 5) + ["inserted"] * COUNT
    expected = ((f"RQ{n}", action) for n, action in enumerate(actions))
    assert collect_multiset(
        merged_df.select("request_id", "action")
    ) == collect_multiset(expected)
    assert collect_multiset(merged_df.drop("action")) == collect_multiset(
        draft.publish().table("requests")
    )


def test_months_present_in_only_one_release_are_compared_by_request_id(
    spark, warehouse, tmp_path
):
    draft = warehouse.draft()
    layout.create_star_schema(draft)
    draft.publish()
    shared_month_df = create_fact_df(spark, -10, 0, "2024-12-10")
    updated_month_df = shared_month_df.withColumn(
        "amount", when(col("request_id") != "RQ-1", col("amount"))
    )
    before = publish_rows(
        warehouse, create_fact_df(spark, 0, COUNT).union(shared_month_df)
    )
    after = publish_rows(
        warehouse,
        create_fact_df(spark, 7, COUNT + 3, "2025-02-10").union(updated_month_df),
    )
    with measured(spark, tmp_path) as metrics:
        diff_by_table = {
            row[0]: row[1:] for row in compare_releases(before, after).collect()
        }
    assert metrics.shuffled < get_reference_bytes(COUNT) / 2
    assert diff_by_table["requests"] == (
        3,
        COUNT - 6,
        7,
        0,
        COUNT + 6,
        10 * (COUNT + 5),
    )


@pytest.mark.parametrize("known", [20, COUNT - 20])
def test_append_shuffles_few_requests(spark, warehouse, tmp_path, monkeypatch, known):
    monkeypatch.setattr(sieve, "WORDS", 4)
    publish_rows(warehouse, create_fact_df(spark, 0, known))
    export = check_export(create_fact_df(spark, 0, COUNT), REQUESTS)
    draft = warehouse.draft()
    with measured(spark, tmp_path) as metrics:
        report = requests.append_requests(draft, export)
    assert metrics.shuffled < get_reference_bytes(COUNT) / 2
    assert (report.appended, report.skipped) == (COUNT - known, known)
    ids_df = draft.table("requests").select("request_id")
    assert collect_multiset(ids_df) == collect_multiset(
        (f"RQ{n}",) for n in range(COUNT)
    )


@pytest.mark.parametrize(("known", "passes"), [(20, 3), (COUNT - 20, 2), (COUNT, 2)])
def test_append_limits_number_of_batch_scans(spark, warehouse, tmp_path, known, passes):
    publish_rows(warehouse, create_fact_df(spark, 0, known))
    export = check_export(create_fact_df(spark, 0, COUNT), REQUESTS)
    draft = warehouse.draft()
    with measured(spark, tmp_path) as metrics:
        report = requests.append_requests(draft, export)
    assert metrics.rows_read < known + (passes + 0.5) * COUNT
    assert report == requests.AppendReport(COUNT - known, known, 0)


def test_small_append_does_not_shuffle_stored_ids(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    publish_rows(warehouse, create_fact_df(spark, 0, COUNT))
    export = check_export(create_fact_df(spark, COUNT - 5, COUNT + 5), REQUESTS)
    draft = warehouse.draft()
    with measured(spark, tmp_path) as metrics:
        report = requests.append_requests(draft, export)
    assert metrics.shuffled < COUNT
    assert report == requests.AppendReport(5, 5, 0)


def test_staging_drops_late_duplicates_without_streaming_state(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    valid_df = create_fact_df(spark, 0, 60).withColumn(
        "amount", lit(None).cast("string")
    )
    invalid_df = create_fact_df(spark, 60, 70, day="soon")
    source_df = (
        valid_df.limit(30)
        .union(invalid_df)
        .union(valid_df)
        .union(invalid_df)
        .coalesce(1)
    )
    query = intake.stage_requests(
        feeds.replay_as_stream(source_df, 2), warehouse
    ).start(availableNow=True)
    query.awaitTermination()
    release = warehouse.current()
    assert release.number == 2 and not query.lastProgress.stateOperators
    ids_df = intake.staged_requests(release).select("request_id")
    assert collect_multiset(ids_df) == collect_multiset(valid_df.select("request_id"))
    assert release.table("quarantine_staged_requests").count() == 10


def test_fact_write_partitions_by_month_without_shuffle_or_sort(
    spark, warehouse, tmp_path
):
    fact_df = create_fact_df(spark, 0, COUNT).union(
        create_fact_df(spark, COUNT, 2 * COUNT, "2025-02-10")
    )
    fact_df = materialize(fact_df.coalesce(1), "fact")
    original_conf = spark.conf.getAll
    with measured(spark, tmp_path) as metrics:
        release = publish_rows(warehouse, fact_df)
    assert (metrics.shuffled, metrics.task_memory) == (0, 0)
    monthly_counts_df = release.table("requests").groupBy("month").count()
    assert collect_multiset(monthly_counts_df) == collect_multiset(
        [("2025-01", COUNT), ("2025-02", COUNT)]
    )
    assert spark.conf.getAll == original_conf
