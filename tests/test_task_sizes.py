"""Tests that larger inputs increase task count rather than task size, without changing results."""

import pyarrow.parquet as pq
import pytest

from starmart.catalog import QUERIES
from starmart.crosscheck import statement
from starmart.operators import cleaning, partitions, star
from starmart.operators.validation import check_export
from starmart.plans.reporting.indicators import indicator_cube
from starmart.schema import REQUESTS
from starmart.sources.csv_reader import scan_csv
from starmart.sources.tables import DataFolder
from tests.awkward import generate_edge_case_tables
from tests.costs import measured
from tests.support import (
    collect_multiset,
    exported,
    get_physical_plan,
    make_request,
    run_in_duckdb,
    write_folder,
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_folder(tmp_path / "data", **generate_edge_case_tables())


@pytest.fixture
def narrow_session(spark, monkeypatch):
    """Return a session that defaults to one partition, with limits sized for a few thousand rows."""
    for config_key in partitions.TASK_BYTE_LIMITS:
        monkeypatch.setitem(partitions.TASK_BYTE_LIMITS, config_key, 32 * 1024)
    monkeypatch.setattr(partitions, "INPUT_BYTES_PER_PARTITION", 16 * 1024)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


@pytest.mark.parametrize(
    "name",
    [
        "top_suppliers_per_slice",
        "kpi_cube",
        "dashboard_from_stored_panels",
    ],
)
def test_slice_aggregation_task_count_scales_with_input_size(
    spark, data_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(star, "SLICED_BYTES_PER_TASK", 150)
    with measured(spark, tmp_path) as metrics:
        result_df = QUERIES[name](spark, data_dir)
    assert metrics.widest_stage > 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert collect_multiset(result_df) == collect_multiset(
        run_in_duckdb(data_dir, statement(name))
    )


@pytest.mark.parametrize(("copies", "is_shuffled_first"), [(2, True), (2000, False)])
def test_large_export_is_shuffled_before_aggregation_unless_skewed(
    spark, tmp_path, monkeypatch, copies, is_shuffled_first
):
    raw_rows = [exported(make_request(n)) for n in [*range(1, 2001), *[0] * copies]]
    raw_df = DataFolder(spark, write_folder(tmp_path, raw_requests=raw_rows)).export(
        REQUESTS
    )
    file_size = (tmp_path / "raw_requests.parquet").stat().st_size
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(cleaning, "TALLIED_BYTES_PER_TASK", file_size // num_tasks)
    monkeypatch.setattr(cleaning, "SAMPLED_SHARE", 0.5)

    counts_df = cleaning.tally(raw_df, REQUESTS)
    plan = get_physical_plan(counts_df)
    assert (plan.rindex("Exchange") > plan.rindex("Aggregate")) == is_shuffled_first
    expected = [("RQ0", copies), *((f"RQ{n}", 1) for n in range(1, 2001))]
    assert collect_multiset(
        counts_df.select("request_id", "copies")
    ) == collect_multiset(expected)


def test_cohort_retention_does_not_broadcast_customers(spark, data_dir):
    result_df = QUERIES["signup_cohort_retention"](spark, data_dir)
    expected = run_in_duckdb(data_dir, statement("signup_cohort_retention"))
    assert collect_multiset(result_df.collect()) == collect_multiset(expected)
    assert "SortMergeJoin [customer_id" in get_physical_plan(result_df)
    assert "BroadcastHashJoin [customer_id" not in get_physical_plan(result_df)


def test_rows_per_task_are_bounded_for_csv_with_unclosed_quote(
    narrow_session, tmp_path
):
    row_count = 8000
    records = (",".join(exported(make_request(n))) for n in range(row_count))
    # The last record is synthetic and deliberately truncated.
    (tmp_path / "sent.csv").write_text(
        "\n".join([",".join(REQUESTS.columns), *records, '"cut'])
    )
    table = scan_csv(narrow_session, str(tmp_path / "sent.csv"))
    with measured(narrow_session, tmp_path) as metrics:
        validation_result = check_export(table.rows, REQUESTS)
    assert metrics.task_rows < 0.6 * row_count
    assert (table.counts.broken_quoting, validation_result.report().loaded_rows) == (
        1,
        row_count,
    )


def test_nested_task_size_limits_keep_lower_settings_and_restore_config(spark):
    session = spark.newSession()
    split_size_key, shuffle_size_key, _ = partitions.TASK_BYTE_LIMITS
    session.conf.set(split_size_key, "1g")
    session.conf.set(shuffle_size_key, "1k")
    original_conf = session.conf.getAll
    with pytest.raises(ZeroDivisionError), partitions.limit_task_size(session.range(1)):
        with partitions.limit_task_size(session.range(1)):
            assert session.conf.get(shuffle_size_key) == "1024"
        assert (
            int(session.conf.get(split_size_key))
            == partitions.TASK_BYTE_LIMITS[split_size_key]
        )
        raise ZeroDivisionError
    assert session.conf.getAll == original_conf


def write_requests(path, row_count: int, row_group: int) -> str:
    """Write a data folder with a distinct customer ID per request and return its path."""
    folder = write_folder(
        path,
        fact_requests=[make_request(n, customer=f"CL{n}") for n in range(row_count)],
        dim_suppliers=[("FR1", "Zolla", "Seeds", "Valdorsia")],
        dim_operators=[("OP1", "Valdorsia", "Hedge care")],
    )
    fact_path = path / "fact_requests.parquet"
    pq.write_table(pq.read_table(fact_path), fact_path, row_group_size=row_group)
    return folder


def test_cube_shuffles_joined_rows_before_aggregation(spark, tmp_path):
    folder = write_requests(tmp_path / "data", 100, row_group=100)
    cube_df = indicator_cube(star.build_analysis_view(DataFolder(spark, folder)))
    plan_above_joins = get_physical_plan(cube_df).partition("Join")[0]
    assert plan_above_joins.rindex("Exchange") > plan_above_joins.rindex("Aggregate")
    assert collect_multiset(cube_df) == collect_multiset(
        run_in_duckdb(folder, statement("kpi_cube"))
    )


@pytest.mark.parametrize("name", ["kpi_cube", "dashboard_from_stored_panels"])
def test_rows_per_task_are_bounded_for_request_aggregations(
    narrow_session, tmp_path, monkeypatch, name
):
    row_count = 20_000
    folder = write_requests(tmp_path / "data", row_count, row_group=1000)
    monkeypatch.setattr(star, "SLICED_BYTES_PER_TASK", 32 * 1024)
    with measured(narrow_session, tmp_path) as metrics:
        result_df = QUERIES[name](narrow_session, folder)
    assert metrics.task_rows < row_count / 2
    assert collect_multiset(result_df) == collect_multiset(
        run_in_duckdb(folder, statement(name))
    )
