"""Tests for the dashboard on the handwritten sample data, and for report query plans."""

from contextlib import closing
from decimal import Decimal
from functools import partial
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import ParseException

from starmart.operators.star import NO_FILTERS, Selection, build_analysis_view
from starmart.plans.reporting import dashboard as panel_jobs
from starmart.plans.reporting import queries
from starmart.plans.reporting.adhoc import run_sql, run_scalar_sql
from starmart.plans.reporting.dashboard import Dashboard, panels, selection_from_choices
from starmart.plans.reporting.indicators import indicators_per_selection, reconcile
from starmart.plans.reporting.precomputed import (
    is_up_to_date,
    publish_panels,
    stored_panels,
)
from starmart.session import run_concurrently
from starmart.sources.tables import DataFolder
from tests.support import (
    collect_multiset,
    get_physical_plan,
    make_request,
    collect_tuples,
    write_folder,
)

EXPECTED_INDICATORS = {
    NO_FILTERS: (6, Decimal("320.25"), Decimal("101.67"), 50),
    Selection(month="2026-01"): (3, 150, 130, 50),
    Selection(month="2026-02"): (2, 150, None, 0),
    Selection(zone="Valle d'Aosta"): (1, 0, 0, 0),
    Selection(zone="Umbria"): (0, 0, 0, 0),
}


def group_by_panel(df) -> dict:
    values_by_panel = {}
    for panel, label, value in collect_tuples(df):
        values_by_panel.setdefault(panel, {})[label] = value
    return values_by_panel


def test_indicators_for_typical_null_duration_cancelled_and_empty_slices(sample_load):
    result_df = indicators_per_selection(
        build_analysis_view(sample_load.release), list(EXPECTED_INDICATORS)
    )
    actual = {
        Selection(*row[:3]): row[3:]
        for row in collect_tuples(result_df.drop("active_customers"))
    }
    assert actual == EXPECTED_INDICATORS


def test_empty_selection_list_returns_no_rows(sample_load):
    assert (
        indicators_per_selection(build_analysis_view(sample_load.release), []).count()
        == 0
    )


def test_loaded_warehouse_reconciles(sample_load):
    release = sample_load.release
    matches_df = reconcile(
        release.table("requests"), build_analysis_view(release)
    ).select("is_match")
    assert collect_tuples(matches_df) == [(True,)] * 4


def test_stored_panels_match_computed_panels_for_all_filter_combinations(
    sample_load, warehouse
):
    release = publish_panels(warehouse, sample_load.release)
    filter_combinations = product(
        ["Lazio", None], ["2026-01", None], ["Coaching", None]
    )
    selections = [
        *(Selection(*filters) for filters in filter_combinations),
        Selection("Umbria"),
    ]

    def assert_panels_match(selection):
        assert collect_multiset(stored_panels(release, selection)) == collect_multiset(
            panels(sample_load.release, selection)
        )

    run_concurrently(
        warehouse.spark,
        [partial(assert_panels_match, selection) for selection in selections],
    )
    assert is_up_to_date(release) and not is_up_to_date(warehouse.draft().publish())


def test_dashboard_serves_same_snapshot_until_reloaded(spark, sample_load, folders):
    snapshots = iter([sample_load.release, DataFolder(spark, folders["empty"])])
    with closing(Dashboard(lambda: next(snapshots))) as dashboard:
        overview = group_by_panel(dashboard.panels())
        assert overview["global"] == overview["kpi"]
        assert overview["trend"] == {"2026-01": 3, "2026-02": 2, "2026-03": 1}
        assert overview["top_supplier"] == {
            "Alfa": 150,
            "Belù & Figli": 150,
            'Casa "Verde"': 20.25,
        }
        assert overview["zone"] == {"Lazio": 3, "Valle d'Aosta": 1, "Veneto": 2}
        assert overview["category_pct"]["Coaching"] == Decimal("66.67")
        assert overview["hour"] == {"02": 1, "08": 2, "09": 1, "17": 1, "21": 1}

        drilldown_df = dashboard.panels(Selection(month="2026-02"))
        assert "Join" not in get_physical_plan(drilldown_df)
        assert get_physical_plan(drilldown_df).count("PartitionFilters: []") == 1
        assert "PartitionFilters: [isnotnull(month" in get_physical_plan(drilldown_df)
        initial_files = [
            Path(urlparse(file).path) for file in drilldown_df.inputFiles()
        ]
        february = group_by_panel(drilldown_df)
        assert february["global"] == overview["global"]
        assert february["trend"] == {"2026-02-01": 1, "2026-02-03": 1}
        assert february["status"] == {"completata": 1, "annullata": 1, "in ritardo": 0}

        dashboard.reload()
        assert initial_files and not any(file.exists() for file in initial_files)
        assert sorted(collect_tuples(dashboard.filter_choices().select("choice"))) == [
            ("Tutte",),
            ("Tutte",),
            ("Tutti",),
        ]


def test_filters_are_pushed_down_to_scans(sample_load, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    selection = Selection("Lazio", "2026-01", "Coaching")
    plan = get_physical_plan(
        build_analysis_view(sample_load.release).filter(selection.matches())
    )
    assert (
        "EqualTo(zone,Lazio)" in plan and "EqualTo(service_category,Coaching)" in plan
    )
    assert "PartitionFilters: [isnotnull(month" in plan


@pytest.mark.parametrize(
    "query",
    [
        queries.slice_requests,
        queries.daily_drilldown,
        queries.dashboard_month_drilldown,
    ],
)
def test_month_filter_pushes_timestamp_range_to_unpartitioned_fact_scan(
    spark, tmp_path, configure, monkeypatch, query
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(panel_jobs, "materialize", lambda df, label: df)
    plan = get_physical_plan(query(spark, write_folder(tmp_path)))
    assert "GreaterThanOrEqual(requested_at,2025-05-01T00:00)" in plan
    assert "LessThan(requested_at,2025-06-01T00:00)" in plan


def test_month_filter_respects_boundaries_and_malformed_months_match_nothing(
    spark, tmp_path
):
    timestamps = [
        "2025-11-30 23:59",
        "2025-12-01 00:00",
        "2025-12-31 23:59",
        "2026-01-01 00:00",
    ]
    folder = write_folder(
        tmp_path,
        fact_requests=[
            make_request(n, at=timestamp) for n, timestamp in enumerate(timestamps)
        ],
        dim_suppliers=[("FR1", "Alfa", "Tools", "Z")],
        dim_operators=[("OP1", "Z", "Care")],
    )
    months = (
        "2025-12",
        "2025-13",
        "2025-1",
        "2025-12-01",
        "2025-12\n",
        "",
        "0000-01",
        "9999-12",
    )
    slices = (
        queries.slice_requests(spark, folder, selection=Selection(month=m))
        for m in months
    )
    assert [df.count() for df in slices] == [2, 0, 0, 0, 0, 0, 0, 0]


def test_first_option_disables_filter_even_if_zone_has_same_name(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        fact_requests=[make_request(1), make_request(2, operator="OP2")],
        dim_suppliers=[("FR1", "Alfa", "Tools", "Z")],
        dim_operators=[("OP1", "Tutte", "Care"), ("OP2", "Umbria", "Care")],
    )
    options = queries.filter_options(spark, folder).collect()
    unfiltered, filtered = (
        selection_from_choices(row for row in options if row.place == n) for n in (0, 1)
    )
    assert (unfiltered, filtered) == (NO_FILTERS, Selection("Tutte", "2025-05", "Care"))
    assert queries.slice_requests(spark, folder, selection=filtered).count() == 1


def test_reports_prune_unused_columns(spark, folders, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(queries.requests_by_zone(spark, folders["small"]))
    assert "ReadSchema: struct<supplier_id:string,operator_id:string>" in plan


def test_skewed_supplier_uses_skew_join_when_dimensions_are_too_large_to_broadcast(
    spark, folders, configure, tmp_path
):
    data = DataFolder(spark, folders["medium"])
    skewed_df = data.table("requests").replace(
        [f"FR{n:04d}" for n in range(2, 150)], "FR0001"
    )
    skewed_df.repartition(6).write.parquet(str(tmp_path / "fact_requests.parquet"))
    for name in ("suppliers", "operators"):
        data.table(name).write.parquet(str(tmp_path / f"dim_{name}.parquet"))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    view_df = queries.analysis_view(spark, str(tmp_path))
    view_df.collect()
    assert "SortMergeJoin(skew=true) [supplier_id" in get_physical_plan(view_df)


def test_sql_accepts_english_and_italian_table_names(sample_load):
    release = sample_load.release
    weekend_counts_df = run_sql(
        release,
        """WITH days AS (SELECT * FROM calendar WHERE is_weekend = :weekend)
           SELECT weekday_name || '{}', count(*) FROM requests JOIN days USING (date_key)
           GROUP BY 1 ORDER BY 1 DESC; """,
        weekend=1,
    )
    assert collect_tuples(weekend_counts_df) == [("Sabato{}", 1), ("Domenica{}", 2)]
    revenue_sql = (
        "SELECT sum(importo) FROM richieste WHERE stato <> 'annullata' -- in euros"
    )
    assert run_scalar_sql(release, revenue_sql) == Decimal("320.25")
    assert (
        run_scalar_sql(release, "SELECT zone FROM analysis_view WHERE amount > 1000")
        is None
    )
    with pytest.raises(ValueError, match="more than one value"):
        run_scalar_sql(release, "SELECT mese FROM tempo")


def test_sql_has_no_side_effects(spark, sample_load):
    spark.range(2).createOrReplaceTempView("requests")
    try:
        assert run_scalar_sql(sample_load.release, "SELECT count(*) FROM requests") == 6
        with pytest.raises(ParseException):
            run_sql(sample_load.release, "DROP VIEW requests")
        assert collect_multiset(spark.table("requests")) == collect_multiset(
            [(0,), (1,)]
        )
    finally:
        spark.catalog.dropTempView("requests")
