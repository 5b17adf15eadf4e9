"""Tests for publishing, reopening and pruning warehouse tables, and for scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from starmart.session import run_concurrently
from starmart.sources import warehouse as storage
from starmart.sources.scratch import materialize, scratch_scope, get_scratch_root
from starmart.sources.warehouse import Warehouse
from tests.support import collect_multiset, create_dataframe, get_physical_plan

SCHEMA = "id int, month string"


def publish(warehouse, rows):
    draft = warehouse.draft()
    assert draft.replace(
        "t", create_dataframe(warehouse.spark, rows, SCHEMA), "month"
    ) == len(rows)
    return draft.publish()


def test_changes_are_visible_only_after_publish_and_old_releases_are_retained(
    spark, warehouse
):
    assert warehouse.current().number == 0
    first_release = publish(warehouse, [(1, "2026-01")])
    draft = warehouse.draft()
    draft.replace("t", create_dataframe(spark, [(2, "2026-02")], SCHEMA))
    draft.replace("other", spark.range(3))
    assert warehouse.current() == first_release

    draft.publish(reason="test")
    reopened_release = Warehouse(spark.newSession(), warehouse.location).current()
    assert (reopened_release.number, reopened_release.notes) == (2, {"reason": "test"})
    assert collect_multiset(reopened_release.table("t")) == collect_multiset(
        [(2, "2026-02")]
    )
    assert collect_multiset(warehouse.release(1).table("t")) == collect_multiset(
        [(1, "2026-01")]
    )


def test_abandoned_draft_adds_no_rows_and_is_listed_as_unpublished(spark, warehouse):
    warehouse.draft().replace(
        "t", create_dataframe(spark, [(9, "2026-01")], SCHEMA), "month"
    )
    (abandoned_folder,) = warehouse.unpublished_folders()
    assert collect_multiset(
        publish(warehouse, [(1, "2026-01")]).table("t")
    ) == collect_multiset([(1, "2026-01")])
    assert warehouse.unpublished_folders() == [abandoned_folder]
    assert spark.read.parquet(abandoned_folder).first().id == 9


def test_stale_draft_is_rejected_after_concurrent_publish(warehouse):
    stale_draft = warehouse.draft()
    published_release = warehouse.draft().publish(writer="quick")
    with pytest.raises(FileExistsError):
        stale_draft.publish(writer="slow")
    assert warehouse.current() == published_release


def test_current_returns_latest_release(warehouse):
    for release_number in range(1, 20):
        warehouse.draft().publish()
        assert warehouse.current().number == release_number


def test_append_resolves_columns_by_name_and_validates_types(spark, warehouse):
    publish(warehouse, [(1, "2026-01")])
    draft = warehouse.draft()
    assert (
        draft.append(
            "t", create_dataframe(spark, [("2026-01", 2)], "month string, id int")
        )
        == 1
    )
    with pytest.raises(ValueError, match="takes struct<id:int,month:string>"):
        draft.append(
            "t", create_dataframe(spark, [("2", "2026-01")], "id string, month string")
        )
    assert collect_multiset(draft.table_with_origin("t")) == collect_multiset(
        [(1, "2026-01", 1), (2, "2026-01", 2)]
    )
    assert draft.compact("t") == 2 and len(draft.table("t").inputFiles()) == 1


def test_only_fragmented_partitions_are_compacted_and_unused_folders_are_listed(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "FOLDERS_PER_TIER", 2)
    publish(warehouse, [(1, "a"), (2, "b")])
    draft = warehouse.draft()
    draft.append("t", create_dataframe(spark, [(3, "b"), (4, "c")], SCHEMA))
    draft.merge_appends("t")
    compacted_df = draft.publish().table_with_origin("t")
    assert collect_multiset(compacted_df) == collect_multiset(
        [(1, "a", 1), (2, "b", 2), (3, "b", 2), (4, "c", 2)]
    )
    unused_folders = [*warehouse.superseded_folders(), *warehouse.unpublished_folders()]
    assert collect_multiset(
        spark.read.parquet(*unused_folders).select("id")
    ) == collect_multiset([(2,), (3,)])


def test_replace_partitions_reuses_files_of_unchanged_partitions(spark, warehouse):
    previous_release = publish(
        warehouse, [(1, "2026-01"), (2, "2026-02"), (3, "odd/value: 100%")]
    )
    draft = warehouse.draft()
    rows = create_dataframe(spark, [(4, "2026-02")], SCHEMA)
    draft.replace_partitions("t", rows, ["2026-02", "odd/value: 100%"])
    updated_df = draft.publish().table("t")

    assert collect_multiset(updated_df) == collect_multiset(
        [(1, "2026-01"), (4, "2026-02")]
    )
    (reused_file,) = set(updated_df.inputFiles()) & set(
        previous_release.table("t").inputFiles()
    )
    assert "month=2026-01" in reused_file
    assert len(
        warehouse.superseded_folders()
    ) == 2 and not warehouse.superseded_folders(keep=2)
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
        updated_df.filter("month = '2026-02'")
    )


def test_empty_table_preserves_schema_and_unknown_table_raises(warehouse):
    release = publish(warehouse, [])
    assert release.table("t").dtypes == [("id", "int"), ("month", "string")]
    assert release.table("t").count() == 0
    with pytest.raises(KeyError, match="No table 'missing'"):
        release.table("missing")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(
        spark.range(5).withColumn("twice", col("id") * 2), "test"
    )
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert materialized_df.count() == 5
    assert all(file.startswith(checkpoint_uri) for file in materialized_df.inputFiles())


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(5), "outer")
    with scratch_scope():
        run_concurrently(spark, [lambda: materialize(outer_df, "scoped")] * 2)
        assert len(list(checkpoint_dir.glob("scoped-*"))) == 2
    assert not list(checkpoint_dir.glob("scoped-*"))
    assert outer_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
