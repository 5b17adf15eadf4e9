"""Exactly-once streaming sinks for the warehouse."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.operators.frames import collect_lookup
from starmart.operators.ordering import top_n_per_group
from starmart.session import default_settings
from starmart.sources.scratch import scratch_scope
from starmart.sources.warehouse import Draft, Release, Warehouse

# State is unbounded without a watermark, so keep it on disk rather than on the executor heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. Each start resumes from the last checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 minute"``."""
        # A query captures the session configuration when it starts.
        with default_settings(self.spark, ROCKSDB_STATE_STORE_SETTINGS):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available data in micro-batches, then stop."""
        self.start(availableNow=True).awaitTermination()


def create_warehouse_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Draft, DataFrame], object],
    output_mode: str = "append",
) -> StreamJob:
    """Create a job that writes each batch to a draft with ``write_batch`` and publishes it.

    The batch ID is committed with the data, which makes writes idempotent. If the job stops after
    publishing but before Spark commits the batch, the replayed batch is detected and skipped. The
    release also identifies the stream's checkpoint, so the job restarts from the beginning after a
    rebuild drops its tables.
    """
    metadata_key = f"stream_{name}"
    run_id = (
        warehouse.current().notes.get(metadata_key, {}).get("run") or uuid.uuid4().hex
    )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        last_commit = draft.notes.get(metadata_key, {"run": run_id, "batch": -1})
        if last_commit == {"run": run_id, "batch": batch_id}:
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch.write.format("noop").mode("append").save()
        elif last_commit == {"run": run_id, "batch": batch_id - 1}:
            with scratch_scope():
                write_batch(draft, batch)
            draft.publish(**{metadata_key: {"run": run_id, "batch": batch_id}})
        else:
            raise RuntimeError(
                f"Batch {batch_id} of {name} does not follow the stored one, {last_commit}"
            )

    checkpoint = f"{warehouse.location}/_streams/{name}-{run_id}"
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return StreamJob(stream_df.sparkSession, writer.foreachBatch(commit_batch))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read warehouse table that supports upserts by key.

    Updates are append-only, so their cost scales with batch size. Rows with the same key are
    merged at read time and during compaction.

    Attributes:
        combine: Reduces stored rows to one per key. Defaults to keeping the latest row.
    """

    name: str
    key: tuple[str, ...]
    partition_by: str | None = None
    combine: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None

    def read(self, release: Release, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``keys_df`` with partition pruning.

        ``keys_df`` may omit any key column except the partition column.
        """
        df = release.table_with_origin(self.name)
        if keys_df is not None:
            if self.partition_by:
                partition_rows = collect_lookup(
                    keys_df.select(self.partition_by).distinct()
                )
                df = df.filter(
                    col(self.partition_by).isin([row[0] for row in partition_rows])
                )
            df = df.join(
                keys_df, [c for c in self.key if c in keys_df.columns], "left_semi"
            )
        return self._combined(df)

    def update(self, draft: Draft, rows: DataFrame) -> None:
        """Upsert ``rows``, which must contain at most one row per key."""
        draft.append(self.name, rows, self.partition_by)
        draft.merge_appends(self.name, self._combined)

    def _combined(self, versions_df: DataFrame) -> DataFrame:
        if self.combine:
            return self.combine(versions_df.drop("written_in"), self.key)
        latest_df = top_n_per_group(versions_df, self.key, [desc("written_in")], 1)
        return latest_df.drop("written_in", "place")
