"""Shared Spark helpers for corpus column normalization, Arrow batching and size-aware joins."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.arrays import counts_to_offsets, run_length_encode
from starmart.sources.scratch import materialize_with_metric

# Small enough that the arrays for one batch of text fit in the CPU cache.
BATCH_BYTES = 512 * 1024
MAX_BROADCAST_ROWS = 500_000

_BYTES_PER_ROW = 2048


def text_column(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def id_column(column: str) -> Column:
    return col(column).cast("long").alias(column)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(id_column("doc_id"), text_column("text"))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``size`` bytes of ``column``, not counting its last row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        _, counts = run_length_encode(counts_to_offsets(row_sizes)[:-1] // size)
        for start, count in zip(counts_to_offsets(counts), counts):
            yield batch.slice(start, count)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: str,
    column: str = "text",
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-limited batches. It must return the ``schema`` columns by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column, size):
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def materialize_for_join(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize narrow, fixed-width rows for a join with full texts; return them and their count.

    Tables of up to ``MAX_BROADCAST_ROWS`` rows are broadcast to avoid shuffling the texts. For
    larger tables, the join shuffles both sides.
    """
    materialized, count = materialize_with_metric(df, label, F.count("*"))
    return (
        broadcast(materialized) if count <= MAX_BROADCAST_ROWS else materialized
    ), count
