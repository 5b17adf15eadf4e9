"""Helpers for building and combining DataFrames and collecting bounded results."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union ``dfs`` by column name. With ``fill_missing``, absent columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def stack(label_col: str, rows: Mapping[str, Sequence[Column]]) -> Column:
    """Unpivot within a ``select``: emit a row per entry of ``rows``, with its key in ``label_col``."""
    structs = (
        struct(lit(name).alias(label_col), *columns) for name, columns in rows.items()
    )
    return inline(array(*structs))


def literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a nested literal as one expression, which plans much faster than one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side values without using a Python worker."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(f"array<struct<{schema}>>"))
    )


def observe_metrics(
    rows: DataFrame, report: Observation | None, **metrics: Column
) -> DataFrame:
    """Observe aggregate metrics on ``rows``, sent to ``report`` if given or else Spark listeners."""
    aliased = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(report or f"{'-'.join(metrics)}-{uuid.uuid4().hex}", *aliased)


def collect_lookup(rows: DataFrame, limit: int = 100_000) -> list[Row]:
    """Collect a small lookup table to the driver, raising if it has more than ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"A lookup of {rows.columns} may have at most {limit} rows")
    return collected
