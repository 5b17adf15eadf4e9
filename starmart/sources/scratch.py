"""Intermediate results on shared storage, where losing an executor cannot take them."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmart.sources.storage import Location
from starmart.sources.warehouse import Warehouse

CHECKPOINT_SETTING = "spark.checkpoint.dir"

P = ParamSpec("P")

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the session names for intermediate results.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file:{_local_temp_folder()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make an empty folder in the shared folder. It lasts until the application ends."""
    return _create_folder(spark, label)[0]


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse that lasts until the application ends, for a trial run of a job."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Compute ``rows`` once into a scratch Parquet table, and return that table.

    This cuts the lineage. Later steps read only the columns that they need, and the optimizer
    learns the true size, so it broadcasts the table exactly when it is small enough. The table
    lasts until the enclosing ``scratch_scope`` ends, or else the application.
    """
    spark = rows.sparkSession
    folder, remove = _create_folder(spark, label)
    if cleanup := _cleanup.get():
        cleanup.callback(remove)
    rows.write.mode("append").parquet(folder, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metric(
    rows: DataFrame, label: str, measure: Column
) -> tuple[DataFrame, int]:
    """``materialize``, and the value of the aggregate ``measure``, which is taken on the way."""
    written = Observation()
    stored = materialize(rows.observe(written, measure.alias("measure")), label)
    return stored, written.get["measure"] or 0


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Remove, on leaving, the tables that were materialized inside.

    For a job whose results are all stored elsewhere by then. It also works as a decorator. To keep
    the tables for longer, take their removal over with ``pop_all`` on the yielded stack.
    """
    with ExitStack() as cleanup:
        outer = _cleanup.set(cleanup)
        try:
            yield cleanup
        finally:
            _cleanup.reset(outer)


def stores_result(job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorator: materialize what ``job`` returns, then remove the tables that led up to it."""

    @wraps(job)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope() as scope:
            result = job(*args, **kwargs)
            intermediate = scope.pop_all()
        with intermediate:
            return materialize(result, job.__name__.strip("_"))

    return run


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="starmart-")


def _create_folder(spark: SparkSession, label: str) -> tuple[str, Callable[[], None]]:
    folder = f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    return folder, Location(spark, folder).create_temporary_folder()
