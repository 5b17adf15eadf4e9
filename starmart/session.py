"""Create and configure the Spark session, and run independent jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings only affect performance and reliability, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates more classes than the default codegen cache holds, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("starmart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that the session has not set explicitly.

    Settings are reference-counted across concurrent jobs, and the last job to exit reverts them.
    """
    acquired_keys = []
    try:
        with _settings_lock:
            for key, value in settings.items():
                if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                    _setting_ref_counts[spark, key] += 1
                    acquired_keys.append(key)
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _release_setting(spark, key)


@contextmanager
def adjusted_settings(
    spark: SparkSession, adjust: Callable[[], Mapping[str, int | str]]
) -> Iterator[None]:
    """Temporarily apply the overrides that ``adjust`` derives from the current settings.

    Concurrent jobs build on each other's overrides, and the last job to exit restores the
    session's original values.
    """
    acquired_keys = []
    try:
        with _settings_lock:
            for key, value in adjust().items():
                _original_settings.setdefault((spark, key), spark.conf.get(key, None))
                _setting_ref_counts[spark, key] += 1
                acquired_keys.append(key)
                spark.conf.set(key, value)
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _release_setting(spark, key)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently, so that small ones do not leave the cluster idle.

    Returns their results in order. The jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def _release_setting(spark: SparkSession, key: str) -> None:
    _setting_ref_counts[spark, key] -= 1
    if not _setting_ref_counts[spark, key]:
        del _setting_ref_counts[spark, key]
        if (original_value := _original_settings.pop((spark, key), None)) is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)
