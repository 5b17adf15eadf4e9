"""Shared fixtures for the Spark session, data folders and query results.

A query on small tables leaves most cores idle, so queries declared with
``support.parametrize_queries`` are submitted to a background thread pool up front, and the
tests that use their results run last.
"""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from starmart.plans.loading.rebuild import LoadReport, rebuild_from_csv
from starmart.session import build_session
from starmart.sources.warehouse import Warehouse
from tests.folders import write_synthetic_folders
from tests.sample_export import write_sample_export

BACKGROUND_QUERIES = 2


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs gain nothing from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/Rome",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Return the data folder paths by name. Only tests that use them need the sample data."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"])
    sample_paths = {
        "small": str(sample_dir / "sf0.001"),
        "medium": str(sample_dir / "sf0.01"),
    }
    return sample_paths | write_synthetic_folders(
        tmp_path_factory.mktemp("folders"), sample_paths["small"]
    )


@pytest.fixture
def folder(request, folders) -> str:
    return folders[request.param]


@pytest.fixture(scope="session", autouse=True)
def started_queries(request, spark) -> Iterator[dict[tuple, Future]]:
    session, unique_cases = spark.newSession(), {}
    items = request.session.items
    cases = [item.callspec.params for item in items if "result" in item.fixturenames]
    if cases and "TEST_DATA_DIR" in os.environ:
        paths = request.getfixturevalue("folders")
        unique_cases = dict.fromkeys(
            (case["query"], paths[case["folder"]]) for case in cases
        )

    def run_query(query, folder):
        return query(session, folder).toArrow()

    pool = ThreadPoolExecutor(BACKGROUND_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query, folder) -> pa.Table:
    """Wait for the test's background query on its data folder and return the result."""
    return started_queries[query, folder].result()


@pytest.fixture
def result_on(spark, folders, started_queries, query):
    """Return a function that gets the result of the test's query on another data folder."""

    def get_result(folder_name: str) -> pa.Table:
        future = started_queries.get((query, folders[folder_name]))
        return (
            future.result() if future else query(spark, folders[folder_name]).toArrow()
        )

    return get_result


@pytest.fixture(scope="session")
def sample_load(spark, tmp_path_factory) -> LoadReport:
    """Load the hand-written sample export in strict mode and return the load report."""
    folder = tmp_path_factory.mktemp("sample")
    source = write_sample_export(folder / "export")
    return rebuild_from_csv(spark, source, str(folder / "warehouse"), strict=True)
