"""Collect execution metrics for a block of code from the Spark event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

_LABEL = "tests.measured"


@dataclass
class ExecutionMetrics:
    """Task metrics aggregated over the measured Spark jobs.

    Attributes:
        shuffled: Total shuffle bytes written.
        task_memory: Highest peak execution memory of any task, in bytes.
        widest_stage: Maximum number of tasks in a stage.
        task_rows: Maximum number of rows read by a task that sorts, aggregates or joins.
        rows_read: Total rows read from files across all tasks.
    """

    shuffled: int = 0
    task_memory: int = 0
    widest_stage: int = 0
    task_rows: int = 0
    rows_read: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Measure the jobs started inside the block. The yielded metrics are populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    run_id = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        run_id,
        jvm.scala.Option.empty(),
        log_dir_uri,
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    context.setLocalProperty(_LABEL, run_id)
    try:
        yield metrics
    finally:
        context.setLocalProperty(_LABEL, None)
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()

    stage_ids = set()
    for event in map(json.loads, (folder / run_id).read_bytes().splitlines()):
        if (
            event["Event"] == "SparkListenerJobStart"
            and event["Properties"].get(_LABEL) == run_id
        ):
            stage_ids.update(event["Stage IDs"])
        elif (
            event["Event"] == "SparkListenerTaskEnd" and event["Stage ID"] in stage_ids
        ):
            metrics.widest_stage = max(
                metrics.widest_stage, event["Task Info"]["Index"] + 1
            )
            if task_metrics := event.get("Task Metrics"):
                metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.task_memory = max(
                    metrics.task_memory, task_metrics["Peak Execution Memory"]
                )
                input_rows = task_metrics["Input Metrics"]["Records Read"]
                metrics.rows_read += input_rows
                if task_metrics["Peak Execution Memory"]:
                    shuffle_rows = task_metrics["Shuffle Read Metrics"][
                        "Total Records Read"
                    ]
                    metrics.task_rows = max(
                        metrics.task_rows, input_rows + shuffle_rows
                    )
    assert stage_ids, "No job ran"
