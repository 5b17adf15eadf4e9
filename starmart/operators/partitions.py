"""Size shuffles from their input, so that more data produces more tasks rather than larger ones.

Adaptive query execution (AQE) only coalesces partitions, based on their compressed size. That is
too coarse for a stage whose in-memory size is many times larger.
"""

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame

from starmart.session import adjusted_settings
from starmart.sources.storage import total_size

# Smaller inputs do not justify the overhead of a task, even when cores are idle.
MIN_BYTES_PER_TASK = 256 * 1024

# Per-task read limits set by ``limit_task_size`` for file scans, shuffles and skewed joins.
TASK_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024**2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 1024**2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 * 1024**2,
}
INPUT_BYTES_PER_PARTITION = 8 * 1024**2

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``rows``."""
    return total_size(rows.sparkSession, rows.inputFiles())


def estimate_num_partitions(*dfs: DataFrame, bytes_per_task: int) -> int:
    """Return enough partitions to cap input at ``bytes_per_task`` each and keep the cores busy.

    Falls back to the session's shuffle partition count when there are no input files.
    """
    spark = dfs[0].sparkSession
    total_bytes = sum(map(input_bytes, dfs))
    if not total_bytes:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_tasks = min(
        spark.sparkContext.defaultParallelism, ceil(total_bytes / MIN_BYTES_PER_TASK)
    )
    return max(min_tasks, ceil(total_bytes / bytes_per_task))


def limit_task_size(*dfs: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that keeps tasks small, regardless of the size of ``dfs``.

    An aggregation or sort holds a task's rows in memory at ten or more times their on-disk size,
    so file splits are capped and the initial shuffle partition count scales with the input. Unlike
    ``repartition``, this still lets Spark partially aggregate a hot key before a shuffle and split
    it in a skew join. Session settings that already give smaller tasks are preserved.
    """
    spark = dfs[0].sparkSession
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    min_partitions = ceil(sum(map(input_bytes, dfs)) / INPUT_BYTES_PER_PARTITION)

    def build_overrides() -> dict[str, int]:
        get_conf = spark.conf.get
        sizes = {
            name: min(as_bytes(get_conf(name)), cap)
            for name, cap in TASK_BYTE_LIMITS.items()
        }
        partitions = get_conf(_INITIAL_PARTITIONS, None) or get_conf(
            "spark.sql.shuffle.partitions"
        )
        return {**sizes, _INITIAL_PARTITIONS: max(int(partitions), min_partitions)}

    return adjusted_settings(spark, build_overrides)
