"""Spark session settings that the jobs rely on, and helpers for running them."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Maximum input size per task. A reading takes about five bytes on disk and ten times that in
# memory, so even a small file is worth splitting across several tasks.
TASK_BYTES = 32 * 2**20

_MAX_SHUFFLE_PARTITIONS = 100_000
# Sentinel that Spark reports for a source of unknown size.
_UNKNOWN_SIZE = 2**63 - 1
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

RUNTIME_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
    "spark.sql.files.openCostInBytes": "256k",
    # Spark's default, INT96, has no min/max statistics, so scans could not skip files by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if the next stage could have reused the partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled readings expand tenfold in a sort or join, so Spark's 64 MB default would spill.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Without this, a partitioned write sorts each task's rows, even if they all go to one file.
    _OPEN_FILES_SETTING: "8",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_DEFAULTS` without overriding user settings."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_max_unsorted_partitions(spark: SparkSession) -> int:
    """Return how many partitions a task can write before it has to sort its remaining rows."""
    return max(int(spark.conf.get(_OPEN_FILES_SETTING)) - 1, 0)


def writes_without_sorting(spark: SparkSession) -> bool:
    """Return whether a task writing to a single partition skips the sort."""
    return get_max_unsorted_partitions(spark) > 0


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the input size, unless the user set a count.

    The count is only ever increased; adaptive execution coalesces each shuffle to fit its data.
    """
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    # A query reads a few inputs of about this size at once.
    target = min(4 * input_bytes // TASK_BYTES, _MAX_SHUFFLE_PARTITIONS)
    if (
        input_bytes < _UNKNOWN_SIZE
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        current = spark.conf.get(setting, None) or spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        if target > int(current):
            spark.conf.set(setting, target)


def get_task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return enough tasks to use all cores and to cover `total_size` bytes or rows, if known."""
    required_tasks = (
        -(-total_size // size_per_task) if total_size < _UNKNOWN_SIZE else 0
    )
    return max(
        min(required_tasks, _MAX_SHUFFLE_PARTITIONS),
        spark.sparkContext.defaultParallelism,
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. Omit `master` when using `spark-submit`."""
    builder = SparkSession.builder.appName("gridtally").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording the Python call site of every column expression slows plan building.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently to make use of idle cores.

    Waits for all steps to finish, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
    return [future.result() for future in futures]


def ship_module_with_tasks(module_name: str) -> None:
    """Pickle a module by value so its functions are serialized with the tasks that use them.

    Executors then need numpy and pandas, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
