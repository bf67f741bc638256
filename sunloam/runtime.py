"""Helpers for Spark session setup, shared storage and running independent steps concurrently."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Narrow rows that one task can sort, or group by near-unique keys, in about 300 MB of memory.
SORTED_ROWS_PER_TASK = 2_000_000
GROUPED_ROWS_PER_TASK = 500_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Monthly rows are small but expensive to process, so spread even small shuffles over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single build generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Results do not depend on any setting, including the time zone."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("sunloam")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only a local-mode session may leave that
    unset, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sunloam-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_folder(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def get_parallelism(frame: DataFrame) -> int:
    """Return the default parallelism of the session that ``frame`` belongs to."""
    return frame.sparkSession.sparkContext.defaultParallelism


def compute_task_count(frame: DataFrame, rows_per_task: int) -> int:
    """Return enough tasks to use all cores and bound the rows per task. Triggers a count."""
    return max(get_parallelism(frame), math.ceil(frame.count() / rows_per_task))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    folder = get_shared_folder(frame.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse within the ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in threads, so that their stages overlap and keep executors busy."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
