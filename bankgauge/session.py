"""Spark session setup, shared checkpoint storage and concurrent job submission."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Minimum row count that justifies a separate task, and maximum row count per sort task.
MIN_ROWS_PER_TASK = 10_000
MOST_TASK_ROWS = 250_000

# Target row count for tasks that only write or aggregate.
LONG_TASK_ROWS = 4_000_000

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

Result = TypeVar("Result")


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Jobs also run on any existing session."""
    builder = SparkSession.builder.appName("bankgauge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(extra_conf or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the number of buckets or state partitions, based on the shuffle partition setting.

    AQE can't coalesce these later, so local mode defaults to one per core if the setting is unset.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None and is_local_mode(
        spark
    ):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_sort_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the partition count for a sort: at least two, scaling with the row count."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK)
    return max(math.ceil(rows / MOST_TASK_ROWS), parallelism, 2)


def get_scan_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the partition count for a scan: at least one per core, scaling with the row count."""
    return max(
        math.ceil(rows / LONG_TASK_ROWS), spark.sparkContext.defaultParallelism, 2
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder,
    which goes when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="bankgauge-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/bankgauge-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
