"""Spark session setup, checkpointing, partition sizing and concurrent job submission."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Target compressed input size per partition of packed days.
INPUT_BYTES_PER_PARTITION = 16 << 20

# The jobs are tuned for these settings, but results do not depend on them.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this encoding has the statistics needed for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Packed days compress so well that even 1 MB is too much work for one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The jobs share most of their generated code, but exceed the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("gridmorrow").config(
        map=DEFAULT_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    Uses ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory, and sets
    it on the context if needed. Only local mode may leave both unset, in which case a temporary
    directory is created and removed at process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gridmorrow-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that a lazy result can reuse it without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def estimate_num_partitions(rows: DataFrame, growth: int = 1) -> int:
    """Estimate the partition count for data that is small when shuffled but expands afterwards.

    Adaptive query execution would coalesce the partitions by shuffle size, so the estimate uses the
    size of the largest source table times ``growth`` instead. The result is at least the default
    parallelism, and at least ``spark.sql.shuffle.partitions`` if that is explicitly set.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = map(leaves.apply, range(leaves.size()))
    tables = (node for node in leaf_nodes if node.nodeName() == "LogicalRelation")
    max_table_bytes = max(
        (int(table.relation().sizeInBytes()) for table in tables), default=0
    )
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or ""
    return max(
        max_table_bytes * growth // INPUT_BYTES_PER_PARTITION,
        spark.sparkContext.defaultParallelism,
        int(shuffle_partitions) if shuffle_partitions.isdigit() else 0,
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps executors busy while one action is being planned or waiting on straggler tasks.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
