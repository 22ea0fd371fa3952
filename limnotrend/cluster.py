"""Cluster utilities for shared scratch storage, partitioning and concurrent actions."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
# In local mode, more tasks per core than this only add overhead.
_LOCAL_TASKS_PER_CORE = 4

Result = TypeVar("Result")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="limnotrend-")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach."
        )
    return f"file://{_get_local_temp_dir().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(
    df: DataFrame, prefix: str, parquet_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, to truncate lineage and survive executor loss."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**(parquet_options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of a DataFrame, or of its combined inputs, is within the broadcast threshold.

    Input sizes are checked because Spark estimates a join as the product of its sides and only corrects it at runtime.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return (
        min(plan.stats().sizeInBytes(), input_bytes)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalescing: at least one per core, and capped in local mode."""
    cores = spark.sparkContext.defaultParallelism
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")), cores
    )
    return (
        min(n_partitions, _LOCAL_TASKS_PER_CORE * cores)
        if _is_local(spark)
        else n_partitions
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them. Larger scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 2 <= cores else df


def repartition_for_compute(
    df: DataFrame, keys: Iterable[str], n_partitions: int | None = None
) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit count, so Spark does not coalesce it by size."""
    return df.repartition(
        n_partitions or get_shuffle_partition_count(df.sparkSession), *keys
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave executors idle."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in actions]
        ]
