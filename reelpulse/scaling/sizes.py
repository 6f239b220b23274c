"""Estimate DataFrame sizes from query plan statistics and choose partition counts."""

import math

from pyspark.sql import DataFrame, SparkSession

from reelpulse.session import get_shuffle_partitions

TASK_ROWS_SETTING = "spark.reelpulse.taskRows"
TASK_ROWS = 1_000_000

_BYTES_PER_SCAN_TASK = 4 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _broadcast_threshold(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if _input_bytes(df) < num_cores * _BYTES_PER_SCAN_TASK
        else df
    )


def choose_partition_count(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count that keeps the cores busy, with at most ``spark.reelpulse.taskRows`` rows each."""
    min_partitions = math.ceil(
        num_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    )
    return max(
        min_partitions,
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )


def _input_bytes(df: DataFrame) -> int:
    leaf_nodes = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
