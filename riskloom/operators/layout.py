"""Heuristics for partition sizing and parallelism."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config key for the maximum vector cells (rows x width) per task. MLlib caches each cell as 8 bytes.
CELLS_PER_TASK_CONF = "spark.riskloom.cellsPerTask"
_DEFAULT_CELLS_PER_TASK = 32_000_000
_MAX_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_SEARCH_TASK = 500_000

# Small tables are still split into several partitions to keep multiple cores busy.
_CELLS_PER_SMALL_TASK = 1_000_000
_MAX_SMALL_TASK_COUNT = 12
_MIN_TASKS = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_cells_per_task(spark: SparkSession) -> int:
    """Return the maximum number of vector cells (rows x width) per task."""
    return int(spark.conf.get(CELLS_PER_TASK_CONF, str(_DEFAULT_CELLS_PER_TASK)))


def num_tasks_for_training(spark: SparkSession, n_rows: int, width: int) -> int:
    """Return the task count for a training pass, which scales with the data size above a small minimum.

    On every iteration, each task emits a gradient or a histogram per tree node, whose size depends on the width
    rather than the row count. Tasks must be large enough to amortize this overhead. The count is independent of
    cluster size, so seeded work is partitioned identically on any cluster.
    """
    num_small_tasks = min(n_rows * width / _CELLS_PER_SMALL_TASK, _MAX_SMALL_TASK_COUNT)
    return math.ceil(
        max(
            _MIN_TASKS,
            num_small_tasks,
            n_rows * width / get_max_cells_per_task(spark),
            n_rows / _MAX_ROWS_PER_TASK,
        )
    )


def num_tasks_for_aggregation(spark: SparkSession, n_rows: int, width: int) -> int:
    """Return the maximum useful task count for summing vectors: one per core, or more if tasks would be too large."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        _MAX_SMALL_TASK_COUNT,
        num_cores,
        math.ceil(n_rows * width / get_max_cells_per_task(spark)),
    )


def num_tasks_for_tuning(spark: SparkSession, n_rows: int, width: int) -> int:
    """Return the task count per tuning fit. Concurrent fits saturate the cores together, so each needs few tasks."""
    return math.ceil(
        max(
            _MIN_TASKS,
            n_rows * width / get_max_cells_per_task(spark),
            n_rows / _MAX_ROWS_PER_SEARCH_TASK,
        )
    )


def max_concurrent_fits(spark: SparkSession, n_rows: int, width: int) -> int:
    """Return the concurrent fit limit. Each fit caches all its rows, and a core can cache two full partitions."""
    return math.ceil(
        2
        * spark.sparkContext.defaultParallelism
        * get_max_cells_per_task(spark)
        / max(1, n_rows * width)
    )


def repartition_small_scan(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a Parquet scan that would underutilize the cores, ahead of expensive per-row work.

    Tables with many input splits, which includes all large tables, are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.select().rdd.getNumPartitions()
    if num_cores / 2 <= num_partitions <= 2 * num_cores:
        # Row groups are not splittable, so some splits may be empty. Counting the non-empty ones reads no columns.
        num_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        df if num_partitions >= num_cores / 2 else df.repartition(num_cores, id_column)
    )
