"""Size checks that determine whether a group fits in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MAX_GROUP_ROWS = "spark.zonecast.maxGroupRows"
MAX_FIT_ROWS = "spark.zonecast.maxFitRows"
TASK_ROWS = "spark.zonecast.taskRows"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a task may sort or buffer (default: over 20 years of hourly data)."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "200000"))


def max_fit_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that a task may hold in memory to fit a model."""
    return int(spark.conf.get(MAX_FIT_ROWS, "1000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def required_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return a task count that bounds rows per task, rounded up to full waves, or None if the default suffices."""
    cores = spark.sparkContext.defaultParallelism
    min_tasks = n_rows / int(spark.conf.get(TASK_ROWS, "400000"))
    return (
        cores * math.ceil(min_tasks / cores)
        if min_tasks > min(cores, shuffle_partitions(spark))
        else None
    )


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the keys with more than ``max_rows`` rows. Reads only the key columns and counts them map-side."""
    return df.groupBy(*keys).count().where(f"count > {max_rows}").drop("count")


def spread(
    df: DataFrame, keys: Sequence[str], scan: DataFrame | None = None
) -> DataFrame:
    """Repartition across all cores, for data that is small on disk but expensive to parse.

    Skips the shuffle if the source ``scan`` (``df`` by default) already has enough partitions for half the cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(cores, *keys) if 2 * n_partitions < cores else df
