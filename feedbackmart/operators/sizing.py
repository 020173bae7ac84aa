"""Size checks for choosing between execution plans for small and large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Minimum amount of compressed text that justifies the overhead of an extra task.
_MIN_BYTES_PER_TASK = 256 * 1024
# Input size per core at which file splits alone provide full parallelism.
_LARGE_INPUT_BYTES_PER_CORE = 32 * 1024 * 1024


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a join side is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across cores before CPU-heavy work such as tokenising.

    A large input already has enough splits and is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    num_tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size < cores * _LARGE_INPUT_BYTES_PER_CORE
        else df
    )
