"""Size checks for choosing between a small-data plan and one that scales to any size.

The checks read Spark's plan statistics without triggering a job. PySpark has no public API for these,
so this module calls the JVM. The threshold is ``spark.sql.autoBroadcastJoinThreshold``: set it to -1
to force the large-table plan in every job.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Far below the broadcast threshold, because duplicate rows compress to almost nothing.
_TINY_BYTES = 512 << 10
# The size that Spark reports for a source without statistics.
_UNKNOWN_BYTES = (1 << 63) - 1
_MAX_TASKS_PER_PARTITION = 8


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's source tables."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size is within the broadcast threshold."""
    return input_bytes(df) <= _broadcast_threshold(df.sparkSession)


def is_tiny(df: DataFrame) -> bool:
    """Return whether processing the input in a single task would be faster than checking it for skew."""
    return input_bytes(df) <= min(_TINY_BYTES, _broadcast_threshold(df.sparkSession))


def is_broadcast(table: DataFrame) -> bool:
    """Return whether Spark will automatically broadcast this side of a join."""
    estimated_bytes = int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _broadcast_threshold(table.sparkSession)


def needs_large_shuffle(df: DataFrame, table: DataFrame) -> bool:
    """Return whether joining ``df`` to ``table`` would shuffle a large number of rows."""
    return not (is_broadcastable(df) or is_broadcast(table))


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int | None:
    """Estimate the task count for ``bytes_per_task``; None if the size is unknown or one task per core is enough."""
    spark = df.sparkSession
    total_bytes = input_bytes(df)
    if (
        total_bytes >= _UNKNOWN_BYTES
        or total_bytes <= bytes_per_task * spark.sparkContext.defaultParallelism
    ):
        return None
    return min(
        ceil(total_bytes / bytes_per_task),
        _MAX_TASKS_PER_PARTITION * shuffle_partitions(spark),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum partition size in bytes when reading files."""
    return spark._jconf.filesMaxPartitionBytes()


def _broadcast_threshold(spark: SparkSession) -> int:
    return max(spark._jconf.autoBroadcastJoinThreshold(), 0)
