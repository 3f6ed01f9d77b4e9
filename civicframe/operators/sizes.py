"""DataFrame size estimates for choosing between equivalent execution strategies."""

import math

from pyspark.sql import DataFrame

# Ratio of in-memory size to on-disk size for these tables.
_COMPRESSION_RATIO = 10


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on the input files and ignores filters and aggregations."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size in memory is within ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    compression_correction = max(_COMPRESSION_RATIO / conf.fileCompressionFactor(), 1)
    return (
        estimated_bytes(df)
        <= conf.autoBroadcastJoinThreshold() / compression_correction
    )


def should_use_shuffle_hash_join(df: DataFrame) -> bool:
    """Return whether ``df`` is too large to broadcast but each of its shuffle partitions fits in task memory.

    The per-task budget is ``spark.sql.files.maxPartitionBytes``. Unlike a sort, a hash table cannot spill to disk.
    """
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    n_bytes = estimated_bytes(df)
    compression_correction = max(_COMPRESSION_RATIO / conf.fileCompressionFactor(), 1)
    memory_budget = conf.numShufflePartitions() * conf.filesMaxPartitionBytes()
    return (
        conf.autoBroadcastJoinThreshold()
        < n_bytes
        <= memory_budget / compression_correction
    )


def estimate_task_count(df: DataFrame, expansion_factor: float) -> int | None:
    """Estimate the task count for data that expands to ``expansion_factor`` times the size of its source files.

    Spark sizes tasks by input bytes, not output bytes. This count targets about ``spark.sql.files.maxPartitionBytes``
    per task after expansion. Returns None if Spark's default parallelism is sufficient or the size is unknown.
    """
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    ]
    file_bytes = (
        sum(size for size in sizes if size < conf.defaultSizeInBytes())
        / conf.fileCompressionFactor()
    )
    n_tasks = math.ceil(file_bytes * expansion_factor / conf.filesMaxPartitionBytes())
    n_default_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, conf.numShufflePartitions()
    )
    return n_tasks if n_tasks > n_default_tasks else None
