"""Tune partition counts and sizes to the input data.

Spark sizes partitions by compressed bytes. Entries and timesheet rows expand to about 20 times
their on-disk size in a sort or hash table, so the defaults would put gigabytes in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

_ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Maximum shuffle read per task, and the ratio of shuffle size to on-disk size.
_SHUFFLE_BYTES = 16 << 20
_SHUFFLE_EXPANSION_FACTOR = 4


def tasks_for(rows: DataFrame) -> int:
    """Estimate the number of tasks needed to hold `rows` in memory from its source file sizes.

    Sources of unknown size are treated as empty.
    """
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    input_bytes = sum(
        size for size in sizes if size < spark._jconf.defaultSizeInBytes()
    )
    bytes_per_task = min(_get_conf_bytes(spark, _ADVISORY_SIZE), _SHUFFLE_BYTES)
    return math.ceil(input_bytes * _SHUFFLE_EXPANSION_FACTOR / bytes_per_task)


def get_sized_session(rows: DataFrame) -> SparkSession:
    """Return a session based on that of `rows`, tuned to keep partitions small at any input size.

    Unless the data fits in one task, a new session is created so other jobs keep their settings.
    """
    spark = rows.sparkSession
    if (num_tasks := tasks_for(rows)) <= 1:
        return spark
    num_partitions = max(num_tasks, spark._jconf.numShufflePartitions())
    limits = {
        _ADVISORY_SIZE: _SHUFFLE_BYTES,
        "spark.sql.files.maxPartitionBytes": _SHUFFLE_BYTES // 2,
    }
    settings = {
        **spark.conf.getAll,
        **{
            name: str(min(_get_conf_bytes(spark, name), limit))
            for name, limit in limits.items()
        },
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    session = spark.newSession()
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(key))
