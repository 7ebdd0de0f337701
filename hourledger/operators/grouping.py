"""Aggregate by a high-cardinality (nearly unique) key in bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from hourledger.operators.joins import HotKeys
from hourledger.sizing import tasks_for

# Fraction of rows sampled to detect hot keys. The result does not depend on which are detected.
_SAMPLE_FRACTION = 0.01


def aggregate_high_cardinality(
    df: DataFrame, key: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Compute `aggregations` per `key`, for data where most keys have a single row.

    A plain `groupBy` partially aggregates all keys of an input split in one task, which saves
    nothing here, and then shuffles to a fixed number of partitions. Large tables are therefore
    repartitioned first, with a partition count based on their size. Only hot keys are still
    partially aggregated before the shuffle.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*key).agg(*aggregations)

    if (num_partitions := tasks_for(df)) <= 1:
        return aggregate(df)
    num_partitions = max(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    is_hot_key = HotKeys(df.sample(_SAMPLE_FRACTION, seed=0), key).condition(key)
    if is_hot_key is None:
        return aggregate(df.repartition(num_partitions, *key))
    repartitioned = df.filter(~is_hot_key).repartition(num_partitions, *key)
    return aggregate(repartitioned).union(aggregate(df.filter(is_hot_key)))
