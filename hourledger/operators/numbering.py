"""Consecutive, deterministic row numbering for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from hourledger.operators.joins import join_lookup
from hourledger.parallel import run_concurrently
from hourledger.scratch import materialize

# `monotonically_increasing_id` stores the row index in the low bits and the partition id above.
_ROW_INDEX_BITS = 33


def number_rows(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add 1-based row numbers as `output_col`, in ascending `order`, which must be unique.

    A global window would run in a single task. Instead, rows are range-partitioned and sorted,
    and each partition's row indexes are offset by the row count of the preceding partitions. The
    sorted rows are materialized first, so task retries cannot change the numbering. If `order` is
    empty, rows are numbered in their current partitions, which avoids the shuffle.
    """
    return number_and_count(df, order, output_col)[0]


def number_and_count(
    df: DataFrame, order: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Return the result of `number_rows` and the total row count."""
    partitioned = (
        df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    )
    indexed = materialize(
        partitioned.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    row_index = col(output_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)

    row_counts = dict(
        indexed.groupBy(partition_id).count().collect()
    )  # one row per shuffle partition
    partition_ids = range(max(row_counts, default=0))
    offsets = accumulate(
        (row_counts.get(index, 0) for index in partition_ids), initial=1
    )
    offset = get(
        expr(f"array({', '.join(f'{value}L' for value in offsets)})"), partition_id
    )
    return indexed.withColumn(output_col, offset + row_index), sum(row_counts.values())


def number_rows_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Like `number_rows`, but restart at 1 in each group. Large groups span multiple tasks."""
    numbered = number_rows(df, [*group_by, *order], output_col)
    group_offsets = numbered.groupBy(*group_by).agg(F.min(output_col).alias("_first"))
    return (
        join_lookup(numbered, group_offsets, group_by, spread_by=order)
        .withColumn(output_col, col(output_col) - col("_first") + 1)
        .drop("_first")
    )


def interleaved_number(spark: SparkSession) -> Column:
    """Return a unique 1-based number, with gaps, for the sorted output rows of a Spark shuffle.

    Numbers are interleaved across partitions, so no row count is needed and they are stable
    across task retries.
    """
    num_partitions = spark._jconf.numShufflePartitions()
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return row_index * num_partitions + spark_partition_id() + 1


def max_or_zero(df: DataFrame, column: str) -> int:
    """Return the maximum of an integer column, or 0 if it has no non-null values."""
    max_row = df.select(column).dropna().orderBy(desc(column)).first()
    return max_row[0] if max_row else 0


def with_new_ids(
    df: DataFrame, existing: DataFrame, id_col: str, order: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive ids in ascending `order`, starting after the maximum id in `existing`."""
    numbered, max_id = run_concurrently(
        df.sparkSession,
        lambda: number_rows(df, order, id_col),
        lambda: max_or_zero(existing, id_col),
    )
    return numbered.withColumn(id_col, col(id_col) + max_id)
