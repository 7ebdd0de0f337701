"""Deduplicate and compare rows by key without shuffling all rows of a key to one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
)

ARRIVAL_ORDER = ("batch_id", "row_id")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_per_table(
    table_sets: Sequence[Mapping[str, DataFrame]],
) -> dict[str, DataFrame]:
    """Union DataFrames by table name. All mappings must contain the same names."""
    return {
        name: union_all(tables[name] for tables in table_sets)
        for name in set().union(*table_sets)
    }


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Evaluates to false if there are none."""
    return reduce(or_, conditions, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all `columns` are non-null."""
    return reduce(and_, map(isnotnull, columns), lit(True))


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first row per key by `order`. Partial aggregation reduces hot keys map-side."""
    return _one_per_key(df, key, order, min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the last row per key by `order`."""
    return _one_per_key(df, key, order, max_by)


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct(*(column for column in df.columns if column not in key))
    deduplicated = df.groupBy(*key).agg(
        agg_func(values, struct(*order)).alias("picked")
    )
    return deduplicated.select(*key, "picked.*")


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `other`. Assumes `df` has no hot keys."""
    return df.join(other.select(*key).distinct(), list(key), "left_anti")


def first_per_new_key(
    df: DataFrame, existing: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Return the first row, by the non-null column `order`, for each key not in `existing`.

    Existing keys rank ahead of all rows, so deduplication and the anti join share one shuffle.
    Each task emits only its local first row per key.
    """
    combined = df.unionByName(existing.select(*key), allowMissingColumns=True)
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(asc_nulls_first(order))
    )
    first_rows = combined.withColumn("_place", row_number).filter(col("_place") == 1)
    return first_rows.filter(isnotnull(order)).drop("_place")
