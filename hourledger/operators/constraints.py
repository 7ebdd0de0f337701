"""Checks for constraints that Parquet tables cannot enforce. Each check returns its violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    sequence,
    sort_array,
    when,
    zip_with,
)

from hourledger.operators.grouping import aggregate_high_cardinality
from hourledger.operators.joins import join_lookup
from hourledger.operators.keys import all_not_null, any_of
from hourledger.operators.numbering import number_and_count


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, with null in place of the others."""
    return array(*(when(condition, name) for name, condition in conditions.items()))


def find_null_fields(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per null required column, with that column's name in `column_name`."""
    null_checks = {column: isnull(column) for column in required_columns}
    return (
        df.filter(any_of(null_checks.values()))
        .withColumn("column_name", explode(names_where(null_checks)))
        .filter(isnotnull("column_name"))
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Return each duplicated non-null key with its `row_count` and any extra `aggregations`."""
    row_count = count("*").alias("row_count")
    counts = aggregate_high_cardinality(
        df.filter(all_not_null(key)), key, row_count, *aggregations
    )
    return counts.filter(col("row_count") > 1)


def find_invalid_primary_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key that contains a null or is duplicated, with its `row_count`."""
    counts = aggregate_high_cardinality(df, key, count("*").alias("row_count"))
    return counts.filter(~all_not_null(key) | (col("row_count") > 1))


def find_orphans(
    children: DataFrame, parents: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Return child rows with no parent. `on` maps foreign key columns to parent key columns."""
    parent_keys = parents.select(
        *(col(pk).alias(fk) for fk, pk in on.items())
    ).distinct()
    return join_lookup(
        children, parent_keys, list(on), spread_by=children.columns, how="left_anti"
    )


def find_absences(
    roster: DataFrame,
    attendance: DataFrame,
    occasions: DataFrame,
    member: str,
    occasion: str,
) -> DataFrame:
    """Return each roster row once per occasion for which its member has no `attendance` record.

    To avoid a cross join of members and occasions, the occasions are numbered and only the gaps in
    each member's sequence are expanded. The cost scales with the attendance plus the output size.
    """
    numbered, occasion_count = number_and_count(
        occasions.select(occasion), [], "_place"
    )
    end_sentinel = lit(occasion_count + 1).cast("bigint")
    attended = attendance.select(member, occasion).dropna()
    positions_by_member = (
        join_lookup(attended, numbered, [occasion], spread_by=[member])
        .groupBy(member)
        .agg(sort_array(collect_set("_place")).alias("_places"))
    )
    positions = coalesce("_places", array())
    gaps = zip_with(
        concat(array(lit(0)), positions),
        concat(positions, array(end_sentinel)),
        lambda prev, curr: when(curr > prev + 1, sequence(prev + 1, curr - 1)),
    )
    absences = (
        join_lookup(
            roster, positions_by_member, [member], spread_by=roster.columns, how="left"
        )
        .withColumn("_place", explode(flatten(array_compact(gaps))))
        .drop("_places")
    )
    return join_lookup(absences, numbered, ["_place"], spread_by=roster.columns).drop(
        "_place"
    )
