"""The salted join must match a plain join and distribute rows evenly across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hourledger.operators.joins import join_lookup
from tests.helpers import (
    NO_BROADCAST,
    to_multiset,
    max_partition_rows,
    get_physical_plan,
    settings,
)

FIXED_TASKS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: a third have key 0, a sixth a null key, and a sixth unmatched key -1."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN -1 WHEN id % 6 <> 4 THEN id % 997 END"
    return spark.range(12_000, numPartitions=4).selectExpr(
        f"int({key_expr}) AS key", "id"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    """Return a lookup with a wider key type than `rows`. The hot key and null each appear twice."""
    key_expr = "CASE WHEN id = 1 THEN 0 WHEN id = 2 THEN 5000000000 WHEN id NOT IN (3, 4) THEN id END"
    return spark.range(800).selectExpr(f"{key_expr} AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, lookup, how):
    with settings(spark, NO_BROADCAST):
        joined_df = join_lookup(rows, lookup, ["key"], ["id"], how)
        assert "_salt" in get_physical_plan(joined_df)
        assert to_multiset(joined_df) == to_multiset(rows.join(lookup, "key", how))


def test_salting_reduces_skew_without_adaptive_execution(spark, rows, lookup):
    totals_df = lookup.groupBy("key").agg(F.sum("value").alias("value"))
    with settings(spark, NO_BROADCAST | FIXED_TASKS):
        assert max_partition_rows(rows.join(totals_df, "key", "left")) > 4000
        assert (
            max_partition_rows(join_lookup(rows, totals_df, ["key"], ["id"], "left"))
            < 1200
        )


def test_incorrect_hot_key_estimate_does_not_change_result(spark, rows, lookup):
    unrepresentative_df = spark.range(1000).select(lit(5).alias("key"))
    with settings(spark, NO_BROADCAST):
        joined_df = join_lookup(rows, lookup, ["key"], ["id"], like=unrepresentative_df)
        assert to_multiset(joined_df) == to_multiset(rows.join(lookup, "key"))


def test_small_lookup_is_broadcast_without_salting(rows, lookup):
    plan = get_physical_plan(join_lookup(rows, lookup, ["key"], ["id"], "left"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan
