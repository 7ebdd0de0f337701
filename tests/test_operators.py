from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hourledger.operators.components import connected_components
from hourledger.operators.constraints import (
    find_absences,
    find_invalid_primary_keys,
    find_null_fields,
    find_orphans,
)
from hourledger.operators.edit_distance import find_single_edit_pairs
from hourledger.operators.keys import first_per_new_key
from hourledger.operators.medians import weighted_median
from hourledger.operators.numbering import (
    interleaved_number,
    number_rows,
    number_rows_per_group,
    with_new_ids,
)
from hourledger.operators.timeline import join_as_of
from tests import brute_force
from tests.helpers import to_multiset, settings

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_df(spark, columns: str, rows):
    names = columns.split()
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, row)) for row in rows])
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    values = random.Random(0).sample(range(-(10**12), 10**12), 500)
    df = make_df(spark, "value", [(value,) for value in values]).repartition(partitions)
    with settings(spark, MANY_PARTITIONS):
        numbered_df = number_rows(df, ["value"], "number")
    assert to_multiset(numbered_df) == to_multiset(
        [(value, n) for n, value in enumerate(sorted(values), 1)]
    )


def test_row_numbers_restart_in_each_group(spark):
    group_sizes = {"hot": 300, "one": 1, "some": 20}
    expected = [
        (group, 7 * n, n + 1)
        for group, size in group_sizes.items()
        for n in range(size)
    ]
    df = make_df(spark, "group value", [row[:2] for row in expected])
    with settings(spark, MANY_PARTITIONS):
        numbered_df = number_rows_per_group(df, ["group"], ["value"], "number")
    assert to_multiset(numbered_df) == to_multiset(expected)


@pytest.mark.parametrize("session", [{}, MANY_PARTITIONS])
def test_first_row_per_new_key_gets_unique_interleaved_number(spark, session):
    df = spark.range(900).selectExpr("id % 300 AS key", "id AS arrival")
    with settings(spark, session):
        new_df = first_per_new_key(df, spark.range(100).toDF("key"), ["key"], "arrival")
        numbered_rows = new_df.withColumn("number", interleaved_number(spark)).collect()
    assert sorted(row.arrival for row in numbered_rows) == list(range(100, 300))
    assert len({row.number for row in numbered_rows if row.number > 0}) == 200


@pytest.mark.parametrize(
    ("stored", "first"), [([], 1), ([-9, -4], -3), ([3, 2**40], 2**40 + 1)]
)
def test_new_ids_continue_from_max_existing_id(spark, stored, first):
    existing_df = spark.createDataFrame(pa.table({"id": pa.array(stored, pa.int64())}))
    new_df = with_new_ids(
        make_df(spark, "name", ["b", "a"]), existing_df, "id", ["name"]
    )
    assert to_multiset(new_df) == to_multiset([("a", first), ("b", first + 1)])


def test_constraint_checks(spark):
    df = make_df(spark, "a b", [(1, "x"), (1, "x"), (2, None), (None, None), (3, "y")])
    parent_df = make_df(spark, "name", ["x", "x", [None]])
    nulls_df = find_null_fields(df, ["a", "b"])
    invalid_keys_df = find_invalid_primary_keys(df, ["a", "b"])
    assert to_multiset(nulls_df) == to_multiset(
        [(2, None, "b"), (None, None, "a"), (None, None, "b")]
    )
    assert to_multiset(invalid_keys_df) == to_multiset(
        [(1, "x", 2), (2, None, 1), (None, None, 1)]
    )
    assert to_multiset(
        find_orphans(df, parent_df, {"b": "name"}).select("a")
    ) == to_multiset([(2,), (None,), (3,)])


def test_absences_equal_cross_join_minus_attendance(spark):
    rng = random.Random(0)
    roster = [(index, rng.choice("abcdefg")) for index in range(12)]
    occasions = [-50, 0, 7, 8, 10**15]
    attendance = [
        (rng.choice([*"abcdez", None]), rng.choice([*occasions, 3])) for _ in range(40)
    ]
    absences_df = find_absences(
        make_df(spark, "id member", roster),
        make_df(spark, "member occasion", attendance),
        make_df(spark, "occasion", [(occasion,) for occasion in occasions]),
        "member",
        "occasion",
    )
    pairs = product(roster, occasions)
    expected = [
        (index, occasion)
        for (index, member), occasion in pairs
        if (member, occasion) not in attendance
    ]
    assert to_multiset(absences_df.select("id", "occasion")) == to_multiset(expected)


def test_as_of_join_uses_latest_change_even_if_value_is_null(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(6)]
    changes = [
        ("a", days[1], 1),
        ("a", days[3], None),
        ("a", days[5], 3),
        ("c", days[0], 9),
    ]
    joined_df = join_as_of(
        make_df(spark, "key day", [*product("a", days), ("b", days[4])]),
        make_df(spark, "key since value", changes),
        ["key"],
        day="day",
        since="since",
    )
    expected = [
        ("a", day, value) for day, value in zip(days, [None, 1, 1, None, None, 3])
    ]
    assert to_multiset(joined_df.drop("since")) == to_multiset(
        [*expected, ("b", days[4], None)]
    )


def test_weighted_median(spark):
    weighted_rows = [("a", 1, 1), ("a", 2, 1), ("a", 9, 3), ("b", 4, 2), ("b", 5, 2)]
    df = make_df(spark, "group value weight", weighted_rows)
    medians_df = weighted_median(df, ["group"], col("value"), col("weight"), "median")
    assert to_multiset(medians_df) == to_multiset([("a", 9), ("b", 4)])


def test_single_edit_pairs_match_brute_force(spark):
    rng = random.Random(0)
    texts = {"".join(rng.choices("aé🚧𠮷", k=rng.randrange(6))) for _ in range(250)}
    texts = list(
        enumerate(sorted(texts | {"x" * 700, "x" * 699 + "y", "y" + "x" * 700}))
    )
    pairs_df = find_single_edit_pairs(make_df(spark, "id text", texts)).select(
        "left_id", "right_id"
    )
    expected = [
        (i, j)
        for (i, left), (j, right) in combinations(texts, 2)
        if abs(len(left) - len(right)) < 2
        and brute_force.edit_distance(left, right) == 1
    ]
    assert to_multiset(pairs_df) == to_multiset(expected)


@pytest.mark.parametrize("chunk_edges", [25, 10**6])
def test_connected_components_of_chains_stars_and_random_graphs(spark, chunk_edges):
    rng = random.Random(0)
    graphs = {
        0: [(n, n + 1) for n in range(300)],
        1: [(150, n) for n in range(100, 400)] + [(1, 2), (7, 7)],
        -2: [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(220)],
    }
    edges_df = make_df(
        spark, "scope a b", [(s, a, b) for s, pairs in graphs.items() for a, b in pairs]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        components_df = connected_components(edges_df, chunk_edges)
    expected = [
        (scope, node, min(component))
        for scope, pairs in graphs.items()
        for component in brute_force.merge_overlapping(
            [{a, b} for a, b in pairs if a != b]
        )
        for node in component
    ]
    assert to_multiset(components_df) == to_multiset(expected)
