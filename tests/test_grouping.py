"""Aggregations that hold per-entry state must scale their partition count with the input size."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import expr

from hourledger.operators.constraints import (
    find_invalid_primary_keys,
    find_duplicate_keys,
)
from hourledger.plans.billing.closing import double_billing_credits
from hourledger.scratch import materialize
from tests.helpers import (
    SMALL_TASKS,
    to_multiset,
    client,
    make_employee,
    entries,
    logged_events,
    max_shuffle_rows_read,
    project,
    settings,
    write_snapshot,
)


def test_duplicate_entry_detection_bounds_shuffle_rows_per_task(spark, tmp_path):
    work_rows = [
        (n, date(2024, 4, day), 1, 8) for n in range(1000) for day in range(1, 31)
    ]
    snapshot_dir = write_snapshot(
        tmp_path / "input",
        stored_clients=[client(1)],
        stored_projects=[project(1)],
        stored_employees=[make_employee(n) for n in range(1000)],
        stored_work=entries(*work_rows, (7, date(2024, 4, 2), 1, 2)),
    )
    with settings(spark, SMALL_TASKS), logged_events(spark, tmp_path) as events:
        credits = to_multiset(double_billing_credits(spark, snapshot_dir))
    assert credits == to_multiset([("202404", 1, 12_000_100, 12_000_000, -23)])
    assert max_shuffle_rows_read(events) < len(work_rows) / 10


def test_hot_key_is_partially_aggregated_before_shuffle(spark, tmp_path):
    key_col = expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END").alias("key")
    df = materialize(spark.range(300_000).select(key_col))
    with settings(spark, SMALL_TASKS), logged_events(spark, tmp_path) as events:
        assert to_multiset(find_duplicate_keys(df, ["key"])) == to_multiset(
            [(-1, 100_000)]
        )
        assert to_multiset(find_invalid_primary_keys(df, ["key"])) == to_multiset(
            [(-1, 100_000), (None, 100_000)]
        )
    assert max_shuffle_rows_read(events) < 10_000
