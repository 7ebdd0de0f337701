"""Tests for the data shuffled and written by a batch withdrawal and the preceding replay."""

from __future__ import annotations

from datetime import date, datetime

from hourledger.feeds import TIMESHEETS
from hourledger.plans.ingest.repairs import withdraw
from hourledger.plans.ingest.replay import replay
from hourledger.sources.deliveries import read_deliveries, write_deliveries
from hourledger.sources.store import open_tables
from tests.helpers import (
    to_multiset,
    make_batch,
    make_employee,
    logged_events,
    project,
    task_metrics,
    write_snapshot,
)

NUM_EMPLOYEES = 200


def deliveries(snapshot_dir) -> str:
    """Write synthetic batches: an April day, its correction in another date format, and all of May."""
    days = [(1, "2024-04-08", "8"), (2, "8.4.2024", "7")]
    days += [(3, f"2024-05-{day:02d}", "8") for day in range(1, 32)]
    rows = [
        {
            "batch_id": batch_id,
            "pesel": f"{n:011d}",
            "work_date": day,
            "hours_worked": hours,
        }
        for batch_id, day, hours in days
        for n in range(NUM_EMPLOYEES)
    ]
    months = {1: "202404", 2: "202404", 3: "202405"}
    return write_snapshot(
        snapshot_dir,
        batches=[
            make_batch(batch_id, datetime(2024, 6, 1), month)
            for batch_id, month in months.items()
        ],
        work_feed=[
            row | {"row_id": n, "project_name": "Project 1"}
            for n, row in enumerate(rows)
        ],
        stored_projects=[project(1)],
        stored_employees=[make_employee(n) for n in range(NUM_EMPLOYEES)],
    )


def test_withdrawal_does_not_shuffle_rows_for_unaffected_days(spark, store, tmp_path):
    replay(open_tables(spark, deliveries(tmp_path / "input")), [TIMESHEETS], store.root)
    with logged_events(spark, tmp_path) as events:
        changes_df = withdraw(store, store.batches().filter("batch_id = 1"))

    expected = [(n, date(2024, 4, 8), 1, 1, 8, 2, 7) for n in range(NUM_EMPLOYEES)]
    assert to_multiset(changes_df.drop("work_id")) == to_multiset(expected)
    assert to_multiset(store.work().select("hours_worked")) == {
        (7,): NUM_EMPLOYEES,
        (8,): 31 * NUM_EMPLOYEES,
    }
    shuffle_metrics = (task["Shuffle Write Metrics"] for task in task_metrics(events))
    assert (
        sum(metrics["Shuffle Records Written"] for metrics in shuffle_metrics)
        < 10 * NUM_EMPLOYEES
    )


def test_compressed_deliveries_are_smaller_and_round_trip(spark, tmp_path):
    feed_df = open_tables(spark, deliveries(tmp_path / "input")).feed(TIMESHEETS)
    columns = ("batch_id", *TIMESHEETS.columns)
    sizes = {}
    for compressed in (False, True):
        root = tmp_path / str(compressed)
        write_deliveries(feed_df, TIMESHEETS, str(root), compressed=compressed)
        sizes[compressed] = sum(part.stat().st_size for part in root.rglob("part-*"))
        staged_df = read_deliveries(spark, str(root), TIMESHEETS)
        assert to_multiset(staged_df.select(*columns)) == to_multiset(
            feed_df.select(*columns)
        )
    assert sizes[True] < sizes[False] / 4
