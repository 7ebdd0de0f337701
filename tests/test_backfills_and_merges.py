"""Tests for the stored output and idempotency of jobs that bypass the ingestion quality gate."""

from __future__ import annotations

from datetime import date

import pytest

from hourledger.feeds import ALL_FEEDS, CLIENTS, TIMESHEETS
from hourledger.plans.ingest.backfill import backfill, quarantine_timesheets
from hourledger.plans.ingest.merges import merge_timesheet_corrections, upsert_clients
from hourledger.sources.store import open_tables
from tests.helpers import to_multiset, make_employee, entries, project, write_snapshot


def assert_ids_are_unique(df, id_column: str) -> None:
    assert set(to_multiset(df.select(id_column)).values()) == {1}


@pytest.mark.parametrize("feed", ALL_FEEDS, ids=lambda feed: feed.name)
def test_backfill_is_append_only_and_idempotent(spark, awkward, store, feed):
    source = open_tables(spark, awkward)
    original_df = source.read(feed.table)
    added_rows = to_multiset(
        backfill(source, feed, store.root).select(*original_df.columns)
    )
    assert added_rows and backfill(source, feed, store.root).isEmpty()
    assert to_multiset(store.read(feed.table)) == to_multiset(original_df) + added_rows
    assert_ids_are_unique(store.read(feed.table), feed.id)


def test_quarantine_preserves_raw_rejected_rows_and_loads_valid_rows_once(
    spark, awkward, store
):
    source = open_tables(spark, awkward)
    first_run_df = quarantine_timesheets(spark, awkward, store.root)
    second_run_df = quarantine_timesheets(spark, awkward, store.root)
    assert to_multiset(second_run_df) == to_multiset(
        first_run_df.replace("added", "known")
    )

    quarantined_df = source.feed(TIMESHEETS).join(first_run_df, ["row_id", "batch_id"])
    quarantined_df = quarantined_df.filter("outcome NOT IN ('added', 'known')")
    assert to_multiset(store.read("quarantined_work")) == to_multiset(quarantined_df)
    assert (
        store.work().count()
        == source.work().count() + first_run_df.filter("outcome = 'added'").count()
    )
    assert_ids_are_unique(store.work(), "work_id")


def test_client_upsert_preserves_ids_and_is_idempotent(spark, awkward, store):
    merged_df = upsert_clients(spark, awkward, store.root)
    written_df = store.clients()
    assert to_multiset(written_df.select(*CLIENTS.required)) == to_multiset(
        merged_df.select(*CLIENTS.required)
    )
    key_columns = ("client_id", *CLIENTS.load_key)
    original_df = open_tables(spark, awkward).clients()
    assert to_multiset(original_df.select(*key_columns)) < to_multiset(
        written_df.select(*key_columns)
    )
    assert_ids_are_unique(written_df, "client_id")

    second_run_df = upsert_clients(spark, awkward, store.root)
    assert set(to_multiset(second_run_df.select("outcome"))) == {("unchanged",)}
    assert to_multiset(store.clients()) == to_multiset(written_df)


def test_corrections_replace_only_entries_whose_total_differs(spark, tmp_path, store):
    april_1, april_2, april_3, march_1 = *(
        date(2024, 4, day) for day in (1, 2, 3)
    ), date(2024, 3, 1)
    stored_entries = (
        [(1, april_1, 1, 4)] * 2 + [(1, april_2, 1, 3)] * 2 + [(1, march_1, 1, 5)]
    )
    corrections = [
        (april_1, "9"),
        (april_1, "8"),
        (april_2, "7"),
        (april_2, "25"),
        (april_3, "2"),
    ]
    common_fields = {"batch_id": 1, "pesel": "1", "project_name": "Project 1"}
    data_dir = write_snapshot(
        tmp_path / "input",
        stored_employees=[make_employee(1, pesel="1")],
        stored_projects=[project(1)],
        stored_work=entries(*stored_entries),
        work_feed=[
            common_fields
            | {"row_id": row_id, "work_date": str(day), "hours_worked": hours}
            for row_id, (day, hours) in enumerate(corrections)
        ],
    )
    expected = [
        (1, april_1, 4),
        (2, april_1, 4),
        (3, april_2, 7),
        (5, march_1, 5),
        (6, april_3, 2),
    ]
    for expected_changes in (2, 0):
        assert (
            merge_timesheet_corrections(spark, data_dir, store.root).count()
            == expected_changes
        )
        assert to_multiset(
            store.work().select("work_id", "work_date", "hours_worked")
        ) == to_multiset(expected)
