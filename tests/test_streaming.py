"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hourledger.plans.ingest.loader import get_batch_outcomes
from hourledger.schemas import SNAPSHOT_TABLES
from hourledger.sources.table import Table
from hourledger.streaming.runner import Pace
from hourledger.streaming.timesheets import (
    stream_ingest_timesheets,
    stream_latest_timesheets,
)
from hourledger.streaming.totals import (
    stream_client_accruals,
    stream_daily_hours_alerts,
    stream_weekly_project_hours,
)
from tests.awkward_firm import make_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    make_batch,
    make_employee,
    entries,
    project,
    write_snapshot,
    write_table,
)
from tests.test_loader import Stop, assert_audit_is_complete


def write_part_file(
    snapshot_dir: str, table_name: str, part: int, rows: list[dict]
) -> None:
    write_table(
        Path(snapshot_dir, f"{table_name}.parquet", f"part-{part}.parquet"),
        table_name,
        rows,
    )


def crash_after(monkeypatch, method_name: str, table_name: str, run_stream) -> None:
    """Run a stream that crashes just after a table write, before its checkpoint is committed."""
    original_write = getattr(Table, method_name)

    def write_and_crash(self, *args):
        original_write(self, *args)
        if self.path.endswith(table_name):
            raise Stop

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, method_name, write_and_crash)
        run_stream()


@pytest.mark.parametrize(
    ("job", "source", "table"),
    [
        (stream_latest_timesheets, "work_feed", "latest_timesheets"),
        (stream_client_accruals, "stored_work", "client_accruals"),
        (stream_daily_hours_alerts, "stored_work", "daily_hours_alerts"),
        (stream_weekly_project_hours, "stored_work", "weekly_member_hours"),
    ],
)
def test_aggregates_are_correct_after_restart_and_micro_batch_replay(
    spark, tmp_path, store, monkeypatch, job, source, table
):
    tables = make_edge_case_tables(seed=2)
    rows = tables[source]
    snapshot_dir = write_snapshot(tmp_path / "input", **tables | {source: rows[::3]})
    assert_matches_sql(job(spark, snapshot_dir, store.root), job.__name__, snapshot_dir)

    write_part_file(snapshot_dir, source, 1, rows[1::3])
    write_part_file(snapshot_dir, source, 2, rows[2::3])
    per_file_trigger = Pace(files_per_step=1)
    crash_after(
        monkeypatch,
        "upsert",
        table,
        lambda: job(spark, snapshot_dir, store.root, per_file_trigger),
    )
    assert_matches_sql(
        job(spark, snapshot_dir, store.root, per_file_trigger),
        job.__name__,
        snapshot_dir,
    )


def test_correction_retracts_alert_for_affected_day_only(spark, tmp_path, store):
    april_day = date(2024, 4, 30)
    may_day = date(2024, 5, 1)
    over_limit_entries = entries(
        (1, april_day, 1, 25), (1, may_day, 1, 13), (1, may_day, 2, 12)
    )
    snapshot_dir = write_snapshot(tmp_path / "input", stored_work=over_limit_entries)
    alerts_df = stream_daily_hours_alerts(spark, snapshot_dir, store.root)
    assert to_multiset(alerts_df) == to_multiset(
        [(1, april_day, 1, 25), (1, may_day, 2, 25)]
    )

    write_part_file(
        snapshot_dir, "stored_work", 1, entries((1, may_day, 2, -1), first_id=4)
    )
    assert to_multiset(
        stream_daily_hours_alerts(spark, snapshot_dir, store.root)
    ) == to_multiset([(1, april_day, 1, 25)])


def test_batches_are_loaded_exactly_once(spark, tmp_path, store, monkeypatch):
    tables = make_edge_case_tables(seed=2)
    initial_rows = [row for row in tables["work_feed"] if row["batch_id"] < 15_000]
    snapshot_dir = write_snapshot(
        tmp_path / "input", **tables | {"work_feed": initial_rows}
    )

    def run_stream():
        return stream_ingest_timesheets(spark, snapshot_dir, store.root)

    crash_after(monkeypatch, "publish", "stored_work", run_stream)
    write_part_file(
        snapshot_dir,
        "work_feed",
        1,
        [row for row in tables["work_feed"] if row not in initial_rows],
    )
    assert_matches_sql(run_stream(), "stream_ingest_timesheets", snapshot_dir)
    assert_audit_is_complete(store)
    logged_batch_ids = to_multiset(get_batch_outcomes(store).select("batch_id"))
    assert logged_batch_ids == to_multiset(
        [(row["batch_id"],) for row in tables["batches"]]
    )
    assert set(to_multiset(store.work().select("work_id")).values()) == {1}


@pytest.mark.parametrize(
    "pace", [Pace(), Pace(files_per_step=1)], ids=["at-once", "file-by-file"]
)
def test_batch_in_multiple_files_or_subdirectory_is_loaded_in_full(
    spark, tmp_path, store, pace
):
    def make_timesheet_rows(row_id: int, batch_id: int, employee_id: int) -> list[dict]:
        fields = (
            make_employee(employee_id)["pesel"],
            f"2024-04-0{batch_id}",
            "Project 1",
            "8",
        )
        return [dict(zip(SNAPSHOT_TABLES["work_feed"], (row_id, batch_id, *fields)))]

    snapshot_dir = write_snapshot(
        tmp_path / "input",
        batches=[make_batch(batch_id, datetime(2024, 4, 9)) for batch_id in (1, 2)],
        stored_projects=[project(1)],
        stored_employees=[make_employee(1), make_employee(2)],
        work_feed=make_timesheet_rows(1, 1, 1),
    )
    for row_id, employee_id in ((3, 1), (4, 2)):
        path = Path(
            snapshot_dir, "work_feed.parquet", "second", f"{employee_id}.parquet"
        )
        write_table(path, "work_feed", make_timesheet_rows(row_id, 2, employee_id))
    write_part_file(snapshot_dir, "work_feed", 1, make_timesheet_rows(2, 1, 2))

    loaded_df = stream_ingest_timesheets(spark, snapshot_dir, store.root, pace)
    assert to_multiset(loaded_df.select("batch_id", "employee_id")) == to_multiset(
        [(1, 1), (1, 2), (2, 1), (2, 2)]
    )
    assert to_multiset(get_batch_outcomes(store).select("status", "rows_staged")) == {
        (0, 2): 2
    }


def test_stream_leaves_session_conf_unchanged(spark, blank):
    original_conf = spark.conf.getAll
    assert stream_daily_hours_alerts(spark, blank).isEmpty()
    assert spark.conf.getAll == original_conf
