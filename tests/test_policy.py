"""Tests that each policy setting affects only the intended validation result."""

from __future__ import annotations

from datetime import datetime

import pytest

from hourledger.feeds import CLIENTS, PROJECTS, TIMESHEETS
from hourledger.plans.ingest.decision import validate_batches
from hourledger.plans.ingest.policy import Policy
from hourledger.sources.store import open_tables
from tests.helpers import (
    to_multiset,
    make_batch,
    client,
    make_employee,
    project,
    write_snapshot,
)

TIMESHEET_BATCHES = {
    1: [("1", "Project 1", "8"), ("1", "Project 2", "4")],
    2: [("1", "Project 1", "13"), ("1", "Project 2", "13")],
    3: [("1", "Project 1", "8"), ("stranger", "Project 1", "8")],
    4: [("1", "Project 1", "1,000")],
    5: [("1", "Project 1", "13")],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    work_rows = [
        {
            "batch_id": batch_id,
            "pesel": pesel,
            "project_name": name,
            "hours_worked": hours,
        }
        for batch_id, rows in TIMESHEET_BATCHES.items()
        for pesel, name, hours in rows
    ]
    duplicate_client_fields = {
        "batch_id": 1,
        "client_name": "Twin",
        "vat_rate_percent": "8",
    }
    project_fields = {
        "batch_id": 1,
        "client_name": "Client 1",
        "start_date": "20250101",
        "end_date": "20250101",
    }
    snapshot_dir = write_snapshot(
        tmp_path_factory.mktemp("policy"),
        batches=[
            make_batch(batch_id, datetime(2024, 4, 30))
            for batch_id in TIMESHEET_BATCHES
        ],
        stored_clients=[client(1)],
        stored_employees=[make_employee(1, pesel="1")],
        stored_projects=[project(1), project(2)],
        work_feed=[
            row | {"row_id": n, "work_date": "20240401"}
            for n, row in enumerate(work_rows)
        ],
        client_feed=[client(n, row_id=n, **duplicate_client_fields) for n in (2, 3)],
        project_feed=[
            project_fields
            | {"row_id": 1, "project_name": "Told", "description": "A long story"},
            project_fields | {"row_id": 2, "project_name": "Untold", "description": ""},
        ],
    )
    return open_tables(spark, snapshot_dir)


def validate_feed(tables, feed, policy):
    return validate_batches(
        feed, tables.feed(feed), tables.batches(), tables.read, policy
    )


@pytest.mark.parametrize(
    ("policy", "rejections"),
    [
        (Policy(), {1: "duplicate_day", 2: "duplicate_day"}),
        (
            Policy(
                split_days=True, max_hours_per_day=True, reject_unknown_employees=True
            ),
            {2: "excess_hours", 3: "unknown_employee"},
        ),
        (
            Policy(split_days=True, notation="dot", max_hours=12),
            {2: "excess_hours", 4: "excess_hours", 5: "excess_hours"},
        ),
    ],
)
def test_timesheet_settings(tables, policy, rejections):
    rejected_df = validate_feed(tables, TIMESHEETS, policy).rejected
    assert to_multiset(rejected_df.select("batch_id", "failed_rule")) == to_multiset(
        rejections.items()
    )


@pytest.mark.parametrize(
    ("unique", "failed"), [(False, None), (True, "duplicate_name")]
)
def test_duplicate_client_names(tables, unique, failed):
    validation_df = validate_feed(
        tables, CLIENTS, Policy(unique_client_names=unique)
    ).verdicts
    assert validation_df.filter("batch_id = 1").first().failed_rule == failed


def test_keep_description_preserves_project_descriptions(tables):
    new_df = validate_feed(tables, PROJECTS, Policy(keep_description=True)).new_rows(
        tables
    )
    assert to_multiset(new_df.select("description")) == to_multiset(
        [("A long story",), ("No description",)]
    )
