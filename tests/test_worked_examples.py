"""Tests that compare job output with hand-calculated results for a small fictional firm.

Employee 1 earns 50 an hour and employee 2 earns 20. Projects 1 and 2 belong to client 1 (23% VAT),
and project 3 to client 2 (10%).
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from hourledger.feeds import CLIENTS, EMPLOYEES, TIMESHEETS, Feed
from hourledger.plans.billing.accounts import revenue_bridge
from hourledger.plans.billing.closing import (
    double_billing_credits,
    invoice_corrections,
    month_end_close,
)
from hourledger.plans.billing.invoices import itemised_invoices
from hourledger.plans.billing.rates import payroll_at_rate_in_force
from hourledger.plans.ingest.backfill import held_back_hours
from hourledger.plans.ingest.repairs import (
    add_departments,
    merge_duplicates,
    merge_store_duplicates,
    withdraw,
    withdraw_batches,
)
from hourledger.plans.insight.costs import overtime_hours
from hourledger.plans.quality.cleaning import repeated_deliveries
from hourledger.plans.quality.violations import master_gate_scorecard
from hourledger.sources.store import open_tables
from tests.helpers import (
    to_multiset,
    make_batch,
    client,
    make_employee,
    entries,
    project,
    run_selected_jobs,
    write_snapshot,
)

ONE, TWO = (make_employee(employee_id)["pesel"] for employee_id in (1, 2))


def make_raw_rows(feed: Feed, *rows: tuple) -> list[dict]:
    """Build raw feed rows from tuples of a batch ID followed by the feed's column values."""
    columns = ("row_id", "batch_id", *feed.columns)
    return [
        dict(zip(columns, (row_id, *row), strict=True))
        for row_id, row in enumerate(rows)
    ]


def new_client_row(batch_id: int, vat: str, email: str) -> tuple:
    return (batch_id, "New", "Quay", "Quay 9", "Port", "1", vat, "0", email, "99", None)


def new_employee_row(batch_id: int, pesel: str, department: str) -> tuple:
    return (
        batch_id,
        "Al",
        "New",
        "Clerk",
        "0",
        department,
        "a@b.example",
        pesel,
        "60",
        "1.1.2024",
    )


@pytest.fixture(scope="module")
def firm(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("firm"),
        departments=[
            {"department_id": number, "department_name": "Legal"} for number in (1, 2)
        ],
        stored_clients=[client(1), client(2, vat_rate_percent=Decimal(10))],
        stored_projects=[project(1), project(2), project(3, client_id=2)],
        stored_employees=[
            make_employee(1),
            make_employee(2, salary_per_hour=Decimal(20)),
        ],
        stored_work=entries(
            (1, date(2024, 2, 1), 1, 4),
            (2, date(2024, 2, 3), 3, 5),  # a Saturday
            (1, date(2024, 3, 1), 1, 6),
            (1, date(2024, 3, 1), 1, 6),  # duplicate entry
            (1, date(2024, 4, 1), 1, 2),
            (2, date(2024, 4, 1), 2, 3),
            (2, date(2024, 4, 2), 3, 1),
        ),
        batches=[
            make_batch(1, datetime(2024, 4, 10)),
            *(
                make_batch(n, datetime(2024, 4, 9 + n)) | {"username": "clerk"}
                for n in (2, 3, 4)
            ),
        ],
        work_feed=make_raw_rows(
            TIMESHEETS,
            (1, ONE, "8.4.2024", "Project 1", "8"),
            (1, TWO, "8.4.2024", "Project 3", "2"),
            (
                2,
                ONE,
                "8.4.2024",
                "Project 1",
                "7",
            ),  # correction, skipped during ingestion
            (2, TWO, "2.4.2024", "Project 3", "1"),  # already stored
            (
                3,
                ONE,
                "12.4.2024",
                "Project 2",
                "4",
            ),  # rejected because employee 2 is missing
            (4, ONE, "12.4.2024", "Project 2", "4"),
        ),
        client_feed=make_raw_rows(
            CLIENTS,
            new_client_row(1, "23", "a@b.example"),
            new_client_row(2, "123", "nobody"),
        ),
        employee_feed=make_raw_rows(
            EMPLOYEES,
            new_employee_row(1, ONE, "Legal"),
            new_employee_row(2, "77", "Lgeal"),
        ),
    )


EXPECTED = {
    repeated_deliveries: [("month_work", 4, 3, 1)],
    held_back_hours: [(3, "missing_employee", 1, 1, 4, 200)],
    double_billing_credits: [("202403", 1, 600, 300, -69)],
    overtime_hours: [(1, "202403", 1, 4, 0, 200), (2, "202402", 0, 0, 5, 100)],
    # Revenue columns: opening, new, reactivated, expansion, contraction, churned, closing.
    revenue_bridge: [
        ("202402", 0, 300, 0, 0, 0, 0, 300),
        ("202403", 300, 0, 0, 400, 0, -100, 600),
        ("202404", 600, 0, 20, 0, -440, 0, 180),
    ],
    month_end_close: [
        ("202404", 1, 1, 560, Decimal("128.80"), Decimal("688.80")),
        ("202404", 2, 1, 60, 6, 66),
    ],
    invoice_corrections: [("202404", 1, 160, 760, 138), ("202404", 2, 20, 60, 4)],
    # Seven hours at the stored rate of 50, and four at the new rate of 60 received on April 10.
    payroll_at_rate_in_force: [(ONE, "202404", 11, 0, 590), (TWO, "202404", 3, 0, 60)],
    itemised_invoices: [
        (
            month,
            client_id,
            invoice_number,
            f"Client {client_id}",
            "Quay 1",
            "Port",
            line_items,
            *map(Decimal, totals),
        )
        for month, client_id, invoice_number, line_items, totals in [
            ("202402", 1, 1, [(1, "Project 1", 4, 200)], (200, 46, 246)),
            ("202402", 2, 2, [(3, "Project 3", 5, 100)], (100, 10, 110)),
            ("202403", 1, 1, [(1, "Project 1", 12, 600)], (600, 138, 738)),
            ("202404", 2, 2, [(3, "Project 3", 1, 20)], (20, 2, 22)),
            (
                "202404",
                1,
                1,
                [(1, "Project 1", 2, 100), (2, "Project 2", 3, 60)],
                (160, "36.80", "196.80"),
            ),
        ]
    ],
    add_departments: [
        ("Legal", 7, True, 1, 1),
        *(
            (name, department_id, False, 0, 0)
            for department_id, name in enumerate(
                ["HR", "Development", "Finance", "Marketing", "Sales", "Management"], 1
            )
        ),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, firm):
    return run_selected_jobs(request, lambda job: to_multiset(job(spark, firm)))


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == to_multiset(EXPECTED[job])


def test_scorecard_counts_all_violations_and_flags_first_failed_rule(spark, firm):
    scorecard_df = master_gate_scorecard(spark, firm).filter("violations > 0")
    actual_df = scorecard_df.select(
        "feed", "batch_id", "rule_name", "violations", "rejects_batch"
    )
    empty_batches = [("clients", 3), ("clients", 4), ("employees", 3), ("employees", 4)]
    empty_batches += [("projects", batch_id) for batch_id in range(1, 5)]
    assert to_multiset(actual_df) == to_multiset(
        [
            ("clients", 2, "vat_range", 1, True),
            ("clients", 2, "invalid_email", 1, False),
            ("employees", 2, "unknown_department", 1, True),
            *((*feed_batch, "empty", 1, True) for feed_batch in empty_batches),
        ]
    )


def test_withdrawal_applies_previously_skipped_correction(spark, firm, store):
    day = date(2024, 4, 8)
    changes_df = withdraw_batches(spark, firm, store.root)
    assert to_multiset(changes_df) == to_multiset(
        [(1, day, 1, 1, 8, 2, 7), (2, day, 3, 1, 2, None, None)]
    )
    rows_after = to_multiset(store.work())
    (added_row,) = rows_after - to_multiset(open_tables(spark, firm).work())
    assert (
        rows_after.total() == 8 and added_row[0] > 7 and added_row[1:] == (1, day, 1, 7)
    )

    assert withdraw(store, store.batches().filter("batch_id != 2")).isEmpty()
    assert to_multiset(store.work()) == rows_after


def test_merge_duplicates_remaps_foreign_keys_and_is_idempotent(spark, tmp_path, store):
    day = date(2024, 4, 1)
    snapshot_dir = write_snapshot(
        tmp_path / "input",
        stored_clients=[client(1), client(1) | {"client_id": 2}],
        stored_projects=[project(1), project(1, client_id=2) | {"project_id": 2}],
        stored_employees=[make_employee(1), make_employee(2, pesel=ONE)],
        stored_work=entries(
            (1, day, 2, 8), (2, day, 1, 8), (1, day, 2, 1), (9, day, 9, 1)
        ),
    )
    assert to_multiset(
        merge_store_duplicates(spark, snapshot_dir, store.root)
    ) == to_multiset(
        [
            ("stored_clients", 2, 1, 1),
            ("stored_projects", 2, 1, 2),
            ("stored_employees", 1, 2, 2),
            ("stored_work", 2, 1, 0),
        ]
    )
    assert merge_duplicates(store).isEmpty()
    assert to_multiset(store.work()) == to_multiset(
        [(1, 2, day, 1, 8), (3, 2, day, 1, 1), (4, 9, day, 9, 1)]
    )
