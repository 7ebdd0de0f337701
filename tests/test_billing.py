from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col

from hourledger.plans.billing.closing import close_months
from hourledger.plans.billing.invoices import monthly_invoices
from hourledger.plans.billing.pay import monthly_payroll
from hourledger.schemas import TYPED_TABLES
from hourledger.sources.store import open_tables
from tests.helpers import (
    to_multiset,
    client,
    make_employee,
    entries,
    project,
    write_snapshot,
)

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def parsed(element: ElementTree.Element) -> tuple:
    """Return a project element's name and the (tag, text) pairs of each work entry."""
    assert element.tag == "project" and all(
        entry.tag == "work_entry" for entry in element
    )
    return element.get("name"), [
        [(field.tag, field.text or "") for field in entry] for entry in element
    ]


def write_billing_snapshot(data_dir, *work_entries, **employee_fields) -> str:
    return write_snapshot(
        data_dir,
        stored_clients=[client(1)],
        stored_projects=[project(1)],
        stored_employees=[make_employee(1, **employee_fields)],
        stored_work=entries(*work_entries),
    )


def test_net_pay_is_rounded_once(spark, tmp_path):
    data_dir = write_billing_snapshot(
        tmp_path, (1, APRIL, 1, "7.5"), salary_per_hour=Decimal("41.15")
    )
    pay_line = monthly_payroll(spark, data_dir).first()
    assert (pay_line.gross, pay_line.net) == (Decimal("308.63"), Decimal("237.64"))


@pytest.fixture
def busy_month(spark, tmp_path) -> str:
    """Write a skewed snapshot with 100 employees on one project and one on each of 20 others."""
    return write_snapshot(
        tmp_path / "input",
        stored_projects=[project(n) for n in range(22)],
        stored_employees=[make_employee(n) for n in range(120)],
        stored_work=entries(*((n, APRIL, max(n - 99, 0), 8) for n in range(120))),
    )


def test_reissuing_invoices_overwrites_only_selected_month(spark, tmp_path, store):
    def issue_and_read_amounts(snapshot_name, months, *work_entries):
        monthly_invoices(
            spark,
            write_billing_snapshot(tmp_path / snapshot_name, *work_entries),
            months,
            store.root,
        )
        return dict(
            to_multiset(
                store.read("invoices").select("year_month", "amount")
            ).elements()
        )

    original = [(1, MARCH, 1, 1), (1, APRIL, 1, 2)]
    corrected = [(1, MARCH, 1, 9), (1, APRIL, 1, 3)]
    assert issue_and_read_amounts("a", None, *original) == {"202403": 50, "202404": 100}
    assert issue_and_read_amounts("b", ["202404"], *corrected) == {
        "202403": 50,
        "202404": 150,
    }
    assert issue_and_read_amounts("c", ["202404"], (1, MARCH, 1, 9)) == {"202403": 50}


def test_closing_a_month_preserves_other_months(spark, awkward, store):
    store.copy_missing(open_tables(spark, awkward), *TYPED_TABLES)
    for month in ("202401", "202404"):
        close_months(store, [month])
    is_closed = col("year_month").isin("202401", "202404")
    assert to_multiset(store.read("pay_lines")) == to_multiset(
        monthly_payroll(spark, awkward).filter(is_closed)
    )
    assert to_multiset(store.read("invoices")) == to_multiset(
        monthly_invoices(spark, awkward).filter(is_closed)
    )
