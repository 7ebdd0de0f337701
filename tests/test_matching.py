"""Test clustering, fuzzy matching and constraint violation counts against brute-force results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

from hourledger.plans.billing.accounts import firm_statements
from hourledger.plans.insight.staffing import staffing_groups
from hourledger.plans.quality.integrity import FOREIGN_KEYS, store_constraint_report
from hourledger.plans.quality.matching import (
    client_identity_groups,
    similar_client_names,
    suggest_name_fixes,
    suggest_pesel_fixes,
)
from hourledger.sqlcheck import build_sql
from tests.brute_force import edit_distance, merge_overlapping
from tests.helpers import (
    to_multiset,
    client,
    make_employee,
    entries,
    project,
    read_snapshot,
    run_sql,
    write_snapshot,
)


def expected_client_clusters(clients: list[dict]) -> list[set[int]]:
    ids_by_match_key = defaultdict(set)
    for row in clients:
        ids_by_match_key["name", row["client_name"]].add(row["client_id"])
        if digits := re.sub("[^0-9]", "", row["nip"]):
            ids_by_match_key["nip", digits].add(row["client_id"])
    return merge_overlapping(list(ids_by_match_key.values()))


def test_client_identity_groups(spark, snapshot):
    groups = expected_client_clusters(read_snapshot(snapshot)["stored_clients"])
    expected = [
        (member, min(group), len(group)) for group in groups for member in group
    ]
    assert to_multiset(client_identity_groups(spark, snapshot)) == to_multiset(expected)


def test_firm_statements(spark, snapshot):
    clients = read_snapshot(snapshot)["stored_clients"]
    names = {row["client_id"]: row["client_name"] for row in clients}
    firms = {
        member: firm for firm in expected_client_clusters(clients) for member in firm
    }
    statements = defaultdict(list)
    for row in run_sql(build_sql("monthly_invoices"), snapshot).to_pylist():
        firm = firms[row["client_id"]]
        measures = (1, row["amount"], row["vat"], row["total"])
        statements[row["year_month"], min(firm), names[max(firm)]].append(measures)
    expected = [
        (*key, *map(sum, zip(*measures))) for key, measures in statements.items()
    ]
    assert to_multiset(firm_statements(spark, snapshot)) == to_multiset(expected)


def test_staffing_groups(spark, snapshot):
    assignments_by_month = defaultdict(lambda: defaultdict(set))
    for row in read_snapshot(snapshot)["stored_work"]:
        assignments_by_month[f"{row['work_date']:%Y%m}"][row["employee_id"]].add(
            row["project_id"]
        )
    expected = [
        (
            month,
            member,
            min(group),
            len(group),
            sum(project_ids <= group for project_ids in assignments.values()),
        )
        for month, assignments in assignments_by_month.items()
        for group in merge_overlapping(list(assignments.values()))
        for member in group
    ]
    assert to_multiset(staffing_groups(spark, snapshot)) == to_multiset(expected)


def test_similar_client_names(spark, snapshot):
    clients = sorted(
        (row["client_id"], row["client_name"].strip(" ").lower(), row["nip"])
        for row in read_snapshot(snapshot)["stored_clients"]
    )
    expected = [
        (left[0], right[0], distance, left[2] == right[2])
        for left, right in combinations(clients, 2)
        if (distance := edit_distance(left[1], right[1])) <= 1
    ]
    assert to_multiset(similar_client_names(spark, snapshot)) == to_multiset(expected)


def test_suggest_pesel_fixes(spark, snapshot):
    tables = read_snapshot(snapshot)
    stored_pesels = {row["pesel"] for row in tables["stored_employees"]}
    expected = []
    for pesel, row_count in Counter(
        row["pesel"] for row in tables["work_feed"]
    ).items():
        if pesel and pesel not in stored_pesels:
            matches = [
                candidate
                for candidate in stored_pesels
                if edit_distance(pesel, candidate) == 1
            ]
            expected.append(
                (
                    pesel,
                    row_count,
                    len(matches),
                    matches[0] if len(matches) == 1 else None,
                )
            )
    assert to_multiset(suggest_pesel_fixes(spark, snapshot)) == to_multiset(expected)


def expected_name_fixes(snapshot_dir: str) -> list[tuple]:
    def name_distance(left: str, right: str) -> int:
        return edit_distance(left.strip(" ").lower(), right.strip(" ").lower())

    tables, expected = read_snapshot(snapshot_dir), []
    for foreign_key in ("project_client", "employee_department", "work_project"):
        feed, lookup = FOREIGN_KEYS[foreign_key]
        stored_names = {row[lookup.name] for row in tables[lookup.table]}
        for name, row_count in Counter(
            row[lookup.column] for row in tables[feed.archive]
        ).items():
            if name and name not in stored_names:
                exact, fuzzy = (
                    [
                        candidate
                        for candidate in stored_names
                        if name_distance(name, candidate) == n
                    ]
                    for n in (0, 1)
                )
                matches = exact or fuzzy
                expected.append(
                    (
                        foreign_key,
                        name,
                        row_count,
                        len(matches),
                        matches[0] if len(matches) == 1 else None,
                    )
                )
    return expected


def test_suggest_name_fixes(spark, snapshot):
    assert to_multiset(suggest_name_fixes(spark, snapshot)) == to_multiset(
        expected_name_fixes(snapshot)
    )


def test_case_insensitive_match_takes_precedence_over_fuzzy_match(spark, tmp_path):
    expected_by_name = {
        "ACME ": (1, "Acme"),
        "Acre": (2, None),
        "zenit": (1, "Zenith"),
        "Other": (0, None),
    }
    stored_names = ["Acme", "Acme", "Acne", "Zenith"]
    snapshot_dir = write_snapshot(
        tmp_path,
        stored_clients=[
            client(n, client_name=name) for n, name in enumerate(stored_names)
        ],
        project_feed=[
            {"row_id": n, "batch_id": 1, "client_name": name}
            for n, name in enumerate(expected_by_name)
        ],
    )
    fixes = suggest_name_fixes(spark, snapshot_dir).collect()
    assert {
        row.unmatched_value: (row.candidates, row.suggested_value) for row in fixes
    } == expected_by_name


def test_store_constraint_report(spark, tmp_path):
    day = date(2024, 4, 1)
    snapshot_dir = write_snapshot(
        tmp_path,
        stored_clients=[client(1), client(1), client(2, city=None, nip=None)],
        stored_projects=[project(1), project(2, client_id=9)],
        stored_employees=[make_employee(1)],
        stored_work=entries((1, day, 1, 8), (7, day, 1, 8), (7, day, None, 8)),
        departments=[{"department_id": 1, "department_name": "Sales"}],
        report_versions=[
            {"report_type": "standard", "from_date": day, "version_name": None}
        ],
    )
    report = store_constraint_report(spark, snapshot_dir).collect()
    assert len({row[:3] for row in report}) == len(report) == 16
    assert {row[:3]: row.violations for row in report if row.violations} == {
        ("stored_clients", "primary_key", "client_id"): 2,
        ("stored_clients", "not_null", "*"): 2,
        ("stored_projects", "foreign_key", "client_id"): 1,
        ("stored_work", "foreign_key", "employee_id"): 2,
        ("stored_work", "not_null", "*"): 1,
    }
