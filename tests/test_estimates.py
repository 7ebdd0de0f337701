"""Test approximate aggregations and stratified sampling against exact results."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

from hourledger.plans.insight.spot_checks import (
    approx_entry_cost_quantiles,
    audit_sample,
)
from hourledger.plans.insight.staffing import approx_client_headcount
from tests.helpers import (
    to_multiset,
    make_employee,
    entries,
    project,
    read_snapshot,
    run_sql,
    write_snapshot,
)


def entries_by_stratum(snapshot_dir: str) -> dict[tuple, list[tuple[int, float]]]:
    """Return the ID and cost of each entry, grouped by month and department."""
    tables = read_snapshot(snapshot_dir)
    employees_by_id = {row["employee_id"]: row for row in tables["stored_employees"]}
    strata = defaultdict(list)
    for row in tables["stored_work"]:
        if employee := employees_by_id.get(row["employee_id"]):
            cost = float(row["hours_worked"] * employee["salary_per_hour"])
            stratum = f"{row['work_date']:%Y%m}", employee["department_id"]
            strata[stratum].append((row["work_id"], cost))
    return strata


def test_small_headcounts_are_exact(spark, snapshot):
    expected_sql = """
        SELECT client_id, date_trunc('quarter', work_date)::DATE, count(*),
               count(DISTINCT employee_id), count(DISTINCT (employee_id, work_date))
        FROM stored_work JOIN stored_projects USING (project_id) GROUP BY ALL
    """
    assert to_multiset(approx_client_headcount(spark, snapshot)) == to_multiset(
        run_sql(expected_sql, snapshot)
    )


def test_large_headcounts_are_within_tolerance_and_ignore_duplicates(spark, tmp_path):
    num_employees = 40_000
    work_rows = [
        (employee_id, date(2024, 4, day), 1, 8)
        for employee_id in range(num_employees)
        for day in (1, 2)
    ]

    def estimate_headcount(name: str, rows: list[tuple]):
        tables = {"stored_projects": [project(1)], "stored_work": entries(*rows)}
        return approx_client_headcount(
            spark, write_snapshot(tmp_path / name, **tables)
        ).first()

    baseline = estimate_headcount("once", work_rows)
    duplicated = estimate_headcount("repeated", work_rows[::-3] + work_rows)
    assert math.isclose(baseline.headcount, num_employees, rel_tol=0.03)
    assert math.isclose(baseline.person_days, 2 * num_employees, rel_tol=0.03)
    assert (duplicated.headcount, duplicated.person_days) == (
        baseline.headcount,
        baseline.person_days,
    )


def test_quantiles_are_observed_costs_within_rank_tolerance(spark, snapshot):
    strata = entries_by_stratum(snapshot)
    rows = approx_entry_cost_quantiles(spark, snapshot).collect()
    assert {row[:2]: row.entries for row in rows} == {
        key: len(strata[key]) for key in strata
    }
    for row in rows:
        costs = sorted(cost for _, cost in strata[row[:2]])
        tolerance = 0.001 * len(costs) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(costs, value) + 1
            max_rank = bisect_right(costs, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(costs)
                <= max_rank + tolerance
            )


def test_every_stratum_has_expected_sample_size(spark, snapshot):
    samples_by_stratum = defaultdict(list)
    for row in audit_sample(spark, snapshot).collect():
        samples_by_stratum[row[:2]].append(row)
    strata = entries_by_stratum(snapshot)
    assert samples_by_stratum.keys() == strata.keys()
    for key, rows in samples_by_stratum.items():
        work_ids = {work_id for work_id, _ in strata[key]}
        assert sorted(row.draw_no for row in rows) == list(
            range(1, min(25, len(work_ids)) + 1)
        )
        assert len({row.work_id for row in rows} & work_ids) == len(rows)
        assert {row.population for row in rows} == {len(work_ids)}


def test_sample_is_uniform_and_independent_of_row_order(spark, tmp_path):
    employees = [make_employee(n, department_id=n) for n in range(40)]
    work_rows = entries(*((n % 40, date(2024, 4, 1), 1, 8) for n in range(8000)))
    snapshot_dirs = [
        write_snapshot(
            tmp_path / str(index), stored_employees=employees, stored_work=rows
        )
        for index, rows in enumerate(
            (work_rows, random.Random(0).sample(work_rows, len(work_rows)))
        )
    ]
    samples = [
        audit_sample(spark, snapshot_dir).collect() for snapshot_dir in snapshot_dirs
    ]
    assert to_multiset(samples[0]) == to_multiset(samples[1])
    lower_half_fraction = sum(row.work_id <= 4000 for row in samples[0]) / len(
        samples[0]
    )
    assert abs(lower_half_fraction - 0.5) < 2.5 / math.sqrt(len(samples[0]))
