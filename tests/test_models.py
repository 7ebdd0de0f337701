"""The models must outperform naive baselines on held-out data and handle edge-case rows."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from statistics import mean, median

import pyarrow.parquet as pq
import pytest

from hourledger.plans.models.anomalies import unusual_timesheets
from hourledger.plans.models.departments import suggest_department
from hourledger.plans.models.forecast import (
    fit_factors,
    forecast_project_hours,
    next_month_project_hours,
)
from hourledger.plans.models.hourly_rates import expected_hourly_rate
from tests.helpers import (
    to_multiset,
    make_employee,
    entries,
    project,
    read_snapshot,
    run_sql,
    write_snapshot,
)


@pytest.fixture
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def test_forecast_outperforms_previous_month_baseline(spark, large):
    rows = forecast_project_hours(spark, large).collect()
    baseline_error = mean(
        abs(float(row.previous_hours - row.actual_hours)) for row in rows
    )
    model_error = mean(
        abs(row.forecast_hours - float(row.actual_hours)) for row in rows
    )
    assert model_error < 0.7 * baseline_error


def test_forecast_covers_previous_month_projects_including_unknown_ids(spark, snapshot):
    expected_sql = """
        SELECT project_id, strftime(latest, '%Y%m'),
               sum(hours_worked) FILTER (work_date < latest) AS before,
               coalesce(sum(hours_worked) FILTER (work_date >= latest), 0)
        FROM stored_work, (SELECT date_trunc('month', max(work_date)) AS latest FROM stored_work)
        WHERE work_date >= latest - INTERVAL 1 MONTH GROUP BY 1, 2 HAVING before IS NOT NULL
    """
    rows = forecast_project_hours(spark, snapshot).collect()
    assert to_multiset([row[:4] for row in rows]) == to_multiset(
        run_sql(expected_sql, snapshot)
    )
    assert all(0 <= row.forecast_hours < math.inf for row in rows)


def test_backtest_matches_forecast_with_latest_month_held_out(spark, sample, tmp_path):
    tables = read_snapshot(sample)
    latest_month = max(row["work_date"] for row in tables["stored_work"]).replace(day=1)
    training_rows = [
        row for row in tables["stored_work"] if row["work_date"] < latest_month
    ]
    snapshot_dir = write_snapshot(tmp_path, **tables | {"stored_work": training_rows})
    forecast_df = next_month_project_hours(spark, snapshot_dir)
    assert to_multiset(
        forecast_project_hours(spark, sample).drop("actual_hours")
    ) == to_multiset(forecast_df)


def test_forecast_total_is_within_tolerance_with_partial_latest_month(
    spark, data_root, tmp_path
):
    tables = read_snapshot(str(data_root / "sf0.01"))
    work_rows = tables["stored_work"]
    training_rows = [row for row in work_rows if row["work_date"] <= date(2024, 5, 14)]
    snapshot_dir = write_snapshot(
        tmp_path, stored_projects=tables["stored_projects"], stored_work=training_rows
    )
    rows = next_month_project_hours(spark, snapshot_dir).collect()
    project_ids = {row.project_id for row in rows}
    june_rows = (row for row in work_rows if row["work_date"] >= date(2024, 6, 1))
    actual_hours = float(
        sum(
            row["hours_worked"] for row in june_rows if row["project_id"] in project_ids
        )
    )
    assert {row.year_month for row in rows} == {"202406"}
    assert sum(row.forecast_hours for row in rows) == pytest.approx(
        actual_hours, rel=0.3
    )


def test_fitted_factor_is_not_clamped(spark):
    schema = "weeks_planned int, weeks_ahead int, active_lately int, at_pace int, actual_hours int"
    factors_df = fit_factors(spark.createDataFrame([(1, 4, 1, 2, 1000)], schema))
    assert factors_df.first().factor == pytest.approx(500, rel=0.01)


def test_expected_rates_outperform_median_baseline(spark, large):
    rows = expected_hourly_rate(spark, large).collect()
    rates = [float(row.salary_per_hour) for row in rows]
    median_rate = median(rates)
    model_error = median(
        abs(rate - row.expected_rate) for rate, row in zip(rates, rows)
    )
    assert model_error < 0.25 * median(abs(rate - median_rate) for rate in rates)


def test_outlier_rates_are_flagged_without_target_leakage(spark, tmp_path):
    def predict_rates(name: str, duplicate_rate: int) -> dict:
        employees = [
            make_employee(n, salary_per_hour=Decimal(48 + n % 5)) for n in range(60)
        ]
        employees += [
            make_employee(60, salary_per_hour=Decimal(5000)),
            make_employee(61, salary_per_hour=Decimal(0)),
            make_employee(
                62,
                job_position="Rare",
                department_id=9,
                employment_date=date(9999, 1, 1),
            ),
            *(
                make_employee(n, pesel="twin", salary_per_hour=Decimal(duplicate_rate))
                for n in (63, 64)
            ),
        ]
        predictions_df = expected_hourly_rate(
            spark, write_snapshot(tmp_path / name, stored_employees=employees)
        )
        return {row.employee_id: row for row in predictions_df.collect()}

    first = predict_rates("first", 50)
    second = predict_rates("second", 80)
    assert all(45 < row.expected_rate < 55 for row in first.values())
    assert {n for n, row in first.items() if row.is_suspect} == {60, 61}
    assert second[63].expected_rate == first[63].expected_rate


def test_expected_rate_is_null_only_without_other_training_rows(spark, tmp_path):
    employees = [
        make_employee(0),
        *(make_employee(n, salary_per_hour=Decimal(-1)) for n in range(1, 30)),
    ]
    predictions_df = expected_hourly_rate(
        spark, write_snapshot(tmp_path, stored_employees=employees)
    )
    assert to_multiset(predictions_df.select("expected_rate", "is_suspect")) == {
        (None, False): 1,
        (50.0, True): 29,
    }


def test_suggestions_match_known_employee_department(spark, large):
    department_names = set(
        pq.read_table(f"{large}/departments.parquet")["department_name"].to_pylist()
    )
    feed = pq.read_table(f"{large}/employee_feed.parquet").to_pylist()
    feed.sort(key=lambda row: (row["batch_id"], row["row_id"]))
    department_by_pesel = {
        row["pesel"]: row["department"]
        for row in feed
        if row["department"] in department_names
    }
    rows = [
        row
        for row in suggest_department(spark, large).collect()
        if row.pesel in department_by_pesel
    ]
    assert len(rows) >= 100
    assert (
        mean(row.suggested_department == department_by_pesel[row.pesel] for row in rows)
        > 0.85
    )


def test_every_unmatched_row_gets_suggestion_when_training_data_exists(spark, tmp_path):
    training_rows = [("Sales", "Account Partner")] * 5 + [
        ("Legal & Risk", "Senior Counsel")
    ] * 3
    expected_by_input = {
        ("leg.", None): "Legal & Risk",
        (None, "Junior counsel"): "Legal & Risk",
        ("", None): "Sales",
        ("Elsewhere", "Astronaut"): "Sales",
    }
    feed = [
        {
            "row_id": row_id,
            "batch_id": 1,
            "department": department,
            "job_position": job_position,
        }
        for row_id, (department, job_position) in enumerate(
            [*expected_by_input, *training_rows]
        )
    ]
    departments = [
        {"department_id": index, "department_name": name}
        for index, (name, _) in enumerate(training_rows)
    ]

    snapshot_dir = write_snapshot(
        tmp_path / "taught", employee_feed=feed, departments=departments
    )
    rows = sorted(suggest_department(spark, snapshot_dir).collect())
    assert [row.suggested_department for row in rows] == list(
        expected_by_input.values()
    )
    assert all(0 < row.confidence < 1 for row in rows)

    untrained_df = suggest_department(
        spark, write_snapshot(tmp_path / "untaught", employee_feed=feed)
    )
    assert to_multiset(untrained_df.select("suggested_department", "confidence")) == {
        (None, None): len(feed)
    }


def test_anomalies_are_scored_against_per_employee_baseline(spark, tmp_path):
    rng = random.Random(0)
    days = [date(2023, 1, 2) + timedelta(n) for n in range(700)]
    weekday_rows = [
        (1, day, 1, rng.choice(["7.5", "8", "9"])) for day in days if day.weekday() < 5
    ]
    weekend_rows = [
        (2, day, 1, rng.choice(["16", "17"])) for day in days if day.weekday() >= 5
    ]
    expected_anomalies = {
        (1, date(2024, 12, 9), 1, "17"): "day_length",
        (1, date(2024, 12, 8), 1, "3"): "weekday",
        (1, date(2024, 12, 10), 2, "8"): "schedule",
        (2, date(2024, 12, 14), 1, "8"): "day_length",
    }
    invalid_row = (1, date(2024, 12, 11), 1, "30")
    snapshot_dir = write_snapshot(
        tmp_path,
        stored_employees=[make_employee(1), make_employee(2)],
        stored_projects=[project(1), project(2, end_date=date(2023, 6, 1))],
        stored_work=entries(
            *expected_anomalies, invalid_row, *weekday_rows, *weekend_rows
        ),
    )
    anomalies_df = unusual_timesheets(spark, snapshot_dir).select("work_id", "reason")
    assert to_multiset(anomalies_df) == to_multiset(
        enumerate(expected_anomalies.values(), 1)
    )


def test_anomaly_scores_are_finite_on_edge_case_rows(spark, awkward):
    rows = unusual_timesheets(spark, awkward, min_score=0).collect()
    assert rows and all(0 <= row.score < math.inf for row in rows)
