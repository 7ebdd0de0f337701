"""Detect entries that pass validation but deviate from the employee's baseline.

A baseline consists of the employee's median daily hours, their spread, and how often the employee
works on each day of the week. An entry's anomaly score is the sum of three components, each
approximating a negative log-probability:

* `day_length`: the day's hours deviate from the median, scaled by the employee's own spread.
* `weekday`: the employee rarely works on that day of the week.
* `schedule`: the date is well outside the project's date range, or before the hire date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    datediff,
    element_at,
    get,
    greatest,
    lit,
    log,
    log1p,
    min_by,
    percentile,
    struct,
    xxhash64,
)

from hourledger.functions.dates import start_of_month
from hourledger.functions.money import round_to_cents, cost
from hourledger.operators.joins import join_groups, join_lookup
from hourledger.plans.ingest.policy import HOURS_IN_A_DAY
from hourledger.plans.sheets import (
    TICKS_PER_HOUR,
    as_hours,
    explode_days,
    build_monthly_sheets,
)
from hourledger.scratch import materialize
from hourledger.sources.store import open_tables

MIN_SCORE = 5.0

# Floor on the spread, so small deviations are tolerated even for employees with constant hours.
_MIN_SPREAD_HOURS = 1.5

_EMPLOYEE_COLUMNS = ("employee_id", "salary_per_hour", "employment_date")


def _compute_baselines(sheets: DataFrame) -> DataFrame:
    """Compute each employee's median daily hours, their `spread`, and days worked `per_weekday`.

    The exact quartiles use at most one value per employee and calendar day, which bounds the input.
    """
    weekday = F.weekday("work_date")
    quartiles = col("quartiles")
    return (
        explode_days(sheets)
        .groupBy("employee_id")
        .agg(
            percentile(col("ticks") / TICKS_PER_HOUR, [0.25, 0.5, 0.75]).alias(
                "quartiles"
            ),
            array(*(count_if(weekday == index) for index in range(7))).alias(
                "per_weekday"
            ),
        )
        .select(
            "employee_id",
            quartiles[1].alias("usual_day_hours"),
            greatest(quartiles[2] - quartiles[0], lit(_MIN_SPREAD_HOURS)).alias(
                "spread"
            ),
            "per_weekday",
        )
    )


def _anomaly_scores() -> dict[str, Column]:
    """Return score components for entries with daily `ticks`, a baseline and schedule dates."""
    day = col("work_date")
    hours_deviation = F.abs(col("ticks") / TICKS_PER_HOUR - col("usual_day_hours"))
    days_outside_schedule = greatest(
        datediff(greatest("start_date", "employment_date"), day),
        datediff(day, "end_date"),
        lit(0),
    )
    return {
        "day_length": hours_deviation / col("spread"),
        "weekday": log(array_max("per_weekday") / get("per_weekday", F.weekday(day))),
        "schedule": log1p(days_outside_schedule),
    }


def score_entries(
    entries: DataFrame, employees: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return entries that pass the hours validation, with their `score`, main `reason` and cost."""
    valid_entries = entries.filter(col("hours_worked") <= HOURS_IN_A_DAY)
    valid_entries = valid_entries.withColumn("month", start_of_month("work_date"))
    # The sheets are also used to detect hot keys: each has an entry count and a sampled project id.
    sampled_project_id = min_by("project_id", xxhash64("work_id")).alias("project_id")
    sheets = build_monthly_sheets(
        valid_entries, sampled_project_id, count("*").alias("entries")
    )
    sheets = materialize(sheets.drop("ticks"))
    baselines = _compute_baselines(sheets).join(
        employees.select(*_EMPLOYEE_COLUMNS), "employee_id"
    )
    enriched_sheets = materialize(
        sheets.drop("project_id").join(baselines, "employee_id")
    )
    project_dates = projects.select("project_id", "start_date", "end_date")
    enriched_entries = join_lookup(
        valid_entries, project_dates, ["project_id"], ["work_id"], like=sheets
    )

    component_scores = _anomaly_scores()
    top_component = greatest(
        *(
            struct(col(name).alias("size"), lit(name).alias("name"))
            for name in component_scores
        )
    )
    return (
        join_groups(
            enriched_entries,
            enriched_sheets,
            ["employee_id", "month"],
            ["work_id"],
            "entries",
        )
        .withColumn("ticks", element_at("by_day", F.day("work_date")))
        .withColumns(component_scores)
        .select(
            "work_id",
            "employee_id",
            "project_id",
            "work_date",
            "hours_worked",
            as_hours(col("ticks")).alias("day_hours"),
            "usual_day_hours",
            round_to_cents(cost()).alias("entry_cost"),
            sum(map(col, component_scores)).alias("score"),
            top_component["name"].alias("reason"),
        )
    )


def unusual_timesheets(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return stored entries scoring at least `min_score`, for review before invoicing."""
    tables = open_tables(spark, data_dir)
    scored_df = score_entries(tables.work(), tables.employees(), tables.projects())
    return scored_df.filter(col("score") >= min_score).withColumn(
        "score", F.round("score", 4)
    )
