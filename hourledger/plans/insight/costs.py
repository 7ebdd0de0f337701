"""Department, project and overtime labour costs, covering billable and non-billable work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    months_between,
    sequence,
    weekday,
    when,
)

from hourledger.functions.dates import start_of_month, year_month
from hourledger.functions.money import round_to_cents, cost, total_hours, total_money
from hourledger.operators.joins import join_lookup
from hourledger.plans.billing.pay import build_priced_lines, with_year_month
from hourledger.plans.sheets import (
    TICKS_PER_HOUR,
    as_hours,
    explode_days,
    build_monthly_sheets,
)
from hourledger.schemas import HOURS, MONEY
from hourledger.sources.store import open_tables

_FRIDAY = 4


def department_cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, hours and cost cubed by month and department name; null marks a total."""
    tables = open_tables(spark, data_dir)
    employees = join_lookup(
        tables.employees(),
        tables.read("departments"),
        ["department_id"],
        spread_by=["employee_id"],
    )
    monthly_hours = (
        tables.work()
        .groupBy(start_of_month("work_date").alias("month"), "employee_id")
        .agg(total_hours().alias("hours_worked"))
        .join(employees, "employee_id")
    )
    cube = with_year_month(monthly_hours).cube("year_month", "department_name")
    return cube.agg(
        count_distinct("employee_id").alias("headcount"),
        total_hours().alias("hours_worked"),
        total_money(cost()).alias("labour_cost"),
    )


def project_cost_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly hours, cost and cumulative cost from each project's first to last month."""
    tables = open_tables(spark, data_dir)
    project_window = Window.partitionBy("project_id").orderBy("month")
    last_idle_month = coalesce(
        add_months(lead("month").over(project_window), -1), "month"
    )
    monthly_costs = (
        build_priced_lines(tables.work(), tables.employees())
        .groupBy("project_id", "month")
        .agg(
            total_hours().alias("hours_worked"),
            total_money(cost()).alias("labour_cost"),
        )
        .withColumn(
            "cost_to_date", F.sum("labour_cost").over(project_window).cast(MONEY)
        )
        .withColumn(
            "idle_months", F.round(months_between(last_idle_month, "month")).cast("int")
        )
    )
    is_active = col("months_later") == 0
    return monthly_costs.withColumn(
        "months_later", explode(sequence(lit(0), "idle_months"))
    ).select(
        "project_id",
        year_month(add_months("month", "months_later")).alias("year_month"),
        when(is_active, col("hours_worked"))
        .otherwise(0)
        .cast(HOURS)
        .alias("hours_worked"),
        when(is_active, col("labour_cost"))
        .otherwise(0)
        .cast(MONEY)
        .alias("labour_cost"),
        "cost_to_date",
    )


def overtime_hours(
    spark: SparkSession, data_dir: str, regular_hours: int = 8
) -> DataFrame:
    """Return each employee's monthly overtime and its cost at their base rate.

    Overtime is weekday time beyond `regular_hours` across all projects, plus all weekend work.
    Shorter days do not offset overtime on other days.
    """
    tables = open_tables(spark, data_dir)
    is_weekday = weekday("work_date") <= _FRIDAY
    overtime_ticks = col("ticks") - when(
        is_weekday, regular_hours * TICKS_PER_HOUR
    ).otherwise(0)
    monthly_overtime = (
        explode_days(build_monthly_sheets(tables.work()))
        .filter(overtime_ticks > 0)
        .groupBy("employee_id", "month")
        .agg(
            count_if(is_weekday).alias("long_days"),
            as_hours(F.sum(when(is_weekday, overtime_ticks).otherwise(0))).alias(
                "weekday_overtime"
            ),
            as_hours(F.sum(when(is_weekday, 0).otherwise(overtime_ticks))).alias(
                "weekend_hours"
            ),
            as_hours(F.sum(overtime_ticks)).alias("overtime"),
        )
    )
    return with_year_month(
        monthly_overtime.join(tables.employees(), "employee_id")
    ).select(
        "employee_id",
        "year_month",
        "long_days",
        "weekday_overtime",
        "weekend_hours",
        round_to_cents(cost("overtime")).alias("overtime_cost"),
    )
