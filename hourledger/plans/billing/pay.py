"""Employee payroll and the pay lines that all reports and invoices are built from.

A pay line is one employee's work on one project in one month. Entries are aggregated into lines
before any join, which shrinks the largest table early and reduces key skew.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, year

from hourledger.functions.dates import start_of_month, year_month
from hourledger.functions.money import NET_FACTOR, gross_and_net, total_hours
from hourledger.operators.joins import HotKeys, join_lookup, prepare_lookup_joins
from hourledger.plans.sheets import as_hours, build_monthly_sheets
from hourledger.schemas import MONEY, RESULT_TABLES
from hourledger.sources.store import open_tables

# Employee and project columns required to build a pay line.
_EMPLOYEE_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "job_position",
    "email",
    "salary_per_hour",
)
_PROJECT_COLUMNS = ("project_id", "project_name", "end_date")


def sum_hours_by_line(entries: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate hours and additional `measures` by `month` (start date), project and employee."""
    line_key = (start_of_month("work_date").alias("month"), "project_id", "employee_id")
    return entries.groupBy(*line_key).agg(
        total_hours().alias("hours_worked"), *measures
    )


def with_pay(
    hours: DataFrame,
    employees: DataFrame,
    how: str = "inner",
    like: HotKeys | None = None,
) -> DataFrame:
    """Add employee columns and `gross` and `net` pay to each line. See `join_lookup` for `like`.

    By default, lines with no matching employee are dropped.
    """
    joined = join_lookup(
        hours, employees, ["employee_id"], ["month", "project_id"], how, like
    )
    return joined.withColumns(gross_and_net())


def build_priced_lines(
    entries: DataFrame, employees: DataFrame, *measures: Column, how: str = "inner"
) -> DataFrame:
    """Aggregate entries into lines, including additional `measures`, and compute their pay."""
    hours, hot_keys = prepare_lookup_joins(
        sum_hours_by_line(entries, *measures), {"employee_id": employees}
    )
    return with_pay(hours, employees, how, hot_keys)


def is_project_active() -> Column:
    """Return a predicate for projects that did not end before `month`. Ignores the start date."""
    return col("end_date") >= col("month")


def with_year_month(df: DataFrame) -> DataFrame:
    """Add a `year_month` column containing `month` formatted as yyyyMM."""
    return df.withColumn("year_month", year_month("month"))


def pay_lines(
    hours: DataFrame,
    employees: DataFrame,
    projects: DataFrame,
    net_factor: Decimal = NET_FACTOR,
) -> DataFrame:
    """Build priced pay lines for reporting, excluding unknown and ended projects.

    Large lookups trigger an extra scan of `hours`, so it should be materialized in that case.
    """
    hot_keys = HotKeys(hours, ["employee_id"], ["project_id"])
    lines = with_pay(hours, employees.select(*_EMPLOYEE_COLUMNS), like=hot_keys)
    joined = join_lookup(
        lines,
        projects.select(*_PROJECT_COLUMNS),
        ["project_id"],
        ["month", "employee_id"],
        like=hot_keys,
    )
    active_lines = with_year_month(joined.filter(is_project_active())).withColumns(
        gross_and_net(net_factor)
    )
    return active_lines.select(*RESULT_TABLES["pay_lines"])


def build_payroll(
    entries: DataFrame,
    employees: DataFrame,
    projects: DataFrame,
    net_factor: Decimal = NET_FACTOR,
) -> DataFrame:
    """Build pay lines with a single scan of `entries`."""
    lookups = {
        "employee_id": employees.select(*_EMPLOYEE_COLUMNS),
        "project_id": projects.select(*_PROJECT_COLUMNS),
    }
    hours, _ = prepare_lookup_joins(sum_hours_by_line(entries), lookups)
    return pay_lines(hours, employees, projects, net_factor)


def monthly_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours, gross pay and net pay by month, active project and employee."""
    tables = open_tables(spark, data_dir)
    return build_payroll(tables.work(), tables.employees(), tables.projects())


def payslips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days worked, hours, pay and year-to-date gross pay by employee and month.

    Employees are paid for all their work, so unlike the report this includes ended projects.
    """
    tables = open_tables(spark, data_dir)
    monthly_hours = build_monthly_sheets(tables.work()).select(
        "employee_id",
        "month",
        size(F.filter("by_day", lambda ticks: ticks > 0)).alias("days_worked"),
        as_hours(col("ticks")).alias("hours_worked"),
    )
    monthly_pay = monthly_hours.join(tables.employees(), "employee_id").withColumns(
        gross_and_net()
    )
    ytd_window = Window.partitionBy("employee_id", year("month")).orderBy("month")
    return with_year_month(monthly_pay).select(
        "employee_id",
        "year_month",
        "days_worked",
        "hours_worked",
        "gross",
        "net",
        F.sum("gross").over(ytd_window).cast(MONEY).alias("gross_year_to_date"),
    )
