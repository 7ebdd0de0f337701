"""Monthly sheets: one row per employee and month, with an array of daily totals.

Entries are nearly unique per employee and day, so grouping by day would shuffle the whole table.
Grouping by month allows partial aggregation before the shuffle while preserving daily totals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, day, expr, isnotnull, lit, posexplode

from hourledger.functions.dates import start_of_month
from hourledger.schemas import HOURS

# A tick is the smallest increment of stored hours. Integer ticks sum much faster than decimals.
TICKS_PER_HOUR = 10_000


def to_ticks(hours: Column) -> Column:
    """Convert stored hours to integer ticks."""
    return (hours * TICKS_PER_HOUR).cast("bigint")


def as_hours(ticks: Column) -> Column:
    """Convert ticks to exact decimal hours."""
    return (ticks * lit(1 / Decimal(TICKS_PER_HOUR))).cast(HOURS)


def sum_by_day_index(sql_expr: str, days: int) -> Column:
    """Sum a SQL expression into an array indexed by zero-based `place`; null for empty days."""
    sums = (
        f"sum({sql_expr}) FILTER (WHERE place = {day_index})"
        for day_index in range(days)
    )
    return expr(f"array({', '.join(sums)})")


def build_monthly_sheets(work: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate total `ticks`, ticks `by_day` and `measures` per `employee_id` and `month`."""
    entries = work.withColumns(
        {"place": day("work_date") - 1, "ticks": to_ticks(col("hours_worked"))}
    )
    return entries.groupBy(
        "employee_id", start_of_month("work_date").alias("month")
    ).agg(
        sum_by_day_index("ticks", days=31).alias("by_day"),
        F.sum("ticks").alias("ticks"),
        *measures,
    )


def explode_days(sheets: DataFrame) -> DataFrame:
    """Return `employee_id`, `month`, `work_date` and `ticks` for each day that has entries."""
    days = sheets.select(
        "employee_id", "month", posexplode("by_day").alias("place", "ticks")
    )
    return days.filter(isnotnull("ticks")).select(
        "employee_id", "month", date_add("month", "place").alias("work_date"), "ticks"
    )
