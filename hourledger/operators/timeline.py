"""Temporal operators: as-of joins and date range expansion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    last,
    struct,
)

from hourledger.functions.dates import start_of_month, year_month


def distinct_months(df: DataFrame, day: Column | str) -> list[str]:
    """Return the sorted distinct yyyyMM months of `day`, which are few enough to collect."""
    months = df.select(start_of_month(day).alias("month")).distinct().dropna()
    return sorted(row[0] for row in months.select(year_month("month")).collect())


def join_as_of(
    facts: DataFrame, changes: DataFrame, key: Sequence[str], day: str, since: str
) -> DataFrame:
    """Join each fact to its key's latest change whose `since` is on or before the fact's `day`.

    The added columns are null if there is no such change. Both sides are unioned into one
    timeline per key, which avoids pairing each fact with every change. Each side must have at most
    one row per key and date, so the number of dates bounds each window, even for hot keys.
    """
    fact_columns = [column for column in facts.columns if column not in key]
    change_columns = [column for column in changes.columns if column not in key]
    timeline = facts.select(
        *key, col(day).alias("_day"), struct(*fact_columns).alias("_fact")
    ).unionByName(
        changes.select(
            *key, col(since).alias("_day"), struct(*change_columns).alias("_change")
        ),
        allowMissingColumns=True,
    )
    running_window = (
        Window.partitionBy(*key)
        .orderBy("_day", isnull("_change"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_change", last("_change", ignorenulls=True).over(running_window)
        )
        .filter(isnotnull("_fact"))
        .select(*key, "_fact.*", "_change.*")
    )


def expand_periods(
    periods: DataFrame, dates: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Explode each period into one row per distinct date in `dates` from `start` through `end`.

    `dates` must have a single column, which is added to the result. A null bound is unbounded.
    The distinct dates are small regardless of input size (four bytes each, 365 a year), so they
    are sent to the tasks as one array, which avoids shuffling `periods`.
    """
    (date_col,) = dates.columns
    calendar = dates.distinct().agg(collect_list(date_col)).scalar()

    def is_in_period(date: Column) -> Column:
        return date.between(coalesce(start, date), coalesce(end, date))

    return (
        periods.withColumn("_calendar", calendar)
        .withColumn(date_col, explode(F.filter("_calendar", is_in_period)))
        .drop("_calendar")
    )
