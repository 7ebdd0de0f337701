"""Forecast each project's hours for the coming month.

The baseline is the project's recent run rate times its planned weekdays in the target month.
Historical data shows the baseline's bias for projects in the same segment (starting, running, about
to end, inactive), and the forecast is scaled by the correction factor that would have minimized
absolute error. That factor is a weighted median, so it is robust to a few very large projects or
data entry errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    exp,
    greatest,
    lead,
    least,
    lit,
    log,
    try_divide,
    unix_date,
    when,
)

from hourledger.functions.dates import start_of_month, weekdays_between, year_month
from hourledger.functions.money import total_hours
from hourledger.operators.joins import join_lookup
from hourledger.operators.medians import weighted_median
from hourledger.schemas import HOURS
from hourledger.scratch import materialize
from hourledger.sources.store import open_tables

_SEGMENT_KEY = ["weeks_planned", "weeks_ahead", "active_lately"]
_RUN_RATE_DAYS = 14


def _count_planned_weekdays(start: Column, end: Column) -> Column:
    """Count a period's weekdays within the project's dates, or all if the project is not stored."""
    plan_end_exclusive = date_add("end_date", 1)
    return weekdays_between(
        greatest(start, "start_date"), least(end, plan_end_exclusive)
    )


def _first_unrecorded_date(work: DataFrame) -> Column:
    """Return the day after the last entry, or the next month's start if no weekdays remain."""
    last_day = F.max("work_date")
    next_day = date_add(last_day, 1)
    next_month = date_add(F.last_day(last_day), 1)
    cutoff = when(weekdays_between(next_day, next_month) > 0, next_day).otherwise(
        next_month
    )
    return date_from_unix_date(lit(work.agg(unix_date(cutoff)).first()[0]).cast("int"))


def build_monthly_examples(work: DataFrame, projects: DataFrame) -> DataFrame:
    """Build one example per project and month worked, with features and next month's actual hours.

    For an incomplete month, the run rate is based on the last recorded days. `is_settled` is true
    if the target month is fully recorded.
    """
    cutoff = _first_unrecorded_date(work)
    period_end = least(date_add(F.last_day("work_date"), 1), cutoff)
    days_left = datediff(period_end, "work_date") - 1
    hours = col("hours_worked")
    monthly_hours = work.groupBy(
        "project_id", start_of_month("work_date").alias("month")
    ).agg(
        total_hours().alias("previous_hours"),
        total_hours(when(days_left < _RUN_RATE_DAYS, hours)).alias("recent_hours"),
        (total_hours(when(days_left < 7, hours)) > 0).alias("active_lately"),
    )

    window = Window.partitionBy("project_id").orderBy("month")
    target = add_months("month", 1)
    actual = when(
        lead("month").over(window) == target, lead("previous_hours").over(window)
    )
    lookback_end = least(target, cutoff)
    lookback_start = greatest(date_sub(lookback_end, _RUN_RATE_DAYS), "month")
    recent_days = greatest(
        _count_planned_weekdays(lookback_start, lookback_end), lit(1)
    )
    days_ahead = _count_planned_weekdays(target, add_months("month", 2))
    baseline = (
        greatest("recent_hours", lit(0)) / recent_days * greatest(days_ahead, lit(1))
    )
    return (
        monthly_hours.withColumn("actual_hours", actual.otherwise(0).cast(HOURS))
        .join(projects, "project_id", "left")
        .select(
            "project_id",
            "month",
            target.alias("target"),
            "previous_hours",
            "actual_hours",
            baseline.cast(HOURS).alias("at_pace"),
            _to_week_bucket(_count_planned_weekdays(col("month"), target)).alias(
                "weeks_planned"
            ),
            _to_week_bucket(days_ahead).alias("weeks_ahead"),
            "active_lately",
            (add_months("month", 2) <= cutoff).alias("is_settled"),
        )
    )


def _to_week_bucket(weekdays: Column) -> Column:
    return least(ceil(weekdays / 5), lit(4))


def fit_factors(examples: DataFrame) -> DataFrame:
    """Fit each segment's correction `factor` for `at_pace`, minimizing absolute error."""
    ratio = try_divide(col("actual_hours").cast("double"), col("at_pace"))
    # Log-scale bins of 1% cover every possible ratio with a few thousand distinct values.
    binned_ratio = when(ratio > 0, exp(F.round(log(ratio), 2))).otherwise(0.0)
    training = examples.filter(col("at_pace") > 0)
    return weighted_median(
        training, _SEGMENT_KEY, binned_ratio, col("at_pace"), "factor"
    )


def predict(examples: DataFrame, factors: DataFrame) -> DataFrame:
    """Add `forecast_hours`. Unseen segments fall back to the uncorrected baseline."""
    forecast = col("at_pace").cast("double") * coalesce("factor", lit(1.0))
    return join_lookup(
        examples, factors, _SEGMENT_KEY, ["project_id"], "left"
    ).withColumns({"year_month": year_month("target"), "forecast_hours": forecast})


def _load_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    tables = open_tables(spark, data_dir)
    examples = materialize(build_monthly_examples(tables.work(), tables.projects()))
    return examples, examples.agg(F.max("month")).scalar()


def forecast_project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the latest month using earlier months only, returning forecast and actual hours."""
    examples, latest_month = _load_history(spark, data_dir)
    factors = fit_factors(examples.filter(col("target") < latest_month))
    return predict(examples.filter(col("target") == latest_month), factors).select(
        "project_id", "year_month", "previous_hours", "actual_hours", "forecast_hours"
    )


def next_month_project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the following month's hours for every project with entries in the latest month."""
    examples, latest_month = _load_history(spark, data_dir)
    factors = fit_factors(examples.filter("is_settled"))
    return predict(examples.filter(col("month") == latest_month), factors).select(
        "project_id", "year_month", "previous_hours", "forecast_hours"
    )
