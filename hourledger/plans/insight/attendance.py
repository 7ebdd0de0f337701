"""Attendance reports: monthly timesheets, reporting gaps, late submissions and resubmissions.

Windows are applied after aggregation, so each window partition has at most one row per day or per
batch, regardless of how many input rows an employee has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    day,
    floor,
    isnotnull,
    lag,
    last_day,
    lead,
    transform,
    unix_date,
)

from hourledger.feeds import TIMESHEETS
from hourledger.functions.dates import weekdays_between, year_month
from hourledger.operators.joins import join_lookup
from hourledger.operators.keys import ARRIVAL_ORDER, last_per_key, anti_join
from hourledger.plans.billing.pay import with_year_month
from hourledger.plans.ingest.rows import (
    get_complete_timesheets,
    read_candidate_stored_rows,
    parse_rows,
    with_batch_metadata,
)
from hourledger.plans.sheets import as_hours, build_monthly_sheets
from hourledger.scratch import materialize
from hourledger.sources.store import open_tables


def timesheet_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an array of daily hours per employee and month, with null for days without entries."""
    daily_ticks = F.slice("by_day", 1, day(last_day("month")))
    return with_year_month(
        build_monthly_sheets(open_tables(spark, data_dir).work())
    ).select(
        "employee_id",
        "year_month",
        transform(daily_ticks, as_hours).alias("daily_hours"),
        as_hours(col("ticks")).alias("hours_worked"),
    )


def timesheet_gaps(
    spark: SparkSession, data_dir: str, min_weekdays: int = 5
) -> DataFrame:
    """Find gaps of at least `min_weekdays` weekdays between an employee's reported days.

    Dates are grouped into buckets too short to contain such a gap. Only the first and last
    reported day of a bucket can border one, so the days between them are not shuffled.
    """
    date_bucket = floor(unix_date("work_date") / (min_weekdays + 1))
    employee_window = Window.partitionBy("employee_id").orderBy("last_reported")
    gap_length = weekdays_between(date_add("last_reported", 1), col("next_reported"))
    return (
        open_tables(spark, data_dir)
        .work()
        .groupBy("employee_id", date_bucket)
        .agg(
            F.min("work_date").alias("first_reported"),
            F.max("work_date").alias("last_reported"),
        )
        .withColumn("next_reported", lead("first_reported").over(employee_window))
        .select(
            "employee_id",
            "last_reported",
            "next_reported",
            gap_length.alias("missing_weekdays"),
        )
        .filter(isnotnull("next_reported") & (col("missing_weekdays") >= min_weekdays))
    )


def late_timesheets(
    spark: SparkSession, data_dir: str, grace_days: int = 7
) -> DataFrame:
    """Summarize first-submission delays per month worked, for person-days not in the store."""
    tables = open_tables(spark, data_dir)
    person_day_key = ["pesel", "work_date"]
    submissions = tables.feed(TIMESHEETS).select(*ARRIVAL_ORDER, *person_day_key)
    first_submissions = (
        parse_rows(with_batch_metadata(submissions, tables.batches()), TIMESHEETS)
        .dropna(subset=person_day_key)
        .groupBy(*person_day_key)
        .agg(F.min("received_at").cast("date").alias("received"))
    )
    delay = datediff("received", "work_date")
    first_submissions = materialize(first_submissions.filter(delay >= 0))
    entries = read_candidate_stored_rows(first_submissions, TIMESHEETS, tables)
    stored_df = join_lookup(
        entries, tables.employees(), ["employee_id"], spread_by=["work_id"]
    )
    return (
        anti_join(first_submissions, stored_df, person_day_key)
        .groupBy(year_month("work_date").alias("year_month"))
        .agg(
            count("*").alias("person_days"),
            count_if(delay > grace_days).alias("late_days"),
            avg(delay).alias("mean_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def resend_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values for person-days resubmitted with a different project or hours."""
    submissions = get_complete_timesheets(open_tables(spark, data_dir).feed(TIMESHEETS))
    person_day_window = Window.partitionBy("pesel", "work_date").orderBy("batch_id")
    return (
        last_per_key(submissions, ["pesel", "work_date", "batch_id"], order=["row_id"])
        .select(
            "pesel",
            "work_date",
            "batch_id",
            lag("batch_id").over(person_day_window).alias("previous_batch_id"),
            lag("project_name").over(person_day_window).alias("old_project"),
            col("project_name").alias("new_project"),
            lag("hours_worked").over(person_day_window).alias("old_hours"),
            col("hours_worked").alias("new_hours"),
        )
        .filter("old_project != new_project OR old_hours != new_hours")
    )
