"""Hourly rate history. The store keeps one rate per employee, but the feed has every change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, isnull, lag, lead, min_by, when

from hourledger.feeds import EMPLOYEES, TIMESHEETS
from hourledger.functions.dates import year_month
from hourledger.functions.money import cost, total_hours, total_money
from hourledger.operators.keys import ARRIVAL_ORDER, last_per_key
from hourledger.operators.timeline import join_as_of
from hourledger.plans.ingest.rows import parse_rows, with_batch_metadata
from hourledger.sources.store import Store, Tables, open_tables


def get_delivered_rates(tables: Tables) -> DataFrame:
    """Return the latest rate in the feed for each PESEL and date received (`valid_from`)."""
    columns = (*ARRIVAL_ORDER, "pesel", "salary_per_hour")
    rates = with_batch_metadata(
        parse_rows(tables.feed(EMPLOYEES).select(*columns), EMPLOYEES), tables.batches()
    )
    rates = rates.select(*columns, col("received_at").cast("date").alias("valid_from"))
    return last_per_key(rates.dropna(), ["pesel", "valid_from"]).drop(*ARRIVAL_ORDER)


def employee_rate_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild `rate_history`, an SCD Type 2 table of employee rates. `valid_to` is exclusive."""
    employee_window = Window.partitionBy("pesel").orderBy("valid_from")
    rate_periods = (
        get_delivered_rates(open_tables(spark, data_dir))
        .withColumn("earlier_rate", lag("salary_per_hour").over(employee_window))
        .filter(~col("salary_per_hour").eqNullSafe(col("earlier_rate")))
        .withColumn("valid_to", lead("valid_from").over(employee_window))
    )
    history_table = Store.create(spark, store_dir).table("rate_history")
    history_table.replace(rate_periods)
    return history_table.read()


def payroll_at_rate_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's reported hours per month, priced at each day's effective rate.

    Days before the first rate in the feed fall back to the stored rate. If that is also missing,
    the hours are left unpriced.
    """
    tables = open_tables(spark, data_dir)
    entries = parse_rows(tables.feed(TIMESHEETS), TIMESHEETS).select(
        *ARRIVAL_ORDER, "pesel", "work_date", "hours_worked"
    )
    daily_hours = last_per_key(entries.dropna(), ["pesel", "work_date"]).drop(
        *ARRIVAL_ORDER
    )
    stored_rate = min_by("salary_per_hour", "employee_id").alias("stored_rate")
    unpriced_hours = when(isnull("salary_per_hour"), col("hours_worked"))
    return (
        join_as_of(
            daily_hours,
            get_delivered_rates(tables),
            ["pesel"],
            day="work_date",
            since="valid_from",
        )
        .join(tables.employees().groupBy("pesel").agg(stored_rate), "pesel", "left")
        .withColumn("salary_per_hour", coalesce("salary_per_hour", "stored_rate"))
        .groupBy("pesel", year_month("work_date").alias("year_month"))
        .agg(
            total_hours().alias("hours_worked"),
            total_hours(unpriced_hours).alias("unpriced_hours"),
            total_money(cost()).alias("gross"),
        )
    )
