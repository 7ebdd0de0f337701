"""Validation dry runs that list all of a batch's violations, whereas a load stops at the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from hourledger.feeds import (
    CLIENTS,
    EMPLOYEES,
    MASTER_FEEDS,
    PROJECTS,
    TIMESHEETS,
    Feed,
)
from hourledger.functions.dates import start_of_month, year_month
from hourledger.functions.money import total_hours
from hourledger.operators.joins import join_lookup
from hourledger.operators.keys import union_all
from hourledger.parallel import map_concurrently
from hourledger.plans.ingest.decision import validate_rows
from hourledger.plans.ingest.policy import HOURS_IN_A_DAY
from hourledger.plans.ingest.rows import (
    nullify_empty_strings,
    resolve_foreign_keys,
    parse_rows,
    with_batch_metadata,
)
from hourledger.plans.ingest.rules import (
    find_missing_employees,
    build_client_validator,
    employee_gate,
    build_validator,
    project_gate,
    build_timesheet_validator,
)
from hourledger.scratch import materialize
from hourledger.sources.store import Tables, open_tables


def _find_duplicates(tables: Tables, feed: Feed) -> DataFrame:
    """Find master feed rows with a duplicate key. This needs no parsing or lookups."""
    validator = build_validator(feed, tables.read).only("duplicate")
    return validator.row_violations(nullify_empty_strings(tables.feed(feed), feed))


def _build_scorecard(tables: Tables, feed: Feed) -> DataFrame:
    validator = build_validator(feed, tables.read)
    batches = tables.batches()
    validated = materialize(
        validate_rows(validator, feed, tables.feed(feed), batches, tables.read)
    )
    return validator.scorecard(validated, batches)


def client_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client rows with an unparseable or out-of-range VAT rate, duplicate NIP or bad email."""
    tables = open_tables(spark, data_dir)
    validator = build_client_validator().only(
        "unreadable", "vat_range", "invalid_email"
    )
    df = parse_rows(tables.feed(CLIENTS), CLIENTS)
    return validator.row_violations(df).unionByName(_find_duplicates(tables, CLIENTS))


def project_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find project rows with bad dates, a duplicate name, or a client not in the store or batch."""
    tables = open_tables(spark, data_dir)
    raw_df = tables.feed(PROJECTS)
    join_key = ["batch_id", "client_name"]
    batch_clients = (
        tables.feed(CLIENTS).groupBy(*join_key).agg(count("*").alias("client_rows"))
    )
    df = resolve_foreign_keys(
        with_batch_metadata(raw_df, tables.batches(), "left"), PROJECTS, tables.read
    )
    df = join_lookup(
        df,
        batch_clients,
        join_key,
        ["row_id"],
        "left",
        nullify_empty_strings(raw_df, PROJECTS),
    )
    validator = project_gate(
        client_is_known=isnotnull("client_id") | isnotnull("client_rows")
    )
    validator = validator.only("unreadable", "date_range", "unknown_client")
    return validator.row_violations(df).unionByName(_find_duplicates(tables, PROJECTS))


def employee_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee rows with an unparseable rate or date, duplicate PESEL or unknown department."""
    tables = open_tables(spark, data_dir)
    validator = employee_gate().only("unreadable", "unknown_department")
    df = resolve_foreign_keys(tables.feed(EMPLOYEES), EMPLOYEES, tables.read)
    return validator.row_violations(df).unionByName(_find_duplicates(tables, EMPLOYEES))


def timesheet_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timesheet rows with a future date, wrong month, unknown project or over 24 hours."""
    tables = open_tables(spark, data_dir)
    validator = build_timesheet_validator(tables.employees())
    validator = validator.only(
        "future_day", "outside_month", "unknown_project", "excess_hours"
    )
    df = with_batch_metadata(tables.feed(TIMESHEETS).drop("pesel"), tables.batches())
    return validator.row_violations(resolve_foreign_keys(df, TIMESHEETS, tables.read))


def timesheet_missing_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored employees missing from each batch's timesheets."""
    tables = open_tables(spark, data_dir)
    df = nullify_empty_strings(tables.feed(TIMESHEETS), TIMESHEETS)
    return find_missing_employees(df, tables.batches(), tables.employees())


def timesheet_day_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with multiple rows, or over 24 total hours, for one day within a batch."""
    key = ["batch_id", "pesel", "work_date"]
    df = parse_rows(open_tables(spark, data_dir).feed(TIMESHEETS), TIMESHEETS).dropna(
        subset=key
    )
    return (
        df.groupBy(*key)
        .agg(count("*").alias("row_count"), total_hours().alias("hours_worked"))
        .withColumn("is_duplicate", col("row_count") > 1)
        .withColumn("is_excess", col("hours_worked") > HOURS_IN_A_DAY)
        .filter(col("is_duplicate") | col("is_excess"))
    )


def timesheet_mixed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that span multiple months, with each month's row count and date range."""
    # A batch has few distinct date strings, so aggregate before parsing.
    counts = (
        open_tables(spark, data_dir)
        .feed(TIMESHEETS)
        .groupBy("batch_id", "work_date")
        .count()
    )
    monthly_stats = (
        parse_rows(counts, TIMESHEETS)
        .dropna(subset="work_date")
        .groupBy("batch_id", start_of_month("work_date").alias("month"))
        .agg(
            F.sum("count").alias("row_count"),
            F.min("work_date").alias("first_day"),
            F.max("work_date").alias("last_day"),
        )
        .withColumn("months", count("*").over(Window.partitionBy("batch_id")))
    )
    return monthly_stats.filter(col("months") > 1).select(
        "batch_id",
        year_month("month").alias("year_month"),
        "row_count",
        "first_day",
        "last_day",
    )


def timesheet_gate_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timesheet violations per batch and rule, marking the rule that would reject it."""
    return _build_scorecard(open_tables(spark, data_dir), TIMESHEETS)


def master_gate_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count master feed violations per batch and rule, marking the rule that would reject it."""
    tables = open_tables(spark, data_dir)

    def build_labelled_scorecard(feed: Feed) -> DataFrame:
        return _build_scorecard(tables, feed).select(lit(feed.name).alias("feed"), "*")

    return union_all(map_concurrently(spark, build_labelled_scorecard, MASTER_FEEDS))
