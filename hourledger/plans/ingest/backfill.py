"""Loads that use row-level validation to recover valid rows from rejected batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from hourledger.feeds import CLIENTS, EMPLOYEES, PROJECTS, TIMESHEETS, Feed
from hourledger.functions.money import cost, total_hours, total_money
from hourledger.operators.joins import join_lookup
from hourledger.operators.keys import ARRIVAL_ORDER, first_per_key, anti_join
from hourledger.plans.ingest.decision import validate_batches
from hourledger.plans.ingest.policy import HOURS_IN_A_DAY, Policy
from hourledger.plans.ingest.rows import (
    join_batches,
    resolve_foreign_keys,
    select_storable_rows,
    read_candidate_stored_rows,
    get_storable_rows,
    with_batch_metadata,
)
from hourledger.plans.ingest.rules import build_timesheet_validator
from hourledger.plans.ingest.working_copy import prepare_working_copy
from hourledger.scratch import materialize
from hourledger.sources.store import Tables, open_tables

# Reasons for quarantining a timesheet row. Only the first match is recorded.
QUARANTINE_REASONS = (
    "missing_value",
    "unreadable",
    "future_day",
    "outside_month",
    "unknown_employee",
    "unknown_project",
    "excess_hours",
)


def find_new_rows(df: DataFrame, existing: DataFrame, feed: Feed) -> DataFrame:
    """For each load key not in `existing`, return all its rows from its earliest batch."""
    key = feed.load_key
    first_batches = df.groupBy(*key).agg(F.min("batch_id").alias("batch_id"))
    new_keys = anti_join(first_batches, existing, key)
    return join_lookup(
        df, new_keys, [*key, "batch_id"], spread_by=["row_id"], how="left_semi"
    )


def backfill(source: Tables, feed: Feed, store_dir: str | None = None) -> DataFrame:
    """Append valid feed rows missing from the working copy, and return them with their ids.

    Ids are assigned in load key order, so they do not depend on input order or partitioning.
    Identical rows are deduplicated, except for timesheet entries, which are all kept.
    """
    store, valid_rows = prepare_working_copy(
        source,
        [feed.table],
        store_dir,
        lambda _: materialize(get_storable_rows(source, feed)),
    )
    new_rows = find_new_rows(
        valid_rows, read_candidate_stored_rows(valid_rows, feed, store), feed
    )
    if feed is not TIMESHEETS:
        dedup_cols = [name for name in new_rows.columns if name != "row_id"]
        new_rows = new_rows.groupBy(*dedup_cols).agg(F.min("row_id").alias("row_id"))
    added = store.with_ids(feed, new_rows, order=[*feed.load_key, "row_id"])
    store.table(feed.table).append(added)
    return added


def backfill_clients(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append and return complete, parseable client rows with a new NIP and name combination."""
    return backfill(open_tables(spark, data_dir), CLIENTS, store_dir).select(
        "batch_id", *CLIENTS.required
    )


def backfill_projects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append and return new, parseable project rows that reference a known client."""
    return backfill(open_tables(spark, data_dir), PROJECTS, store_dir).select(
        "batch_id", *PROJECTS.load_key, "start_date", "end_date", "description"
    )


def backfill_employees(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append and return new, complete, parseable employee rows with a known department."""
    return backfill(open_tables(spark, data_dir), EMPLOYEES, store_dir).select(
        "batch_id",
        *EMPLOYEES.load_key,
        "department_id",
        "job_position",
        "phone_number",
        "email",
        "salary_per_hour",
        "employment_date",
    )


def backfill_work_with_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append and return timesheet entries missing from the store, with consecutive new ids."""
    return backfill(open_tables(spark, data_dir), TIMESHEETS, store_dir).select(
        "work_id", "row_id", *TIMESHEETS.load_key, "hours_worked"
    )


def quarantine_timesheets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load valid timesheet rows and write invalid ones to `quarantined_work` in their raw form.

    Returns each row's outcome: 'added', 'known' if the entry already exists, or the quarantine
    reason.
    """
    source = open_tables(spark, data_dir)
    feed, key = TIMESHEETS, TIMESHEETS.load_key
    validator = build_timesheet_validator(
        source.employees(), Policy(reject_unknown_employees=True)
    )
    raw_rows = source.feed(feed).withColumn("raw", struct(*feed.columns))
    validated = (
        resolve_foreign_keys(
            with_batch_metadata(raw_rows, source.batches()), feed, source.read
        )
        .withColumn("reason", validator.first_broken(*QUARANTINE_REASONS))
        .withColumn("raw", when(isnotnull("reason"), col("raw")))
        .select(*ARRIVAL_ORDER, *key, "hours_worked", "reason", "raw")
    )
    store, validated = prepare_working_copy(
        source, [feed.table], store_dir, lambda _: materialize(validated)
    )

    valid_rows = select_storable_rows(validated.filter(isnull("reason")), feed)
    new_rows = anti_join(
        first_per_key(valid_rows, key),
        read_candidate_stored_rows(valid_rows, feed, store),
        key,
    )
    added = store.with_ids(feed, new_rows)
    quarantined = (
        validated.filter(isnotnull("reason"))
        .join(store.read("quarantined_work"), list(ARRIVAL_ORDER), "left_anti")
        .select(*ARRIVAL_ORDER, "raw.*", "reason")
    )
    store.append_all({feed.table: added, "quarantined_work": quarantined})

    outcome = coalesce("reason", when(isnull("work_id"), "known").otherwise("added"))
    joined = validated.join(
        added.select(*ARRIVAL_ORDER, "work_id"), list(ARRIVAL_ORDER), "left"
    )
    return joined.select("row_id", "batch_id", outcome.alias("outcome"))


def held_back_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the entries blocked by each rejected timesheet batch, to prioritize follow-up.

    An entry is blocked if it is storable and does not exceed `HOURS_IN_A_DAY`, but is in neither
    the store nor an accepted batch. Duplicates are counted once, using the first version received.
    """
    tables = open_tables(spark, data_dir)
    feed, key = TIMESHEETS, TIMESHEETS.load_key
    validation = validate_batches(
        feed, tables.feed(feed), tables.batches(), tables.read
    )
    batch_statuses = validation.verdicts.select(
        "batch_id", isnotnull("failed_rule").alias("rejected")
    )
    candidates = select_storable_rows(validation.rows, feed).filter(
        col("hours_worked") <= HOURS_IN_A_DAY
    )
    deduplicated = first_per_key(
        join_batches(candidates, batch_statuses), key, ["rejected", *ARRIVAL_ORDER]
    )
    employee_totals = (
        anti_join(
            deduplicated.filter("rejected"),
            read_candidate_stored_rows(candidates, feed, tables),
            key,
        )
        .groupBy("batch_id", "employee_id")
        .agg(count("*").alias("entries"), total_hours().alias("hours_worked"))
    )
    batch_totals = (
        employee_totals.join(tables.employees(), "employee_id")
        .groupBy("batch_id")
        .agg(
            count("*").alias("employees"),
            F.sum("entries").alias("entries"),
            total_hours().alias("hours_worked"),
            total_money(cost()).alias("labour_cost"),
        )
    )
    return validation.rejected.select("batch_id", "failed_rule").join(
        batch_totals, "batch_id"
    )
