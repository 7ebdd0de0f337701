"""Upsert loads, and a report of the changes that insert-only loads ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from hourledger.feeds import CLIENTS, EMPLOYEES, TIMESHEETS
from hourledger.functions.money import total_hours
from hourledger.functions.text import is_email
from hourledger.operators.joins import join_lookup
from hourledger.operators.keys import any_of, last_per_key, anti_join
from hourledger.operators.timeline import distinct_months
from hourledger.plans.ingest.policy import HOURS_IN_A_DAY
from hourledger.plans.ingest.rows import (
    read_candidate_stored_rows,
    parse_rows,
    get_storable_rows,
)
from hourledger.plans.ingest.rules import vat_in_range
from hourledger.plans.ingest.working_copy import prepare_working_copy
from hourledger.schemas import LINEAGE_SCHEMA
from hourledger.scratch import materialize
from hourledger.sources.store import Tables, open_tables


def upsert_clients(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid delivered row for each client.

    The table is overwritten atomically. Returns all its rows, each with its previous `stored_id`
    and an `outcome` of 'inserted', 'updated' or 'unchanged'.
    """
    source = open_tables(spark, data_dir)
    key = CLIENTS.load_key
    fields = [name for name in CLIENTS.required if name not in key]
    valid = get_storable_rows(source, CLIENTS).filter(
        vat_in_range() & is_email(col("email"))
    )
    store, latest = prepare_working_copy(
        source,
        [CLIENTS.table],
        store_dir,
        lambda _: materialize(last_per_key(valid, key)),
    )
    table = store.table(CLIENTS.table)
    existing = table.read()

    has_changed = any_of(col(f"new.{name}") != col(name) for name in fields)
    update_exprs = {
        name: when(has_changed, col(f"new.{name}")).otherwise(col(name))
        for name in (*fields, *LINEAGE_SCHEMA)
    }
    incoming = latest.select(*key, struct(*update_exprs).alias("new"))
    refreshed = (
        join_lookup(existing, incoming, key, spread_by=[CLIENTS.id], how="left")
        .withColumns(
            {
                **update_exprs,
                "outcome": when(has_changed, "updated").otherwise("unchanged"),
            }
        )
        .drop("new")
    )
    inserted = store.with_ids(CLIENTS, anti_join(latest, existing, key), order=key)
    merged = materialize(
        refreshed.unionByName(inserted.withColumn("outcome", lit("inserted")))
    )
    table.replace(merged)

    stored_id = when(col("outcome") != "inserted", col(CLIENTS.id))
    return merged.select(stored_id.alias("stored_id"), *key, *fields, "outcome")


def get_valid_entries(tables: Tables) -> DataFrame:
    """Return all delivered timesheet rows that are storable and do not exceed 24 hours."""
    return get_storable_rows(tables, TIMESHEETS).filter(
        col("hours_worked") <= HOURS_IN_A_DAY
    )


def merge_timesheet_corrections(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered hours for each employee, day and project.

    If a key's existing entries sum to a different total, they are replaced by one entry with their
    lowest id. New keys are inserted. Only the affected monthly partitions are rewritten. Returns
    the old and new hours for each changed key.
    """
    source = open_tables(spark, data_dir)
    feed, key = TIMESHEETS, TIMESHEETS.load_key
    latest = last_per_key(get_valid_entries(source), key)
    store, latest = prepare_working_copy(
        source, [feed.table], store_dir, lambda _: materialize(latest)
    )
    existing = (
        read_candidate_stored_rows(latest, feed, store)
        .groupBy(*key)
        .agg(total_hours().alias("old_hours"), F.min(feed.id).alias(feed.id))
    )
    has_changed = ~col("hours_worked").eqNullSafe(col("old_hours"))
    changes = materialize(latest.join(existing, list(key), "left").filter(has_changed))

    is_new = isnull("old_hours")
    updated = changes.filter(~is_new)
    inserted = store.with_ids(feed, changes.filter(is_new), key)
    table = store.table(feed.table)
    affected_month_rows = table.read(distinct_months(changes, "work_date"))
    unchanged = join_lookup(affected_month_rows, updated, key, [feed.id], "left_anti")
    table.replace_partitions(
        unchanged.unionByName(updated.unionByName(inserted).drop("old_hours"))
    )
    return changes.select(
        *key,
        when(is_new, "inserted").otherwise("updated").alias("outcome"),
        "old_hours",
        col("hours_worked").alias("new_hours"),
    )


def ignored_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that differ between each stored employee and their latest delivered row.

    Loads are insert-only, so rate or position changes for existing employees are never applied.
    """
    tables = open_tables(spark, data_dir)
    key = EMPLOYEES.load_key
    fields = [name for name in EMPLOYEES.columns if name not in key]
    # Preserve the raw join key before parsing so that empty names still match each other.
    latest = last_per_key(tables.feed(EMPLOYEES), key).withColumn("key", struct(*key))
    incoming = parse_rows(latest, EMPLOYEES).select(
        "key.*", "batch_id", struct(*fields).alias("new")
    )
    departments = tables.read("departments").withColumnRenamed(
        "department_name", "department"
    )

    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("stored_value"),
            col(f"new.{name}").cast("string").alias("feed_value"),
        )
        for name in fields
    ]
    existing = tables.employees()
    matched = join_lookup(existing, incoming, key, spread_by=["employee_id"])
    return (
        join_lookup(
            matched,
            departments,
            ["department_id"],
            ["employee_id"],
            "left",
            like=existing,
        )
        .select("employee_id", inline(array(*comparisons)), "batch_id")
        .filter(col("stored_value") != col("feed_value"))
    )
