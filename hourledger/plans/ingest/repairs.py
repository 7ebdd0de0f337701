"""Repairs for data already loaded into a store. Each repair is atomic across its tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
    to_json,
    unix_date,
)

from hourledger.feeds import CLIENTS, EMPLOYEES, PROJECTS, TIMESHEETS, Feed
from hourledger.functions.dates import parse_date
from hourledger.operators.constraints import find_duplicate_keys
from hourledger.operators.joins import HotKeys, join_groups, join_lookup
from hourledger.operators.keys import first_per_key, union_all
from hourledger.operators.timeline import distinct_months
from hourledger.parallel import map_concurrently
from hourledger.plans.ingest.loader import DeliveryMetadata, load_staged
from hourledger.plans.ingest.logs import with_headers
from hourledger.plans.ingest.lookups import add_department_names
from hourledger.plans.ingest.replay import replay
from hourledger.plans.ingest.rows import (
    entry_detail,
    join_batches,
    resolve_foreign_keys,
    select_storable_rows,
)
from hourledger.plans.ingest.setup import DEPARTMENTS, set_up
from hourledger.schemas import DELIVERED, TYPED_TABLES
from hourledger.scratch import materialize, short_lived
from hourledger.sources.store import Store, open_tables

_UNKNOWN_DEPARTMENT = "unknown_department"


def add_departments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load employees into a new store, add missing departments, and retry the blocked batches.

    Returns each department with its employee count and the number of batches rejected because it
    was missing.
    """
    source = open_tables(spark, data_dir)
    store = Store.create(spark, store_dir)
    set_up(store)
    first_attempts = replay(source, [EMPLOYEES], store.root)
    add_department_names(store, source.read("departments"))
    load_staged(store, [EMPLOYEES], retry=[_UNKNOWN_DEPARTMENT])

    is_added = ~col("department_name").isin(*DEPARTMENTS)
    blocked_counts = (
        store.feed(EMPLOYEES)
        .select("batch_id", col("department").alias("department_name"))
        .filter(is_added)
        .distinct()
        .join(
            first_attempts.filter(col("failed_rule") == _UNKNOWN_DEPARTMENT),
            "batch_id",
            "semi",
        )
        .groupBy("department_name")
        .agg(count("*").alias("batches_blocked"))
    )
    employee_counts = (
        store.employees().groupBy("department_id").agg(count("*").alias("employees"))
    )
    count_columns = ["batches_blocked", "employees"]
    return (
        store.read("departments")
        .join(blocked_counts, "department_name", "left")
        .join(employee_counts, "department_id", "left")
        .fillna(0, count_columns)
        .select(
            "department_name",
            "department_id",
            is_added.alias("is_added"),
            *count_columns,
        )
    )


@short_lived()
def withdraw(
    store: Store, batches: DataFrame, delivered: DataFrame | None = None
) -> DataFrame:
    """Roll back the entries inserted by the given timesheet deliveries.

    If other accepted batches contain the same key, the earliest one provides a replacement entry.
    Replacements come from the raw rows in `delivered`, which defaults to the staged rows. Rejected
    or already withdrawn batches are skipped. Existing logs are kept, and the withdrawal is logged
    in `withdrawals` and `withdrawn_work`. Returns the rows appended to `withdrawn_work`.
    """
    store.finish_prepared()
    feed = TIMESHEETS
    key = list(TIMESHEETS.load_key)
    work_table = store.table(TIMESHEETS.table)
    active_batches = (
        store.read("load_log")
        .filter((col("feed") == feed.name) & (col("channel") == DELIVERED))
        .join(store.read("withdrawals"), "batch_id", "left_anti")
        .select("batch_id", "log_id")
    )
    target_batches = materialize(active_batches.join(batches, "batch_id", "left_semi"))
    logged_inserts = with_headers(
        store.read("load_details"), target_batches
    ).withColumnRenamed("stored_id", feed.id)
    in_target_batch = (
        col("batch_id")
        .isin([row.batch_id for row in target_batches.collect()])
        .eqNullSafe(True)
    )
    target_rows = work_table.read().filter(in_target_batch)
    removed = materialize(
        target_rows.join(logged_inserts, [feed.id, "batch_id"], "left_semi")
    )

    raw_rows = _filter_to_entry_dates(
        store.feed(feed) if delivered is None else delivered, removed
    )
    other_rows = materialize(
        join_batches(
            raw_rows, active_batches.join(target_batches, "batch_id", "left_anti")
        )
    )
    candidates = select_storable_rows(
        resolve_foreign_keys(other_rows, feed, store.read),
        feed,
        entry_detail(),
        col("log_id"),
    )
    inserted = store.with_ids(
        feed, first_per_key(candidates.join(removed, key, "left_semi"), key)
    )

    label = store.new_label()
    months = distinct_months(removed, "work_date")
    entries = work_table.read(months)
    retained_target_rows = entries.filter(in_target_batch).join(
        removed, feed.id, "left_anti"
    )
    remaining = entries.filter(~in_target_batch).unionByName(retained_target_rows)
    work_table.replace_partitions(
        remaining.unionByName(inserted.select(*work_table.schema)), months, label
    )
    replacements = inserted.selectExpr(
        *key, "batch_id AS new_batch_id", "hours_worked AS new_hours"
    )
    changes = removed.withColumnRenamed("hours_worked", "old_hours").join(
        replacements, key, "left"
    )
    audit_rows = store.table("withdrawn_work").prepare_append(changes, label)
    metadata = DeliveryMetadata()
    audit_fields = {
        "logged_at": str(metadata.received_at),
        "username": metadata.username,
        "hostname": metadata.hostname,
    }
    headers = target_batches.withColumns(
        {name: lit(value) for name, value in audit_fields.items()}
    )
    details = inserted.withColumnRenamed(feed.id, "stored_id")
    store.prepare({"load_details": details, "withdrawals": headers}, label)
    store.finish_prepared()
    return audit_rows


def _filter_to_entry_dates(raw_rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter raw timesheet rows to the dates in `entries`.

    The number of distinct dates is small, so they are safe to collect to the driver.
    """
    days = entries.agg(collect_set(unix_date("work_date"))).first()[0]
    return raw_rows.filter(unix_date(parse_date(col("work_date"))).isin(days))


def withdraw_batches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    username: str = "loader",
) -> DataFrame:
    """Load timesheets, withdraw one user's batches, and return removed entries and replacements."""
    source = open_tables(spark, data_dir)
    store = Store.create(spark, store_dir)
    replay(source, [TIMESHEETS], store.root)
    return withdraw(store, source.batches().filter(col("username") == username)).drop(
        "work_id"
    )


@short_lived()
def merge_duplicates(store: Store) -> DataFrame:
    """Deduplicate the store's typed tables and remap foreign keys to the surviving rows.

    Clients, then projects, are deduplicated by load key, keeping the lowest id. Employees are
    deduplicated by PESEL and rate, keeping the highest id, which has the latest name. Remapped
    entries are then deduplicated by load key and hours, keeping the lowest id. Removed rows are
    appended to `merged_rows` as JSON and returned.
    """
    store.finish_prepared()
    clients, projects, employees, work = (
        store.table(name).read() for name in TYPED_TABLES
    )
    hot_keys = HotKeys(work, [PROJECTS.id], [EMPLOYEES.id])

    duplicates = {
        CLIENTS: _find_duplicate_ids(
            clients, CLIENTS, CLIENTS.load_key, F.min(CLIENTS.id)
        )
    }
    remapped_projects = _remap_foreign_keys(
        projects, PROJECTS, CLIENTS, duplicates[CLIENTS]
    )
    duplicates[PROJECTS] = _find_duplicate_ids(
        remapped_projects, PROJECTS, PROJECTS.load_key, F.min(PROJECTS.id)
    )
    employee_key = ("pesel", "salary_per_hour")
    duplicates[EMPLOYEES] = _find_duplicate_ids(
        employees, EMPLOYEES, employee_key, F.max(EMPLOYEES.id)
    )
    remapped_work = work
    for parent in (PROJECTS, EMPLOYEES):
        remapped_work = _remap_foreign_keys(
            remapped_work, TIMESHEETS, parent, duplicates[parent], hot_keys
        )
    remapped_work = materialize(remapped_work)
    entry_key = (*TIMESHEETS.load_key, "hours_worked")
    duplicates[TIMESHEETS] = _find_duplicate_ids(
        remapped_work, TIMESHEETS, entry_key, F.min(TIMESHEETS.id)
    )

    label = store.new_label()
    rows_by_feed = dict(
        zip(
            duplicates,
            (clients, remapped_projects, employees, remapped_work),
            strict=True,
        )
    )
    child_tables = {
        CLIENTS: projects,
        PROJECTS: work,
        EMPLOYEES: work,
        TIMESHEETS: work.limit(0),
    }

    def deduplicate_table(feed: Feed) -> DataFrame:
        deduplicated = rows_by_feed[feed].join(duplicates[feed], feed.id, "left_anti")
        store.table(feed.table).prepare_replace(deduplicated, label)
        return (
            duplicates[feed]
            .join(child_tables[feed].groupBy(feed.id).count(), feed.id, "left")
            .select(
                lit(feed.table).alias("table_name"),
                col(feed.id).alias("removed_id"),
                "kept_id",
                coalesce("count", lit(0)).alias("references_moved"),
                "removed_row",
            )
        )

    removed = union_all(map_concurrently(store.spark, deduplicate_table, duplicates))
    audit_rows = store.table("merged_rows").prepare_append(removed, label)
    store.seal(label)
    store.finish_prepared()
    return audit_rows


def _find_duplicate_ids(
    df: DataFrame, feed: Feed, key: Sequence[str], kept_id_expr: Column
) -> DataFrame:
    """Find duplicates by `key` and return each id to remove, its `kept_id` and its row as JSON."""
    duplicate_keys = materialize(
        find_duplicate_keys(df, key, kept_id_expr.alias("kept_id"))
    )
    return materialize(
        join_groups(df, duplicate_keys, key, [feed.id], "row_count")
        .filter(col(feed.id) != col("kept_id"))
        .select(feed.id, "kept_id", to_json(struct(*df.columns)).alias("removed_row"))
    )


def _remap_foreign_keys(
    df: DataFrame,
    feed: Feed,
    parent: Feed,
    duplicates: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Replace each foreign key that references a removed parent row with that row's `kept_id`."""
    id_mapping = duplicates.select(parent.id, "kept_id")
    joined = join_lookup(df, id_mapping, [parent.id], [feed.id], "left", hot_keys)
    return joined.withColumn(parent.id, coalesce("kept_id", parent.id)).select(
        *df.columns
    )


def merge_store_duplicates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate stored clients, projects, employees and entries, and return the removed rows."""
    store = Store.create(spark, store_dir).copy_missing(
        open_tables(spark, data_dir), *TYPED_TABLES
    )
    return merge_duplicates(store).drop("removed_row")
