"""Replay archived deliveries through the loader into a working copy of the store.

Archived rows are written back to their original CSV directory layout, so they follow the same
code path as a live delivery. Use this to rebuild a store or to dry-run a backfill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from hourledger.feeds import ALL_FEEDS, CLIENTS, EMPLOYEES, PROJECTS, TIMESHEETS, Feed
from hourledger.functions.dates import start_of_month, year_month
from hourledger.functions.money import total_hours
from hourledger.operators.grouping import aggregate_high_cardinality
from hourledger.parallel import map_concurrently
from hourledger.plans.ingest.loader import (
    ACCEPTED,
    REJECTED,
    load_staged,
    load_uploads,
    prepare_load,
    stage,
)
from hourledger.plans.ingest.logs import with_headers
from hourledger.plans.ingest.working_copy import (
    get_required_tables,
    prepare_working_copy,
)
from hourledger.scratch import short_lived, create_scratch_folder
from hourledger.sizing import tasks_for
from hourledger.sources.deliveries import read_deliveries, write_deliveries
from hourledger.sources.store import Store, Tables, open_tables

_OUTCOME_COLUMNS = ("batch_id", "status", "failed_rule", "rows_staged", "rows_added")


@short_lived()
def _stage_archive(
    source: Tables, feeds: Sequence[Feed], store_dir: str | None
) -> Store:
    """Stage the feeds' archived deliveries from CSV files and return the working store."""
    source = source.sized_for(max(map(source.feed, feeds), key=tasks_for))
    spark = source.spark
    deliveries_dir = create_scratch_folder(spark, "deliveries")

    def round_trip_feed(feed: Feed) -> DataFrame:
        write_deliveries(source.feed(feed), feed, deliveries_dir, compressed=True)
        return read_deliveries(spark, deliveries_dir, feed)

    def stage_feeds(store: Store) -> None:
        deliveries = zip(
            feeds, map_concurrently(spark, round_trip_feed, feeds), strict=True
        )
        stage(store, source.batches(), dict(deliveries))

    store, _ = prepare_working_copy(
        source, get_required_tables(feeds), store_dir, stage_feeds
    )
    return store


def replay(
    source: Tables, feeds: Sequence[Feed], store_dir: str | None = None
) -> DataFrame:
    """Load all archived deliveries of the given feeds and return their load log headers."""
    return load_staged(_stage_archive(source, feeds, store_dir), feeds)


def ingest_clients(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the client batches and return each batch's status, failed rule and row counts."""
    return replay(open_tables(spark, data_dir), [CLIENTS], store_dir).select(
        *_OUTCOME_COLUMNS
    )


def ingest_projects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the project batches, resolving each client name to the first stored match."""
    return replay(open_tables(spark, data_dir), [PROJECTS], store_dir).select(
        *_OUTCOME_COLUMNS
    )


def ingest_employees(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the employee batches. A changed surname inserts a row; a changed rate is ignored."""
    return replay(open_tables(spark, data_dir), [EMPLOYEES], store_dir).select(
        *_OUTCOME_COLUMNS
    )


def ingest_timesheets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the timesheet batches, also reporting hours added and rows with unknown employees."""
    load_log = replay(open_tables(spark, data_dir), [TIMESHEETS], store_dir)
    return load_log.select(*_OUTCOME_COLUMNS, "hours_added", "rows_unmatched")


def ingest_directory(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all four feeds and report each batch and feed as loaded, rejected or skipped."""
    source = open_tables(spark, data_dir)
    load_log = replay(source, ALL_FEEDS, store_dir)
    feed_names = explode(lit([feed.name for feed in ALL_FEEDS]))
    status = col("status")
    outcome = when(status == ACCEPTED, "loaded").when(status == REJECTED, "rejected")
    return (
        source.batches()
        .select("batch_id", feed_names.alias("feed"))
        .join(load_log, ["batch_id", "feed"], "left")
        .select(
            "batch_id",
            "feed",
            outcome.otherwise("skipped").alias("outcome"),
            "failed_rule",
            coalesce("rows_added", lit(0)).alias("rows_added"),
        )
    )


def ingest_client_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load each uploaded client file as one batch and return its status and rows added."""
    source = open_tables(spark, data_dir)
    store = Store.create(spark, store_dir).copy_missing(source, CLIENTS.table)
    load_log = load_uploads(source.read("feed_files"), store, CLIENTS)
    return load_log.select(
        col("batch_id").alias("file_id"), "status", "failed_rule", "rows_added"
    )


def work_audit(store: Store) -> DataFrame:
    """Return monthly reconciliation counts to detect lost or duplicated entries and audit rows.

    `distinct_ids` should equal `entries`, and `details_logged` should equal `entries_added`.
    """
    entries = (
        store.table(TIMESHEETS.table)
        .read()
        .withColumn("month", start_of_month("work_date"))
    )
    totals = entries.groupBy("month").agg(
        count("*").alias("entries"),
        total_hours().alias("hours_worked"),
        count("batch_id").alias("entries_added"),
    )
    distinct_id_counts = (
        aggregate_high_cardinality(entries, ["month", "work_id"], count("*"))
        .groupBy("month")
        .agg(count("work_id").alias("distinct_ids"))
    )
    headers = store.read("load_log").filter(col("feed") == TIMESHEETS.name)
    details = store.read("load_details")
    join_keys = ["batch_id", "work_id"]
    num_partitions = max(
        tasks_for(details), store.spark.sparkContext.defaultParallelism
    )
    detail_counts = (
        with_headers(details, headers)
        .withColumnRenamed("stored_id", "work_id")
        .repartition(num_partitions, *join_keys)
        .join(entries.repartition(num_partitions, *join_keys), join_keys)
        .groupBy("month")
        .agg(count("*").alias("details_logged"))
    )
    # Use a union rather than a join to preserve the counts for entries with a null date.
    metric_columns = ("entries", "distinct_ids", "hours_worked", "entries_added")
    audit = (
        totals.unionByName(distinct_id_counts, allowMissingColumns=True)
        .groupBy("month")
        .agg(*(F.max(name).alias(name) for name in metric_columns))
        .join(detail_counts, "month", "left")
        .fillna(0, ["details_logged"])
    )
    return audit.select(year_month("month").alias("year_month"), *audit.columns[1:])


def resume_interrupted_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Simulate an interrupted timesheet load, restart it, and audit the store by month.

    The load stops at the worst-case point: after appending entries but before writing any logs.
    The restart is a normal load of the staged batches, given only the store's directory.
    """
    store = _stage_archive(open_tables(spark, data_dir), [TIMESHEETS], store_dir)
    store.table(TIMESHEETS.table).publish(prepare_load(store, [TIMESHEETS]))

    reopened_store = Store.open(spark, store.root)
    load_staged(reopened_store, [TIMESHEETS])
    return work_audit(reopened_store)
