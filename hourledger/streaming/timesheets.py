"""Streaming jobs that consume the raw timesheet feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from hourledger.feeds import TIMESHEETS
from hourledger.operators.keys import ARRIVAL_ORDER
from hourledger.plans.ingest.loader import (
    BATCH_KEY,
    load_staged,
    get_batch_outcomes,
    stage,
)
from hourledger.plans.ingest.rows import get_complete_timesheets
from hourledger.plans.ingest.working_copy import get_required_tables
from hourledger.sources.store import Snapshot, Store
from hourledger.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream
from hourledger.streaming.totals import upsert_stream


def stream_ingest_timesheets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate and load timesheet batches as they arrive, and return the inserted entries.

    A batch must be listed in `batches` before it arrives, and must arrive atomically as one file or
    directory. A micro-batch only identifies which batches have arrived. Each is then staged from
    all its files, including those deferred by the rate limit in `pace`. A listed batch that is
    still missing when a later one arrives has no rows and is rejected as empty. The loader skips
    batches it has already logged, so each is loaded exactly once across restarts.
    """
    source = Snapshot(spark, data_dir)
    feed, batch_id = TIMESHEETS, col("batch_id")
    store = Store.create(spark, store_dir).copy_missing(
        source, *get_required_tables([feed])
    )

    def load_pending_batches(micro_batch_df: DataFrame, _epoch_id: int) -> None:
        max_id = micro_batch_df.agg(F.max("batch_id")).first()[0]
        logged_df = get_batch_outcomes(store).filter(col("feed") == feed.name)
        pending_df = (
            source.batches()
            .filter(batch_id <= max_id)
            .join(logged_df, BATCH_KEY, "left_anti")
        )
        min_id = pending_df.agg(F.min("batch_id")).first()[0]
        if min_id is None:
            return
        # The range filter is pushed down, so the scan skips other batches using file statistics.
        stage(
            store,
            pending_df,
            {feed: source.feed(feed).filter(batch_id.between(min_id, max_id))},
        )
        load_staged(store, [feed])

    run_stream(
        read_stream(source, feed.archive, pace),
        store,
        "ingest_timesheets",
        load_pending_batches,
        pace,
    )
    loaded_df = store.table(feed.table).read().filter(isnotnull("batch_id"))
    return loaded_df.select(*feed.load_key, "hours_worked", "batch_id")


def stream_latest_timesheets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `latest_timesheets`: the latest record and submission count per employee and day.

    The latest record has the highest batch and row ID, so the result is independent of the order
    in which rows arrive.
    """
    key_cols = ["pesel", "work_date"]
    version = struct(*ARRIVAL_ORDER, "project_name", "hours_worked")
    latest_df = (
        get_complete_timesheets(
            read_stream(Snapshot(spark, data_dir), TIMESHEETS.archive, pace)
        )
        .groupBy(*key_cols)
        .agg(F.max(version).alias("latest"), count("*").alias("times_sent"))
        .select(*key_cols, "latest.*", "times_sent")
    )
    return upsert_stream(
        latest_df, Store.create(spark, store_dir), "latest_timesheets", pace
    )
