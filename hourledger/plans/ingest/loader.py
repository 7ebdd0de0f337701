"""Stage, validate and atomically append deliveries, with an audit trail."""

from __future__ import annotations

import getpass
import socket
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from hourledger.feeds import ALL_FEEDS, MASTER_FEEDS, Feed
from hourledger.operators.keys import ARRIVAL_ORDER, union_per_table
from hourledger.operators.numbering import max_or_zero, interleaved_number
from hourledger.parallel import map_concurrently
from hourledger.plans.ingest.decision import ValidationResult, validate_batches
from hourledger.plans.ingest.policy import DEFAULT_POLICY, Policy
from hourledger.schemas import BATCH_SCHEMA, DELIVERED, STAGED_BATCH_SCHEMA, UPLOADED
from hourledger.scratch import short_lived
from hourledger.sources.deliveries import (
    COMMA_SEPARATED,
    CsvFormat,
    as_staging_rows,
    read_deliveries,
    read_delivery,
)
from hourledger.sources.literals import create_literal_df
from hourledger.sources.store import Store
from hourledger.sources.uploads import read_uploads

ACCEPTED, REJECTED = 0, 1

# The columns that identify a batch in a feed's logs.
BATCH_KEY = ["channel", "batch_id"]


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class DeliveryMetadata:
    """Metadata for a single delivery.

    Attributes:
        batch_id: Defaults to the next unused id. Batches that are already logged are skipped, so
            set it explicitly to make retries idempotent.
        received_at: The UTC timestamp used as the current time by validation rules and logs.
        work_month: The yyyyMM month the timesheets cover. Defaults to the month of `received_at`.
        username: The user who ran the load.
        hostname: The host the load was run from.
    """

    batch_id: int | None = None
    received_at: datetime = field(default_factory=_utc_now)
    work_month: str | None = None
    username: str = field(default_factory=getpass.getuser)
    hostname: str = field(default_factory=socket.gethostname)


def get_batch_outcomes(store: Store) -> DataFrame:
    """Union the load and error log headers: one row per feed and batch, with its `status`."""
    loads = store.read("load_log").withColumn("status", lit(ACCEPTED))
    errors = store.read("error_log").withColumn("status", lit(REJECTED))
    outcomes = loads.unionByName(errors, allowMissingColumns=True)
    return outcomes.fillna(0, ["rows_added", "hours_added", "rows_unmatched"])


def stage(store: Store, batches: DataFrame, incoming: Mapping[Feed, DataFrame]) -> None:
    """Overwrite the staged batches and the staging table of each incoming feed."""
    if "channel" not in batches.columns:
        batches = batches.withColumn("channel", lit(DELIVERED))
    staged = {
        feed.staging: as_staging_rows(rows, feed) for feed, rows in incoming.items()
    }
    staged["staged_batches"] = batches
    map_concurrently(
        store.spark, lambda name: store.table(name).replace(staged[name]), staged
    )


@short_lived()
def prepare_load(
    store: Store,
    feeds: Sequence[Feed],
    policy: Policy = DEFAULT_POLICY,
    retry: Sequence[str] = (),
) -> str:
    """Validate staged batches, write their new rows and logs uncommitted, and return the label.

    Feeds are processed in dependency order, and a batch stops at its first rejected feed. A feed
    sees rows added to upstream feeds by the same or earlier batches, but not by later ones.
    Reruns are idempotent: a batch that is already logged for a feed is skipped, unless all its
    log entries are rejections by rules in `retry`.
    """
    store.finish_prepared()
    history = get_batch_outcomes(store)
    label = store.new_label()
    last_log_id = max_or_zero(history, "log_id")
    results: dict[str, ValidationResult] = {}

    @cache
    def prepare_inserts(table: str) -> DataFrame:
        return _prepare_new_rows(results[table], store, label)

    def read_with_pending(table: str) -> DataFrame:
        if table in results:
            return store.read(table).unionByName(
                prepare_inserts(table), allowMissingColumns=True
            )
        return store.read(table)

    active_batches = store.batches()
    for feed in sorted(feeds, key=ALL_FEEDS.index):
        logged = history.filter(col("feed") == feed.name)
        processed = logged.filter(
            isnull("failed_rule") | ~col("failed_rule").isin(*retry)
        )
        unprocessed = active_batches.join(processed, BATCH_KEY, "left_anti")
        active_batches = active_batches.join(
            logged.filter(col("status") == ACCEPTED), BATCH_KEY, "left_semi"
        )
        if unprocessed.isEmpty():
            continue
        rows = store.read(feed.staging)
        result = validate_batches(
            feed, rows, unprocessed, read_with_pending, policy, last_log_id
        )
        active_batches = active_batches.unionByName(
            result.accepted.select(*STAGED_BATCH_SCHEMA)
        )
        results[feed.table] = result

    def build_load_logs(result: ValidationResult) -> dict[str, DataFrame]:
        return result.load_logs(prepare_inserts(result.feed.table))

    def prepare_logs(
        build_logs: Callable[[ValidationResult], dict[str, DataFrame]],
    ) -> None:
        store.prepare_appends(
            union_per_table(
                map_concurrently(store.spark, build_logs, results.values())
            ),
            label,
        )

    # Write the error logs concurrently with any new rows not already written for a downstream feed.
    map_concurrently(
        store.spark, prepare_logs, [build_load_logs, ValidationResult.error_logs]
    )
    return store.seal(label)


def _prepare_new_rows(result: ValidationResult, store: Store, label: str) -> DataFrame:
    """Assign unused ids to a feed's new rows, write them uncommitted, and return them."""
    feed, rows = result.feed, result.new_rows(store)
    table = store.table(feed.table)
    if feed in MASTER_FEEDS:
        # Lookups resolve a name to its lowest id, so these ids must increase in arrival order.
        rows = store.with_ids(feed, rows, ARRIVAL_ORDER)
    else:
        last_id = max_or_zero(table.newest_rows(feed.id), feed.id)
        rows = rows.withColumn(feed.id, interleaved_number(store.spark) + last_id)
    return table.prepare_append(rows, label, {"log_id": "bigint", "detail": "string"})


def load_staged(
    store: Store,
    feeds: Sequence[Feed],
    policy: Policy = DEFAULT_POLICY,
    retry: Sequence[str] = (),
) -> DataFrame:
    """Load the staged rows of `feeds` and return the log headers of the staged batches."""
    prepare_load(store, feeds, policy, retry)
    store.finish_prepared()
    outcomes = get_batch_outcomes(store).filter(
        col("feed").isin(*(feed.name for feed in feeds))
    )
    return outcomes.join(store.batches(), BATCH_KEY, "left_semi")


def ingest(
    store: Store,
    batches: DataFrame,
    incoming: Mapping[Feed, DataFrame],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Stage and load raw rows for any number of batches and feeds, and return their log headers."""
    stage(store, batches, incoming)
    return load_staged(store, list(incoming), policy)


@short_lived()
def load_directory(
    directory: str,
    store: Store,
    receipt: DeliveryMetadata | None = None,
    feeds: Sequence[Feed] = ALL_FEEDS,
    policy: Policy = DEFAULT_POLICY,
    csv_format: CsvFormat = COMMA_SEPARATED,
) -> int:
    """Load one delivery directory. Return 0 on success, or 1 if a feed was rejected.

    Feeds before the rejected one stay loaded and later ones are skipped. The error log records
    the rejection reason.
    """
    spark = store.spark
    receipt = receipt or DeliveryMetadata()
    if receipt.batch_id is None:
        store.finish_prepared()
        delivery_history = get_batch_outcomes(store).filter(col("channel") == DELIVERED)
        receipt = replace(
            receipt, batch_id=max_or_zero(delivery_history, "batch_id") + 1
        )
    batch = create_literal_df(spark, [astuple(receipt)], BATCH_SCHEMA)
    incoming = {
        feed: read_delivery(spark, directory, feed, receipt.batch_id, csv_format)
        for feed in feeds
    }
    return max_or_zero(ingest(store, batch, incoming, policy), "status")


@short_lived()
def load_deliveries(
    root: str,
    store: Store,
    batches: DataFrame,
    feeds: Sequence[Feed] = ALL_FEEDS,
    policy: Policy = DEFAULT_POLICY,
    csv_format: CsvFormat = COMMA_SEPARATED,
) -> DataFrame:
    """Backfill `batch_id=<n>` directories, as if calling `load_directory` on each in order."""
    incoming = {
        feed: read_deliveries(store.spark, root, feed, csv_format) for feed in feeds
    }
    return ingest(store, batches, incoming, policy)


def load_uploads(
    uploads: DataFrame,
    store: Store,
    feed: Feed,
    receipt: DeliveryMetadata | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load each of a feed's uploaded files as a batch, using its `file_id` as the `batch_id`."""
    receipt = receipt or DeliveryMetadata()
    batches = uploads.filter(col("file_name") == feed.file_name).select(
        col("file_id").alias("batch_id"),
        lit(receipt.received_at.isoformat()).cast("timestamp_ntz").alias("received_at"),
        lit(receipt.work_month).alias("work_month"),
        lit(receipt.username).alias("username"),
        lit(receipt.hostname).alias("hostname"),
        lit(UPLOADED).alias("channel"),
    )
    return ingest(store, batches, {feed: read_uploads(uploads, feed)}, policy)
