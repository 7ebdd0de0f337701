"""Rebuild the audit trail of archived deliveries without copying or modifying any typed table.

Each feed is validated independently against the given store, using the same rules as the loader.
Headers and their details are appended together, and the result is read back from the written logs.
No data is loaded, so the headers are marked as a dry run and the loader ignores them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hourledger.feeds import ALL_FEEDS, MASTER_FEEDS, TIMESHEETS, Feed
from hourledger.operators.joins import join_lookup
from hourledger.operators.keys import union_per_table
from hourledger.operators.numbering import max_or_zero
from hourledger.parallel import map_concurrently
from hourledger.plans.ingest.decision import ValidationResult, validate_batches
from hourledger.plans.ingest.loader import BATCH_KEY, get_batch_outcomes
from hourledger.schemas import DRY_RUN_CHANNEL
from hourledger.scratch import materialize, short_lived
from hourledger.sources.store import Store, Tables, open_tables

_HEADER_COLUMNS = (
    "batch_id",
    "log_id",
    "description",
    "logged_at",
    "username",
    "hostname",
)


@short_lived()
def _write_logs(
    source: Tables,
    feeds: Sequence[Feed],
    store_dir: str | None,
    logs_of: Callable[[ValidationResult], dict[str, DataFrame]],
) -> Store:
    store = Store.create(source.spark, store_dir)
    history = get_batch_outcomes(store)
    last_log_id = max_or_zero(history, "log_id")
    dry_run_batches = source.batches().withColumn("channel", lit(DRY_RUN_CHANNEL))

    def build_feed_logs(feed: Feed) -> dict[str, DataFrame]:
        logged = history.filter(col("feed") == feed.name)
        rows = source.feed(feed)
        batches = dry_run_batches.join(logged, BATCH_KEY, "left_anti")
        return logs_of(
            validate_batches(feed, rows, batches, source.read, last_log_id=last_log_id)
        )

    store.append_all(
        union_per_table(map_concurrently(source.spark, build_feed_logs, feeds))
    )
    return store


def with_headers(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner join log details to `headers` on `log_id`."""
    return join_lookup(details, headers, ["log_id"], spread_by=["row_id", "detail"])


def _filter_dry_run_headers(headers: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    is_selected_feed = col("feed").isin(*(feed.name for feed in feeds))
    return headers.filter(is_selected_feed & (col("channel") == DRY_RUN_CHANNEL))


def _log_errors(
    source: Tables, feeds: Sequence[Feed], store_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Log the rejected batches of `feeds` and return the headers and the details joined to them."""
    store = _write_logs(source, feeds, store_dir, ValidationResult.error_logs)
    headers = _filter_dry_run_headers(store.read("error_log"), feeds)
    return headers, with_headers(store.read("error_details"), headers)


def _log_loads(source: Tables, store_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Log all accepted batches and return the headers and the details joined to them."""

    def build_load_logs(result: ValidationResult) -> dict[str, DataFrame]:
        return result.load_logs(materialize(result.new_rows(source)))

    store = _write_logs(source, ALL_FEEDS, store_dir, build_load_logs)
    headers = _filter_dry_run_headers(store.read("load_log"), ALL_FEEDS)
    return headers, with_headers(store.read("load_details"), headers)


def master_error_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the reason, time, user and host of each rejected client, project or employee batch."""
    headers, _ = _log_errors(open_tables(spark, data_dir), MASTER_FEEDS, store_dir)
    return headers.select("feed", *_HEADER_COLUMNS)


def master_error_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the clients, projects or employees that caused each master data batch rejection."""
    _, details = _log_errors(open_tables(spark, data_dir), MASTER_FEEDS, store_dir)
    return details.select("feed", "batch_id", "failed_rule", "detail")


def timesheet_error_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the reason, time, user and host of each rejected timesheet batch."""
    headers, _ = _log_errors(open_tables(spark, data_dir), [TIMESHEETS], store_dir)
    return headers.select(*_HEADER_COLUMNS)


def timesheet_error_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the employees, days, projects, hours or columns that caused timesheet rejections."""
    _, details = _log_errors(open_tables(spark, data_dir), [TIMESHEETS], store_dir)
    return details.select("batch_id", "failed_rule", "detail")


def load_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each feed's accepted batches with the number of names, employees or days added."""
    headers, _ = _log_loads(open_tables(spark, data_dir), store_dir)
    return headers.select("feed", *_HEADER_COLUMNS)


def load_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return a lineage record for each row a load appends, linking it to its source batch."""
    _, details = _log_loads(open_tables(spark, data_dir), store_dir)
    return details.select("feed", "row_id", "batch_id", "detail")
