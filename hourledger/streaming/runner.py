"""Helpers for reading tables as streams and writing streams to the store."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hourledger.schemas import SNAPSHOT_TABLES, to_ddl
from hourledger.scratch import short_lived
from hourledger.sources.store import Snapshot, Store

# Late data is never dropped, so there is no watermark and state is unbounded. Keep it off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_step: Maximum number of files per micro-batch. Defaults to all new files.
        keep_running_every: Processing-time interval at which to poll for files, e.g. '1 minute'.
            By default the query stops after processing all available files.
    """

    files_per_step: int | None = None
    keep_running_every: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    source: Snapshot, name: str, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Read a table's existing and new files as a stream, using its declared schema."""
    reader = source.spark.readStream.schema(to_ddl(SNAPSHOT_TABLES[name]))
    reader = reader.options(**source.read_options(name))
    if trigger.files_per_step:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_step)
    # A plain path must be a directory, whereas a glob pattern also matches a single file.
    return reader.parquet(source.path(f"{{{name}}}"))


def run_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Pace = AVAILABLE_NOW,
) -> None:
    """Pass each micro-batch's new or updated rows to `process_batch`, checkpointing in the store.

    The last micro-batch is replayed after a failure, so `process_batch` must be idempotent. Its
    scratch data is deleted after each micro-batch so it does not accumulate while the query runs.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .foreachBatch(short_lived()(process_batch))
    )
    if trigger.keep_running_every:
        writer = writer.trigger(processingTime=trigger.keep_running_every)
    else:
        writer = writer.trigger(availableNow=True)
    with _state_defaults(store.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies on start."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
