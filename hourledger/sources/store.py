"""Table collections: a read-only snapshot and the store that jobs write to."""

from __future__ import annotations

import posixpath
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from hourledger.feeds import ALL_FEEDS, Feed
from hourledger.functions.dates import in_months
from hourledger.operators.numbering import with_new_ids
from hourledger.parallel import map_concurrently
from hourledger.schemas import (
    DELIVERED,
    LOG_TABLES,
    LINEAGE_SCHEMA,
    SNAPSHOT_TABLES,
    STORE_TABLES,
    TYPED_TABLES,
    to_ddl,
    feed_schema,
)
from hourledger.scratch import FolderTracker, new_scratch_path
from hourledger.sizing import get_sized_session
from hourledger.sources import files
from hourledger.sources.table import TARGET_FILE_BYTES, Table, partition_by_month

_BY_MONTH = {"year_month": "year_month"}
_BY_MONTH_WORKED = partition_by_month("work_date")

PARTITIONS = {
    "stored_work": _BY_MONTH_WORKED,
    "pay_lines": _BY_MONTH,
    "report_lines": {
        "report": "concat(url_encode(report_type), '_report')",
        **_BY_MONTH,
    },
    "invoices": _BY_MONTH,
    "itemised_invoices": _BY_MONTH,
    "upload_defects": {"file_name": "file_name"},
    "file_defects": {"file_name": "file_name"},
    "latest_timesheets": _BY_MONTH_WORKED,
    "client_accruals": _BY_MONTH,
    "daily_hours_alerts": partition_by_month("week_start"),
    "weekly_member_hours": partition_by_month("week_start"),
    "weekly_project_hours": partition_by_month("week_start"),
}

# Streaming upsert targets: key columns and an optional predicate that filters out tombstones.
_UPSERT_KEYS = {
    "latest_timesheets": (("pesel", "work_date"),),
    "client_accruals": (("year_month", "client_id"),),
    "daily_hours_alerts": (("employee_id", "week_start"), "work_date IS NOT NULL"),
    "weekly_member_hours": (("project_id", "week_start", "employee_id"),),
    "weekly_project_hours": (("project_id", "week_start"),),
}

_STORE_MARKER = "_STORE"


class Tables(ABC):
    """Read interface for the tables under a root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the named table."""

    @abstractmethod
    def batches(self) -> DataFrame:
        """Return one row per delivery with its arrival time, month, sender and source."""

    @abstractmethod
    def feed(self, feed: Feed) -> DataFrame:
        """Read the feed's raw rows for the deliveries in `batches()`."""

    @abstractmethod
    def work(self, months: Sequence[str] | None = None) -> DataFrame:
        """Read timesheet entries, pruning the scan to `months` (yyyyMM) if given."""

    def sized_for(self, df: DataFrame) -> Tables:
        """Return the same tables in a session tuned to process `df` in small partitions."""
        return type(self)(get_sized_session(df), self.root)

    def clients(self) -> DataFrame:
        """Read the stored clients."""
        return self.read("stored_clients")

    def projects(self) -> DataFrame:
        """Read the stored projects."""
        return self.read("stored_projects")

    def employees(self) -> DataFrame:
        """Read the stored employees."""
        return self.read("stored_employees")


class Snapshot(Tables):
    """A folder with one Parquet file or folder per table, named `<table>.parquet`."""

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}.parquet"

    def read_options(self, name: str) -> dict[str, bool]:
        """Return options to read unpartitioned tables recursively, or Spark skips subfolders."""
        return {
            "recursiveFileLookup": not files.glob(self.spark, f"{self.path(name)}/*=*")
        }

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(SNAPSHOT_TABLES[name]))
        return reader.options(**self.read_options(name)).parquet(self.path(name))

    def batches(self) -> DataFrame:
        return self.read("batches").withColumn("channel", lit(DELIVERED))

    def feed(self, feed: Feed) -> DataFrame:
        return self.read(feed.archive)

    def work(self, months: Sequence[str] | None = None) -> DataFrame:
        entries = self.read("stored_work")
        return (
            entries
            if months is None
            else entries.filter(in_months("work_date", months))
        )


class Store(Tables):
    """Staging, typed, log and result tables. `batches` and `feed` read the latest staged data.

    A load appends to several tables in one transaction: it writes the data unpublished, commits
    by adding a journal entry, and only then publishes. A failure before the commit leaves the
    tables unchanged; after it, the next `create` or `open` call rolls the transaction forward.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._own_folders = FolderTracker()

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> Store:
        """Open or create the store at `root`, by default a new path in the shared scratch folder."""
        store = cls(spark, root or new_scratch_path(spark, "store"))
        files.touch(spark, f"{store.root}/{_STORE_MARKER}")
        store.finish_prepared()
        return store

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Store:
        """Open the store at `root`. A mistyped path raises rather than creating an empty store."""
        if not files.exists(spark, f"{root}/{_STORE_MARKER}"):
            raise FileNotFoundError(f"There is no store at {root}.")
        return cls.create(spark, root)

    def table(self, name: str) -> Table:
        """Return the named table, for writing or for reading with lineage columns."""
        spec = (
            STORE_TABLES[name],
            PARTITIONS.get(name, {}),
            *_UPSERT_KEYS.get(name, ()),
        )
        return Table(
            self.spark, f"{self.root}/{name}", *spec, own_folders=self._own_folders
        )

    def read(self, name: str) -> DataFrame:
        df = self.table(name).read()
        return df.drop(*LINEAGE_SCHEMA) if name in TYPED_TABLES else df

    def batches(self) -> DataFrame:
        return self.read("staged_batches")

    def feed(self, feed: Feed) -> DataFrame:
        return (
            self.read(feed.staging).filter(isnull("defect")).select(*feed_schema(feed))
        )

    def work(self, months: Sequence[str] | None = None) -> DataFrame:
        return self.table("stored_work").read(months).drop(*LINEAGE_SCHEMA)

    def with_ids(
        self, feed: Feed, new_rows: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Assign the next IDs of the feed's table to `new_rows`, ascending by `order`."""
        return with_new_ids(
            new_rows, self.table(feed.table).newest_rows(feed.id), feed.id, order
        )

    def adopt(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with external data, setting the lineage columns to null."""
        self.table(name).replace(
            df.withColumns(dict.fromkeys(LINEAGE_SCHEMA, lit(None)))
        )

    def copy_missing(self, source: Tables, *names: str) -> Store:
        """Copy from `source` each of the named tables that this store does not have yet."""

        def copy(name: str) -> None:
            self.adopt(name, source.sized_for(source.read(name)).read(name))

        map_concurrently(
            self.spark, copy, {name for name in names if not self.table(name).exists()}
        )
        return self

    def new_label(self) -> str:
        """Generate a unique label identifying the writes of a multi-table transaction."""
        return uuid.uuid4().hex

    def prepare_appends(self, appends: Mapping[str, DataFrame], label: str) -> None:
        """Write a transaction's appends to several tables without publishing them."""
        map_concurrently(
            self.spark,
            lambda name: self.table(name).prepare_append(appends[name], label),
            appends,
        )

    def seal(self, label: str) -> str:
        """Commit a fully prepared transaction to the journal and return its label."""
        files.touch(self.spark, self._journal(f"ready/{label}"))
        return label

    def prepare(
        self, appends: Mapping[str, DataFrame], label: str | None = None
    ) -> str:
        """Prepare and commit a multi-table append without publishing it, and return its label.

        If `label` is given, the commit includes the writes already prepared under it.
        """
        label = label or self.new_label()
        self.prepare_appends(appends, label)
        return self.seal(label)

    def finish_prepared(self) -> None:
        """Publish every committed transaction that is not yet fully published."""
        for label in self._labels("ready") - self._labels("done"):
            write_paths = files.glob(self.spark, f"{self.root}/*/*-{label}")
            names = [
                posixpath.basename(posixpath.dirname(path)) for path in write_paths
            ]
            for name in sorted(names, key=list(STORE_TABLES).index):
                self.table(name).publish(label)
            files.touch(self.spark, self._journal(f"done/{label}"))

    def append_all(self, appends: Mapping[str, DataFrame]) -> None:
        """Append to several tables in one transaction."""
        self.prepare(appends)
        self.finish_prepared()

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact the small files left by loads and streams to a target size of `file_bytes`.

        Typed tables are sorted by load key, which co-locates each person's entries so reports can
        pre-aggregate them before the first shuffle. Superseded folders written through this
        instance are deleted. Those from earlier runs may still have readers, so they are returned
        in a safe deletion order.
        """
        self.finish_prepared()
        sort_keys = dict.fromkeys([*LOG_TABLES, *_UPSERT_KEYS], ())
        sort_keys |= {feed.table: (*feed.load_key, feed.id) for feed in ALL_FEEDS}
        for name, order in sort_keys.items():
            self.table(name).compact(order, file_bytes)
        return [
            folder for name in STORE_TABLES for folder in self.table(name).free_space()
        ]

    def _journal(self, entry: str) -> str:
        return f"{self.root}/_journal/{entry}"

    def _labels(self, state: str) -> set[str]:
        return set(
            map(posixpath.basename, files.glob(self.spark, self._journal(f"{state}/*")))
        )


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open `folder` as a store if it has the store marker, otherwise as a snapshot."""
    is_store = files.exists(spark, f"{folder}/{_STORE_MARKER}")
    return Store(spark, folder) if is_store else Snapshot(spark, folder)
