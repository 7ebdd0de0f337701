"""A Parquet table with atomic writes.

Spark's `append` and `overwrite` modes leave a partially written table when a job fails. Here each
change is a regular Spark write to a new numbered folder, which becomes visible only once it is
published with an empty marker file:

    invoices/write=0000000001-replace/year_month=202403/...
    invoices/write=0000000002-partitions/year_month=202404/...

Writes never modify earlier folders, so a DataFrame is a snapshot of the table at read time and a
table can safely be overwritten from its own data. A single writer at a time is assumed.
"""

from __future__ import annotations

import dataclasses
import posixpath
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank

from hourledger.parallel import map_concurrently
from hourledger.schemas import LOWEST_ID, Schema, to_ddl
from hourledger.scratch import FolderTracker
from hourledger.sources import files
from hourledger.sources.literals import create_empty_df

_PUBLISHED_MARKER = "_PUBLISHED"
_APPEND = "append"
_REPLACE = "replace"
_REPLACE_PARTITIONS = "partitions"

# A month is compacted into one folder once upserts push its folder count above this threshold.
MAX_FOLDERS_PER_MONTH = 32

# Target file size for compaction.
TARGET_FILE_BYTES = 128 << 20


def partition_by_month(date_col: str) -> dict[str, str]:
    """Return a partition spec for the yyyyMM month of a date column."""
    return {
        "year_month": f"lpad(string(year({date_col}) * 100 + month({date_col})), 6, '0')"
    }


@dataclass(frozen=True)
class Table:
    """A table stored at `path`. It reads as empty until the first write.

    `partitions` maps each partition column to a SQL expression yielding a non-empty string.
    A month-partitioned table may have a `key`, which must determine the month. Reads then return
    only the rows from the latest write for each key, filtered by the SQL predicate `keep`.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partitions: Mapping[str, str] = field(default_factory=dict)
    key: Sequence[str] = ()
    keep: str = "true"
    own_folders: FolderTracker = field(default_factory=FolderTracker)

    def exists(self) -> bool:
        """Return whether the table has a published write, even an empty one."""
        return bool(self._published())

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows, scanning only the yyyyMM partitions in `months` if given."""
        return self._latest(self._live_folders(), months)

    def newest_rows(self, id_column: str) -> DataFrame:
        """Return a subset of rows that includes the one with the highest ID.

        IDs mostly increase across folders, so the last folder's maximum is a lower bound that
        lets the scan skip nearly all of the table using Parquet statistics.
        """
        folders = self._live_folders()
        if len(folders) <= 1:
            return self._scan(folders)
        top = (
            self._scan(folders[-1:])
            .select(id_column)
            .dropna()
            .orderBy(desc(id_column))
            .first()
        )
        return self._scan(folders).filter(
            col(id_column) >= (top[0] if top else LOWEST_ID)
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._publish(self._write(self._clustered(df), _APPEND))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._publish(self._write(self._clustered(df), _REPLACE))

    def clear(self) -> None:
        """Truncate the table."""
        self._publish(self._next_folder(_REPLACE))

    def replace_partitions(
        self,
        df: DataFrame,
        also: Iterable[str] | DataFrame = (),
        label: str | None = None,
    ) -> None:
        """Overwrite the partitions in `df`, plus those in `also` even if that leaves them empty.

        `also` holds values of the single partition column, or is a DataFrame with the partition
        source columns. If `label` is given, the write stays invisible until `publish(label)`.
        """
        suffix = f"{_REPLACE_PARTITIONS}-{label}" if label else _REPLACE_PARTITIONS
        folder = self._write(self._clustered(df), suffix)
        if isinstance(also, DataFrame):
            extra_partitions = (
                also.selectExpr(*self.partitions.values()).distinct().collect()
            )
        else:
            extra_partitions = zip(also)
        for values in extra_partitions:
            partition = dict(zip(self.partitions, values, strict=True))
            files.make_folder(
                self.spark, files.partition_folder(self.spark, folder, partition)
            )
        if not label:
            self._publish(folder)

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Upsert `changes`, replacing all rows with a matching `key`, and return the written rows.

        Only the changes are written until a month needs compaction. A row that fails `keep` is a
        tombstone that deletes its key. The operation is idempotent.
        """
        write_path = self._write(self._clustered(changes), _APPEND)
        self._publish(write_path)
        counts = Counter(map(_parse_partition_month, self._live_folders()))
        if fragmented := [
            month for month, n in counts.items() if n > MAX_FOLDERS_PER_MONTH
        ]:
            self.replace_partitions(self.read(fragmented), fragmented)
        return self._scan([write_path])

    def prepare_append(
        self, df: DataFrame, label: str, extra_schema: Schema | None = None
    ) -> DataFrame:
        """Prepare an append that takes effect on `publish(label)`, and return the written rows.

        Columns in `extra_schema` are also written and returned, but are not part of the table.
        """
        extended = dataclasses.replace(
            self, schema={**self.schema, **(extra_schema or {})}
        )
        return extended._scan(
            [self._write(extended._clustered(df), f"{_APPEND}-{label}")]
        )

    def prepare_replace(self, df: DataFrame, label: str) -> None:
        """Prepare a full overwrite that takes effect on `publish(label)`."""
        self._write(self._clustered(df), f"{_REPLACE}-{label}")

    def publish(self, label: str) -> None:
        """Publish any writes prepared under `label`. The operation is idempotent."""
        for folder in files.glob(self.spark, f"{self.path}/write=*-{label}"):
            self._publish(folder)

    def compact(
        self, sort_keys: Sequence[str] = (), file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Atomically compact all partitions that have more files than their size requires.

        Partitions unchanged since their last compaction to this target size are skipped.
        """
        suffix = f"{_REPLACE_PARTITIONS}-compacted{file_bytes}"
        folders, target_counts = defaultdict(list), {}
        for folder in self._live_folders():
            folders[self._partition_of(folder)].append(folder)
        for partition, paths in folders.items():
            counts, sizes = zip(
                *(files.get_folder_stats(self.spark, folder) for folder in paths),
                strict=True,
            )
            target_count = max(1, round(sum(sizes) / file_bytes))
            if target_count < sum(counts) and not paths[-1].endswith(
                suffix + partition
            ):
                target_counts[partition] = target_count
        if not target_counts:
            return
        write_path = self._next_folder(suffix)

        def compact_partition(partition: str) -> None:
            df = self._latest(folders[partition])
            num_files = target_counts[partition]
            if sort_keys:
                df = df.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
                    *sort_keys
                )
            else:
                df = df.repartition(num_files)
            df.drop(*self.partitions).write.mode("append").parquet(
                write_path + partition
            )

        map_concurrently(self.spark, compact_partition, target_counts)
        self._publish(write_path)

    def superseded(self) -> list[str]:
        """Return the folders with no live data, in the order they must be deleted."""
        live, obsolete = set(self._live_folders()), []
        for write_path in self._published()[:-1]:
            folders = set(self._data_folders(write_path))
            obsolete += sorted(folders - live) if folders & live else [write_path]
        return obsolete

    def free_space(self) -> list[str]:
        """Delete the leading superseded folders written by this run and return the rest.

        DataFrames read from the table before its last change must not be reused.
        """
        return self.own_folders.remove_leading(self.spark, self.superseded())

    def _latest(
        self, folders: Sequence[str], months: Sequence[str] | None = None
    ) -> DataFrame:
        """Read `folders`, keeping the latest rows for each key and dropping tombstones."""
        if not self.key:
            return self._scan(folders, months)
        counts = Counter(map(_parse_partition_month, folders))
        df = self._scan(
            [
                folder
                for folder in folders
                if counts[_parse_partition_month(folder)] == 1
            ],
            months,
        )
        if to_merge := [
            folder for folder in folders if counts[_parse_partition_month(folder)] > 1
        ]:
            version_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(desc("write"))
            )
            versions = self._scan(to_merge, months, "write").withColumn(
                "age", version_rank
            )
            df = df.union(versions.filter("age = 1").select(*self.schema))
        return df.filter(self.keep)

    def _scan(
        self,
        folders: Sequence[str],
        months: Sequence[str] | None = None,
        *path_columns: str,
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        schema = {
            **dict.fromkeys([*path_columns, *self.partitions], "string"),
            **self.schema,
        }
        df = (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", self.path)
            .parquet(*folders)
        )
        if months is not None:
            df = df.filter(col("year_month").isin(*months))
        return df.selectExpr(*self.schema, *path_columns)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema and rebalance it by partition to avoid many small files."""
        df = self._conform(df)
        return df.hint("rebalance", *self.partitions) if self.partitions else df

    def _conform(self, df: DataFrame) -> DataFrame:
        columns = {
            name: f"CAST({name} AS {dtype})" for name, dtype in self.schema.items()
        }
        return df.selectExpr(
            *(
                f"{expr} AS {name}"
                for name, expr in {**columns, **self.partitions}.items()
            )
        )

    def _write(self, df: DataFrame, suffix: str) -> str:
        folder = self._next_folder(suffix)
        df.write.mode("append").partitionBy(*self.partitions).parquet(folder)
        return folder

    def _next_folder(self, suffix: str) -> str:
        write_paths = files.glob(self.spark, f"{self.path}/write=*")
        version = int(_split_folder_name(write_paths[-1])[0]) + 1 if write_paths else 1
        return self.own_folders.make(
            self.spark, f"{self.path}/write={version:010d}-{suffix}"
        )

    def _publish(self, folder: str) -> None:
        files.touch(self.spark, f"{folder}/{_PUBLISHED_MARKER}")

    def _published(self) -> list[str]:
        markers = files.glob(self.spark, f"{self.path}/write=*/{_PUBLISHED_MARKER}")
        return [posixpath.dirname(marker) for marker in markers]

    def _data_folders(self, write_path: str) -> list[str]:
        pattern = "".join(f"/{column}=*" for column in self.partitions)
        return files.glob(self.spark, write_path + pattern) if pattern else [write_path]

    def _partition_of(self, folder: str) -> str:
        """Return a data folder's partition subpath, which is empty for an unpartitioned table."""
        return folder.removeprefix(folder.rsplit("/", len(self.partitions))[0])

    def _live_folders(self) -> list[str]:
        """Return the data folders not superseded by a later write, oldest first."""
        live, replaced = [], set()
        for write_path in reversed(self._published()):
            mode = _split_folder_name(write_path)[1]
            partitions = set(map(self._partition_of, self._data_folders(write_path)))
            live += [write_path + partition for partition in partitions - replaced]
            if mode == _REPLACE:
                break
            if mode == _REPLACE_PARTITIONS:
                replaced |= partitions
        return sorted(live)


def _parse_partition_month(folder: str) -> str:
    return folder.rpartition("=")[2]


def _split_folder_name(folder: str) -> list[str]:
    """Split a write folder's name into its version, write mode and optional label."""
    return posixpath.basename(folder).removeprefix("write=").split("-")
