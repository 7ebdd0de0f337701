from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from hourledger.operators.numbering import max_or_zero
from hourledger.parallel import run_concurrently
from hourledger.plans.ingest.compaction import compact_and_report
from hourledger.schemas import LOG_TABLES, TYPED_TABLES
from hourledger.scratch import materialize, get_checkpoint_folder, short_lived
from hourledger.sources.literals import create_literal_df
from hourledger.sources.store import Snapshot, Store, open_tables
from hourledger.sources.table import Table, partition_by_month
from tests.helpers import to_multiset, read_snapshot

SCHEMA = {"day": "date", "value": "int"}
MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), SCHEMA, partition_by_month("day"))


def rows(table: Table, *values):
    return create_literal_df(table.spark, values, SCHEMA)


def test_appends_and_replacements(table):
    assert not table.exists() and not to_multiset(table.read())
    table.append(rows(table, (MARCH, 1), (APRIL, 2)))
    table.append(rows(table, (APRIL, 3), (MAY, 4)))
    original_df = table.read()
    table.replace_partitions(rows(table, (APRIL, 5)), also=["202405"])
    assert to_multiset(table.read()) == to_multiset([(MARCH, 1), (APRIL, 5)])
    assert to_multiset(table.read(["202403"])) == to_multiset([(MARCH, 1)])
    assert not to_multiset(table.read([]))
    assert original_df.count() == 4
    assert [folder.partition("/table/")[2] for folder in table.superseded()] == [
        "write=0000000001-append/year_month=202404",
        "write=0000000002-append",
    ]
    table.clear()
    assert table.exists() and not to_multiset(table.read())
    assert len(table.superseded()) == 3


def count_data_files(table: Table) -> Counter:
    """Count the Parquet files on disk per month partition, including superseded files."""
    return Counter(
        path.parent.name[-6:] for path in Path(table.path).rglob("*.parquet")
    )


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(table):
    table.append(rows(table, (MARCH, 0)))
    for value in range(6):
        table.append(
            rows(table, (APRIL, value), (APRIL, value), *[(MAY, value)] * (value < 2))
        )
    original_rows, (march_file,) = to_multiset(table.read()), Path(table.path).glob(
        "*/*202403/*.parquet"
    )
    target_bytes = 3 * march_file.stat().st_size

    table.compact(["value"], target_bytes)
    assert table.free_space() == []
    assert (
        count_data_files(table) == {"202403": 1, "202404": 2, "202405": 1}
        and march_file.exists()
    )
    compacted_files = sorted(table.read().inputFiles())
    table.compact(["value"], target_bytes)
    assert (
        to_multiset(table.read()) == original_rows
        and sorted(table.read().inputFiles()) == compacted_files
    )


def test_interrupted_compaction_leaves_table_unchanged(table, monkeypatch):
    for value in range(2):
        table.append(rows(table, (APRIL, value)))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_publish", lambda *_: None)
        table.compact()
    assert table.free_space() == [] and len(table.read().inputFiles()) == 2
    table.compact()
    assert to_multiset(table.read()) == to_multiset([(APRIL, 0), (APRIL, 1)])
    assert len(table.read().inputFiles()) == 1


def test_superseded_files_from_earlier_run_are_listed_but_not_deleted(table):
    table.append(rows(table, (MARCH, 1)))
    reopened = Table(table.spark, table.path, SCHEMA, table.partitions)
    reopened.replace(rows(table, (APRIL, 2)))
    reopened.replace_partitions(rows(table, (APRIL, 3)))
    assert len(reopened.free_space()) == 2
    assert count_data_files(table) == {"202403": 1, "202404": 2}
    assert to_multiset(table.read()) == to_multiset([(APRIL, 3)])


def test_failed_write_leaves_table_unchanged(table):
    table.replace(rows(table, (MARCH, 1)))
    value = when(col("id") < 3, 1).otherwise(raise_error("stop")).alias("value")
    failing_df = table.spark.range(4, numPartitions=4).select(
        lit(APRIL).alias("day"), value
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    table.append(rows(table, (MAY, 2)))
    assert to_multiset(table.read()) == to_multiset([(MARCH, 1), (MAY, 2)])


def test_upsert_writes_only_deltas_until_partition_is_compacted(table, monkeypatch):
    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(table.path).rglob("*.parquet")
        )

    table = replace(table, key=["day"], keep="value > 0")
    late_april = APRIL.replace(day=30)
    table.upsert(
        rows(table, (MARCH, 1), (APRIL, 2), (APRIL, 3), (late_april, 5), (MAY, 4))
    )
    expected = to_multiset([(MARCH, 1), (APRIL, 7), (late_april, 5)])
    for expected_disk_rows in (7, 9):
        table.upsert(rows(table, (APRIL, 7), (MAY, 0)))
        assert (
            to_multiset(table.read()) == expected
            and count_rows_on_disk() == expected_disk_rows
        )

    monkeypatch.setattr("hourledger.sources.table.MAX_FOLDERS_PER_MONTH", 3)
    table.upsert(rows(table, (APRIL, 7), (MAY, 0)))
    assert to_multiset(table.read()) == expected and len(table.read().inputFiles()) == 2

    table.upsert(rows(table, (APRIL, 0)))
    table.compact()
    assert to_multiset(table.read()) == to_multiset([(MARCH, 1), (late_april, 5)])


@pytest.mark.parametrize("last_values", [[], [None], [-20], [9, 30]])
def test_max_id_is_found_across_write_folders(table, last_values):
    table.append(rows(table, (MARCH, -3), (APRIL, -8)))
    table.append(rows(table, *((MAY, value) for value in last_values)))
    assert max_or_zero(table.newest_rows("value"), "value") == max(
        [-3, *filter(None, last_values)]
    )


def test_prepared_change_is_committed_before_next_write(spark, store):
    error_details_df = create_literal_df(
        spark, [(1, 1, "kept")], LOG_TABLES["error_details"]
    )
    store.table("error_details").clear()
    store.prepare({"error_details": error_details_df})
    assert open_tables(spark, store.root).read("error_details").isEmpty()
    Store.open(spark, store.root).compact()
    assert to_multiset(store.read("error_details")) == to_multiset(error_details_df)


def test_store_matches_source_snapshot(spark, store, awkward):
    source = open_tables(spark, awkward)
    store.copy_missing(source, "stored_work")
    reopened = open_tables(spark, store.root)
    assert isinstance(source, Snapshot) and isinstance(reopened, Store)
    for months in (None, [], ["150003", "202404"]):
        assert to_multiset(reopened.work(months)) == to_multiset(source.work(months))


def test_compaction_report_includes_row_checksums(spark, store, awkward):
    store.copy_missing(open_tables(spark, awkward), *TYPED_TABLES)
    tables = read_snapshot(awkward)
    expected = defaultdict(list)
    for name in TYPED_TABLES:
        store.table(name).append(store.table(name).read())
        for row in tables[name] * 2:
            partition = str(row.get("work_date", "all")).replace("-", "")[:6]
            expected[name, partition].append(
                crc32("|".join(map(str, row.values())).encode())
            )
    assert to_multiset(compact_and_report(store)) == to_multiset(
        [
            (*partition, len(checksums), sum(checksums), 2, 1)
            for partition, checksums in expected.items()
        ]
    )
    assert len(list(Path(store.root).rglob("*.parquet"))) == len(expected)


def test_opening_a_missing_store_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.open(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_checkpoint_folder(spark).removeprefix("file:") in path


def test_short_lived_deletes_only_files_materialized_in_its_scope(spark):
    def materialize_file() -> Path:
        (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        return Path(path.removeprefix("file:"))

    existing_path = materialize_file()
    with short_lived():
        scoped_paths = [
            materialize_file(),
            *run_concurrently(spark, materialize_file, materialize_file),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert existing_path.exists() and materialize_file().exists()
    assert not any(path.exists() for path in scoped_paths)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
