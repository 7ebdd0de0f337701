"""Compact a store and report row counts, checksums and file counts for verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    crc32,
    expr,
    input_file_name,
    lit,
)

from hourledger.operators.keys import union_all
from hourledger.schemas import TYPED_TABLES
from hourledger.scratch import materialize
from hourledger.sources.store import Store
from hourledger.sources.table import TARGET_FILE_BYTES

_SECTION_KEY = ["table_name", "section"]


def compute_section_checksums(store: Store) -> DataFrame:
    """Return `row_count`, `checksum` and `files` for each section of the typed tables.

    A section is a monthly partition of timesheet entries, or the whole of any other typed table.
    The checksum sums the CRC-32 of each row's columns, cast to strings and joined with `|`, so it
    is independent of row order and partitioning.
    """

    def compute_table_checksums(name: str) -> DataFrame:
        df = store.read(name)
        row_text = concat_ws(
            "|", *(col(column).cast("string") for column in df.columns)
        )
        section = expr(store.table(name).partitions.get("year_month", "'all'"))
        return (
            df.select(section.alias("section"), crc32(row_text).alias("crc"))
            .withColumn("file", input_file_name())
            .groupBy(lit(name).alias("table_name"), "section")
            .agg(
                count("*").alias("row_count"),
                F.sum(col("crc").cast("decimal(28,0)")).alias("checksum"),
                count_distinct("file").alias("files"),
            )
        )

    return union_all(map(compute_table_checksums, TYPED_TABLES))


def compact_and_report(store: Store, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the store and return its section checksums with `files_before` and `files_after`."""
    before = compute_section_checksums(store).selectExpr(
        *_SECTION_KEY, "files AS files_before"
    )
    before = materialize(before)
    store.compact(file_bytes)
    return (
        compute_section_checksums(store)
        .join(before, _SECTION_KEY)
        .selectExpr(
            *_SECTION_KEY,
            "row_count",
            "checksum",
            "files_before",
            "files AS files_after",
        )
    )
