"""Read multiline CSV files of any size in parallel.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell
whether it is inside a quoted field. This module splits the file into chunks on line boundaries and
parses each chunk for both starting quote states. Chaining the results, one small row per chunk,
resolves the actual state. Only the few records that span chunks are then shuffled for reassembly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    first,
    get,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
)

from hourledger.functions.csv_text import records
from hourledger.scratch import materialize

_CHUNK_BYTES = 1 << 19
_CHUNK = "file_path string, file_size bigint, file_block_start bigint, chunk bigint, text binary"

# Small row groups limit the size of each batch of chunks a reader loads.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_BYTE_ORDER_MARK_BYTES = 3


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the files at `paths` as lines of text, recursing into folders."""
    return spark.read.schema("text string").text(
        paths, lineSep="\n", recursiveFileLookup=True
    )


def read_chunks(
    lines: DataFrame, separator: Column, annotate: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Group `read_lines` output into chunks; return them and their layout, extended by `annotate`.

    The layout has one row per `chunk` with its `file_path`, an `is_last` flag for the file's final
    chunk, and the file's `header`, which is null until the first non-empty line.
    """
    chunks = materialize(_build_chunks(lines, separator), options=_SMALL_ROW_GROUPS)
    return chunks.select("chunk", "text"), materialize(
        annotate(_compute_chunk_layout(chunks))
    )


def extract_records(
    chunks: DataFrame, layout: DataFrame, separator: Column, file_columns: Sequence[str]
) -> DataFrame:
    """Return each `record` in the chunks listed in `layout`, with its `record_no` (header is 0).

    `file_columns` are the layout columns to keep. They must be constant within a file and together
    identify it uniquely.
    """
    joined = chunks.join(layout, "chunk")

    # Prepend a quote to parse a chunk that starts inside a quoted field, then strip it afterwards.
    quote = when(col("starts_inside"), '"').otherwise("")
    text, piece = col("text"), col("piece")
    raw_text = when(col("lacks_line_end"), left(text, length(text) - 1)).otherwise(text)
    is_continuation = col("starts_inside") & (col("place") == 0)
    is_incomplete = col("ends_inside") & (col("place") == col("pieces") - 1)

    def explode_chunks(df: DataFrame) -> DataFrame:
        pieces = posexplode(records(concat(quote, raw_text), separator)).alias(
            "place", "piece"
        )
        return df.select("*", pieces).select(
            *file_columns,
            (col("first_record_no") + col("place")).alias("record_no"),
            when(is_continuation, substr(piece, lit(2))).otherwise(piece).alias("text"),
            (is_continuation | is_incomplete).alias("is_part"),
            "chunk_no",
        )

    record_key = (*file_columns, "record_no")
    parts = sort_array(collect_list(struct("chunk_no", "text")))["text"]
    fragments = explode_chunks(joined.filter("starts_inside OR ends_inside")).filter(
        "is_part"
    )
    reassembled = fragments.groupBy(*record_key).agg(
        array_join(parts, "").alias("record")
    )
    return reassembled.union(
        explode_chunks(joined).filter("NOT is_part").select(*record_key, "text")
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines of a file block into chunks with their first line's metadata."""
    for batch in batches:
        size_buckets = (
            np.cumsum(np.asarray(pc.binary_length(batch["text"]))) // _CHUNK_BYTES
        )
        file_indices = batch["file_path"].dictionary_encode().indices
        keys = np.column_stack([size_buckets, file_indices, batch["file_block_start"]])
        boundaries = [
            0,
            *np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1,
            len(batch),
        ]
        for start, end in pairwise(boundaries):
            text = b"\n".join(
                [*batch["text"][start:end].to_numpy(zero_copy_only=False), b""]
            )
            yield batch.slice(start, 1).drop_columns("text").append_column(
                "text", pa.array([text])
            )


def _build_chunks(lines: DataFrame, separator: Column) -> DataFrame:
    """Build each chunk's `text` and its parse results when starting `outside` or `inside` quotes."""
    text = col("text")

    def summarize_parse(records_col: str) -> Column:
        # Only a record with an unclosed quote can include the chunk's trailing newline.
        is_open = try_element_at(records_col, lit(-1)).endswith("\n").eqNullSafe(True)
        return struct(
            size(records_col).alias("pieces"), is_open.cast("int").alias("open")
        )

    metadata = (
        f"_metadata.{name}" for name in ("file_path", "file_size", "file_block_start")
    )
    return (
        lines.select(
            *metadata, monotonically_increasing_id().alias("chunk"), text.cast("binary")
        )
        .mapInArrow(_join_lines, _CHUNK)
        .withColumn("bytes", octet_length(text))
        .withColumn("text", make_valid_utf8(text.cast("string")))
        .withColumn("outside", records(text, separator))
        .withColumn("inside", records(concat(lit('"'), text), separator))
        .withColumn("first_record", get("outside", 0))
        .withColumns(
            {"outside": summarize_parse("outside"), "inside": summarize_parse("inside")}
        )
    )


def _compute_chunk_layout(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's starting and ending quote state and its record offset in the file."""
    file_window = Window.partitionBy("file_path")
    ordered_window = file_window.orderBy("file_block_start", "chunk")
    cumulative = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    # A chunk either resets the quote state to a fixed value, preserves it, or toggles it.
    outside = col("outside.open")
    inside = col("inside.open")
    reset = when(outside == inside, outside - col("flips"))
    state = coalesce(last(reset, ignorenulls=True).over(cumulative), lit(0)) + col(
        "flips"
    )

    # A newline was appended to every line, adding an extra byte if the file did not end with one.
    extra_bytes = F.sum("bytes").over(file_window) - col("file_size")
    is_last = lead("chunk").over(ordered_window).isNull()

    starts_inside = col("starts_inside")
    records_started = col("pieces") - starts_inside.cast("int")
    return (
        chunks.drop("text")
        .withColumn("flips", count_if(outside > inside).over(cumulative))
        .withColumn("ends_inside", pmod(state, lit(2)) == 1)
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(ordered_window)
        )
        .withColumn("pieces", expr("if(starts_inside, inside.pieces, outside.pieces)"))
        .select(
            "chunk",
            "file_path",
            is_last.alias("is_last"),
            "starts_inside",
            "ends_inside",
            "pieces",
            row_number().over(ordered_window).alias("chunk_no"),
            (F.sum(records_started).over(cumulative) - col("pieces")).alias(
                "first_record_no"
            ),
            first("first_record", ignorenulls=True).over(cumulative).alias("header"),
            (is_last & extra_bytes.isin(1, 1 - _BYTE_ORDER_MARK_BYTES)).alias(
                "lacks_line_end"
            ),
        )
    )
