"""Read and write deliveries: directories of CSV files with headers, one file per feed.

A feed may also arrive as a folder of that name containing part files, each with its own header.
Multiple deliveries share one root, laid out as `batch_id=<n>/clients.csv` and so on.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    create_map,
    get,
    isnotnull,
    lit,
    regexp_replace,
    size,
    substring_index,
    transform,
    try_element_at,
    when,
)

from hourledger.feeds import Feed
from hourledger.functions.csv_text import SEPARATORS, fields, is_malformed_record
from hourledger.functions.text import empty_as_null
from hourledger.schemas import staging_schema
from hourledger.sources import files
from hourledger.sources.csv_files import read_chunks, read_lines, extract_records
from hourledger.sources.literals import create_empty_df

# A row ID is the record's position after the header, plus this offset for each preceding file.
_IDS_PER_FILE = 10**11

# CSV writer options that preserve field values exactly.
_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip is not splittable, so keep each part file small enough for a single task.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect of delivered files. The separator is a comma, semicolon, tab or pipe."""

    separator: str = ","

    def __post_init__(self) -> None:
        if self.separator not in SEPARATORS:
            raise ValueError(
                f"separator must be one of {SEPARATORS}, not {self.separator!r}"
            )


COMMA_SEPARATED = CsvFormat()


def write_deliveries(
    df: DataFrame,
    feed: Feed,
    root: str,
    csv_format: CsvFormat = COMMA_SEPARATED,
    compressed: bool = False,
) -> None:
    """Write a feed's raw rows under `root` in the delivery layout, one directory per batch.

    If `compressed` is set, part files are gzipped. Readers decompress them transparently.
    """
    spark = df.sparkSession
    header = [
        col(name).alias(feed.spellings.get(name, (name,))[0]) for name in feed.columns
    ]
    temp_dir = f"{root}/_draft-{uuid.uuid4().hex}"
    writer = df.select("batch_id", *header).write.partitionBy("batch_id")
    writer = writer.options(**_GZIP_OPTIONS) if compressed else writer
    writer.options(**_VERBATIM_CSV_OPTIONS, sep=csv_format.separator).csv(temp_dir)
    for folder in files.glob(spark, f"{temp_dir}/batch_id=*"):
        files.move(
            spark, folder, f"{root}/{posixpath.basename(folder)}/{feed.file_name}"
        )


def read_delivery(
    spark: SparkSession,
    directory: str,
    feed: Feed,
    batch_id: int,
    csv_format: CsvFormat = COMMA_SEPARATED,
) -> DataFrame:
    """Read the feed's file in `directory` as staging rows. A missing file yields no rows."""
    if not files.exists(spark, directory):
        raise FileNotFoundError(f"There is no directory {directory}.")
    return _read_files(
        spark, f"{directory}/{feed.file_name}", feed, lit(batch_id), csv_format
    )


def read_file(
    spark: SparkSession,
    path: str,
    feed: Feed,
    batch_id: int,
    csv_format: CsvFormat = COMMA_SEPARATED,
) -> DataFrame:
    """Read a file of any name as staging rows. `row_id` is the position after the header."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no file {path}.")
    return _read_files(spark, path, feed, lit(batch_id), csv_format)


def read_deliveries(
    spark: SparkSession, root: str, feed: Feed, csv_format: CsvFormat = COMMA_SEPARATED
) -> DataFrame:
    """Read the feed's files from every `batch_id=<n>` directory under `root` as staging rows."""
    batch_id = substring_index(substring_index("file_path", "/batch_id=", -1), "/", 1)
    return _read_files(
        spark, f"{root}/batch_id=*/{feed.file_name}", feed, batch_id, csv_format
    )


def as_staging_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast `df` to the feed's staging schema, filling missing columns with null."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({column if column in input_columns else 'NULL'} AS {dtype}) AS {column}"
            for column, dtype in staging_schema(feed).items()
        )
    )


def _read_files(
    spark: SparkSession,
    pattern: str,
    feed: Feed,
    batch_id: Column,
    csv_format: CsvFormat,
) -> DataFrame:
    """Read all files matching `pattern`, mapping fields to columns by each file's own header."""
    paths = files.glob(spark, pattern)
    if not paths:
        return create_empty_df(spark, staging_schema(feed))
    lines = read_lines(spark, paths)
    sep = lit(csv_format.separator)
    lookup = create_map(*map(lit, chain.from_iterable(feed.header_names.items())))
    mapped = transform(
        fields(col("header"), sep), lambda name: try_element_at(lookup, name)
    )
    is_valid_header = size(array_distinct(array_compact("bound"))) == size("bound")
    positions = (
        array_position("bound", column).cast("int") - 1 for column in feed.columns
    )

    def resolve_headers(layout: DataFrame) -> DataFrame:
        """Map and validate headers. Empty files have no chunks, so start from the file listing."""
        return (
            _list_files(lines)
            .join(
                layout.withColumn("file_path", _without_scheme()), "file_path", "left"
            )
            .withColumn("bound", mapped)
            .withColumn("is_sound", isnotnull("bound") & is_valid_header)
            .withColumns({"places": array(*positions), "width": size("bound")})
            .withColumn("batch_id", batch_id)
        )

    chunks, layout = read_chunks(lines, sep, resolve_headers)
    is_malformed = is_malformed_record(col("fields"), col("width"))
    file_columns = ["batch_id", "first_id", "places", "width"]
    data_rows = (
        extract_records(chunks, layout.filter("is_sound"), sep, file_columns)
        .filter("record_no > 0")
        .withColumn("fields", fields(col("record"), sep))
        .select(
            "batch_id",
            (col("first_id") + col("record_no")).alias("row_id"),
            *(
                empty_as_null(get("fields", get("places", index))).alias(name)
                for index, name in enumerate(feed.columns)
            ),
            when(is_malformed, "ragged").alias("defect"),
            when(is_malformed, col("record")).alias("defect_text"),
        )
    )
    bad_headers = layout.filter("NOT is_sound AND is_last IS NOT FALSE").select(
        "batch_id",
        col("first_id").alias("row_id"),
        lit("bad_header").alias("defect"),
        coalesce("header", lit("")).alias("defect_text"),
    )
    return as_staging_rows(data_rows, feed).union(as_staging_rows(bad_headers, feed))


def _list_files(lines: DataFrame) -> DataFrame:
    """List each input `file_path` with its row ID offset, `first_id`."""
    paths = pa.array(sorted(lines.inputFiles()), pa.string())
    first_ids = pa.array(
        range(0, len(paths) * _IDS_PER_FILE, _IDS_PER_FILE), pa.int64()
    )
    listing = pa.table({"file_path": paths, "first_id": first_ids})
    return lines.sparkSession.createDataFrame(listing).withColumn(
        "file_path", _without_scheme()
    )


def _without_scheme() -> Column:
    """Strip the URI scheme from `file_path`, since Spark uses both `scheme:/` and `scheme:///`."""
    return regexp_replace("file_path", "^[^/]*:/+", "/")
