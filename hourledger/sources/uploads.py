"""Parse CSV uploads stored in a table, one row per file with its name, separator and text.

Each file is parsed with its own header and separator in the task that scans it, avoiding a shuffle.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    get,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from hourledger.feeds import ALL_FEEDS, Feed
from hourledger.functions.csv_text import (
    fields,
    is_malformed_record,
    records,
    strip_byte_order_mark,
)
from hourledger.functions.text import empty_as_null


def _bind_header(header_text: Column, feeds: tuple[Feed, ...]) -> Column:
    """Map each header name to its feed column, or to null if the name is unknown."""
    header_to_column = {
        f"{feed.file_name}/{name}": column
        for feed in feeds
        for name, column in feed.header_names.items()
    }
    lookup = create_map(*map(lit, chain.from_iterable(header_to_column.items())))
    return transform(
        fields(header_text, col("field_sep")),
        lambda name: try_element_at(lookup, concat("file_name", lit("/"), name)),
    )


def _split_header_and_body(uploads: DataFrame, feeds: tuple[Feed, ...]) -> DataFrame:
    """Add each file's `header_text`, mapped `header`, `bad_header` flag and `body` records."""
    header_text = get("records", 0)
    mapped_count = size(array_distinct(array_compact("header")))
    text = strip_byte_order_mark(col("file_text"))
    return (
        uploads.withColumn("records", records(text, col("field_sep")))
        .withColumns(
            {
                "header_text": coalesce(header_text, lit("")),
                "header": _bind_header(header_text, feeds),
                "body": F.slice("records", 2, size("records")),
            }
        )
        .withColumn("bad_header", isnull("header") | (mapped_count < size("header")))
    )


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Return each file's `verdict` and counts of records, malformed records and missing columns."""
    name = col("file_name")
    width = coalesce(
        *(when(name == feed.file_name, len(feed.columns)) for feed in ALL_FEEDS)
    )
    malformed_records = F.filter(
        "body",
        lambda record: is_malformed_record(
            fields(record, col("field_sep")), size("header")
        ),
    )
    is_valid_header = ~col("bad_header")
    file_stats = _split_header_and_body(uploads, ALL_FEEDS).withColumns(
        {
            "record_count": when(is_valid_header, size("body")).cast("bigint"),
            "ragged_count": when(is_valid_header, size(malformed_records)).cast(
                "bigint"
            ),
            "absent_columns": when(is_valid_header, width - size("header")),
        }
    )
    status = (
        when(width.isNull(), "unknown_file")
        .when(~is_valid_header, "bad_header")
        .when(col("record_count") == 0, "empty")
        .when(col("ragged_count") > 0, "ragged")
        .otherwise("ok")
    )
    return file_stats.select(
        "file_id",
        status.alias("verdict"),
        "record_count",
        "ragged_count",
        "absent_columns",
    )


def read_uploads(uploads: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's uploads into staging rows.

    Each file is a batch, so `batch_id` is its `file_id`. `row_id` is the record's 1-based position
    after the header, or 0 for the row that reports a bad header.
    """
    bad_header = col("bad_header")
    positions = [
        array_position("header", column).cast("int") - 1 for column in feed.columns
    ]
    raw_records = when(bad_header, array("header_text")).otherwise(col("body"))
    parsed_records = (
        _split_header_and_body(
            uploads.filter(col("file_name") == feed.file_name), (feed,)
        )
        .withColumns({"places": array(*positions), "width": size("header")})
        .select("*", posexplode(raw_records).alias("place", "record"))
        .withColumn("fields", fields(col("record"), col("field_sep")))
    )
    is_malformed = is_malformed_record(col("fields"), col("width"))
    defect = when(bad_header, "bad_header").when(is_malformed, "ragged")
    return parsed_records.select(
        when(bad_header, 0).otherwise(col("place") + 1).cast("bigint").alias("row_id"),
        col("file_id").alias("batch_id"),
        *(
            when(~bad_header, empty_as_null(get("fields", get("places", index)))).alias(
                name
            )
            for index, name in enumerate(feed.columns)
        ),
        defect.alias("defect"),
        when(defect.isNotNull(), col("record")).alias("defect_text"),
    )
