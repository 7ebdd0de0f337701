"""Checks on raw feeds: type parsing, missing values, column profiles and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    when,
    xxhash64,
)

from hourledger.feeds import ALL_FEEDS, CLIENTS, EMPLOYEES, Feed
from hourledger.functions.dates import parse_date
from hourledger.functions.numbers import parse_number
from hourledger.functions.text import empty_as_null, is_email
from hourledger.operators.constraints import find_null_fields
from hourledger.operators.keys import union_all
from hourledger.sources.store import Tables, open_tables


def _read_labelled_feed(tables: Tables, feed: Feed) -> DataFrame:
    return tables.feed(feed).withColumn("feed", lit(feed.name))


def _unpivot_feed(tables: Tables, feed: Feed, columns: tuple[str, ...]) -> DataFrame:
    """Unpivot `columns` into one row per feed row and column, with `column_name` and `text`."""
    df = _read_labelled_feed(tables, feed)
    return df.unpivot(
        ["feed", "row_id", "batch_id"], list(columns), "column_name", "text"
    )


def _parse_status(value_col: str) -> Column:
    return (
        when(isnull("text"), "null").when(isnull(value_col), "invalid").otherwise("ok")
    )


def normalize_numbers(
    spark: SparkSession, data_dir: str, notation: str = "auto"
) -> DataFrame:
    """Parse delivered VAT rates, pay rates and hours, marking each 'ok', 'null' or 'invalid'."""
    tables = open_tables(spark, data_dir)
    parsed = union_all(
        _read_labelled_feed(tables, feed).select(
            "feed",
            "row_id",
            col(column).alias("text"),
            parse_number(col(column), kind, notation)
            .cast("decimal(12,4)")
            .alias("number_value"),
        )
        for feed in ALL_FEEDS
        for column, kind in feed.numbers.items()
    )
    return parsed.select(
        "feed", "row_id", "number_value", _parse_status("number_value").alias("status")
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered dates, marking each 'ok', 'null' or 'invalid'."""
    tables = open_tables(spark, data_dir)
    dates = union_all(
        _unpivot_feed(tables, feed, feed.dates) for feed in ALL_FEEDS if feed.dates
    )
    return dates.withColumn("date_value", parse_date(col("text"))).select(
        "feed",
        "row_id",
        "column_name",
        "date_value",
        _parse_status("date_value").alias("status"),
    )


def flag_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate delivered email addresses. `is_valid` is null for a null address."""
    tables = open_tables(spark, data_dir)
    emails = union_all(
        _read_labelled_feed(tables, feed).select("feed", "row_id", "email")
        for feed in (CLIENTS, EMPLOYEES)
    )
    return emails.withColumn("is_valid", is_email(col("email")))


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required fields that are null or empty in the delivered rows."""
    tables = open_tables(spark, data_dir)

    def find_missing_fields(feed: Feed) -> DataFrame:
        nullified = {name: empty_as_null(col(name)) for name in feed.required}
        missing = find_null_fields(
            _read_labelled_feed(tables, feed).withColumns(nullified), feed.required
        )
        return missing.select("feed", "row_id", "column_name", "batch_id")

    return union_all(map(find_missing_fields, ALL_FEEDS))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per feed and batch: row, missing and distinct counts, and length range.

    This can reveal a broken export before it is loaded, e.g. a column that is suddenly constant.
    """
    tables = open_tables(spark, data_dir)
    group_key = ["feed", "batch_id", "column_name"]
    value_counts = (
        union_all(_unpivot_feed(tables, feed, feed.columns) for feed in ALL_FEEDS)
        .groupBy(*group_key, empty_as_null(col("text")).alias("text"))
        .count()
    )
    return value_counts.groupBy(*group_key).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnull("text"), col("count")).otherwise(0)).alias("missing_count"),
        count("text").alias("distinct_count"),
        F.min(length("text")).alias("min_length"),
        F.max(length("text")).alias("max_length"),
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches whose file for a feed duplicates an earlier batch's, ignoring row order.

    Such a batch loads successfully but adds no rows, which can hide a stale export.
    Files are compared by two sums of 64-bit row hashes, so their rows are never shuffled.
    """
    tables = open_tables(spark, data_dir)

    def compute_fingerprints(feed: Feed) -> DataFrame:
        values = [coalesce(column, lit("")) for column in feed.columns]
        sums = [
            F.sum(xxhash64(lit(seed), *values).cast("decimal(28)")) for seed in (1, 2)
        ]
        return (
            _read_labelled_feed(tables, feed)
            .groupBy("feed", "batch_id")
            .agg(count("*").alias("row_count"), array(*sums).alias("fingerprint"))
        )

    fingerprint_window = Window.partitionBy("feed", "row_count", "fingerprint")
    return (
        union_all(map(compute_fingerprints, ALL_FEEDS))
        .withColumn("first_batch_id", F.min("batch_id").over(fingerprint_window))
        .filter(col("batch_id") > col("first_batch_id"))
        .select("feed", "batch_id", "first_batch_id", "row_count")
    )
