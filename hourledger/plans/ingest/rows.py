"""Prepare raw feed rows for storage: parse values, add batch metadata and resolve foreign keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hourledger.feeds import PROJECTS, TIMESHEETS, Feed, Lookup
from hourledger.functions.dates import start_of_month, parse_date, parse_month
from hourledger.functions.numbers import parse_number
from hourledger.functions.text import empty_as_null
from hourledger.operators.joins import join_lookup
from hourledger.operators.keys import ARRIVAL_ORDER, all_not_null
from hourledger.operators.timeline import distinct_months
from hourledger.plans.ingest.messages import NO_DESCRIPTION
from hourledger.plans.ingest.policy import DEFAULT_POLICY, Policy
from hourledger.schemas import LOWEST_ID, STORE_TABLES
from hourledger.sources.store import Tables

ReadTable = Callable[[str], DataFrame]


def nullify_empty_strings(df: DataFrame, feed: Feed) -> DataFrame:
    """Replace empty strings with null in the feed columns present in `df`."""
    feed_columns = [name for name in df.columns if name in feed.columns]
    return df.withColumns({name: empty_as_null(col(name)) for name in feed_columns})


def parse_rows(df: DataFrame, feed: Feed, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Nullify empty strings and parse dates and numbers, keeping their raw text as `<name>_text`.

    Only the feed columns present in `df` are processed, so drop any that do not need parsing.
    """
    return _with_parsed_values(nullify_empty_strings(df, feed), feed, policy)


def _with_parsed_values(df: DataFrame, feed: Feed, policy: Policy) -> DataFrame:
    def parse_column(column: str) -> Column:
        raw_value = col(raw_column_name(feed, column))
        if column in feed.dates:
            return parse_date(raw_value)
        return parse_number(raw_value, feed.numbers[column], policy.notation)

    parsed_columns = [
        parse_column(name).alias(name) for name in df.columns if name in feed.parsed
    ]
    if not parsed_columns:
        return df
    # Catalyst inlines a projection into every filter on it, which would parse each value several
    # times. It does not inline a generator, even one that yields a single row.
    renamed_df = df.withColumnsRenamed(
        {name: raw_column_name(feed, name) for name in feed.parsed}
    )
    return renamed_df.select("*", inline(array(struct(*parsed_columns))))


def raw_column_name(feed: Feed, column: str) -> str:
    """Return the name under which `parse_rows` keeps a column's raw text."""
    return f"{column}_text" if column in feed.parsed else column


def unparseable_field_flags(feed: Feed) -> dict[str, Column]:
    """Return a flag per date and numeric column, true if a non-null raw value failed to parse."""
    return {
        name: isnotnull(raw_column_name(feed, name)) & isnull(name)
        for name in feed.parsed
    }


def missing_field_flags(feed: Feed) -> dict[str, Column]:
    """Return a flag per required column of parsed rows, true if the raw value is missing."""
    return {name: isnull(raw_column_name(feed, name)) for name in feed.required}


def due_month() -> Column:
    """Return the first day of a batch's reporting month, defaulting to the month received."""
    work_month = col("work_month")
    return when(work_month != "", parse_month(work_month)).otherwise(
        start_of_month("received_at")
    )


def join_batches(df: DataFrame, batches: DataFrame, how: str = "inner") -> DataFrame:
    """Join feed rows to a table with one row per batch, allowing for skew on `batch_id`."""
    return join_lookup(df, batches, ["batch_id"], spread_by=["row_id"], how=how)


def with_batch_metadata(
    df: DataFrame, batches: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the batch's `received_at` and `due_month`."""
    batch_metadata = batches.select(
        "batch_id", "received_at", due_month().alias("due_month")
    )
    return join_batches(df, batch_metadata, how)


def with_known_from(parents: DataFrame) -> DataFrame:
    """Add `known_from`, the first batch to which each parent row is visible.

    Rows inserted by the current load have a `batch_id`. All other rows predate the load.
    """
    batch_id = col("batch_id") if "batch_id" in parents.columns else lit(None)
    return parents.withColumn("known_from", coalesce(batch_id, lit(LOWEST_ID))).drop(
        "batch_id"
    )


def with_parent_id(
    df: DataFrame, lookup: Lookup, parents: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the lowest matching parent id, or null if no match is visible to the row's batch."""
    parent_ids = (
        with_known_from(parents)
        .groupBy(col(lookup.name).alias(lookup.column))
        .agg(F.min(lookup.id).alias(lookup.id), F.min("known_from").alias("known_from"))
    )
    visible_id = when(col("known_from") <= col("batch_id"), col(lookup.id))
    joined_df = join_lookup(
        df, parent_ids, [lookup.column], ARRIVAL_ORDER, "left", like
    )
    return joined_df.withColumn(lookup.id, visible_id).drop("known_from")


def resolve_foreign_keys(
    raw_df: DataFrame,
    feed: Feed,
    read_table: ReadTable,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Parse raw rows and add the parent id for each lookup column present."""
    df = unparsed_df = nullify_empty_strings(raw_df, feed)
    for lookup in feed.lookups:
        if lookup.column in raw_df.columns:
            df = with_parent_id(df, lookup, read_table(lookup.table), like=unparsed_df)
    if feed is PROJECTS:
        description = col("description") if policy.keep_description else lit(None)
        df = df.withColumn("description", coalesce(description, lit(NO_DESCRIPTION)))
    return _with_parsed_values(df, feed, policy)


def select_storable_rows(
    df: DataFrame, feed: Feed, *extra_columns: Column
) -> DataFrame:
    """Select the target table's columns from resolved rows, dropping rows where any is null."""
    columns = [name for name in STORE_TABLES[feed.table] if name != feed.id]
    return df.filter(all_not_null(columns)).select(*columns, *extra_columns)


def entry_detail() -> Column:
    """Return the `detail` that identifies a parsed timesheet row in the load log."""
    return concat("work_date_text", lit(" "), "pesel").alias("detail")


def get_storable_rows(tables: Tables, feed: Feed) -> DataFrame:
    """Return all storable rows of a feed, whether or not their batch passes validation."""
    return select_storable_rows(
        resolve_foreign_keys(tables.feed(feed), feed, tables.read), feed
    )


def get_complete_timesheets(raw_df: DataFrame) -> DataFrame:
    """Return timesheet rows with all four fields present and parseable. Supports streaming."""
    return (
        parse_rows(raw_df, TIMESHEETS)
        .select(*ARRIVAL_ORDER, *TIMESHEETS.columns)
        .dropna()
    )


def read_candidate_stored_rows(df: DataFrame, feed: Feed, tables: Tables) -> DataFrame:
    """Read stored rows that may share a load key with `df`, pruning entries to the same months."""
    if feed is TIMESHEETS:
        return tables.work(distinct_months(df, "work_date"))
    return tables.read(feed.table)
