"""Validation and normalization helpers for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, collate, concat, lit, lower, trim, when

# Accepted email address format.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Placeholder for null values in log messages.
NULL_LABEL = "<null>"


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def is_email(text: Column) -> Column:
    """Check whether the entire string is an email address; return null for null input."""
    return text.rlike(rf"^{EMAIL_PATTERN}\z")


def fill_null_label(text: Column) -> Column:
    """Replace null with a placeholder so that log messages are never null."""
    return coalesce(text, lit(NULL_LABEL))


def full_name() -> Column:
    """Concatenate `first_name` and `last_name` with a space; return null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def folded(text: Column) -> Column:
    """Trim spaces and convert to lowercase using Unicode rules, regardless of the JVM locale."""
    return lower(collate(trim(text), "UNICODE")).cast("string collate UTF8_BINARY")
