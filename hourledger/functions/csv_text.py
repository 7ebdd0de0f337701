"""Shared parser for all CSV input, regardless of size or source.

Records are terminated by LF or CRLF, in any mix; a lone CR is literal and empty lines are skipped.
A field is quoted only if its first character is a quote. Within quotes, a doubled quote is an
escaped quote, and separators and line breaks are literal. Text after the closing quote is appended
to the field, and any other quote is literal. Whitespace is not trimmed.

Spark's built-in reader deviates from several of these rules, and is inconsistent between whole and
split files. The patterns use possessive quantifiers to run in linear time and constant stack space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

SEPARATORS = (",", ";", "\t", "|")

_INSIDE_QUOTES = '(?:[^"]++|"")*+'


def records(text: Column, separator: Column) -> Column:
    """Split text starting at a record boundary into records. An unclosed quote runs to the end."""
    pattern = _separator_pattern(
        rf'(?:[^"\r\n]++|(?<![^\n%s])"{_INSIDE_QUOTES}"?|"|\r(?!\n))++',
        _separator_or_default(separator),
    )
    return regexp_extract_all(text, pattern, 0)


def strip_byte_order_mark(file_text: Column) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    return regexp_replace(file_text, "^\N{BOM}", "")


def fields(record: Column, separator: Column) -> Column:
    """Split a record into unquoted fields, or return null if it has an unclosed quote."""
    sep = _separator_or_default(separator)
    prefixed = concat(sep, record)
    field = f'(?:"{_INSIDE_QUOTES}"|(?!"))[^%s]*+'
    quotes_closed = regexp_like(
        prefixed, _separator_pattern(rf"\A(?:%s{field})*+\z", sep)
    )
    parsed_fields = transform(
        regexp_extract_all(prefixed, _separator_pattern(f"%s({field})", sep), 1),
        _unquote,
    )
    split_fields = split(record, _separator_pattern("%s", sep))
    return when(~record.contains('"'), split_fields).when(quotes_closed, parsed_fields)


def is_malformed_record(record_fields: Column, expected_count: Column) -> Column:
    """Check whether a record has an unclosed quote or a different field count than its header."""
    return ~size(record_fields).eqNullSafe(expected_count)


def _separator_or_default(separator: Column) -> Column:
    """Return the separator if it is supported, otherwise a comma."""
    return when(separator.isin(*SEPARATORS), separator).otherwise(",")


def _separator_pattern(template: str, separator: Column) -> Column:
    """Build a regex by replacing each `%s` in the template with the escaped separator."""
    return replace(lit(template), lit("%s"), concat(lit("\\"), separator))


def _unquote(field: Column) -> Column:
    quoted_content = regexp_extract(field, f'^"({_INSIDE_QUOTES})', 1)
    suffix = substr(field, length(quoted_content) + 3)
    unquoted = concat(replace(quoted_content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)
