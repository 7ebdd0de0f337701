"""Mixed-format date parsing, and month and weekday arithmetic."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    floor,
    greatest,
    last_day,
    least,
    lit,
    lpad,
    pmod,
    replace,
    reverse,
    split,
    trunc,
    unix_date,
    when,
    year,
)

_YEAR = r"(?!0000)[0-9]{4}"
_ISO = rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_YEAR_FIRST = rf"^{_YEAR}[-./][0-9]{{2}}[-./][0-9]{{2}}"
_EIGHT_DIGITS = rf"^{_YEAR}[0-9]{{4}}\z"
_DAY_FIRST = rf"^[0-9]{{1,2}}[-./][0-9]{{1,2}}[-./]{_YEAR}\z"
_MONTH = rf"{_YEAR}(0[1-9]|1[0-2])"

# Day 0 of `unix_date`, 1 January 1970, was a Thursday.
_DAYS_SINCE_MONDAY_AT_EPOCH = 3


def parse_date(text: Column) -> Column:
    """Parse a date string, returning null if it is malformed or not a valid calendar date.

    Eight digits are parsed as yyyyMMdd. Other formats accept '-', '/' and '.' as separators. A
    yyyy.MM.dd prefix may have any suffix, such as a time; anything else must fully match d.M.yyyy.
    Month-first formats are not supported, and whitespace is not trimmed.
    """
    dash = lit("-")
    normalized = replace(replace(text, lit("."), dash), lit("/"), dash)
    compact_as_iso = concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    iso = (
        when(text.rlike(_ISO), text)
        .when(text.rlike(_DAY_FIRST), array_join(reverse(split(normalized, "-")), "-"))
        .when(text.rlike(_EIGHT_DIGITS), compact_as_iso)
        .when(text.rlike(_YEAR_FIRST), normalized.substr(1, 10))
    )
    return iso.try_cast("date")


def parse_month(text: Column) -> Column:
    """Parse a yyyyMM string as the first day of that month, returning null if it is invalid."""
    iso = concat_ws("-", text.substr(1, 4), text.substr(5, 2))
    return when(text.rlike(rf"^{_MONTH}\z"), iso).try_cast("date")


def start_of_day(day: Column) -> Column:
    """Cast a date to `timestamp_ntz` for comparison with delivery timestamps."""
    return day.cast("timestamp_ntz")


def start_of_month(day: Column | str) -> Column:
    """Truncate a date to its month. Grouping by this and formatting afterwards is much cheaper."""
    return trunc(day, "month")


def start_of_week(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def year_month(day: Column | str) -> Column:
    """Format a date or timestamp as a yyyyMM string."""
    return lpad((year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def validate_month(text: str) -> str:
    """Return `text` if it is a valid yyyyMM month; otherwise raise ValueError."""
    if not re.fullmatch(_MONTH, text):
        raise ValueError(f"a month is written yyyyMM, not {text!r}")
    return text


def first_day(month: str) -> Column:
    """Return a date literal for the first day of a yyyyMM month."""
    month = validate_month(month)
    return expr(f"DATE '{month[:4]}-{month[4:]}-01'")


def in_months(day: str, months: Sequence[str]) -> Column:
    """Build a filter for dates in the given yyyyMM months that supports predicate pushdown."""
    if not months:
        return lit(False)
    # The range predicate is pushed down to the Parquet reader; `isin` selects the exact months.
    in_range = col(day).between(
        first_day(min(months)), last_day(first_day(max(months)))
    )
    return in_range & start_of_month(day).isin(*map(first_day, months))


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) in [`start`, `end`), with a minimum of 0."""
    return greatest(_weekdays_before(end) - _weekdays_before(start), lit(0)).cast("int")


def _weekdays_before(day: Column) -> Column:
    days = unix_date(day) + _DAYS_SINCE_MONDAY_AT_EPOCH
    return floor(days / 7) * 5 + least(pmod(days, lit(7)), lit(5))
