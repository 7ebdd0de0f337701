"""Parse numeric strings that use spaces, commas or dots as separators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, rtrim, substring_index, translate, when

_PLAIN_NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_WITHOUT_GROUPING = r"^-?[0-9]++[.,]?[0-9]*+\z"


def _normalize_dot_decimal(text: Column) -> Column:
    return translate(text, ", ", "")


def _normalize_comma_decimal(text: Column) -> Column:
    return translate(text, ",. ", ".")


def _strip_separators(text: Column) -> Column:
    return translate(text, ",. ", "")


def _normalize_auto_decimal(text: Column) -> Column:
    has_comma = text.contains(",")
    has_dot = text.contains(".")
    return (
        when(~has_comma & ~text.like("%.%.%"), replace(text, lit(" ")))
        .when(~has_comma | (~has_dot & text.like("%,%,%")), _strip_separators(text))
        .when(
            substring_index(text, ",", -1).contains("."), _normalize_dot_decimal(text)
        )
        .otherwise(_normalize_comma_decimal(text))
    )


def _normalize_grouped(text: Column) -> Column:
    return when(text.contains(","), _normalize_dot_decimal(text)).otherwise(
        _strip_separators(text)
    )


NOTATIONS = {
    "auto": _normalize_auto_decimal,
    "dot": _normalize_dot_decimal,
    "comma": _normalize_comma_decimal,
    "grouped": _normalize_grouped,
}


def parse_number(text: Column, decimal_type: str, notation: str = "auto") -> Column:
    """Parse a numeric string, rounding half away from zero, or return null if it is invalid.

    Spaces are removed. Exponents, NaN, non-ASCII digits and values that overflow `decimal_type`
    are invalid. `notation` selects the decimal separator; the other one is used for grouping:

    * 'auto': the last separator if both kinds occur, the only one if there is just one, and none if
      one kind repeats. So '1.234,5' is 1234.5, '1,234' is 1.234 and '1.234.567' is 1234567.
    * 'dot' or 'comma': that separator, for sources with a known format.
    * 'grouped': the dot, but only if the string also contains a comma. So '1.234' is 1234.
    """
    if notation not in NOTATIONS:
        raise ValueError(
            f"notation must be one of {sorted(NOTATIONS)}, not {notation!r}"
        )
    normalized = NOTATIONS[notation](text)
    validated = when(normalized.rlike(_PLAIN_NUMBER), normalized)
    if notation == "auto":
        # Fast path: nearly all values have at most one separator and parse twice as fast this way.
        dot_decimal = replace(text, lit(","), lit("."))
        validated = when(text.rlike(_WITHOUT_GROUPING), dot_decimal).otherwise(
            validated
        )
    return validated.try_cast(decimal_type)


def without_trailing_zeros(value: Column) -> Column:
    """Format a decimal (scale > 0) without trailing zeros: 120.0000 -> '120', 7.50 -> '7.5'."""
    return rtrim(rtrim(value.cast("string"), lit("0")), lit("."))
