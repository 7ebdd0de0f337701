from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hourledger.functions.dates import (
    validate_month,
    parse_date,
    weekdays_between,
    year_month,
)
from hourledger.functions.numbers import parse_number, without_trailing_zeros
from hourledger.functions.text import folded, is_email
from tests import brute_force


def evaluate(spark, column_fn, values) -> list:
    """Apply a column function to the values and return the results as a list."""
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("notation", "expected"),
    [
        (
            "auto",
            [
                "12",
                "39.9",
                "12.5",
                "1234",
                "1.234",
                "1234.56",
                "1234.56",
                "1234567",
                "-5",
            ],
        ),
        ("dot", ["12", "39.9", "125", "1234", "1234", "1234.56", "1.2346", None, "-5"]),
        (
            "comma",
            [
                "12",
                "399",
                "12.5",
                "1234",
                "1.234",
                "1.2346",
                "1234.56",
                "1234567",
                "-5",
            ],
        ),
        (
            "grouped",
            ["12", "399", "125", "1234", "1234", "1234.56", "1.2346", "1234567", "-5"],
        ),
    ],
)
def test_number_notations(spark, notation, expected):
    texts = [
        "12",
        "39.9",
        "12,5",
        "1 234",
        "1,234",
        "1,234.56",
        "1.234,56",
        "1.234.567",
        "-5",
    ]
    values = evaluate(
        spark, lambda col: parse_number(col, "decimal(12,4)", notation), texts
    )
    assert values == [value and Decimal(value) for value in expected]


def test_parse_number_rejects_unknown_notation(spark):
    with pytest.raises(ValueError, match="notation"):
        parse_number(F.col("text"), "decimal(9,4)", "roman")


def test_parse_number_matches_python_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("0159959,.. -+", k=rng.randrange(11))) for _ in range(5000)
    ]
    texts += ["NaN", "1e1", "8\n", "\t8", "8\xa00", "\N{FULLWIDTH DIGIT EIGHT}"]
    texts += ["9" * 60, "0" * 60 + "1"]
    texts += ["99999.99994", "99999.99995", "-.00005", "0." + "4" * 80, "5.", "."]
    values = evaluate(spark, lambda col: parse_number(col, "decimal(9,4)"), texts)
    assert dict(zip(texts, values)) == {
        text: brute_force.number(text, 10**5) for text in texts
    }


def test_parse_date_matches_python_reference(spark):
    rng = random.Random(0)
    years = ["2024", "2023", "0000", "0001", "1582", "9999"]
    parts = [*years, "02", "10", "13", "29", "31", "4", "00", ""]
    texts = [
        rng.choice(["-", ".", "/", "", " "]).join(rng.choices(parts, k=3))
        + rng.choice(["", "", "", " 10:30", "\n", "7"])
        for _ in range(8000)
    ]
    texts += [
        "2024-01/05",
        "5/4.2024",
        " 2024-01-01",
        "2024-4-5",
        "1900-02-29",
        "+2024-01-01",
    ]
    values = evaluate(spark, parse_date, texts)
    assert dict(zip(texts, values)) == {text: brute_force.day(text) for text in texts}
    assert sum(value is not None for value in values) > 100


def test_parsers_propagate_nulls(spark):
    assert evaluate(spark, parse_date, [None, "5-4-2024"]) == [None, date(2024, 4, 5)]
    numbers = evaluate(
        spark, lambda col: parse_number(col, "decimal(7,4)"), [None, "1"]
    )
    assert numbers == [None, 1]


def test_is_email_requires_full_match(spark):
    valid = ["a@example.com", "A.b+c%d@mail.EXAMPLE.org"]
    invalid = ["", "a@", "a@b.c", "a b@example.com", "ż@example.com"]
    invalid += ["a@example.com\n", " a@example.com"]
    flags = evaluate(spark, is_email, [*valid, *invalid, None])
    assert flags == [True] * len(valid) + [False] * len(invalid) + [None]


def test_hours_are_formatted_without_trailing_zeros(spark):
    hours = [
        Decimal(text)
        for text in ("120.0000", "7.5000", "0.0000", "-0.0010", "100.0001")
    ]
    formatted = evaluate(spark, without_trailing_zeros, hours)
    assert formatted == ["120", "7.5", "0", "-0.001", "100.0001"]


def test_case_normalization_follows_unicode_rules(spark):
    texts = [" ΟΔΟΣ ", "İI", "ẞÉ", "\tA"]
    assert evaluate(spark, folded, texts) == [text.strip(" ").lower() for text in texts]


def test_weekdays_are_counted_across_unix_epoch(spark):
    start = date(1969, 12, 13)
    end_dates = [start + timedelta(days) for days in range(-2, 40)]
    expected = [
        sum((start + timedelta(n)).weekday() < 5 for n in range((end - start).days))
        for end in end_dates
    ]
    assert (
        evaluate(spark, lambda end: weekdays_between(lit(start), end), end_dates)
        == expected
    )


def test_year_month_is_zero_padded_to_six_digits(spark):
    assert evaluate(spark, year_month, [date(1, 2, 3), date(2024, 12, 31)]) == [
        "000102",
        "202412",
    ]


@pytest.mark.parametrize(
    "text", ["2024-04", "202413", "202400", "000001", "20240401", "202404\n"]
)
def test_validate_month_rejects_malformed_input(text):
    with pytest.raises(ValueError, match="yyyyMM"):
        validate_month(text)
