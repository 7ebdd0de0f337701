"""Exact decimal arithmetic on hours and money, with no floating-point conversions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from hourledger.schemas import HOURS, MONEY

# Fraction of gross pay remaining after deductions.
NET_FACTOR = Decimal("0.77")

_PER_CENT = Decimal("0.01")


def round_to_cents(amount: Column) -> Column:
    """Round a decimal amount to cents, half away from zero."""
    return F.round(amount, 2).cast(MONEY)


def total_hours(hours: Column | str = "hours_worked") -> Column:
    """Sum the hours in a group, returning 0 if there are none."""
    return coalesce(F.sum(hours), lit(0)).cast(HOURS)


def total_money(amount: Column | str) -> Column:
    """Sum the amounts in a group and round the total to cents, returning 0 if there are none."""
    return coalesce(round_to_cents(F.sum(amount)), lit(0).cast(MONEY))


def cost(hours: str = "hours_worked") -> Column:
    """Multiply hours by `salary_per_hour` without rounding."""
    return col(hours) * col("salary_per_hour")


def gross_and_net(net_factor: Decimal = NET_FACTOR) -> dict[str, Column]:
    """Return the `gross` and `net` pay columns. Net pay is computed from the unrounded gross."""
    return {
        "gross": round_to_cents(cost()),
        "net": round_to_cents(cost() * lit(net_factor)),
    }


def vat_on(amount: str) -> Column:
    """Compute the VAT on an amount at `vat_rate_percent`, rounded to cents."""
    return round_to_cents(col(amount) * col("vat_rate_percent") * lit(_PER_CENT))
