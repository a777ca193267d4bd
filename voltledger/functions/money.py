"""Exact decimal arithmetic for prices and taxes.

Spark multiplies decimals exactly until a result would need more than 38 digits,
and then silently rounds. Every intermediate here is narrowed to a type that holds
the exact value, with ``try_cast``: a value too large for it is null and becomes an
overflow rejection instead of a rounded figure or a failed job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltledger.sources.schemas import KWH, MONEY

# Net amounts before tax: 15 integer digits and 13 decimals hold every product of
# kWh (3 decimals), a unit or spot price (6) and two factors of up to 4 decimals.
NET = T.DecimalType(28, 13)
FACTOR = T.DecimalType(7, 4)


def dec(value: str) -> Column:
    """A decimal literal; a Python float would turn the column into a double."""
    return F.lit(Decimal(value))


def narrow_kwh(total: Column) -> Column:
    """Usage as stored on an invoice, decimal(12,3); null when it does not fit."""
    return total.try_cast(KWH)


def to_cents(amount: Column) -> Column:
    """Round once, half away from zero, to decimal(10,2); null beyond 99,999,999.99."""
    return amount.try_cast(MONEY)


def percent_factor(pct: Column) -> Column:
    """1 - pct/100 as an exact decimal(7,4)."""
    return (dec("1") - pct.cast(T.DecimalType(5, 2)) / dec("100")).try_cast(FACTOR)


def with_vat(net: Column, rate: Column) -> Column:
    """net + net x rate, exact, before rounding."""
    one_plus = (dec("1") + rate.cast(T.DecimalType(5, 4))).cast(T.DecimalType(6, 4))
    return net.try_cast(NET) * one_plus
