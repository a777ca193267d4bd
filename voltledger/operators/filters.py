"""Row filters on contracts, holders and readings.

Statuses, countries and periods compare exactly: 'Active', ' ES' or '2026-2' never
match. Date windows are turned into constant date ranges on the Spark driver so that the
bounds are pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltledger.functions.time import (
    date_in,
    first_date_at_or_after,
    minus_months,
    period_bounds,
)

ACTIVE = "active"
READING_COLUMNS = ("id", "contract_id", "reading_date", "kwh_consumed", "source")


def active_contracts(contracts: DataFrame) -> DataFrame:
    """Contracts whose status is exactly 'active'; start and end dates play no part."""
    return contracts.filter(F.col("status") == ACTIVE)


def clients_in_countries(holders: DataFrame, countries: Sequence[str] = ("ES", "PT")) -> DataFrame:
    """Holders whose country equals one of ``countries`` exactly."""
    return holders.filter(F.col("country").isin(list(countries)))


def year_bounds(as_of: datetime) -> tuple[date, date]:
    return date(as_of.year, 1, 1), date(as_of.year + 1, 1, 1)


def trailing_start(as_of: datetime, months: int) -> date:
    """First reading date counted by a trailing window of ``months`` before ``as_of``.

    A date counts when its midnight is at or after ``as_of`` minus the months, so a
    run at noon leaves the cutoff day itself out and a run at midnight keeps it.
    """
    return first_date_at_or_after(minus_months(as_of, months))


def _distinct_readings(readings: DataFrame, cond) -> DataFrame:
    return readings.filter(cond).select(*READING_COLUMNS).dropDuplicates()


def readings_in_year(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Readings dated in the calendar year of ``as_of``, later dates included."""
    return _distinct_readings(readings, date_in(F.col("reading_date"), *year_bounds(as_of)))


def readings_trailing_months(readings: DataFrame, as_of: datetime, months: int = 6) -> DataFrame:
    """Readings at or after the cutoff ``as_of`` minus ``months``, with no upper bound."""
    return _distinct_readings(readings, F.col("reading_date") >= F.lit(trailing_start(as_of, months)))


def readings_in_period(readings: DataFrame, period: str) -> DataFrame:
    """Readings dated in one 'YYYY-MM' month; an invalid period selects nothing."""
    bounds = period_bounds(period)
    cond = date_in(F.col("reading_date"), *bounds) if bounds else F.lit(False)
    return _distinct_readings(readings, cond)
