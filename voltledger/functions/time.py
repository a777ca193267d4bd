"""Run clocks, billing periods and date windows.

Billing times are wall-clock timestamps without zone; regulator-sync times are UTC
instants. Both are built from text so that no session or machine time zone leaks in.
Windows are computed on the Spark driver from the run clock and applied as plain date
ranges, which Parquet can use to skip row groups.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A billing period is exactly four digits, a dash and a month 01-12.
PERIOD_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def wall_clock(ts: datetime) -> Column:
    """A TIMESTAMP_NTZ literal for a naive wall-clock time."""
    return F.to_timestamp_ntz(F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")))


def utc_instant(ts: datetime) -> Column:
    """A TIMESTAMP literal for an instant; naive values are taken as UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    text = ts.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text + "+00:00").cast("timestamp")


def minus_months(ts: datetime, months: int) -> datetime:
    """``ts`` minus calendar months, clamping to the last day of a shorter month."""
    total = ts.year * 12 + (ts.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def first_date_at_or_after(ts: datetime) -> date:
    """The first date whose midnight is at or after ``ts``."""
    return ts.date() if ts.time() == datetime.min.time() else ts.date() + timedelta(days=1)


def previous_period(as_of: datetime) -> str:
    """The 'YYYY-MM' period of the calendar month before ``as_of``."""
    first = as_of.replace(day=1)
    last_month = first - timedelta(days=1)
    return f"{last_month.year:04d}-{last_month.month:02d}"


def period_bounds(period: str) -> tuple[date, date] | None:
    """Half-open date range [first day, first day of next month) of a valid period."""
    if len(period) != 7 or period[4] != "-" or not (period[:4] + period[5:]).isdigit():
        return None
    year, month = int(period[:4]), int(period[5:])
    if not 1 <= month <= 12:
        return None
    start = date(year, month, 1)
    end = date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def periods_between(first: str, last: str) -> list[str]:
    """All periods from ``first`` to ``last`` inclusive."""
    y, m = int(first[:4]), int(first[5:])
    out = []
    while f"{y:04d}-{m:02d}" <= last:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def is_valid_period(col: Column) -> Column:
    """True when a period string is exactly 'YYYY-MM' with month 01-12; null is false."""
    return F.coalesce((F.length(col) == 7) & col.rlike(PERIOD_PATTERN), F.lit(False))


def month_of(date_col: Column) -> Column:
    """The 'YYYY-MM' month of a date."""
    return F.date_format(date_col, "yyyy-MM")


def date_in(date_col: Column, start: date, end: date) -> Column:
    """``start <= date < end``, written so that the bounds reach the Parquet scan."""
    return (date_col >= F.lit(start)) & (date_col < F.lit(end))


def merged_ranges(periods: list[str]) -> list[tuple[date, date]]:
    """Half-open date ranges covering the valid ``periods``, adjacent months merged."""
    ranges: list[tuple[date, date]] = []
    for start, end in sorted(b for b in map(period_bounds, set(periods)) if b):
        if ranges and ranges[-1][1] == start:
            ranges[-1] = (ranges[-1][0], end)
        else:
            ranges.append((start, end))
    return ranges


def dates_in_periods(date_col: Column, periods: list[str]) -> Column:
    """A date falls in one of the valid ``periods``; false when there is none."""
    ranges = merged_ranges(periods)
    cond = None
    for start, end in ranges:
        cond = date_in(date_col, start, end) if cond is None else cond | date_in(date_col, start, end)
    return F.lit(False) if cond is None else cond
