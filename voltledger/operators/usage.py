"""Consumption sums from meter readings.

Readings are deltas summed per period. Re-sent copies of a reading (same row again)
count once, so each window is first reduced to distinct readings -- a shuffle on the
reading key, which spreads evenly -- and then summed per contract with map-side
partial aggregation, which keeps a contract holding a large share of all readings
from landing whole in one task.

A readings frame that carries a ``reading_month`` column comes from the
distinct-readings store (:class:`voltledger.sources.sinks.DistinctReadingStore`),
which holds every reading once: it needs no de-duplication, and each window also
filters the month column, so only the partitions of its months are read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltledger.functions.time import dates_in_periods, month_of, period_bounds
from voltledger.sources.schemas import KWH_SUM

USAGE_KEYS = ("id", "contract_id", "reading_date", "kwh_consumed")
MONTH_COLUMN = "reading_month"


def is_distinct_store(readings: DataFrame) -> bool:
    """True for readings read from the distinct-readings store, partitioned by month."""
    return MONTH_COLUMN in readings.columns


def months_in(periods: list[str]) -> Column:
    return F.col(MONTH_COLUMN).isin(sorted(set(periods)))


def months_from(first: date) -> Column:
    return F.col(MONTH_COLUMN) >= F.lit(f"{first.year:04d}-{first.month:02d}")


def distinct_readings(readings: DataFrame, cond: Column | None = None, months: Column | None = None) -> DataFrame:
    """Readings with a date and a kWh value, each distinct reading once.

    ``months`` is a filter on the store's month partitions, implied by ``cond``; it
    only applies to readings from the distinct-readings store.
    """
    store = is_distinct_store(readings)
    df = readings.filter(months) if store and months is not None else readings
    df = df if cond is None else df.filter(cond)
    df = df.filter(F.col("reading_date").isNotNull() & F.col("kwh_consumed").isNotNull()).select(*USAGE_KEYS)
    return df if store else df.dropDuplicates()


def _sum_kwh() -> Column:
    return F.sum("kwh_consumed").cast(KWH_SUM).alias("total_kwh")


def usage_by_contract(readings: DataFrame, cond: Column | None = None, months: Column | None = None) -> DataFrame:
    """(contract_id, total_kwh, readings) over the distinct readings matching ``cond``."""
    return distinct_readings(readings, cond, months).groupBy("contract_id").agg(
        _sum_kwh(), F.count(F.lit(1)).alias("readings")
    )


def usage_by_month(readings: DataFrame, cond: Column | None = None, months: Column | None = None) -> DataFrame:
    """(contract_id, month, total_kwh, readings) over distinct readings matching ``cond``."""
    return (
        distinct_readings(readings, cond, months)
        .groupBy("contract_id", month_of(F.col("reading_date")).alias("month"))
        .agg(_sum_kwh(), F.count(F.lit(1)).alias("readings"))
    )


def period_consumption(readings: DataFrame, period: str) -> DataFrame:
    """kWh per contract for one billing period, from readings of every source."""
    bounds = period_bounds(period)
    cond = (F.col("reading_date") >= F.lit(bounds[0])) & (F.col("reading_date") < F.lit(bounds[1])) \
        if bounds else F.lit(False)
    return usage_by_contract(readings, cond, months_in([period])).select("contract_id", "total_kwh")


def monthly_consumption(readings: DataFrame) -> DataFrame:
    """kWh per contract and calendar month; months without readings have no row."""
    return usage_by_month(readings).select("contract_id", "month", "total_kwh")


def usage_in_periods(readings: DataFrame, periods: list[str]) -> DataFrame:
    """(contract_id, month, total_kwh, readings) for the given billing periods only."""
    return usage_by_month(readings, dates_in_periods(F.col("reading_date"), periods), months_in(periods))


def usage_since(readings: DataFrame, first_date: date) -> DataFrame:
    """Monthly usage over readings dated on or after ``first_date``."""
    return usage_by_month(readings, F.col("reading_date") >= F.lit(first_date), months_from(first_date))
