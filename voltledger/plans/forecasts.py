"""Forecasts of the energy that clients will use, for buying it ahead."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltledger.functions.time import minus_months, period_bounds, periods_between
from voltledger.operators.filters import active_contracts
from voltledger.operators.usage import period_consumption, usage_in_periods

HISTORY_MONTHS = 6


def _months_before(period: str, months: int) -> list[str]:
    start = datetime.combine(period_bounds(period)[0], time())
    first, last = (minus_months(start, n) for n in (months, 1))
    return periods_between(f"{first:%Y-%m}", f"{last:%Y-%m}")


def forecast_monthly_demand(contracts: DataFrame, readings: DataFrame, period: str, months: int = HISTORY_MONTHS) -> DataFrame:
    """Expected kWh of every active contract in ``period``: the median of the months before it.

    A month without readings counts as 0, so a supply that is rarely read is not
    overestimated; the median keeps single mis-keyed readings out. Only readings of
    those months are read. Never negative.
    """
    history = _months_before(period, months)
    usage = usage_in_periods(readings, history).groupBy("contract_id").agg(
        *[F.sum(F.when(F.col("month") == m, F.col("total_kwh").cast("double"))).alias(m) for m in history])
    ordered = F.array_sort(F.array(*[F.coalesce(F.col(f"`{m}`"), F.lit(0.0)) for m in history]))
    median = (ordered[(months - 1) // 2] + ordered[months // 2]) / 2
    return active_contracts(contracts).select(F.col("id").alias("contract_id")).join(
        usage.select("contract_id", median.alias("_median")), "contract_id", "left").select(
        "contract_id", F.lit(period).alias("month"), F.greatest(F.coalesce("_median", F.lit(0.0)), F.lit(0.0)).alias("expected_kwh"))


def forecast_errors(forecast: DataFrame, readings: DataFrame, period: str) -> DataFrame:
    """Median absolute error of a forecast beside that of repeating the month before.

    One row for all its contracts and one for those with readings in ``period``.
    """
    before = _months_before(period, 1)[0]
    actual, last = (period_consumption(readings, p).select("contract_id", F.col("total_kwh").cast("double").alias(name))
                    for p, name in ((period, "actual"), (before, "last")))
    rows = forecast.join(actual, "contract_id", "left").join(last, "contract_id", "left")
    real = F.coalesce("actual", F.lit(0.0))
    rows = rows.select(F.explode(F.when(F.col("actual").isNull(), F.array(F.lit("all"))).otherwise(
        F.array(F.lit("all"), F.lit("with_readings")))).alias("contracts"), F.abs(F.col("expected_kwh") - real).alias("error"),
        F.abs(F.coalesce("last", F.lit(0.0)) - real).alias("plain_error"))
    return rows.groupBy("contracts").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("error", 0.5, 10_000).alias("median_error"),
                                         F.percentile_approx("plain_error", 0.5, 10_000).alias("plain_median_error"))
