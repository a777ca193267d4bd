"""Consumption and invoicing reports over the billing tables.

Readings are summed per contract before they meet contracts or holders, so every
join sees one row per contract (or contract-month) and a contract with a very large
share of the readings costs no more than any other after the partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltledger.functions.tariffs import strategy_family
from voltledger.functions.time import date_in, month_of
from voltledger.operators.filters import active_contracts, trailing_start, year_bounds
from voltledger.operators.usage import (
    distinct_readings,
    months_from,
    months_in,
    usage_by_contract,
    usage_by_month,
    usage_since,
)
from voltledger.sources.schemas import KWH, KWH_SUM, MONEY_SUM


def _active_with_holder_and_tariff(contracts: DataFrame, holders: DataFrame, tariffs: DataFrame) -> DataFrame:
    c = active_contracts(contracts).select(F.col("id").alias("contract_id"), "client_id", "tariff_id")
    h = holders.select(F.col("id").alias("client_id"), "full_name")
    t = tariffs.select(F.col("id").alias("tariff_id"), "code")
    return c.join(h, "client_id", "inner").join(t, "tariff_id", "inner")


def _yearly_usage(readings: DataFrame, as_of: datetime) -> DataFrame:
    cond = date_in(F.col("reading_date"), *year_bounds(as_of))
    months = months_in([f"{as_of.year:04d}-{m:02d}" for m in range(1, 13)])
    return usage_by_contract(readings, cond, months).select("contract_id", "total_kwh")


def yearly_consumption_per_contract(contracts: DataFrame, holders: DataFrame, tariffs: DataFrame,
                                    readings: DataFrame, as_of: datetime) -> DataFrame:
    """Active contracts with holder name, tariff code and kWh used in the year of ``as_of``.

    Ordered by usage, largest first, contracts without readings (null) last.
    """
    base = _active_with_holder_and_tariff(contracts, holders, tariffs)
    out = base.join(_yearly_usage(readings, as_of), "contract_id", "left")
    return out.select("contract_id", "full_name", "code", "total_kwh").orderBy(
        F.col("total_kwh").desc_nulls_last(), F.col("contract_id").asc()
    )


def yearly_consumption_report(contracts: DataFrame, holders: DataFrame, tariffs: DataFrame,
                              readings: DataFrame, as_of: datetime) -> DataFrame:
    """kWh used in the year of ``as_of`` per client name and tariff code, largest first.

    Namesakes and a client's several contracts on one tariff share a row; a group
    without readings has a null total and sorts last.
    """
    per_contract = _active_with_holder_and_tariff(contracts, holders, tariffs).join(
        _yearly_usage(readings, as_of), "contract_id", "left")
    return (
        per_contract.groupBy("full_name", "code")
        .agg(F.sum("total_kwh").cast(KWH_SUM).alias("total_kwh"))
        .orderBy(F.col("total_kwh").desc_nulls_last(), F.col("full_name").asc_nulls_last(),
                 F.col("code").asc_nulls_last())
    )


def country_consumption_report(contracts: DataFrame, holders: DataFrame, readings: DataFrame,
                               as_of: datetime, months: int = 6,
                               countries: Sequence[str] = ("ES", "PT")) -> DataFrame:
    """Per country: active contracts, and mean kWh per contract-month with readings.

    The window starts at ``as_of`` minus ``months`` compared as a timestamp and has no
    upper end; months without readings are not counted as zeros.
    """
    h = holders.filter(F.col("country").isin(list(countries))).select(F.col("id").alias("client_id"), "country")
    c = active_contracts(contracts).select(F.col("id").alias("contract_id"), "client_id").join(h, "client_id")
    # Contract-months are first folded per contract, so the country step sees one
    # row per contract and needs no distinct count.
    per_contract = usage_since(readings, trailing_start(as_of, months)).groupBy("contract_id").agg(
        F.sum("total_kwh").alias("_kwh"), F.count(F.lit(1)).alias("_months"))
    return (
        c.join(per_contract, "contract_id", "left")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("total_active_contracts"),
            (F.sum("_kwh").cast("double") / F.sum("_months")).alias("avg_monthly_consumption"),
        )
    )


def _invoiced_contracts(invoices: DataFrame) -> DataFrame:
    return invoices.select("contract_id").distinct()


def clients_with_uninvoiced_contracts(contracts: DataFrame, holders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per (full_name, fiscal_id): number of contracts, of any status, with no invoice at all."""
    h = holders.select(F.col("id").alias("client_id"), "full_name", "fiscal_id")
    return (
        contracts.select(F.col("id").alias("contract_id"), "client_id")
        .join(_invoiced_contracts(invoices), "contract_id", "left_anti")
        .join(h, "client_id", "inner")
        .groupBy("full_name", "fiscal_id")
        .agg(F.count(F.lit(1)).alias("contract_count"))
    )


def never_invoiced_clients(contracts: DataFrame, holders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Holders with contracts none of which was ever invoiced, with their contract count."""
    flagged = contracts.select(F.col("id").alias("contract_id"), "client_id").join(
        _invoiced_contracts(invoices).withColumn("_invoiced", F.lit(1)), "contract_id", "left")
    per_client = flagged.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("contract_count"), F.max("_invoiced").alias("_any")
    ).filter(F.col("_any").isNull())
    h = holders.select(F.col("id").alias("client_id"), "full_name", "fiscal_id")
    return per_client.join(h, "client_id", "inner").select("client_id", "full_name", "fiscal_id", "contract_count")


def tariff_mix_by_country(contracts: DataFrame, holders: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Active contracts per holder country (as stored) and current tariff family."""
    c = active_contracts(contracts).select("client_id", "tariff_id")
    h = holders.select(F.col("id").alias("client_id"), "country")
    t = tariffs.select(F.col("id").alias("tariff_id"), strategy_family(F.col("code")).alias("family"))
    return (
        c.join(h, "client_id", "inner").join(t, "tariff_id", "inner")
        .groupBy("country", "family").agg(F.count(F.lit(1)).alias("contracts"))
    )


def invoice_totals_by_period_country(invoices: DataFrame, contracts: DataFrame, holders: DataFrame) -> DataFrame:
    """Invoice count and billed amount per period, holder country and status, as stored."""
    c = contracts.select(F.col("id").alias("contract_id"), "client_id")
    h = holders.select(F.col("id").alias("client_id"), "country")
    return (
        invoices.select("contract_id", "billing_period", "status", "total_amount")
        .join(c, "contract_id", "left").join(h, "client_id", "left")
        .groupBy("billing_period", "country", "status")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"))
    )


def approx_monthly_consumption_quantiles(readings: DataFrame, contracts: DataFrame, holders: DataFrame,
                                         accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of contract-month usage per country and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error 1/accuracy), so
    a large group never has to be sorted in one task.
    """
    usage = usage_by_month(readings).select("contract_id", "month", "total_kwh")
    c = contracts.select(F.col("id").alias("contract_id"), "client_id")
    h = holders.select(F.col("id").alias("client_id"), "country")
    q = F.percentile_approx(F.col("total_kwh").cast("double"), [0.5, 0.9], accuracy)
    return (
        usage.join(c, "contract_id").join(h, "client_id")
        .groupBy("country", "month")
        .agg(F.count(F.lit(1)).alias("contract_months"), q.alias("_q"))
        .select("country", "month", "contract_months", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_active_meters_per_month(readings: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct contracts with a kWh reading per month (HyperLogLog sketch).

    Each task keeps one compact binary sketch per month (2^16 buckets: about 0.4 %
    standard error), so a month's readings are never shuffled; a repeated reading cannot
    change a distinct count, so no de-duplication is needed either. The same sketches
    can be stored per day and merged with ``hll_union_agg`` for any range of days.
    """
    return (
        readings.filter(F.col("reading_date").isNotNull() & F.col("kwh_consumed").isNotNull())
        .groupBy(month_of(F.col("reading_date")).alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("contract_id", lg_config_k)).alias("contracts"))
    )


def late_readings_for_invoiced_periods(readings: DataFrame, invoices: DataFrame) -> DataFrame:
    """Readings that arrived after their month's invoice was created, per (reading, invoice)."""
    r = (
        readings.filter(F.col("reading_date").isNotNull() & F.col("created_at").isNotNull())
        .select(F.col("id").alias("reading_id"), "contract_id", month_of(F.col("reading_date")).alias("billing_period"),
                "kwh_consumed", F.col("created_at").alias("_arrived"))
    )
    i = invoices.filter(F.col("created_at").isNotNull()).select(
        F.col("id").alias("invoice_id"), "contract_id", "billing_period", F.col("created_at").alias("_invoiced"))
    return (
        r.join(i, ["contract_id", "billing_period"], "inner")
        .filter(F.col("_arrived") > F.col("_invoiced"))
        .dropDuplicates(["reading_id", "invoice_id", "contract_id", "billing_period", "kwh_consumed", "_arrived"])
        .select("reading_id", "invoice_id", "contract_id", "billing_period", "kwh_consumed")
    )


def estimate_annual_kwh(contracts: DataFrame, readings: DataFrame, as_of: datetime) -> DataFrame:
    """Annual consumption estimate for contracts lacking one, from the last 12 months of readings.

    The readings dated in the year before ``as_of`` are summed and scaled to 365 days
    over the span they cover (from the earliest such reading to the run date), so a
    contract with a short history is extrapolated rather than under-counted. Contracts
    without readings in that year get no estimate (null) and ``method`` 'no_history';
    an estimate too large for the contract's decimal(12,3) column (mis-keyed readings)
    is null with ``method`` 'out_of_range'.
    """
    run_date = as_of.date()
    start = run_date.replace(year=run_date.year - 1) if not (run_date.month == 2 and run_date.day == 29) \
        else run_date.replace(year=run_date.year - 1, day=28)
    window = distinct_readings(readings, date_in(F.col("reading_date"), start, run_date), months_from(start))
    per_contract = window.groupBy("contract_id").agg(
        F.sum("kwh_consumed").alias("_kwh"), F.min("reading_date").alias("_first"),
        F.count(F.lit(1)).alias("readings"),
    )
    lacking = contracts.filter(F.col("estimated_annual_kwh").isNull()).select(F.col("id").alias("contract_id"))
    days = F.datediff(F.lit(run_date), F.col("_first"))
    estimate = (F.col("_kwh") * F.lit(365) / F.greatest(days, F.lit(1))).try_cast(KWH)
    return lacking.join(per_contract, "contract_id", "left").select(
        "contract_id",
        F.coalesce(F.col("readings"), F.lit(0)).alias("readings"),
        F.col("_first").alias("history_from"),
        F.when(F.col("_kwh").isNotNull(), estimate).alias("estimated_annual_kwh"),
        F.when(F.col("_kwh").isNull(), F.lit("no_history"))
        .when(estimate.isNull(), F.lit("out_of_range"))
        .when(days >= 365, F.lit("last_12_months"))
        .otherwise(F.lit("extrapolated")).alias("method"),
    )


def suspect_readings(readings: DataFrame, factor: int = 100, floor_kwh: str = "1000",
                     accuracy: int = 10_000) -> DataFrame:
    """Readings far outside their contract's usual size, for review before billing.

    A contract's typical reading is the approximate median of its readings' absolute
    kWh (a bounded sketch per contract, so a contract with a very large share of
    readings needs no sort in one task). It is taken over the readings as delivered:
    re-sent copies barely move an approximate median. Only readings beyond
    ``floor_kwh`` can be reported, so just those are de-duplicated and joined. A reading is
    ``mis_keyed`` when it exceeds ``factor`` times that and ``floor_kwh``;
    ``large_correction`` when it is a negative correction beyond the same bound.
    """
    distinct = distinct_readings(readings.filter(F.abs("kwh_consumed") > F.lit(floor_kwh).cast("decimal(12,3)")))
    delivered = readings.filter(F.col("reading_date").isNotNull() & F.col("kwh_consumed").isNotNull())
    typical = delivered.groupBy("contract_id").agg(
        F.percentile_approx(F.abs(F.col("kwh_consumed")), 0.5, accuracy).alias("typical_kwh"))
    bound = F.greatest(F.col("typical_kwh") * F.lit(factor), F.lit(floor_kwh).cast("decimal(12,3)"))
    reason = (F.when(F.col("kwh_consumed") > bound, F.lit("mis_keyed"))
              .when(-F.col("kwh_consumed") > bound, F.lit("large_correction")))
    return (
        distinct.join(typical, "contract_id")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(F.col("id").alias("reading_id"), "contract_id", "reading_date", "kwh_consumed",
                F.col("typical_kwh").cast(KWH).alias("typical_kwh"), "reason")
    )


def tariff_margin_by_month(priced: DataFrame) -> DataFrame:
    """Charge before VAT, market cost of the energy and their difference, per month and tariff family.

    ``priced`` are contract-months with the figures behind their bill (see
    :func:`voltledger.plans.invoicing.price_details`). Months without a market price and
    contract-months that cannot be billed are left out. Money is summed exactly and
    rounded once.
    """
    billed = priced.filter(F.col("reject_reason").isNull() & F.col("avg_price").isNotNull())
    cost = (F.col("usage") * F.col("avg_price")).cast("decimal(38,13)")
    charged, spent = F.sum(F.col("net_amount").cast("decimal(38,13)")), F.sum(cost)
    return billed.groupBy(F.col("billing_period").alias("month"), strategy_family(F.col("code")).alias("family")).agg(
        F.count(F.lit(1)).alias("contracts"), F.sum("usage").cast("decimal(28,3)").alias("total_kwh"),
        charged.cast("decimal(24,2)").alias("charged"), spent.cast("decimal(24,2)").alias("energy_cost"),
        (charged - spent).cast("decimal(24,2)").alias("margin"))


AGE_BUCKETS = (30, 60, 90)


def invoice_aging(invoices: DataFrame, contracts: DataFrame, holders: DataFrame, as_of: datetime,
                  buckets: Sequence[int] = AGE_BUCKETS) -> DataFrame:
    """Unpaid invoices (status 'issued' or 'overdue') by holder country and days since issue.

    Age is whole days from the issue date to the run date, bucketed '0-30', '31-60',
    '61-90' and '90+' (by default); an issue date after the run date is 'future'.
    Invoices without an issue date cannot age and are left out; a missing contract or
    holder gives a null country.
    """
    days = F.datediff(F.lit(as_of.date()), F.to_date("issued_at"))
    bucket = F.when(days < 0, F.lit("future"))
    low = 0
    for high in buckets:
        bucket = bucket.when(days <= high, F.lit(f"{low}-{high}"))
        low = high + 1
    bucket = bucket.otherwise(F.lit(f"{buckets[-1]}+"))
    c = contracts.select(F.col("id").alias("contract_id"), "client_id")
    h = holders.select(F.col("id").alias("client_id"), "country")
    return (
        invoices.filter(F.col("status").isin("issued", "overdue") & F.col("issued_at").isNotNull())
        .select("contract_id", "total_amount", bucket.alias("age_bucket"))
        .join(c, "contract_id", "left").join(h, "client_id", "left")
        .groupBy("country", "age_bucket")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"))
    )


def unbilled_usage(readings: DataFrame, invoices: DataFrame, contracts: DataFrame, holders: DataFrame) -> DataFrame:
    """kWh read in a month for which the contract has no invoice, per period and holder country.

    Contract-months come from the distinct readings of every source, whatever the
    contract's status; a month counts as billed when any invoice holds exactly that
    period string. Readings of unknown contracts fall under a null country.
    """
    monthly = usage_by_month(readings).select("contract_id", F.col("month").alias("billing_period"), "total_kwh")
    billed = invoices.select("contract_id", "billing_period").distinct()
    c = contracts.select(F.col("id").alias("contract_id"), "client_id")
    h = holders.select(F.col("id").alias("client_id"), "country")
    return (
        monthly.join(billed, ["contract_id", "billing_period"], "left_anti")
        .join(c, "contract_id", "left").join(h, "client_id", "left")
        .groupBy("billing_period", "country")
        .agg(F.count(F.lit(1)).alias("contracts"), F.sum("total_kwh").cast(KWH_SUM).alias("total_kwh"))
    )
