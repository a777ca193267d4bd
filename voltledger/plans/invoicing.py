"""Draft invoices for (contract, period) requests, with a reason for every rejection.

One plan prices every request at once: readings are reduced to distinct rows and
summed per contract and month for the requested months only (the date ranges reach
the scan), contracts, holders, invoices and usage are left-joined on their keys,
tariffs and spot prices are broadcast, and one projection yields the amount or the
first failing guard. One bad contract never stops the rest.

Three profiles reproduce the three generations of billing rules:

* ``PROCEDURE`` -- the stored procedure: active contracts, five guards, energy plus
  fee for every tariff, no discount and no tax.
* ``LEGACY`` -- the first calculator: any existing contract, 'FIX' anywhere in the
  code is fixed, the FIX_PROMO code gets 10% off, spot-indexed and flat tariffs, VAT.
* ``STRATEGY`` -- the current rules: active contracts, ordered tariff rules with a
  per-tariff percentage discount, spot-indexed and flat tariffs, VAT.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltledger.functions.money import NET, narrow_kwh, to_cents, with_vat
from voltledger.functions.time import is_valid_period
from voltledger.operators.filters import ACTIVE
from voltledger.operators.pricing import (
    ANY_TARIFF,
    LEGACY_RULES,
    STRATEGY_RULES,
    TariffRule,
    rule_name,
    rule_price,
    rule_uses_spot,
    vat_rate,
)
from voltledger.operators.usage import usage_in_periods

# Rejection reasons in guard order, with the error codes the billing database raises.
INVALID_PERIOD = "INVALID_PERIOD"
CONTRACT_UNAVAILABLE = "CONTRACT_UNAVAILABLE"
ALREADY_INVOICED = "ALREADY_INVOICED"
NO_READINGS = "NO_READINGS"
NEGATIVE_CONSUMPTION = "NEGATIVE_CONSUMPTION"
TARIFF_NOT_CONFIGURED = "TARIFF_NOT_CONFIGURED"
UNKNOWN_TARIFF = "UNKNOWN_TARIFF"
NO_SPOT_PRICE = "NO_SPOT_PRICE"
AMOUNT_OVERFLOW = "AMOUNT_OVERFLOW"
REJECT_CODES = {
    CONTRACT_UNAVAILABLE: 50001,
    ALREADY_INVOICED: 50002,
    NO_READINGS: 50003,
    TARIFF_NOT_CONFIGURED: 50004,
    NEGATIVE_CONSUMPTION: 50005,
}
RESULT_COLUMNS = ["contract_id", "billing_period", "total_kwh", "total_amount", "status",
                  "reject_code", "reject_reason"]
PAIR = ["contract_id", "billing_period"]
RUN_SUMMARY_SCHEMA = ("billing_period string, outcome string, contracts long, total_amount decimal(20,2), "
                      "run_at timestamp_ntz")
NIGHT_SCHEMA = (
    "run_date date, contract_id long, billing_period string, total_kwh decimal(12,3), total_amount decimal(10,2), "
    "status string, reject_code int, reject_reason string")


@dataclass(frozen=True)
class Profile:
    """Which guards apply and how tariffs are priced."""

    name: str
    rules: tuple[TariffRule, ...]
    require_active: bool      # unavailable unless status is exactly 'active' (else: only if missing)
    reject_no_readings: bool  # no readings is a rejection (else the usage is 0)
    reject_negative: bool     # a negative monthly sum is a rejection (zero passes)
    reject_unmatched: bool    # a code no rule supports is a rejection
    add_vat: bool             # total = net + net x VAT rate of the holder's country


PROCEDURE = Profile("procedure", (ANY_TARIFF,), True, True, True, False, False)
LEGACY = Profile("legacy", LEGACY_RULES, False, False, False, True, True)
STRATEGY = Profile("strategy", STRATEGY_RULES, True, False, False, True, True)
PROFILES = {p.name: p for p in (PROCEDURE, LEGACY, STRATEGY)}


def requested_periods(pairs: DataFrame) -> list[str]:
    """The distinct valid periods requested: a calendar-bounded handful of strings.

    They become date ranges on the readings scan, so only those months are read.
    """
    rows = pairs.filter(is_valid_period(F.col("billing_period"))).select("billing_period").distinct().collect()
    return sorted(r[0] for r in rows)


def _reason(profile: Profile, valid: Column, check_invoiced: bool) -> Column:
    chain = F.when(~valid, F.lit(INVALID_PERIOD))
    if profile.require_active:
        unavailable = ~F.coalesce(F.col("status") == ACTIVE, F.lit(False))
    else:
        unavailable = F.col("_found").isNull()
    chain = chain.when(unavailable, F.lit(CONTRACT_UNAVAILABLE))
    if check_invoiced:
        chain = chain.when(F.col("_invoiced").isNotNull(), F.lit(ALREADY_INVOICED))
    if profile.reject_no_readings:
        chain = chain.when(F.col("_wide_kwh").isNull(), F.lit(NO_READINGS))
    if profile.reject_negative:
        chain = chain.when(F.col("_wide_kwh") < 0, F.lit(NEGATIVE_CONSUMPTION))
    not_configured = (F.col("_tariff").isNull() | F.col("price_per_kwh").isNull()
                      | F.col("fixed_monthly").isNull())
    chain = chain.when(not_configured, F.lit(TARIFF_NOT_CONFIGURED))
    if profile.reject_unmatched:
        chain = chain.when(F.col("_rule").isNull(), F.lit(UNKNOWN_TARIFF))
    uses_spot = rule_uses_spot(profile.rules, F.col("_rule"))
    chain = chain.when(uses_spot & F.col("avg_price").isNull(), F.lit(NO_SPOT_PRICE))
    chain = chain.when(F.col("usage").isNull() | F.col("_total").isNull(), F.lit(AMOUNT_OVERFLOW))
    return chain


def _reject_code(reason: Column) -> Column:
    chain = None
    for name, code in REJECT_CODES.items():
        chain = F.when(reason == name, F.lit(code)) if chain is None else chain.when(reason == name, F.lit(code))
    return chain.cast("int")


def price_requests(
    requests: DataFrame,
    *,
    contracts: DataFrame,
    holders: DataFrame,
    tariffs: DataFrame,
    invoices: DataFrame,
    readings: DataFrame,
    spot_prices: DataFrame,
    profile: Profile = STRATEGY,
    periods: Sequence[str] | None = None,
    check_invoiced: bool = True,
    usage: DataFrame | None = None,
) -> DataFrame:
    """One row per distinct (contract_id, billing_period) of ``requests``, priced or rejected.

    Columns: contract_id, billing_period, total_kwh decimal(12,3), total_amount
    decimal(10,2), status ('draft' or null), reject_code, reject_reason. Rejected rows
    have null usage, amount and status. ``periods`` may name the requested months when
    the caller knows them; otherwise they are read from the requests. ``usage`` may
    pass monthly sums (contract_id, month, total_kwh) the caller already computed.
    """
    df = price_details(requests, contracts=contracts, holders=holders, tariffs=tariffs, invoices=invoices,
                       readings=readings, spot_prices=spot_prices, profile=profile, periods=periods,
                       check_invoiced=check_invoiced, usage=usage)
    ok = F.col("reject_reason").isNull()
    return df.select(
        "contract_id", "billing_period",
        F.when(ok, F.col("usage")).alias("total_kwh"),
        F.when(ok, F.col("total_amount")).alias("total_amount"),
        F.when(ok, F.lit("draft")).alias("status"),
        _reject_code(F.col("reject_reason")).alias("reject_code"),
        "reject_reason",
    )


def price_details(
    requests: DataFrame,
    *,
    contracts: DataFrame,
    holders: DataFrame,
    tariffs: DataFrame,
    invoices: DataFrame | None,
    readings: DataFrame | None,
    spot_prices: DataFrame,
    profile: Profile = STRATEGY,
    periods: Sequence[str] | None = None,
    check_invoiced: bool = True,
    usage: DataFrame | None = None,
) -> DataFrame:
    """What :func:`price_requests` computes, with the figures behind each amount.

    Columns: contract_id, billing_period, client_id, the tariff's code, price_per_kwh and
    fixed_monthly, usage, avg_price (the month's spot price), net_amount (exact, before VAT),
    total_amount and reject_reason.
    """
    pairs = requests.select(*PAIR).distinct()
    if usage is None:
        if periods is None:
            periods = requested_periods(pairs)
        usage = usage_in_periods(readings, list(periods))
    usage = usage.select(
        "contract_id", F.col("month").alias("billing_period"), F.col("total_kwh").alias("_wide_kwh"),
    )
    # The distinct pairs, the invoiced pairs and the monthly usage all come out of
    # aggregations keyed on (contract, period), so these joins need no new shuffle;
    # contracts and holders follow on their own keys.
    df = pairs
    if check_invoiced:
        held = invoices if periods is None else invoices.filter(F.col("billing_period").isin(list(periods)))
        invoiced = held.select(*PAIR).distinct().withColumn("_invoiced", F.lit(True))
        df = df.join(invoiced, PAIR, "left")
    df = df.join(usage, PAIR, "left")
    c = contracts.select(F.col("id").alias("contract_id"), "status", "tariff_id", "client_id",
                         F.lit(True).alias("_found"))
    df = df.join(c, "contract_id", "left")
    if profile.add_vat:
        df = df.join(holders.select(F.col("id").alias("client_id"), "country"), "client_id", "left")
    t = tariffs.select(
        F.col("id").alias("tariff_id"), "code", "price_per_kwh", "fixed_monthly", "discount_percentage",
        F.lit(True).alias("_tariff"),
    )
    df = df.join(t, "tariff_id", "left")
    if any(r.uses_spot_price for r in profile.rules):
        spot = spot_prices.select(F.col("month").alias("billing_period"), "avg_price")
        df = df.join(spot, "billing_period", "left")
    else:
        df = df.withColumn("avg_price", F.lit(None).cast("decimal(10,6)"))

    wide = F.col("_wide_kwh") if profile.reject_no_readings else F.coalesce(
        F.col("_wide_kwh"), F.lit(0).cast("decimal(22,3)"))
    df = df.withColumn("usage", narrow_kwh(wide)).withColumn("_rule", rule_name(profile.rules, F.col("code")))
    net = rule_price(profile.rules, F.col("_rule")).try_cast(NET)
    total = to_cents(with_vat(net, vat_rate(F.col("country")))) if profile.add_vat else to_cents(net)
    df = df.withColumn("_total", total)
    reason = _reason(profile, is_valid_period(F.col("billing_period")), check_invoiced)
    return df.select(*PAIR, "client_id", "code", "price_per_kwh", "fixed_monthly", "usage", "avg_price", net.alias("net_amount"), F.col("_total").alias("total_amount"),
                     reason.alias("reject_reason"))


def invoice_rejections(results: DataFrame) -> DataFrame:
    """The rejected requests of a pricing result: the first failing guard of each."""
    return results.filter(F.col("reject_reason").isNotNull()).select(*PAIR, "reject_code", "reject_reason")


def billing_run_summary(results: DataFrame) -> DataFrame:
    """Per period and outcome ('draft' or the rejection reason): row count and amount."""
    outcome = F.coalesce(F.col("reject_reason"), F.col("status"))
    return results.groupBy("billing_period", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"),
    )


def contracts_due(contracts: DataFrame, invoices: DataFrame, period: str) -> DataFrame:
    """Active contracts with no invoice, of any status, for ``period``."""
    billed = invoices.filter(F.col("billing_period") == period).select("contract_id")
    return (
        contracts.filter(F.col("status") == ACTIVE).select(F.col("id").alias("contract_id"))
        .join(billed, "contract_id", "left_anti")
        .withColumn("billing_period", F.lit(period))
    )


def unbilled_months(contracts: DataFrame, invoices: DataFrame, monthly_usage: DataFrame) -> DataFrame:
    """(contract_id, billing_period) of active contracts with readings but no invoice that month."""
    live = contracts.filter(F.col("status") == ACTIVE).select(F.col("id").alias("contract_id"))
    return (
        monthly_usage.select("contract_id", F.col("month").alias("billing_period"))
        .join(live, "contract_id", "left_semi")
        .join(invoices.select(*PAIR), PAIR, "left_anti")
    )


def reprice_drafts(invoices: DataFrame, repriced: DataFrame) -> DataFrame:
    """Stored drafts beside what the current rules bill for the same contract and period."""
    drafts = invoices.filter((F.col("status") == "draft") & is_valid_period(F.col("billing_period")))
    r = repriced.select(*PAIR, F.col("total_amount").alias("recomputed_amount"))
    return drafts.join(r, PAIR, "left").select(
        "id", "contract_id", "billing_period",
        F.col("total_amount").alias("stored_amount"),
        "recomputed_amount",
        (F.col("recomputed_amount") - F.col("total_amount")).cast("decimal(11,2)").alias("difference"),
    )
