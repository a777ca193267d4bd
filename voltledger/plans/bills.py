"""Bills item by item, and what other rules or other tariffs would have charged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltledger.functions.money import NET, with_vat
from voltledger.functions.tariffs import FIXED, FLAT, INDEXED, UNKNOWN, strategy_family
from voltledger.operators.filters import active_contracts
from voltledger.operators.pricing import STRATEGY_RULES, rule_name, rule_price, vat_rate

PAIR = ["contract_id", "billing_period"]


def itemise(priced: DataFrame, holders: DataFrame) -> DataFrame:
    """Energy, fee, discount and VAT of every accepted bill, with the client's name and address for mail.

    ``priced`` comes from :func:`voltledger.plans.invoicing.price_details`. Each item is
    rounded once; the discount takes up any cent of rounding, so the items add up.
    """
    family = strategy_family(F.col("code"))
    unit = F.when(family == FIXED, F.col("price_per_kwh")).when(family == INDEXED, F.col("avg_price")).when(
        family == FLAT, F.lit(0)).cast("decimal(10,6)")
    h = holders.select(F.col("id").alias("client_id"), "full_name", "email")
    bills = priced.filter(F.col("reject_reason").isNull()).join(h, "client_id", "left").select(
        *PAIR, "full_name", "email", F.col("usage").alias("total_kwh"), unit.alias("unit_price"),
        (F.col("usage") * unit).cast("decimal(18,2)").alias("energy_amount"), F.col("fixed_monthly").alias("fee_amount"),
        F.col("net_amount").cast("decimal(10,2)").alias("net_amount"), "total_amount")
    discount = F.col("energy_amount") + F.col("fee_amount") - F.col("net_amount")
    return bills.select(
        *PAIR, "full_name", "email", "total_kwh", "unit_price", "energy_amount", "fee_amount",
        discount.cast("decimal(19,2)").alias("discount_amount"), "net_amount",
        (F.col("total_amount") - F.col("net_amount")).cast("decimal(10,2)").alias("vat_amount"), "total_amount")


def bill_documents(bills: DataFrame) -> DataFrame:
    """One mail for each bill: ``email``, ``subject`` and ``body``."""
    def line(label: str, column: str, unit: str = "EUR") -> Column:
        return F.concat(F.rpad(F.lit(label), 10, " "), F.lpad(F.col(column).cast("string"), 16, " "), F.lit(" " + unit))

    body = F.concat_ws("\n", F.concat(F.lit("Dear "), F.coalesce("full_name", F.lit("client")), F.lit(",")), F.lit(""), line("Used", "total_kwh", "kWh"),
                       line("Energy", "energy_amount"), line("Fee", "fee_amount"), line("Discount", "discount_amount"),
                       line("VAT", "vat_amount"), line("Total", "total_amount"))
    subject = F.format_string("Electricity bill %s, contract %d", "billing_period", "contract_id")
    return bills.select(*PAIR, "email", subject.alias("subject"), body.alias("body"))


def changed_bills(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Contract-months that two sets of rules bill differently, or that only one of them bills."""
    sides = [df.select(*PAIR, F.col("total_amount").alias(f"{name}_amount"), F.col("reject_reason").alias(f"{name}_reason"))
             for name, df in (("legacy", legacy), ("current", current))]
    difference = F.coalesce("current_amount", F.lit(0)) - F.coalesce("legacy_amount", F.lit(0))
    return sides[0].join(sides[1], PAIR).filter(~F.col("legacy_amount").eqNullSafe(F.col("current_amount"))).select(
        *PAIR, "legacy_amount", "legacy_reason", "current_amount", "current_reason", difference.cast("decimal(11,2)").alias("difference"))


def cheapest_tariffs(contracts: DataFrame, holders: DataFrame, tariffs: DataFrame, monthly: DataFrame,
                     spot_prices: DataFrame) -> DataFrame:
    """The tariff that would have cost each active contract least, and what switching saves.

    Candidates are the contract's own tariff and the active ones of its holder's country,
    if they can price at all. ``monthly`` is the usage to price; months without a market
    price are left out for every tariff, so that all are compared over the same months.
    There are few tariffs, so each contract meets a handful of rows.
    """
    usage = monthly.join(spot_prices.filter(F.col("avg_price").isNotNull()), "month").select(
        "contract_id", F.col("total_kwh").cast("decimal(15,3)").alias("usage"), "avg_price")
    h = holders.select(F.col("id").alias("client_id"), "country")
    live = active_contracts(contracts).select(F.col("id").alias("contract_id"), "client_id", "tariff_id").join(
        usage.select("contract_id").distinct(), "contract_id", "left_semi").join(h, "client_id", "left")
    able = tariffs.filter(F.col("price_per_kwh").isNotNull() & F.col("fixed_monthly").isNotNull()
                          & (strategy_family(F.col("code")) != UNKNOWN))
    prices = ["code", "price_per_kwh", "fixed_monthly", "discount_percentage"]
    own = live.join(able.select(F.col("id").alias("tariff_id"), F.col("id").alias("candidate"), *prices), "tariff_id")
    offered = able.filter(F.col("active") & (F.coalesce("discount_percentage", F.lit(0)) < 100)).select(
        F.col("id").alias("candidate"), "country", *prices)
    others = live.join(offered, "country").filter(~F.col("candidate").eqNullSafe(F.col("tariff_id")))
    priced = own.unionByName(others).join(usage, "contract_id")
    net = rule_price(STRATEGY_RULES, rule_name(STRATEGY_RULES, F.col("code"))).cast(NET)
    costs = priced.groupBy("contract_id", "tariff_id", "candidate").agg(
        F.sum(with_vat(net, vat_rate(F.col("country"))).cast("decimal(20,2)")).cast("decimal(24,2)").alias("cost"))
    is_own = F.col("candidate") == F.col("tariff_id")
    best = costs.groupBy("contract_id").agg(
        F.min(F.struct("cost", (~is_own).alias("other"), "candidate")).alias("best"),
        F.max(F.when(is_own, F.col("cost"))).alias("current_cost"))
    return live.select("contract_id", "tariff_id").join(best, "contract_id", "left").select(
        "contract_id", "tariff_id", "current_cost", F.col("best.candidate").alias("best_tariff_id"), F.col("best.cost").alias("best_cost"),
        (F.col("current_cost") - F.col("best.cost")).cast("decimal(25,2)").alias("saving"))
