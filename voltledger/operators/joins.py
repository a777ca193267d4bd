"""Equi-joins between contracts, holders, tariffs, invoices, readings and prices.

Holders, contracts, invoices and readings all grow with the business, so they are
joined by shuffle (AQE splits skewed partitions, e.g. a holder with very many
contracts); only tariffs and monthly spot prices are broadcast, where Spark's size estimate allows.
Usage is always aggregated before it meets a dimension.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltledger.operators.filters import ACTIVE, active_contracts, trailing_start
from voltledger.operators.usage import usage_by_month, usage_since


def contract_details(contracts: DataFrame, holders: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Each contract inner-joined to its holder and tariff, values copied unchanged."""
    c = contracts.select(
        F.col("id").alias("contract_id"), "status", "client_id", "tariff_id"
    )
    h = holders.select(F.col("id").alias("client_id"), "full_name", "fiscal_id", "country")
    t = tariffs.select(
        F.col("id").alias("tariff_id"), "code", "price_per_kwh", "fixed_monthly", "discount_percentage"
    )
    return c.join(h, "client_id", "inner").join(t, "tariff_id", "inner").select(
        "contract_id", "status", "client_id", "full_name", "fiscal_id", "country",
        "tariff_id", "code", "price_per_kwh", "fixed_monthly", "discount_percentage",
    )


def lookup_contracts(requests: DataFrame, contracts: DataFrame, holders: DataFrame,
                     tariffs: DataFrame) -> DataFrame:
    """Every request with its contract's status, holder country and tariff code.

    ``found`` flags requests whose contract exists; the other fields are null when
    their own join fails. A repeated request keeps its own row.
    """
    c = contracts.select(
        F.col("id").alias("contract_id"), "status", "client_id", "tariff_id",
        F.lit(True).alias("_found"),
    )
    h = holders.select(F.col("id").alias("client_id"), "country")
    t = tariffs.select(F.col("id").alias("tariff_id"), "code")
    return (
        requests.select("request_id", "contract_id")
        .join(c, "contract_id", "left")
        .join(h, "client_id", "left")
        .join(t, "tariff_id", "left")
        .select("request_id", "contract_id", F.coalesce("_found", F.lit(False)).alias("found"),
                "status", "country", "code")
    )


def requests_for_active_contracts(requests: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each request flagged ``active`` when its contract exists with status exactly 'active'."""
    live = active_contracts(contracts).select(F.col("id").alias("contract_id"), F.lit(True).alias("_a"))
    return requests.select("request_id", "contract_id").join(live, "contract_id", "left").select(
        "request_id", "contract_id", F.coalesce("_a", F.lit(False)).alias("active")
    )


def contracts_without_invoice(contracts: DataFrame, invoices: DataFrame, period: str) -> DataFrame:
    """Per contract: no invoice for ``period`` (exact string), and no invoice ever."""
    per_contract = invoices.groupBy("contract_id").agg(
        F.max(F.when(F.col("billing_period") == period, 1).otherwise(0)).alias("_in_period"),
    )
    return (
        contracts.select(F.col("id").alias("contract_id"))
        .join(per_contract, "contract_id", "left")
        .select(
            "contract_id",
            F.coalesce(F.col("_in_period") == 0, F.lit(True)).alias("no_invoice_in_period"),
            F.col("_in_period").isNull().alias("no_invoice_ever"),
        )
    )


def attach_usage(contracts: DataFrame, readings: DataFrame, as_of: datetime, months: int = 6) -> DataFrame:
    """Active contracts with their monthly usage over the trailing window.

    The window is applied to the readings before the left join, so a contract with
    no readings in it keeps one row with null month and usage.
    """
    usage = usage_since(readings, trailing_start(as_of, months)).select("contract_id", "month", "total_kwh")
    live = active_contracts(contracts).select(F.col("id").alias("contract_id"))
    return live.join(usage, "contract_id", "left")


def attach_spot_price(usage: DataFrame, spot_prices: DataFrame) -> DataFrame:
    """Left join of monthly usage to the month's spot price, one price for all countries."""
    prices = spot_prices.select("month", "avg_price")
    return usage.join(prices, "month", "left")


def monthly_usage_with_price(readings: DataFrame, spot_prices: DataFrame) -> DataFrame:
    """(contract_id, month, total_kwh, avg_price) over every month with readings."""
    usage = usage_by_month(readings).select("contract_id", "month", "total_kwh")
    return attach_spot_price(usage, spot_prices).select("contract_id", "month", "total_kwh", "avg_price")


__all__ = [
    "ACTIVE", "attach_spot_price", "attach_usage", "contract_details", "contracts_without_invoice",
    "lookup_contracts", "monthly_usage_with_price", "requests_for_active_contracts",
]
