"""Tariff pricing and VAT as column expressions over a contract-period table.

A tariff rule is a test on the tariff code and a price formula. An ordered list of
rules is folded into one ``when`` chain, so pricing stays inside whole-stage codegen:
no Python runs per row. The three invoicing profiles differ only in their rule lists
and guards (see :mod:`voltledger.plans.invoicing`).

Inputs a rule may read, by column name:
``usage`` (kWh, decimal(12,3)), ``price_per_kwh``, ``fixed_monthly``,
``discount_percentage``, ``avg_price`` (the month's spot price) and ``code``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltledger.functions.money import dec, percent_factor
from voltledger.functions.tariffs import (
    FIX_MARK,
    FLAT_CODE,
    INDEX_MARK,
    PROMO_CODE,
    PROMO_FACTOR,
    VOLUME_FACTOR,
    VOLUME_THRESHOLD,
    legacy_family,
    strategy_family,
)
from voltledger.sources.schemas import EXACT, RATE

# VAT by the holder's country; any other country, or none, pays the default rate.
VAT_RATES: Mapping[str, str] = {"PT": "0.23", "ES": "0.21"}
DEFAULT_VAT = "0.21"


@dataclass(frozen=True)
class TariffRule:
    """A user-defined tariff: ``supports(code)`` and ``price()`` return Columns."""

    name: str
    supports: Callable[[Column], Column]
    price: Callable[[], Column]
    uses_spot_price: bool = False


def energy_plus_fee(unit_price: str = "price_per_kwh") -> Column:
    return F.col("usage") * F.col(unit_price) + F.col("fixed_monthly")


def _fixed_with_percentage() -> Column:
    pct = F.col("discount_percentage")
    return energy_plus_fee() * F.when(pct > 0, percent_factor(pct)).otherwise(dec("1"))


def _fixed_with_promotion() -> Column:
    return energy_plus_fee() * F.when(F.col("code") == PROMO_CODE, dec(PROMO_FACTOR)).otherwise(dec("1"))


def _indexed() -> Column:
    volume = F.when(F.col("usage") > dec(VOLUME_THRESHOLD), dec(VOLUME_FACTOR)).otherwise(dec("1"))
    return energy_plus_fee("avg_price") * volume


def _flat() -> Column:
    return F.col("fixed_monthly")


# Every tariff priced as energy plus fee: the stored procedure's single formula.
ANY_TARIFF = TariffRule("energy_plus_fee", lambda code: F.lit(True), energy_plus_fee)
LEGACY_RULES: tuple[TariffRule, ...] = (
    TariffRule("fixed", lambda code: code.contains(FIX_MARK), _fixed_with_promotion),
    TariffRule("indexed", lambda code: code.contains(INDEX_MARK), _indexed, uses_spot_price=True),
    TariffRule("flat", lambda code: code == FLAT_CODE, _flat),
)
STRATEGY_RULES: tuple[TariffRule, ...] = (
    TariffRule("fixed", lambda code: code.startswith(FIX_MARK), _fixed_with_percentage),
    TariffRule("indexed", lambda code: code.contains(INDEX_MARK), _indexed, uses_spot_price=True),
    TariffRule("flat", lambda code: code == FLAT_CODE, _flat),
)
TIME_OF_USE = TariffRule("time_of_use", lambda code: code.startswith("TOU"), energy_plus_fee)


def rule_name(rules: Sequence[TariffRule], code: Column) -> Column:
    """Name of the first rule that supports ``code``; null when none does."""
    chain = None
    for rule in rules:
        cond = F.coalesce(rule.supports(code), F.lit(False))
        chain = F.when(cond, F.lit(rule.name)) if chain is None else chain.when(cond, F.lit(rule.name))
    return chain if chain is not None else F.lit(None).cast("string")


def rule_price(rules: Sequence[TariffRule], rule_col: Column) -> Column:
    """Exact net amount by the matched rule; null when no rule matched."""
    chain = None
    for rule in rules:
        cond = rule_col == rule.name
        chain = F.when(cond, rule.price()) if chain is None else chain.when(cond, rule.price())
    return chain


def rule_uses_spot(rules: Sequence[TariffRule], rule_col: Column) -> Column:
    names = [r.name for r in rules if r.uses_spot_price]
    return F.coalesce(rule_col.isin(names), F.lit(False)) if names else F.lit(False)


def price_with_rules(df: DataFrame, rules: Sequence[TariffRule]) -> DataFrame:
    """Adds ``rule`` (first match on ``code``) and ``net_amount`` (exact, decimal(38,9))."""
    return df.withColumn("rule", rule_name(rules, F.col("code"))).withColumn(
        "net_amount", rule_price(rules, F.col("rule")).try_cast(EXACT)
    )


def classify_tariffs(tariffs: DataFrame) -> DataFrame:
    """Each tariff's family under the legacy and the current rules."""
    return tariffs.select(
        "id", "code",
        legacy_family(F.col("code")).alias("legacy_family"),
        strategy_family(F.col("code")).alias("strategy_family"),
    )


def vat_rate(country: Column, rates: Mapping[str, str] = VAT_RATES, default: str = DEFAULT_VAT) -> Column:
    """The VAT rate of a country code compared exactly, as decimal(5,4)."""
    chain = None
    for code, rate in rates.items():
        chain = (F.when(country == code, dec(rate)) if chain is None
                 else chain.when(country == code, dec(rate)))
    out = dec(default) if chain is None else chain.otherwise(dec(default))
    return out.cast(RATE)


def compute_vat(contracts: DataFrame, holders: DataFrame) -> DataFrame:
    """(contract_id, country, vat_rate) from each contract's holder; no holder pays the default."""
    h = holders.select(F.col("id").alias("client_id"), "country")
    return (
        contracts.select(F.col("id").alias("contract_id"), "client_id")
        .join(h, "client_id", "left")
        .select("contract_id", "country", vat_rate(F.col("country")).alias("vat_rate"))
    )
