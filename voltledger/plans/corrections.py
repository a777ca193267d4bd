"""Charging or crediting clients for readings that arrived after their month was invoiced."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltledger.functions.time import wall_clock
from voltledger.plans.receivables import BILLED, PAIR
from voltledger.plans.reports import late_readings_for_invoiced_periods
from voltledger.sources.schemas import KWH_SUM
from voltledger.sources.sinks import InvoiceStore, materialise

CORRECTION_SCHEMA = ("invoice_id long, contract_id long, billing_period string, late_kwh decimal(22,3), "
                     "amount_before decimal(10,2), amount_after decimal(10,2), correction decimal(11,2), "
                     "corrected_at timestamp_ntz")
CORRECTED_READING_SCHEMA = "reading_id long, invoice_id long, corrected_at timestamp_ntz"


def invoices_to_correct(invoices: DataFrame) -> DataFrame:
    """The latest invoice that a client received for each contract and period."""
    received = invoices.filter(F.col("status").isin(*BILLED) & F.col("created_at").isNotNull())
    latest = F.max(F.struct("created_at", "id")).alias("_last")
    return received.groupBy(*PAIR).agg(latest).select(F.col("_last.id").alias("id"), *PAIR,
                                                      F.col("_last.created_at").alias("created_at"))


def correct_invoices(invoices: DataFrame, readings: DataFrame, monthly_usage: Callable[[list[str]], DataFrame],
                     price: Callable[[DataFrame, DataFrame], DataFrame], store: InvoiceStore, as_of: datetime,
                     run: str) -> DataFrame:
    """One correction for each received invoice with late readings that were not yet corrected.

    The month is priced twice by ``price(pairs, usage)``: with all its readings and without
    the new late ones. ``monthly_usage(periods)`` gives the usage of all readings.
    Corrections and the readings they cover are kept beside the store; a reading counts as corrected only when
    its amounts could be priced, so that a rerun charges none twice and loses none.
    """
    done = store.beside("corrected_readings", CORRECTED_READING_SCHEMA)
    late = late_readings_for_invoiced_periods(readings, invoices_to_correct(store.current(invoices)))
    late = late.join(done.read().select("reading_id", "invoice_id"), ["reading_id", "invoice_id"], "left_anti")
    late = materialise(late, f"{run}/late")
    affected = materialise(late.groupBy("invoice_id", *PAIR).agg(F.sum("kwh_consumed").cast(KWH_SUM).alias("late_kwh")),
                           f"{run}/affected")
    periods = [r[0] for r in affected.select("billing_period").distinct().collect()]  # calendar months
    usage = affected.select(*PAIR, "late_kwh").join(
        monthly_usage(periods).select("contract_id", F.col("month").alias("billing_period"), "total_kwh"), PAIR, "left")
    total, new = (F.coalesce(c, F.lit(0)).cast(KWH_SUM) for c in ("total_kwh", "late_kwh"))
    usage = materialise(usage.select("contract_id", F.col("billing_period").alias("month"), total.alias("after"),
                                     (total - new).cast(KWH_SUM).alias("before")), f"{run}/usage")
    out = affected
    for when in ("before", "after"):
        amounts = price(affected, usage.select("contract_id", "month", F.col(when).alias("total_kwh")))
        out = out.join(amounts.select(*PAIR, F.col("total_amount").alias(f"amount_{when}")), PAIR, "left")
    difference = (F.col("amount_after") - F.col("amount_before")).cast("decimal(11,2)")
    out = materialise(out.select("invoice_id", *PAIR, "late_kwh", "amount_before", "amount_after",
                                 difference.alias("correction")), f"{run}/corrections")
    priced = out.filter(F.col("correction").isNotNull()).withColumn("corrected_at", wall_clock(as_of))
    # The readings are noted first: a run that stops in between is seen in the log and never charges twice.
    done.append(late.join(priced.select("invoice_id", "corrected_at"), "invoice_id"))
    store.beside("corrections", CORRECTION_SCHEMA).append(priced)
    return out
