"""Issuing drafts, booking payments and measuring how long clients take to pay.

Invoices live in a lasting :class:`~voltledger.sources.sinks.InvoiceStore`: issuing an
invoice or settling it adds a version with the new status. Held drafts, booked payments
and payments that belong to no open account are tables beside the store. Every step adds
only what is not there yet, so a rerun changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltledger.functions.tariffs import strategy_family
from voltledger.functions.time import is_valid_period, wall_clock
from voltledger.operators.usage import monthly_consumption
from voltledger.sources.schemas import MONEY_SUM
from voltledger.sources.sinks import InvoiceStore, materialise

DRAFT, ISSUED, PAID, OVERDUE = "draft", "issued", "paid", "overdue"
BILLED = (ISSUED, PAID, OVERDUE)  # statuses of invoices that clients have received
PAYMENT_TERM_DAYS = 30
PAIR = ["contract_id", "billing_period"]
HELD_SCHEMA = "id long, contract_id long, billing_period string, hold_reason string, held_at timestamp_ntz"
BOOKED_SCHEMA = "id long, invoice_id long, paid_at timestamp_ntz, amount decimal(10,2), method string, booked_at timestamp_ntz"
REVIEW_SCHEMA = ("id long, invoice_id long, paid_at timestamp_ntz, amount decimal(10,2), method string, reason string, "
                 "found_at timestamp_ntz")


# --- issuing -------------------------------------------------------------------------------

def decide_drafts(invoices: DataFrame, contracts: DataFrame, holders: DataFrame, as_of: datetime) -> DataFrame:
    """Every draft, issued at ``as_of`` or held back for the first reason that applies.

    A period is invoiced once: by an invoice that is no draft or, failing that, by the
    sound draft with the smallest id. All invoices of a contract and period meet in one
    shuffle; their groups are a few rows each.
    """
    draft = F.coalesce(F.col("status") == DRAFT, F.lit(False))
    c = contracts.select(F.col("id").alias("contract_id"), "client_id")
    h = holders.select(F.col("id").alias("client_id"), F.lit(True).alias("_holder"))
    drafts = invoices.filter(draft).join(c, "contract_id", "left").join(h, "client_id", "left").withColumn(
        "_fault", F.when(~is_valid_period(F.col("billing_period")), F.lit("INVALID_PERIOD"))
        .when(F.col("total_kwh").isNull() | F.col("total_amount").isNull(), F.lit("MISSING_AMOUNT"))
        .when(F.col("_holder").isNull(), F.lit("NO_CLIENT")))
    others = invoices.filter(~draft).select(*PAIR).distinct().withColumn("_other", F.lit(True))
    same = Window.partitionBy(*PAIR)
    first = F.min(F.when(F.col("_fault").isNull(), F.col("id"))).over(same)
    reason = F.coalesce(F.col("_fault"), F.when(F.col("_other").isNotNull() | (F.col("_first") < F.col("id")),
                                                F.lit("ALREADY_INVOICED")))
    issued = F.col("hold_reason").isNull()
    return drafts.withColumn("_first", first).join(others, PAIR, "left").withColumn("hold_reason", reason).select(
        "id", "client_id", *PAIR, "total_amount", F.when(issued, F.lit(ISSUED)).otherwise(F.col("status")).alias("status"),
        F.when(issued, wall_clock(as_of)).otherwise(F.col("issued_at")).alias("issued_at"), "hold_reason")


def issue_drafts(invoices: DataFrame, contracts: DataFrame, holders: DataFrame, store: InvoiceStore, as_of: datetime,
                 run: str) -> DataFrame:
    """Issues the sound drafts among ``invoices`` and the store's; returns all drafts as decided.

    Issued ones get a new version in the store, held ones are listed beside it with their
    reason, once for each reason.
    """
    decided = materialise(decide_drafts(store.current(invoices), contracts, holders, as_of), f"{run}/decided")
    store.change(decided.filter(F.col("hold_reason").isNull()), as_of)
    held = decided.filter(F.col("hold_reason").isNotNull()).withColumn("held_at", wall_clock(as_of))
    store.beside("held", HELD_SCHEMA).append_new(held, ["id", "hold_reason"])
    return decided


# --- payments ------------------------------------------------------------------------------

def counted_payments(payments: DataFrame) -> DataFrame:
    """Payments with a time and an amount, rows repeated exactly once; refused debits are negative."""
    return payments.filter(F.col("paid_at").isNotNull() & F.col("amount").isNotNull()).dropDuplicates()


def stray_reason(invoice_id: Column, status: Column) -> Column:
    """Why a payment belongs to no invoice that a client has received; null if it does."""
    return (F.when(invoice_id.isNull(), F.lit("no_invoice_named")).when(status.isNull(), F.lit("unknown_invoice"))
            .when(~status.isin(*BILLED), F.lit("not_issued")))


def invoice_balances(invoices: DataFrame, booked: DataFrame, as_of: datetime,
                     term_days: int = PAYMENT_TERM_DAYS) -> DataFrame:
    """What is paid and open on each invoice, and the status that follows from it.

    An invoice without a total keeps its status.
    """
    paid = booked.filter(F.col("paid_at") <= wall_clock(as_of)).groupBy(F.col("invoice_id").alias("id")).agg(
        F.sum("amount").alias("_paid"))
    due = F.col("issued_at") + F.make_interval(days=F.lit(term_days))
    status = (F.when(F.col("open_amount").isNull(), F.col("status")).when(F.col("open_amount") <= 0, F.lit(PAID))
              .when(due < wall_clock(as_of), F.lit(OVERDUE)).otherwise(F.lit(ISSUED)))
    return (
        invoices.join(paid, "id", "left")
        .withColumn("paid_amount", F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY_SUM))
        .withColumn("open_amount", (F.col("total_amount") - F.col("paid_amount")).cast("decimal(21,2)"))
        .select("id", "status", status.alias("new_status"), "paid_amount", "open_amount", "issued_at")
    )


def settle_payments(invoices: DataFrame, payments: DataFrame, store: InvoiceStore, as_of: datetime, run: str,
                    term_days: int = PAYMENT_TERM_DAYS) -> DataFrame:
    """Books payments received by ``as_of`` and brings the status of every received invoice up to date.

    Each payment is booked once, whatever is delivered again. Payments for no received
    invoice go to a review table; they are booked later if their invoice is issued.
    """
    billed = store.current(invoices)
    known = billed.select(F.col("id").alias("invoice_id"), F.coalesce("status", F.lit("")).alias("_status"))
    placed = payments.dropDuplicates().join(known, "invoice_id", "left").withColumn(
        "reason", stray_reason(F.col("invoice_id"), F.col("_status")))
    placed = materialise(placed.drop("_status"), f"{run}/payments")
    booked = store.beside("booked", BOOKED_SCHEMA)
    received = counted_payments(placed.filter(F.col("reason").isNull() & (F.col("paid_at") <= wall_clock(as_of))))
    booked.append_new(received.withColumn("booked_at", wall_clock(as_of)), ["id"])
    store.beside("review", REVIEW_SCHEMA).append_new(
        placed.filter(F.col("reason").isNotNull()).withColumn("found_at", wall_clock(as_of)), ["id", "reason"])
    balances = invoice_balances(billed.filter(F.col("status").isin(*BILLED)), booked.read(), as_of, term_days)
    balances = materialise(balances, f"{run}/balances")
    changed = balances.filter(F.col("new_status") != F.col("status"))
    store.change(changed.select("id", F.col("new_status").alias("status"), "issued_at"), as_of)
    return balances.drop("issued_at")


def settling_times(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """``id`` and ``settled_at`` of each invoice: from when on its payments always cover its total.

    Null while they do not. A refused debit after full payment opens the invoice again.
    """
    paid = counted_payments(payments).groupBy(F.col("invoice_id").alias("id"), "paid_at").agg(F.sum("amount").alias("amount"))
    in_time = Window.partitionBy("id").orderBy("paid_at")
    later = in_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    covered = (
        paid.withColumn("sum", F.sum("amount").over(in_time)).withColumn("least", F.min("sum").over(later))
        .join(invoices.select("id", "total_amount"), "id").filter(F.col("least") >= F.col("total_amount"))
        .groupBy("id").agg(F.min("paid_at").alias("settled_at"))
    )
    return invoices.select("id").join(covered, "id", "left")


def payment_delays(invoices: DataFrame, payments: DataFrame, contracts: DataFrame, holders: DataFrame,
                   tariffs: DataFrame) -> DataFrame:
    """Days from issue to full payment for each holder country and tariff family.

    Covers received invoices with an issue time and a positive total. Delays are whole
    days, so exact percentiles need one counter for each distinct number of days.
    """
    billed = invoices.filter(F.col("status").isin(*BILLED) & F.col("issued_at").isNotNull() & (F.col("total_amount") > 0))
    c = contracts.select(F.col("id").alias("contract_id"), "client_id", "tariff_id")
    h = holders.select(F.col("id").alias("client_id"), "country")
    t = tariffs.select(F.col("id").alias("tariff_id"), strategy_family(F.col("code")).alias("family"))
    rows = (
        billed.join(settling_times(billed, payments), "id").join(c, "contract_id", "left").join(h, "client_id", "left")
        .join(t, "tariff_id", "left")
        .select("country", "family", F.datediff(F.to_date("settled_at"), F.to_date("issued_at")).alias("days"))
    )
    return rows.groupBy("country", "family").agg(
        F.count("days").alias("settled"), F.count_if(F.col("days").isNull()).alias("unsettled"),
        F.avg("days").alias("avg_days"), F.percentile("days", 0.5).alias("median_days"),
        F.expr("percentile_disc(0.9) within group (order by days)").cast("int").alias("p90_days"))


def account_statements(invoices: DataFrame, payments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every received invoice and its payments in order of time, with what the client owes after each.

    A client may have any number of entries: they are summed month by month first, so that
    only the entries of one month have to be put in order together.
    """
    c = contracts.select(F.col("id").alias("contract_id"), "client_id")
    billed = invoices.filter(F.col("status").isin(*BILLED)).join(c, "contract_id")
    charged = billed.select("client_id", F.col("issued_at").alias("entry_time"), F.lit("invoice").alias("entry_type"),
                            F.col("id").alias("entry_id"), F.col("total_amount").cast("decimal(11,2)").alias("amount"))
    paid = counted_payments(payments).join(billed.select(F.col("id").alias("invoice_id"), "client_id"), "invoice_id").select(
        "client_id", F.col("paid_at").alias("entry_time"), F.lit("payment").alias("entry_type"), F.col("id").alias("entry_id"),
        (-F.col("amount")).cast("decimal(11,2)").alias("amount"))
    entries = charged.unionByName(paid).filter(F.col("entry_time").isNotNull() & F.col("amount").isNotNull()).withColumn(
        "month", F.trunc("entry_time", "month"))
    months = entries.groupBy("client_id", "month").agg(F.sum("amount").alias("sum"))
    earlier = Window.partitionBy("client_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = months.select(F.col("client_id").alias("_client"), F.col("month").alias("_month"),
                           F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("client_id", "month").orderBy("entry_time", "entry_type", "entry_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same = F.col("client_id").eqNullSafe(F.col("_client")) & (F.col("month") == F.col("_month"))
    return entries.withColumn("running", F.sum("amount").over(so_far)).join(before, same).select(
        "client_id", "entry_time", "entry_type", "entry_id", "amount",
        (F.col("before") + F.col("running")).cast("decimal(22,2)").alias("balance"))


def ended_contracts(contracts: DataFrame, as_of: datetime) -> DataFrame:
    """Cancelled contracts whose end date has passed."""
    return contracts.filter((F.col("status") == "cancelled") & (F.col("end_date") < F.lit(as_of.date()))).select(
        F.col("id").alias("contract_id"), "end_date")


def uninvoiced_usage(ended: DataFrame, readings: DataFrame, invoices: DataFrame) -> DataFrame:
    """kWh per month up to each contract's end that no invoice covers."""
    last = readings.join(ended, "contract_id").filter(F.col("reading_date") <= F.col("end_date"))
    billed = invoices.select("contract_id", F.col("billing_period").alias("month"))
    return monthly_consumption(last).join(billed, ["contract_id", "month"], "left_anti")


def open_amounts(invoices: DataFrame, payments: DataFrame, contracts: DataFrame, holders: DataFrame, as_of: datetime) -> DataFrame:
    """What each contract still owes: open amounts of received invoices and totals of drafts about to be issued."""
    received = invoices.filter(F.col("status").isin(*BILLED))
    balances = invoice_balances(received, counted_payments(payments), as_of).join(invoices.select("id", "contract_id"), "id")
    drafts = decide_drafts(invoices, contracts, holders, as_of).filter(F.col("hold_reason").isNull())
    return balances.select("contract_id", "open_amount").unionByName(
        drafts.select("contract_id", F.col("total_amount").cast("decimal(21,2)").alias("open_amount"))).groupBy("contract_id").agg(
        F.sum("open_amount").alias("open_amount"))


def final_statements(ended: DataFrame, bills: DataFrame, open_by_contract: DataFrame) -> DataFrame:
    """What the client of each ended contract owes (positive) or gets back."""
    billed = bills.groupBy("contract_id").agg(
        F.count("status").alias("billed_months"), F.count("reject_reason").alias("rejected_months"), F.sum("total_amount").alias("final"))
    final, still_open = (F.coalesce(c, F.lit(0)).cast("decimal(22,2)") for c in ("final", "open_amount"))
    return ended.join(billed, "contract_id", "left").join(open_by_contract, "contract_id", "left").select(
        "contract_id", F.coalesce("billed_months", F.lit(0)).alias("billed_months"),
        F.coalesce("rejected_months", F.lit(0)).alias("rejected_months"), final.alias("final_amount"), still_open.alias("open_amount"),
        (final + still_open).cast("decimal(23,2)").alias("balance"))
