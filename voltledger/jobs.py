"""Runnable jobs: each reads the billing tables under one folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword run parameters. The defaults
are the run clock of the bundled snapshot (billing at 2026-03-15 12:00 local time,
regulator sync at 2026-03-15 00:00 UTC); a scheduler passes its own ``as_of``.
Jobs that store rows (invoices, sync log states) write to a fresh store in the session's
work root unless given one, and return what they stored or decided, read back from
files in a run folder. Wrap a job and the use of its result in
:func:`voltledger.session.temporary_runs` to have that folder removed afterwards.

Run one from the command line with ``python -m voltledger <job> <tables_dir>``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltledger.functions.time import periods_between, previous_period, wall_clock
from voltledger.operators import checks as _checks
from voltledger.operators import filters, joins, usage
from voltledger.operators.ids import assign_ids as _assign_ids
from voltledger.operators.ids import max_id
from voltledger.operators.pricing import STRATEGY_RULES, TIME_OF_USE
from voltledger.operators.pricing import classify_tariffs as _classify
from voltledger.operators.pricing import compute_vat as _compute_vat
from voltledger.plans import ingest as _ingest
from voltledger.plans import bills, clients, corrections, forecasts, invoicing, loading, pricing, receivables, reports
from voltledger.plans import sync as _sync
from voltledger.session import new_run_dir, new_store_dir, temporary_runs
from voltledger.sources import readers
from voltledger.sources.readers import Tables, read_stream
from voltledger.sources.schemas import BILLING_TABLES
from voltledger.sources.sinks import (
    ContractSyncLogStore,
    DistinctReadingStore,
    InvoiceStore,
    Store,
    SyncLogStore,
    materialise,
)
from voltledger.sources.sinks import append_invoices as _append
from voltledger.sources.sinks import apply_defaults as _defaults
from voltledger.sources.sinks import store_distinct_readings as store_distinct_readings_into
from voltledger.sources.spot import parse_spot_prices as _parse_spot
from voltledger.streaming import streams as _streams

BILLING_AS_OF = datetime(2026, 3, 15, 12, 0, 0)
SYNC_AS_OF = datetime(2026, 3, 15, 0, 0, 0, tzinfo=timezone.utc)
BILLING_PERIOD = "2026-02"
NIGHTS = (datetime(2026, 3, 15, 3), datetime(2026, 3, 16, 3), datetime(2026, 4, 1, 3))
BACKFILL_FIRST, BACKFILL_LAST = "2024-10", "2026-02"
TRAILING_MONTHS = 6
COUNTRIES = ("ES", "PT")


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --- scans and filters ---------------------------------------------------------------

def load_billing_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.load_billing_tables(spark, tables_dir)


def active_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _t(spark, tables_dir).contracts
    return filters.active_contracts(c).select("id", "client_id", "tariff_id", "cups", "start_date",
                                              "end_date", "status")


def clients_in_countries(spark: SparkSession, tables_dir: str, countries=COUNTRIES) -> DataFrame:
    h = _t(spark, tables_dir).holders
    return filters.clients_in_countries(h, countries).select("id", "fiscal_id", "full_name", "country")


def readings_in_year(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF) -> DataFrame:
    return filters.readings_in_year(_t(spark, tables_dir).meter_readings, as_of)


def readings_trailing_months(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF,
                             months: int = TRAILING_MONTHS) -> DataFrame:
    return filters.readings_trailing_months(_t(spark, tables_dir).meter_readings, as_of, months)


def readings_in_period(spark: SparkSession, tables_dir: str, period: str = BILLING_PERIOD) -> DataFrame:
    return filters.readings_in_period(_t(spark, tables_dir).meter_readings, period)


# --- usage and joins -------------------------------------------------------------------

def period_consumption(spark: SparkSession, tables_dir: str, period: str = BILLING_PERIOD) -> DataFrame:
    return usage.period_consumption(_t(spark, tables_dir).readings, period)


def monthly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.monthly_consumption(_t(spark, tables_dir).readings)


def contract_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return joins.contract_details(t.contracts, t.holders, t.tariffs)


def lookup_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return joins.lookup_contracts(t.invoice_requests, t.contracts, t.holders, t.tariffs)


def attach_usage(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF,
                 months: int = TRAILING_MONTHS) -> DataFrame:
    t = _t(spark, tables_dir)
    return joins.attach_usage(t.contracts, t.readings, as_of, months)


def requests_for_active_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return joins.requests_for_active_contracts(t.invoice_requests, t.contracts)


def contracts_without_invoice(spark: SparkSession, tables_dir: str, period: str = BILLING_PERIOD) -> DataFrame:
    t = _t(spark, tables_dir)
    return joins.contracts_without_invoice(t.contracts, t.invoices, period)


def parse_spot_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse_spot(_t(spark, tables_dir).spot_quotes)


def attach_spot_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return joins.monthly_usage_with_price(t.readings, _parse_spot(t.spot_quotes))


# --- reports ---------------------------------------------------------------------------

def yearly_consumption_report(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.yearly_consumption_report(t.contracts, t.holders, t.tariffs, t.readings, as_of)


def yearly_consumption_per_contract(spark: SparkSession, tables_dir: str,
                                    as_of: datetime = BILLING_AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.yearly_consumption_per_contract(t.contracts, t.holders, t.tariffs, t.readings, as_of)


def country_consumption_report(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF,
                               months: int = TRAILING_MONTHS, countries=COUNTRIES) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.country_consumption_report(t.contracts, t.holders, t.readings, as_of, months, countries)


def clients_with_uninvoiced_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.clients_with_uninvoiced_contracts(t.contracts, t.holders, t.invoices)


def never_invoiced_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.never_invoiced_clients(t.contracts, t.holders, t.invoices)


def tariff_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.tariff_mix_by_country(t.contracts, t.holders, t.tariffs)


def invoice_totals_by_period_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.invoice_totals_by_period_country(t.invoices, t.contracts, t.holders)


def approx_monthly_consumption_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.approx_monthly_consumption_quantiles(t.readings, t.contracts, t.holders)


def approx_active_meters_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_active_meters_per_month(_t(spark, tables_dir).meter_readings)


def late_readings_for_invoiced_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.late_readings_for_invoiced_periods(t.meter_readings, t.invoices)


def invoice_aging(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.invoice_aging(t.invoices, t.contracts, t.holders, as_of)


def unbilled_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.unbilled_usage(t.readings, t.invoices, t.contracts, t.holders)


def suspect_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.suspect_readings(_t(spark, tables_dir).readings)


def estimate_annual_kwh(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.estimate_annual_kwh(t.contracts, t.readings, as_of)


# --- pricing ---------------------------------------------------------------------------

def classify_tariffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _classify(_t(spark, tables_dir).tariffs)


def price_fixed(spark: SparkSession, tables_dir: str, period: str = BILLING_PERIOD) -> DataFrame:
    t = _t(spark, tables_dir)
    return pricing.price_fixed(t.contracts, t.tariffs, t.readings, period)


def apply_fixed_discount(spark: SparkSession, tables_dir: str, period: str = BILLING_PERIOD) -> DataFrame:
    t = _t(spark, tables_dir)
    return pricing.apply_fixed_discount(t.contracts, t.tariffs, t.readings, period)


def price_indexed(spark: SparkSession, tables_dir: str, period: str = BILLING_PERIOD) -> DataFrame:
    t = _t(spark, tables_dir)
    return pricing.price_indexed(t.contracts, t.tariffs, t.readings, _parse_spot(t.spot_quotes), period)


def price_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return pricing.price_flat(t.contracts, t.tariffs)


def compute_vat(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return _compute_vat(t.contracts, t.holders)


def total_with_tax(spark: SparkSession, tables_dir: str, period: str = BILLING_PERIOD) -> DataFrame:
    t = _t(spark, tables_dir)
    return pricing.total_with_tax(t.contracts, t.holders, t.tariffs, t.readings, period)


def price_with_rules(spark: SparkSession, tables_dir: str, period: str = BILLING_PERIOD) -> DataFrame:
    """Active contracts priced by time-of-use, then the current fixed, indexed and flat rules."""
    t = _t(spark, tables_dir)
    rules = (TIME_OF_USE,) + STRATEGY_RULES
    return pricing.price_active_contracts_with_rules(
        t.contracts, t.tariffs, t.readings, _parse_spot(t.spot_quotes), period, rules)


# --- invoicing -------------------------------------------------------------------------

def _price(t: Tables, requests: DataFrame, invoices: DataFrame, profile: invoicing.Profile,
           readings: DataFrame | None = None, **kw) -> DataFrame:
    return invoicing.price_requests(
        requests, contracts=t.contracts, holders=t.holders, tariffs=t.tariffs, invoices=invoices,
        readings=t.readings if readings is None else readings, spot_prices=_parse_spot(t.spot_quotes),
        profile=profile, **kw)


def _details(t: Tables, requests: DataFrame, profile: invoicing.Profile, **kw) -> DataFrame:
    """The figures behind the bill of each request, whether or not it was invoiced before."""
    return invoicing.price_details(
        requests, contracts=t.contracts, holders=t.holders, tariffs=t.tariffs, invoices=None, readings=t.readings,
        spot_prices=_parse_spot(t.spot_quotes), profile=profile, check_invoiced=False, **kw)


@dataclass(frozen=True)
class BillingRun:
    """What one billing job decided and what it stored."""

    results: DataFrame  # one row per distinct request: priced or rejected
    created: DataFrame  # the invoice rows this run appended to the store
    run_dir: str


def _bill_and_store(spark: SparkSession, t: Tables, name: str, requests_of, profile: invoicing.Profile,
                    as_of: datetime, store: InvoiceStore | None, run: str | None = None, **kw) -> BillingRun:
    """Prices requests against stored invoices and stores the drafts once."""
    run = run or new_run_dir(spark, name)
    store = store or InvoiceStore(spark, new_store_dir(spark, "invoices"))
    invoices = store.with_base(t.invoices)
    results = materialise(_price(t, requests_of(invoices), invoices, profile, **kw), f"{run}/results")
    created = _append(results, invoices, store, as_of)
    return BillingRun(results, created, run)


def generate_invoices(spark: SparkSession, tables_dir: str, profile: str = "strategy",
                      as_of: datetime = BILLING_AS_OF, store: InvoiceStore | None = None) -> BillingRun:
    """Bills every billing request under ``profile`` ('procedure', 'legacy' or 'strategy').

    Accepted drafts are appended to ``store`` (a fresh one by default) with new ids,
    null ``issued_at`` and ``created_at`` = ``as_of``, at most one per contract and
    period. Returns the per-request results and the created invoice rows.
    """
    t = _t(spark, tables_dir)
    return _bill_and_store(spark, t, f"invoices-{profile}", lambda inv: t.invoice_requests,
                           invoicing.PROFILES[profile], as_of, store)


def generate_invoices_procedure(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF,
                                store: InvoiceStore | None = None) -> DataFrame:
    """Billing requests priced or rejected under the stored-procedure rules; drafts are stored once."""
    return generate_invoices(spark, tables_dir, "procedure", as_of, store).results


def generate_invoices_legacy(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF,
                             store: InvoiceStore | None = None) -> DataFrame:
    """Billing requests priced or rejected under the legacy calculator rules; drafts are stored once."""
    return generate_invoices(spark, tables_dir, "legacy", as_of, store).results


def generate_invoices_strategy(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF,
                               store: InvoiceStore | None = None) -> DataFrame:
    """Billing requests priced or rejected under the current rules; drafts are stored once."""
    return generate_invoices(spark, tables_dir, "strategy", as_of, store).results


def invoice_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejections under the stored-procedure rules; a read-only check, nothing is stored."""
    t = _t(spark, tables_dir)
    return invoicing.invoice_rejections(_price(t, t.invoice_requests, t.invoices, invoicing.PROCEDURE))


def contracts_due(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return invoicing.contracts_due(t.contracts, t.invoices, previous_period(as_of))


def run_monthly_billing(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF,
                        store: InvoiceStore | None = None) -> DataFrame:
    """Bills every due contract for the month before ``as_of`` under the current rules.

    Drafts go to the invoice store (partitioned by period, appended, never
    overwritten); a summary of the run is kept beside it. Rerunning with the
    same store finds the billed contracts no longer due and stores nothing twice.
    """
    t = _t(spark, tables_dir)
    period = previous_period(as_of)
    run = new_run_dir(spark, "monthly-billing")
    store = store or InvoiceStore(spark, new_store_dir(spark, "invoices"))
    invoices = store.with_base(t.invoices)
    due = invoicing.contracts_due(t.contracts, invoices, period)
    results = materialise(_price(t, due, invoices, invoicing.STRATEGY, periods=[period]), f"{run}/results")
    _append(results, invoices, store, as_of)
    summary = invoicing.billing_run_summary(results).withColumn("run_at", wall_clock(as_of))
    store.beside("runs", invoicing.RUN_SUMMARY_SCHEMA).append(summary)
    return results.select(*invoicing.RESULT_COLUMNS)

def nightly_billing_runs(spark: SparkSession, tables_dir: str, nights: Sequence[datetime] = NIGHTS,
                         store: InvoiceStore | None = None) -> DataFrame:
    """Monthly billing run night after night on one lasting invoice store.

    Every night bills what is still due for the month before it, adds a summary to the
    store and leaves no intermediate results. Returns what each night decided.
    """
    store = store or InvoiceStore(spark, new_store_dir(spark, "invoices"))
    decided = Store(spark, new_store_dir(spark, "nightly-results"), "invoices", schema=invoicing.NIGHT_SCHEMA)
    for night in nights:
        with temporary_runs(spark):
            results = run_monthly_billing(spark, tables_dir, night, store)
            decided.append(results.withColumn("run_date", F.lit(night.date())))
    return decided.read()


def billing_run_summary(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF) -> DataFrame:
    return invoicing.billing_run_summary(run_monthly_billing(spark, tables_dir, as_of))


def billing_backfill_periods(spark: SparkSession, tables_dir: str, first: str = BACKFILL_FIRST,
                             last: str = BACKFILL_LAST, as_of: datetime = BILLING_AS_OF,
                             store: InvoiceStore | None = None) -> DataFrame:
    """Bills every active contract for each month from ``first`` to ``last`` with readings but no invoice."""
    t = _t(spark, tables_dir)
    run = new_run_dir(spark, "backfill")
    months = periods_between(first, last)
    # Written once: it both selects the unbilled months and prices them.
    monthly = materialise(usage.usage_in_periods(t.readings, months), f"{run}/monthly_usage")
    return _bill_and_store(
        spark, t, "backfill", lambda inv: invoicing.unbilled_months(t.contracts, inv, monthly),
        invoicing.STRATEGY, as_of, store, run=run, usage=monthly).results


def reprice_stored_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    drafts = t.invoices.filter(F.col("status") == "draft")
    repriced = _price(t, drafts, t.invoices, invoicing.STRATEGY, check_invoiced=False)
    return invoicing.reprice_drafts(t.invoices, repriced)


def append_invoices(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF,
                    store: InvoiceStore | None = None) -> DataFrame:
    """Stores the accepted drafts of the current rules and returns the created invoice rows."""
    t = _t(spark, tables_dir)
    run = new_run_dir(spark, "append-invoices")
    store = store or InvoiceStore(spark, new_store_dir(spark, "invoices"))
    invoices = store.with_base(t.invoices)
    drafts = materialise(_price(t, t.invoice_requests, invoices, invoicing.STRATEGY), f"{run}/drafts")
    return _append(drafts, invoices, store, as_of)


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for every billing request after the largest invoice id, in arrival order."""
    t = _t(spark, tables_dir)
    start = max_id(t.invoices)
    out = _assign_ids(t.invoice_requests.select("request_id", "requested_at"), start,
                      ["requested_at", "request_id"], id_col="new_id")
    return out.select("request_id", "new_id")


def apply_defaults(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF) -> DataFrame:
    """New invoice rows built from billing requests, with omitted columns defaulted."""
    t = _t(spark, tables_dir)
    rows = t.invoice_requests.select("request_id", "contract_id", "billing_period",
                                     F.lit(None).cast("decimal(12,3)").alias("total_kwh"))
    return _defaults(rows, "invoices", as_of).select("request_id", "contract_id", "billing_period", "total_kwh",
                                                     "status", "created_at")


def issue_draft_invoices(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF,
                         store: InvoiceStore | None = None) -> DataFrame:
    """Issues stored drafts, one per contract and period, and holds back faulty ones with a reason."""
    t = _t(spark, tables_dir)
    store = store or InvoiceStore(spark, new_store_dir(spark, "invoices"))
    return receivables.issue_drafts(t.invoices, t.contracts, t.holders, store, as_of, new_run_dir(spark, "issue"))


def settle_invoice_payments(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF,
                            store: InvoiceStore | None = None) -> DataFrame:
    """Books received payments and brings invoices up to date: paid, overdue or still issued."""
    t = _t(spark, tables_dir)
    store = store or InvoiceStore(spark, new_store_dir(spark, "invoices"))
    return receivables.settle_payments(t.invoices, t.payments, store, as_of, new_run_dir(spark, "settle"))


def invoice_payment_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return receivables.payment_delays(t.invoices, t.payments, t.contracts, t.holders, t.tariffs)


def correct_invoices_for_late_readings(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF,
                                       store: InvoiceStore | None = None) -> DataFrame:
    """Charges or credits clients for readings that arrived after their month was invoiced."""
    t = _t(spark, tables_dir)
    store = store or InvoiceStore(spark, new_store_dir(spark, "invoices"))
    # The bill is due whatever became of the contract since.
    rules = replace(invoicing.STRATEGY, require_active=False)

    def price(pairs: DataFrame, monthly: DataFrame) -> DataFrame:
        return _price(t, pairs, t.invoices, rules, usage=monthly, check_invoiced=False)

    return corrections.correct_invoices(t.invoices, t.meter_readings, lambda periods: usage.usage_in_periods(t.readings, periods),
                                        price, store, as_of, new_run_dir(spark, "corrections"))


def tariff_margin_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What clients are charged before VAT minus what their energy costs on the market."""
    t = _t(spark, tables_dir)
    monthly = usage.monthly_consumption(t.readings)
    rules = replace(invoicing.STRATEGY, require_active=False)
    return reports.tariff_margin_by_month(_details(t, monthly.withColumnRenamed("month", "billing_period"), rules, usage=monthly))


def merge_repeated_clients(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merges clients entered more than once under one fiscal id and moves their contracts.

    The merged clients, all contracts and who went into whom are kept under ``store_dir``.
    """
    t = _t(spark, tables_dir)
    return clients.merge_clients(t.holders, t.contracts, store_dir or new_store_dir(spark, "clients")).clients


def forecast_monthly_demand(spark: SparkSession, tables_dir: str, period: str = BILLING_PERIOD,
                            store_dir: str | None = None) -> DataFrame:
    """Expected kWh of every active contract in ``period``, from the months before it.

    The forecast's error, beside that of repeating the month before, is written under
    ``store_dir``; it says something once the readings of ``period`` are there.
    """
    t = _t(spark, tables_dir)
    out = store_dir or new_store_dir(spark, "forecast")
    forecast = materialise(forecasts.forecast_monthly_demand(t.contracts, t.readings, period), f"{out}/expected")
    forecasts.forecast_errors(forecast, t.readings, period).write.parquet(f"{out}/errors")
    return forecast


def client_account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return receivables.account_statements(t.invoices, t.payments, t.contracts)


def itemised_bills(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF, store: InvoiceStore | None = None,
                   store_dir: str | None = None) -> DataFrame:
    """Bills last month's usage and itemises each new invoice; the mails to clients are written to ``store_dir``."""
    t = _t(spark, tables_dir)
    drafts = run_monthly_billing(spark, tables_dir, as_of, store).filter(F.col("status") == "draft")
    priced = _details(t, drafts, invoicing.STRATEGY, periods=[previous_period(as_of)])
    itemised = materialise(bills.itemise(priced, t.holders), f"{new_run_dir(spark, 'bills')}/items")
    bills.bill_documents(itemised).write.json(store_dir or new_store_dir(spark, "bill-mails"))
    return itemised


def compare_billing_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract-months whose bill changes between the legacy and the current rules."""
    t = _t(spark, tables_dir)
    monthly = materialise(usage.monthly_consumption(t.readings), f"{new_run_dir(spark, 'compare')}/usage")
    return bills.changed_bills(*[_price(t, monthly.withColumnRenamed("month", "billing_period"), t.invoices, rules, usage=monthly,
                                        check_invoiced=False) for rules in (invoicing.LEGACY, invoicing.STRATEGY)])


def cheapest_tariffs(spark: SparkSession, tables_dir: str, last: str = BILLING_PERIOD, months: int = 12) -> DataFrame:
    """The tariff that would have been cheapest for each active contract over the ``months`` up to ``last``."""
    t = _t(spark, tables_dir)
    year, month = int(last[:4]), int(last[5:])
    first = divmod(year * 12 + month - months, 12)
    monthly = usage.usage_in_periods(t.readings, periods_between(f"{first[0]:04d}-{first[1] + 1:02d}", last))
    return bills.cheapest_tariffs(t.contracts, t.holders, t.tariffs, monthly, _parse_spot(t.spot_quotes))


def settle_ended_contracts(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF,
                           store: InvoiceStore | None = None) -> DataFrame:
    """Bills what ended contracts used and were never invoiced for, and states what each client owes.

    The final bills go to the invoice store as drafts, where a rerun finds them.
    """
    t = _t(spark, tables_dir)
    run, store = new_run_dir(spark, "ended"), store or InvoiceStore(spark, new_store_dir(spark, "invoices"))
    invoices = store.current(t.invoices)
    ended = materialise(receivables.ended_contracts(t.contracts, as_of), f"{run}/contracts")
    monthly = materialise(receivables.uninvoiced_usage(ended, t.readings, invoices), f"{run}/usage")
    rules = replace(invoicing.STRATEGY, require_active=False)
    final = materialise(_price(t, monthly.withColumnRenamed("month", "billing_period"), invoices, rules, usage=monthly,
                               check_invoiced=False), f"{run}/bills")
    owed = receivables.open_amounts(invoices, t.payments, t.contracts, t.holders, as_of)
    statements = materialise(receivables.final_statements(ended, final, owed), f"{run}/statements")
    _append(final, store.with_base(t.invoices), store, as_of)
    return statements


# --- regulator sync --------------------------------------------------------------------


def parse_sync_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sync.parse_sync_requests(_t(spark, tables_dir).sync_requests)


def _validated(t: Tables) -> DataFrame:
    return _sync.validate_sync_requests(_sync.parse_sync_requests(t.sync_requests), t.contracts, t.holders)


def validate_sync_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _validated(_t(spark, tables_dir)).select("request_id", "contract_id", "http_status")


def _payloads(t: Tables) -> DataFrame:
    return _sync.build_sync_payloads(t.contracts, t.holders, t.tariffs)


def build_sync_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payloads(_t(spark, tables_dir))


def export_sync_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the documents of all eligible requests as JSON lines; returns them."""
    t = _t(spark, tables_dir)
    run = new_run_dir(spark, "export-payloads")
    docs = materialise(_sync.eligible_payloads(_validated(t), _payloads(t)), f"{run}/documents")
    _sync.export_sync_payloads(docs, out_dir or new_store_dir(spark, "payloads"))
    return docs


def open_sync_attempts(spark: SparkSession, tables_dir: str, as_of: datetime = SYNC_AS_OF) -> DataFrame:
    """Pending attempts for every eligible request, appended to a sync log store before delivery."""
    t = _t(spark, tables_dir)
    run = new_run_dir(spark, "open-attempts")
    store = SyncLogStore(spark, new_store_dir(spark, "sync-log"))
    eligible = _validated(t).filter(F.col("http_status") == _sync.ELIGIBLE)
    pending = materialise(_sync.open_sync_attempts(eligible, store.with_base(t.sync_log), as_of), f"{run}/pending")
    store.append(pending)
    return pending


def deliver_payloads(spark: SparkSession, tables_dir: str, as_of: datetime = SYNC_AS_OF) -> DataFrame:
    """Delivers every eligible request's document (first attempt) and keeps the raw answers.

    Answers come from the recorded regulator responses; pass a
    :class:`voltledger.plans.sync.HttpTransport` to ``run_sync`` for live delivery.
    """
    t = _t(spark, tables_dir)
    eligible = _validated(t).filter(F.col("http_status") == _sync.ELIGIBLE)
    pending = _sync.open_sync_attempts(eligible, t.sync_log, as_of)
    docs = pending.select("id", "contract_id", "request_id").join(_payloads(t), "contract_id", "left")
    delivered = _sync.RecordedTransport(t.sync_responses).deliver(docs.withColumn("attempt", F.lit(1)))
    return delivered.select("id", "request_id", "contract_id", "attempt", "payload", "response_status", "body",
                            "error", "answered")


def decode_sync_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sync.decode_sync_responses(_t(spark, tables_dir).sync_responses)


def classify_sync_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sync.classify_sync_responses(_t(spark, tables_dir).sync_responses)


def current_sync_log(spark: SparkSession, tables_dir: str, status: str | None = None) -> DataFrame:
    return _sync.current_sync_log(_t(spark, tables_dir).sync_log, status)


def _sync_run(spark: SparkSession, tables_dir: str, as_of: datetime, store: SyncLogStore | None):
    t = _t(spark, tables_dir)
    run = new_run_dir(spark, "sync")
    store = store or SyncLogStore(spark, new_store_dir(spark, "sync-log"))
    out = _sync.run_sync(_validated(t), _payloads(t), _sync.RecordedTransport(t.sync_responses), store,
                         t.sync_log, as_of, run)
    return out, store


def sync_contracts(spark: SparkSession, tables_dir: str, as_of: datetime = SYNC_AS_OF,
                   store: SyncLogStore | None = None) -> DataFrame:
    """Whole registration run; one outcome per request. Log rows go to ``store``."""
    return _sync_run(spark, tables_dir, as_of, store)[0]


def append_sync_log(spark: SparkSession, tables_dir: str, as_of: datetime = SYNC_AS_OF) -> DataFrame:
    """The pending and final log rows one registration run appends."""
    _, store = _sync_run(spark, tables_dir, as_of, None)
    return store.read().select("id", "version", "request_id", "status", "erse_external_id", "response_status",
                               "response_payload")


def dedupe_sync_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return _sync.dedupe_sync_requests(_sync.parse_sync_requests(t.sync_requests), t.sync_log)


def sync_retries_due(spark: SparkSession, tables_dir: str, as_of: datetime = SYNC_AS_OF) -> DataFrame:
    return _sync.sync_retries_due(_t(spark, tables_dir).sync_log, as_of)


def contract_sync_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sync.contract_sync_state(_t(spark, tables_dir).sync_log)


def contracts_pending_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return _sync.contracts_pending_sync(t.contracts, t.holders, t.sync_log)


def sync_retry_rounds(spark: SparkSession, tables_dir: str, as_of: datetime = SYNC_AS_OF,
                      store: SyncLogStore | None = None) -> DataFrame:
    """Delivers eligible requests in rounds, retrying outages, logging every attempt."""
    t = _t(spark, tables_dir)
    run = new_run_dir(spark, "sync-rounds")
    store = store or SyncLogStore(spark, new_store_dir(spark, "sync-log"))
    return _sync.run_retry_rounds(_validated(t), _payloads(t), _sync.RecordedTransport(t.sync_responses), store,
                                  t.sync_log, as_of, run)


# --- data quality and ingest -----------------------------------------------------------


def _billing(t: Tables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in BILLING_TABLES}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checks.check_not_null(_billing(_t(spark, tables_dir)))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checks.check_domains(_billing(_t(spark, tables_dir)))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checks.check_unique(_billing(_t(spark, tables_dir)))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checks.check_foreign_keys(_billing(_t(spark, tables_dir)))


def check_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checks.check_bounds(_billing(_t(spark, tables_dir)))


def validate_billing_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly data-quality job: writes all findings and their counts per table and rule."""
    run = new_run_dir(spark, "validate")
    findings = materialise(_checks.validate_tables(_billing(_t(spark, tables_dir))), f"{run}/findings")
    _checks.finding_counts(findings).write.parquet(new_store_dir(spark, "finding-counts"))
    return findings


def store_distinct_readings(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Adds the readings not yet held to the distinct-readings store at ``store_dir``.

    Name that folder in the session setting ``voltledger.readings.store`` and every
    usage job on the same tables reads it instead of the raw readings. Returns the
    store's rows.
    """
    store = DistinctReadingStore(spark, store_dir)
    raw = _t(spark, tables_dir).meter_readings
    delivered = raw.count()
    store_distinct_readings_into(raw, store)
    readers.record_readings_source(spark, store_dir, tables_dir, delivered)
    return store.read()


def ingest_meter_readings(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Loads delivered readings into the month-partitioned store; returns the accepted rows."""
    t = _t(spark, tables_dir)
    run = new_run_dir(spark, "ingest-readings")
    base = store_dir or new_store_dir(spark, "readings")
    store = _ingest.ReadingStore(spark, f"{base}/meter_readings")
    quarantine = _ingest.QuarantineStore(spark, f"{base}/quarantine")
    return _ingest.ingest_meter_readings(t.meter_readings, t.contracts, store, quarantine, f"{run}/staging")


def load_constrained_tables(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Writes the rows that keep every constraint, and the others with the reason; returns the rejections."""
    t = _t(spark, tables_dir)
    tables = {name: getattr(t, name) for name in loading.LOAD_ORDER}
    return loading.load_constrained_tables(tables, store_dir or new_store_dir(spark, "tables"))


# --- streams ---------------------------------------------------------------------------


def monthly_consumption_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streams the readings into per-contract monthly totals; returns the totals once caught up."""
    run = run_dir or new_store_dir(spark, "monthly-stream")
    q = _streams.monthly_consumption_stream(read_stream(spark, tables_dir, "meter_readings"), f"{run}/totals",
                                            f"{run}/checkpoint")
    q.awaitTermination()
    return _streams.read_monthly_totals(spark, f"{run}/totals")


def sync_outcomes_by_hour(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streams the sync log into finished attempts per hour and status; returns the counts."""
    run = run_dir or new_store_dir(spark, "sync-monitor")
    q = _streams.sync_outcomes_by_hour(read_stream(spark, tables_dir, "sync_log"), f"{run}/hourly",
                                       f"{run}/checkpoint")
    q.awaitTermination()
    return _streams.read_hourly_outcomes(spark, f"{run}/hourly")


def stream_invoice_requests(spark: SparkSession, tables_dir: str, as_of: datetime = BILLING_AS_OF,
                            run_dir: str | None = None) -> DataFrame:
    """Bills streamed requests under the current rules; returns one decision per pair."""
    t = _t(spark, tables_dir)
    run = run_dir or new_store_dir(spark, "invoice-stream")
    store = InvoiceStore(spark, f"{run}/invoice_store")
    results = Store(spark, f"{run}/results", "invoices", schema=_streams.RESULT_SCHEMA)
    base = t.invoices

    def price(pairs: DataFrame) -> DataFrame:
        requested = t.readings.join(pairs.select("contract_id"), "contract_id", "left_semi")
        return _price(t, pairs, base, invoicing.STRATEGY, requested)

    q = _streams.stream_invoice_requests(read_stream(spark, tables_dir, "invoice_requests"), price, base, store,
                                         results, as_of, f"{run}/checkpoint")
    q.awaitTermination()
    return results.read().select(*invoicing.RESULT_COLUMNS)


def stream_sync_requests(spark: SparkSession, tables_dir: str, as_of: datetime = SYNC_AS_OF,
                         run_dir: str | None = None) -> DataFrame:
    """Registers streamed requests; returns one outcome per request once caught up."""
    t = _t(spark, tables_dir)
    run = run_dir or new_store_dir(spark, "sync-stream")
    log_store = ContractSyncLogStore(spark, f"{run}/sync_log")
    outcomes = Store(spark, f"{run}/outcomes", "sync_requests", schema=_streams.OUTCOME_SCHEMA)

    def validate(parsed: DataFrame) -> DataFrame:
        return _sync.validate_sync_requests(parsed, t.contracts, t.holders)

    q = _streams.stream_sync_requests(read_stream(spark, tables_dir, "sync_requests"), validate, _payloads(t),
                                      _sync.RecordedTransport(t.sync_responses), log_store, t.sync_log, outcomes,
                                      as_of, f"{run}/checkpoint")
    q.awaitTermination()
    return outcomes.read().select("request_id", "contract_id", "http_status", "outcome")
