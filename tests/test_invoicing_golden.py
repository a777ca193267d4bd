"""Hand-computed invoices for every guard and formula of the three billing profiles."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import contract, holder, invoice, reading, request, spot, tariff, write_tables
from voltledger import jobs

FEB = dt.date(2026, 2, 10)
# (case, tariff id, holder country, kWh or None, status, invoiced) -> procedure, legacy, strategy
CASES = [
    ("plain", 1, "ES", "300", "active", False, "55.00", "66.55", "66.55"),
    ("promotion", 2, "PT", "200", "active", False, "36.00", "39.85", "39.85"),
    ("at threshold", 3, "PT", "500", "active", False, "65.00", "58.43", "58.43"),
    ("above threshold", 3, "PT", "500.001", "active", False, "65.00", "55.50", "55.50"),
    ("default vat", 5, "FR", "900", "active", False, "45.00", "54.45", "54.45"),
    ("percentage discount", 6, "ES", "100", "active", False, "23.32", "28.22", "26.10"),
    ("substring or prefix", 7, "ES", "100", "active", False, "20.00", "24.20", "15.13"),
    ("unknown family", 8, "ES", "100", "active", False, "16.00", "UNKNOWN_TARIFF", "UNKNOWN_TARIFF"),
    ("half a cent", 1, "ES", "0.1", "active", False, "10.02", "12.12", "12.12"),
    ("zero use", 1, "ES", "0", "active", False, "10.00", "12.10", "12.10"),
    ("no readings", 1, "ES", None, "active", False, "NO_READINGS", "12.10", "12.10"),
    ("negative", 1, "ES", "-20", "active", False, "NEGATIVE_CONSUMPTION", "8.47", "8.47"),
    ("cancelled", 1, "ES", "300", "cancelled", False, "CONTRACT_UNAVAILABLE", "66.55", "CONTRACT_UNAVAILABLE"),
    ("already invoiced", 1, "ES", "300", "active", True, "ALREADY_INVOICED", "ALREADY_INVOICED", "ALREADY_INVOICED"),
    ("overflow", 1, "ES", "999999999", "active", False, "AMOUNT_OVERFLOW", "AMOUNT_OVERFLOW", "AMOUNT_OVERFLOW"),
    ("null price", 9, "ES", "10", "active", False, "TARIFF_NOT_CONFIGURED", "TARIFF_NOT_CONFIGURED",
     "TARIFF_NOT_CONFIGURED"),
    ("null price, negative use", 9, "ES", "-5", "active", False, "NEGATIVE_CONSUMPTION", "TARIFF_NOT_CONFIGURED",
     "TARIFF_NOT_CONFIGURED"),
]
PROFILES = {"procedure": 6, "legacy": 7, "strategy": 8}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    tariffs = [
        tariff(1, "FIX_2024", "0.150000", "10.00"), tariff(2, "FIX_PROMO", "0.140000", "8.00", pct="10"),
        tariff(3, "INDEX_PT", "0.120000", "5.00"), tariff(5, "FLAT_RATE", "0.000000", "45.00"),
        tariff(6, "FIX_LOYAL", "0.133333", "9.99", pct="7.5"), tariff(7, "PREFIX_INDEX", "0.160000", "4.00"),
        tariff(8, "TOU_NIGHT", "0.090000", "7.00"), tariff(9, "FIX_UNPRICED", None, "9.00"),
    ]
    holders, contracts, readings, invoices, requests = [], [], [], [], []
    for n, (_, tid, country, kwh, status, invoiced, *_) in enumerate(CASES, start=1):
        holders.append(holder(n, country))
        contracts.append(contract(n, n, tid, status))
        if kwh is not None:
            # Two readings that add up to the case's kWh, one sent twice: copies count once.
            half = Decimal(kwh) / 2
            readings.append(reading(n * 10, n, FEB, str(half)))
            readings.append(reading(n * 10, n, FEB, str(half)))
            readings.append(reading(n * 10 + 1, n, FEB + dt.timedelta(days=5), str(Decimal(kwh) - half)))
        if invoiced:
            invoices.append(invoice(1000 + n, n, "2026-02", status="paid"))
        requests.append(request(n, n, "2026-02"))
        requests.append(request(100 + n, n, "2026-02"))  # a repeated request collapses
    extra = len(CASES) + 1
    holders.append(holder(extra, "PT"))
    contracts.append(contract(extra, extra, 3))
    readings.append(reading(9999, extra, dt.date(2026, 3, 3), "50"))
    requests += [request(500, 424242, "2026-02"), request(501, 1, "2026-13"), request(502, extra, "2026-03"),
                 request(503, 1, None), request(504, None, "2026-02")]
    write_tables(spark, folder, tariffs=tariffs, holders=holders, contracts=contracts, meter_readings=readings,
                 invoices=invoices, invoice_requests=requests, spot_quotes=[spot("2026-02", "0.085")])
    return folder


def _outcomes(spark, folder, profile):
    rows = getattr(jobs, f"generate_invoices_{profile}")(spark, folder).collect()
    return {(r.contract_id, r.billing_period): r for r in rows}


@pytest.mark.parametrize("profile", list(PROFILES))
def test_golden_amounts_and_reasons(spark, golden, profile):
    got = _outcomes(spark, golden, profile)
    for n, case in enumerate(CASES, start=1):
        expected = case[PROFILES[profile]]
        row = got[(n, "2026-02")]
        if expected[0].isdigit():
            assert row.status == "draft" and row.reject_reason is None, (case[0], row)
            assert row.total_amount == Decimal(expected), (case[0], row)
        else:
            assert row.reject_reason == expected and row.status is None and row.total_amount is None, (case[0], row)


@pytest.mark.parametrize("profile", list(PROFILES))
def test_requests_outside_the_contract_table(spark, golden, profile):
    got = _outcomes(spark, golden, profile)
    assert got[(424242, "2026-02")].reject_code == 50001
    assert got[(1, "2026-13")].reject_reason == "INVALID_PERIOD" and got[(1, "2026-13")].reject_code is None
    assert got[(1, None)].reject_reason == "INVALID_PERIOD"
    assert got[(None, "2026-02")].reject_reason == "CONTRACT_UNAVAILABLE"
    march = got[(len(CASES) + 1, "2026-03")]
    assert march.reject_reason == ("NO_READINGS" if profile == "procedure" else "NO_SPOT_PRICE") or (
        profile == "procedure" and march.status == "draft")


def test_one_row_per_distinct_request(spark, golden):
    rows = jobs.generate_invoices_strategy(spark, golden).collect()
    assert len(rows) == len({(r.contract_id, r.billing_period) for r in rows}) == len(CASES) + 5


def test_codes_match_reasons(spark, golden):
    codes = {"CONTRACT_UNAVAILABLE": 50001, "ALREADY_INVOICED": 50002, "NO_READINGS": 50003,
             "TARIFF_NOT_CONFIGURED": 50004, "NEGATIVE_CONSUMPTION": 50005}
    for r in jobs.generate_invoices_procedure(spark, golden).collect():
        assert r.reject_code == codes.get(r.reject_reason)


def test_rejections_are_the_rejected_rows(spark, golden):
    rejected = {(r.contract_id, r.billing_period, r.reject_reason)
                for r in jobs.generate_invoices_procedure(spark, golden).collect() if r.reject_reason}
    listed = {(r.contract_id, r.billing_period, r.reject_reason) for r in jobs.invoice_rejections(spark, golden).collect()}
    assert rejected == listed


def test_drafts_are_stored_once(spark, golden):
    from voltledger.session import new_run_dir
    from voltledger.sources.sinks import InvoiceStore

    store = InvoiceStore(spark, new_run_dir(spark, "golden-store") + "/invoices")
    first = jobs.generate_invoices_strategy(spark, golden, store=store).collect()
    stored = store.read().collect()
    assert len(stored) == sum(1 for r in first if r.status == "draft")
    assert all(s.status == "draft" and s.issued_at is None for s in stored)
    largest_before = 1000 + next(n for n, c in enumerate(CASES, start=1) if c[5])
    assert min(s.id for s in stored) == largest_before + 1
    assert len({s.id for s in stored}) == len(stored)
    second = jobs.generate_invoices_strategy(spark, golden, store=store).collect()
    assert {r.reject_reason for r in second if (r.contract_id, r.billing_period) in
            {(s.contract_id, s.billing_period) for s in stored}} == {"ALREADY_INVOICED"}
    assert store.read().count() == len(stored)


def test_a_billing_run_returns_the_invoices_it_created(spark, golden):
    run = jobs.generate_invoices(spark, golden, "procedure")
    drafts = {(r.contract_id, r.billing_period): r.total_amount for r in run.results.collect() if r.status == "draft"}
    created = run.created.collect()
    assert {(r.contract_id, r.billing_period): r.total_amount for r in created} == drafts
    assert all(r.issued_at is None and str(r.created_at) == "2026-03-15 12:00:00" for r in created)
