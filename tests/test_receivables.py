"""Hand-computed cases for issuing drafts, settling payments, corrections, merged clients and forecasts; reruns change nothing."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from tests.builders import contract, holder, invoice, reading, spot, tariff, write_tables
from voltledger import jobs
from voltledger.plans import forecasts
from voltledger.session import new_run_dir, temporary_runs
from voltledger.sources.sinks import InvoiceStore

NOON = dt.datetime(2026, 3, 15, 12)


def payment(id, invoice_id, day, amount, method="transfer"):
    return {"id": id, "invoice_id": invoice_id, "paid_at": day, "amount": None if amount is None else D(amount), "method": method}


def march(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


@pytest.fixture
def store(spark, tmp_path):
    return InvoiceStore(spark, str(tmp_path / "store" / "invoices"))


def test_issue_drafts(spark, tmp_path, store):
    folder = str(tmp_path / "t")
    missing = invoice(5, 1, "2026-01") | {"total_amount": None}
    write_tables(
        spark, folder, holders=[holder(1, "ES")], contracts=[contract(1, 1, 1), contract(2, 9, 1), contract(3, 1, 1, "cancelled")],
        invoices=[invoice(1, 1, "2026-1"), invoice(2, 2, "2026-01"), invoice(3, 7, "2026-01"),
                  missing, invoice(6, 1, "2026-01"), invoice(7, 1, "2026-01"),  # 5 is faulty, so 6 comes first
                  invoice(8, 3, "2026-02"), invoice(9, 3, "2026-01"), invoice(10, 3, "2026-01", "cancelled")])
    reasons = {1: "INVALID_PERIOD", 2: "NO_CLIENT", 3: "NO_CLIENT", 5: "MISSING_AMOUNT", 6: None, 7: "ALREADY_INVOICED",
               8: None, 9: "ALREADY_INVOICED"}
    first = jobs.issue_draft_invoices(spark, folder, store=store).collect()
    assert {r.id: r.hold_reason for r in first} == reasons
    assert {(r.status, r.issued_at) for r in first if r.hold_reason is None} == {("issued", NOON)}
    assert {r.id: r.client_id for r in first}[2] == 9 and {r.id: r.client_id for r in first}[3] is None
    for _ in range(2):
        again = jobs.issue_draft_invoices(spark, folder, as_of=NOON + dt.timedelta(days=1), store=store).collect()
        assert {r.id: r.hold_reason for r in again} == {i: r for i, r in reasons.items() if r}
    now = {r.id: (r.status, r.issued_at) for r in store.current(jobs._t(spark, folder).invoices).collect()}
    assert now[6] == now[8] == ("issued", NOON) and now[7] == ("draft", None) and now[10][0] == "cancelled"
    assert spark.read.parquet(store.path + ".held").count() == 6


def test_settle_payments(spark, tmp_path, store):
    folder = str(tmp_path / "t")
    sent = {i: invoice(i, i, "2026-01", "issued", "100.00") | {"issued_at": march(1)} for i in range(1, 9)}
    sent[2]["issued_at"] = dt.datetime(2026, 2, 13, 12)  # due exactly now, so not overdue yet
    sent[3] |= {"issued_at": dt.datetime(2026, 2, 13, 11), "status": "paid"}
    sent[4]["issued_at"] = None
    sent[5] |= {"total_amount": None, "status": "overdue"}
    sent[8]["status"] = "draft"
    paid = [payment(1, 1, march(2), "60.00"), payment(2, 1, march(3), "40.00"), payment(2, 1, march(3), "40.00"),
            payment(3, 3, march(2), "100.00"), payment(4, 3, march(4), "-100.00"),  # a refused debit
            payment(5, 4, march(5), None), payment(6, 6, march(15, 13), "100.00"), payment(7, 7, march(15, 12), "130.00"),
            payment(8, 8, march(5), "100.00"), payment(9, None, march(5), "5.00"), payment(10, 99, march(5), "5.00")]
    write_tables(spark, folder, invoices=list(sent.values()), payments=paid)
    expected = {1: ("issued", "paid", D("100.00"), D("0.00")), 2: ("issued", "issued", D(0), D(100)),
                3: ("paid", "overdue", D(0), D(100)), 4: ("issued", "issued", D(0), D(100)), 5: ("overdue", "overdue", D(0), None),
                6: ("issued", "issued", D(0), D(100)), 7: ("issued", "paid", D(130), D(-30))}
    got = jobs.settle_invoice_payments(spark, folder, store=store).collect()
    assert {r.id: (r.status, r.new_status, r.paid_amount, r.open_amount) for r in got} == expected
    again = jobs.settle_invoice_payments(spark, folder, store=store).collect()
    assert {r.id: (r.new_status, r.paid_amount) for r in again} == {i: (e[1], e[2]) for i, e in expected.items()}
    booked = spark.read.parquet(store.path + ".booked").collect()
    assert sorted(r.id for r in booked) == [1, 2, 3, 4, 7]
    review = spark.read.parquet(store.path + ".review").collect()
    assert {r.id: r.reason for r in review} == {8: "not_issued", 9: "no_invoice_named", 10: "unknown_invoice"} and len(review) == 3
    later = {r.id: r.new_status for r in jobs.settle_invoice_payments(spark, folder, march(16), store).collect()}
    assert later[6] == "paid" and later[2] == "overdue"


def test_payment_delays(spark, tmp_path):
    folder = str(tmp_path)
    sent = [invoice(i, 1, "2026-01", "issued", "100.00") | {"issued_at": march(1, 23)} for i in range(1, 6)]
    paid = [payment(1, 1, march(4), "100.00"), payment(2, 1, march(6), "-100.00"), payment(3, 1, march(9), "100.00"),
            payment(4, 2, march(2), "50.00"), payment(5, 2, march(3), "50.00"), payment(5, 2, march(3), "50.00"),
            payment(6, 3, dt.datetime(2026, 2, 27), "100.00"), payment(7, 4, march(2), "99.99"),
            # at the same moment the money comes and goes, and comes again later
            payment(8, 5, march(3), "100.00"), payment(9, 5, march(3), "-100.00"), payment(10, 5, march(5), "100.00")]
    write_tables(spark, folder, holders=[holder(1, "PT")], tariffs=[tariff(1, "FIX_A", "0.1", "1")], contracts=[contract(1, 1, 1)],
                 invoices=sent + [invoice(6, 8, "2026-01", "paid") | {"issued_at": march(1)}, invoice(7, 1, "2026-02", "draft")],
                 payments=paid)
    rows = {tuple(r) for r in jobs.invoice_payment_delays(spark, folder).collect()}
    assert rows == {("PT", "fixed", 4, 1, (8 + 2 - 2 + 4) / 4, 3.0, 8), (None, None, 0, 1, None, None, None)}


def test_corrections_charge_each_late_reading_once(spark, tmp_path, store):
    folder, day = str(tmp_path / "t"), dt.date(2026, 1, 10)
    on_time, late = dt.datetime(2026, 1, 11), march(2)
    readings = [reading(1, 1, day, "100", created_at=on_time), reading(2, 1, day, "50", created_at=late), reading(2, 1, day, "50", created_at=late),
                reading(3, 2, day, "600", created_at=on_time), reading(4, 2, day, "-200", created_at=late),
                reading(5, 3, day, "10", created_at=late), reading(6, 4, day, None, created_at=late), reading(7, 5, day, "10", created_at=on_time)]
    tables = dict(
        holders=[holder(1, "PT"), holder(2, "ES")], spot_quotes=[spot("2026-01", "0.10")],
        tariffs=[tariff(1, "FIX_A", "0.20", "10"), tariff(2, "INDEX_A", "0.50", "5")],
        contracts=[contract(1, 1, 1, "cancelled"), contract(2, 2, 2), contract(4, 1, 1), contract(5, 1, 1)],
        invoices=[invoice(1, 1, "2026-01", "paid", created_at=dt.datetime(2026, 2, 1)), invoice(2, 1, "2026-01", "issued", created_at=march(1)),
                  invoice(3, 2, "2026-01", "overdue", created_at=march(1)), invoice(4, 3, "2026-01", "issued", created_at=march(1)),
                  invoice(5, 4, "2026-01", "issued", created_at=march(1)), invoice(6, 5, "2026-01", "issued", created_at=march(1))])
    write_tables(spark, folder, meter_readings=readings, **tables)
    # fixed, 23 % VAT: 30 -> 36.90 and 40 -> 49.20; indexed, 21 % VAT: (60 + 5) * 0.95 -> 74.72 (74.7175), 40 + 5 -> 54.45
    expected = {2: (D("50.000"), D("36.90"), D("49.20"), D("12.30")), 3: (D("-200.000"), D("74.72"), D("54.45"), D("-20.27")),
                4: (D("10.000"), None, None, None), 5: (None, D("12.30"), D("12.30"), D("0.00"))}
    got = jobs.correct_invoices_for_late_readings(spark, folder, store=store).collect()
    assert {r.invoice_id: (r.late_kwh, r.amount_before, r.amount_after, r.correction) for r in got} == expected
    again = jobs.correct_invoices_for_late_readings(spark, folder, store=store).collect()
    assert [r.invoice_id for r in again] == [4]  # still without a contract
    # One more late reading: only it is charged, on top of what was corrected before.
    write_tables(spark, folder, meter_readings=readings + [reading(8, 1, day, "5", created_at=march(3))], **tables)
    more = {r.invoice_id: r for r in jobs.correct_invoices_for_late_readings(spark, folder, store=store).collect()}
    assert set(more) == {2, 4} and (more[2].amount_before, more[2].correction) == (D("49.20"), D("1.23"))


def test_margin_by_family(spark, tmp_path):
    day = dt.date(2026, 1, 10)
    write_tables(
        spark, str(tmp_path), holders=[holder(1, "ES")], spot_quotes=[spot("2026-01", "0.10"), spot("2026-02", None)],
        tariffs=[tariff(1, "FIX_A", "0.20", "10", pct="10"), tariff(2, "INDEX_A", "0.50", "5"), tariff(3, "FLAT_RATE", "0", "30"), tariff(4, "OTHER", "1", "1")],
        contracts=[contract(c, 1, c, "cancelled") for c in (1, 2, 3, 4, 5)],
        meter_readings=[reading(c, c, day, "600") for c in (1, 2, 3, 4, 5, 6)] + [reading(9, 1, dt.date(2026, 2, 1), "1")])
    got = {r.family: (r.contracts, r.total_kwh, r.charged, r.energy_cost, r.margin) for r in jobs.tariff_margin_by_month(spark, str(tmp_path)).collect()}
    assert got == {"fixed": (1, D(600), D("117.00"), D(60), D("57.00")), "indexed": (1, D(600), D("61.75"), D(60), D("1.75")),
                   "flat": (1, D(600), D("30.00"), D(60), D("-30.00"))}


def test_merge_clients(spark, tmp_path):
    folder, out = str(tmp_path / "t"), str(tmp_path / "merged")
    people = [holder(1, None, "Ana", "x1 "), holder(2, "PT", "Ana M.", " X1"), holder(3, "ES", "Bo", "X2"), holder(4, "ES", "Cy", "  "),
              holder(5, "ES", "Di", "  "), holder(6, "ES", "Ed", "é1"), holder(7, "ES", "Ed", "É1")]
    people += [holder(8, "ES", "Fi") | {"fiscal_id": None}, holder(9, "ES", "Fi") | {"fiscal_id": None}]
    write_tables(spark, folder, holders=people, contracts=[contract(1, 1, 1), contract(2, 2, 1), contract(3, 2, 1), contract(4, 77, 1), contract(5, 9, 1)])
    got = {r.id: r for r in jobs.merge_repeated_clients(spark, folder, store_dir=out).collect()}
    assert {i: (r.holder_rows, r.contracts) for i, r in got.items()} == {
        1: (2, 3), 3: (1, 0), 4: (1, 0), 5: (1, 0), 6: (1, 0), 7: (1, 0), 8: (1, 0), 9: (1, 1)}
    assert (got[1].fiscal_id, got[1].full_name, got[1].country) == ("x1 ", "Ana", "PT")
    moved = {r.id: r.client_id for r in spark.read.parquet(f"{out}/contracts").collect()}
    assert moved == {1: 1, 2: 1, 3: 1, 4: 77, 5: 9}
    assert {r.holder_id: r.client_id for r in spark.read.parquet(f"{out}/members").collect()}[2] == 1


def test_forecast_is_the_median_of_six_months(spark, tmp_path):
    months = [dt.date(2025, 8, 1), dt.date(2025, 9, 30), dt.date(2025, 10, 5), dt.date(2025, 11, 5), dt.date(2025, 12, 5), dt.date(2026, 1, 31)]
    rows = [reading(i, 1, day, kwh) for i, (day, kwh) in enumerate(zip(months, ("10", "20", "30", "40", "50", "987654321")))]
    rows += [reading(20, 2, months[5], "70"), reading(21, 3, months[0], "-5"), reading(22, 1, dt.date(2025, 7, 31), "900"), rows[0]]
    later = [reading(30, 1, dt.date(2026, 2, 1), "5000")]
    for extra in ([], later):
        folder = str(tmp_path / f"t{len(extra)}")
        write_tables(spark, folder, contracts=[contract(1, 1, 1), contract(2, 1, 1), contract(3, 1, 1), contract(4, 1, 1, "pending")],
                     meter_readings=rows + extra)
        assert {tuple(r) for r in jobs.forecast_monthly_demand(spark, folder).collect()} == {
            (1, "2026-02", 35.0), (2, "2026-02", 0.0), (3, "2026-02", 0.0)}


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    t = jobs._t(spark, os.path.join(data_root, "sf0.01"))
    forecast = forecasts.forecast_monthly_demand(t.contracts, t.readings, "2026-02")
    errors = {r.contracts: r for r in forecasts.forecast_errors(forecast, t.readings, "2026-02").collect()}
    assert set(errors) == {"all", "with_readings"}
    assert all(r.n > 100 and r.median_error < r.plain_median_error for r in errors.values())


def test_nights_bill_only_what_is_due_and_leave_no_run_folders(spark, data_root, store):
    folder = os.path.join(data_root, "sf0.001")
    before = set(_folders(new_run_dir(spark, "x")))
    rows = jobs.nightly_billing_runs(spark, folder, store=store).collect()
    assert set(_folders(new_run_dir(spark, "x"))) == before
    nights = {n.date(): {r.contract_id: r for r in rows if r.run_date == n.date()} for n in jobs.NIGHTS}
    first, second, third = nights.values()
    assert {c: r.reject_reason for c, r in second.items()} == {c: r.reject_reason for c, r in first.items() if r.reject_reason}
    assert {r.billing_period for r in third.values()} == {"2026-03"}
    accepted = [(r.contract_id, r.billing_period) for r in rows if r.status == "draft"]
    stored = store.read().collect()
    assert len(accepted) == len(set(accepted)) == len(stored) == len({r.id for r in stored})
    assert spark.read.parquet(store.path + ".runs").select("run_at").distinct().count() == 3
    again = jobs.nightly_billing_runs(spark, folder, store=store).collect()
    assert not [r for r in again if r.status == "draft"] and store.read().count() == len(stored)
    alone = jobs.nightly_billing_runs(spark, folder, nights=[jobs.NIGHTS[0], jobs.NIGHTS[2]]).collect()
    assert sorted(map(str, alone)) == sorted(str(r) for r in rows if r.run_date != jobs.NIGHTS[1].date())


def _folders(run_dir: str) -> list[str]:
    parent = os.path.dirname(run_dir)
    return os.listdir(parent) if os.path.isdir(parent) else []


def test_run_folders_go_after_a_failure_too(spark):
    with pytest.raises(ZeroDivisionError), temporary_runs(spark):
        path = new_run_dir(spark, "failing")
        spark.range(3).write.parquet(path)
        assert os.path.isdir(path)
        _ = 1 / 0
    assert not os.path.exists(path)
