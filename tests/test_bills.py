"""Hand-computed cases for itemised bills, changed rules, cheapest tariffs and account statements."""

import datetime as dt
from decimal import Decimal as D

from tests.builders import contract, holder, invoice, reading, spot, tariff, write_tables
from voltledger import jobs

FEBRUARY = dt.date(2026, 2, 10)


def test_items_add_up(spark, tmp_path):
    folder, mails = str(tmp_path / "t"), str(tmp_path / "mails")
    write_tables(
        spark, folder, holders=[holder(1, "PT", "Ana")], spot_quotes=[spot("2026-02", "0.10")],
        tariffs=[tariff(1, "FIX_A", "0.123456", "10", pct="10"), tariff(2, "INDEX_A", "9", "5"), tariff(3, "FLAT_RATE", "9", "30")],
        contracts=[contract(1, 1, 1), contract(2, 1, 2), contract(3, 99, 3), contract(4, 1, 1, "pending")],
        meter_readings=[reading(c, c, FEBRUARY, "600") for c in (1, 2, 3, 4)])
    got = {r.contract_id: tuple(r)[2:] for r in jobs.itemised_bills(spark, folder, store_dir=mails).collect()}
    # 600 x 0.123456 = 74.0736; with the fee 84.0736, less 10 % 75.66624; VAT 23 %: 93.0694752
    assert got == {
        1: ("Ana", None, D(600), D("0.123456"), D("74.07"), D(10), D("8.40"), D("75.67"), D("17.40"), D("93.07")),
        2: ("Ana", None, D(600), D("0.10"), D(60), D(5), D("3.25"), D("61.75"), D("14.20"), D("75.95")),
        3: (None, None, D(600), D(0), D(0), D(30), D(0), D(30), D("6.30"), D("36.30"))}
    body = {r.contract_id: r.body for r in spark.read.json(mails).collect()}
    assert len(body) == 3 and body[1].startswith("Dear Ana,") and "93.07 EUR" in body[1] and body[3].startswith("Dear client,")


def test_changed_rules(spark, tmp_path):
    write_tables(
        spark, str(tmp_path), holders=[holder(1, "ES")], invoices=[invoice(1, 1, "2026-02")],
        tariffs=[tariff(1, "FIX_PROMO", "1", "0"), tariff(2, "OLD_FIX", "1", "0"), tariff(3, "FIX_A", "1", "0"), tariff(4, "OTHER", "1", "0")],
        contracts=[contract(1, 1, 1), contract(2, 1, 2), contract(3, 1, 3), contract(4, 1, 3, "cancelled"), contract(5, 1, 4)],
        meter_readings=[reading(c, c, FEBRUARY, "100") for c in range(1, 7)])
    got = {r.contract_id: tuple(r)[2:] for r in jobs.compare_billing_rules(spark, str(tmp_path)).collect()}
    assert got == {1: (D("108.90"), None, D("121.00"), None, D("12.10")),  # the promotion goes
                   2: (D("121.00"), None, None, "UNKNOWN_TARIFF", D("-121.00")),
                   4: (D("121.00"), None, None, "CONTRACT_UNAVAILABLE", D("-121.00"))}


def test_cheapest_tariff(spark, tmp_path):
    tariffs = [tariff(1, "FIX_A", "0.20", "0"), tariff(2, "FLAT_RATE", "0", "12"), tariff(3, "INDEX_A", "0", "0"),
               tariff(4, "FIX_B", "0.01", "0", active=False), tariff(5, "FIX_C", "0.01", "0", country="PT"), tariff(6, "FIX_D", "0.01", "0", pct="100"),
               tariff(7, "OTHER", "0", "0"), tariff(8, "FIX_E", None, "0"), tariff(9, "FLAT_RATE", "0", "12")]
    write_tables(
        spark, str(tmp_path), holders=[holder(1, "ES")], tariffs=tariffs,
        spot_quotes=[spot("2026-01", "0.30"), spot("2026-02", "0.10"), spot("2025-12", None), spot("2025-02", "0.01")],
        contracts=[contract(1, 1, 1), contract(2, 1, 9), contract(3, 1, 7), contract(4, 99, 8), contract(5, 1, 4), contract(6, 1, 1)],
        meter_readings=[reading(c, c, FEBRUARY, "100") for c in (1, 2, 3, 4, 5)] + [reading(10, 2, dt.date(2026, 1, 5), "10"),
                        reading(11, 1, dt.date(2025, 12, 5), "9999"), reading(12, 1, dt.date(2025, 2, 28), "9999"), reading(13, 6, dt.date(2025, 12, 5), "1")])
    got = {r.contract_id: tuple(r)[1:] for r in jobs.cheapest_tariffs(spark, str(tmp_path)).collect()}
    assert got == {1: (1, D("24.20"), 3, D("12.10"), D("12.10")),
                   2: (9, D("29.04"), 3, D("15.73"), D("13.31")),
                   3: (7, None, 3, D("12.10"), None), 4: (8, None, None, None, None),
                   5: (4, D("1.21"), 4, D("1.21"), D("0.00"))}  # the own tariff counts though it is no longer offered


def test_statements(spark, tmp_path):
    def at(month, day, hour=0):
        return dt.datetime(2026, month, day, hour)

    def bill(id, contract_id, time, amount="100.00", status="issued"):
        return invoice(id, contract_id, "2026-01", status, "0") | {"issued_at": time, "total_amount": None if amount is None else D(amount)}

    def paid(id, invoice_id, time, amount):
        return {"id": id, "invoice_id": invoice_id, "paid_at": time, "amount": D(amount), "method": None}

    write_tables(
        spark, str(tmp_path), contracts=[contract(1, 7, 1), contract(2, 7, 1), contract(3, 8, 1)],
        invoices=[bill(1, 1, at(1, 5)), bill(2, 2, at(2, 5)), bill(3, 3, None), bill(4, 9, at(1, 1)), bill(5, 1, at(1, 1), status="draft"),
                  bill(6, 1, at(1, 5), "1.00")],
        payments=[paid(1, 1, at(1, 5), "40"), paid(2, 1, at(3, 1), "60"), paid(2, 1, at(3, 1), "60"), paid(3, 2, at(1, 2), "100"),
                  paid(4, 2, at(2, 6), "-100"), paid(5, 3, at(2, 1), "5"), paid(6, 5, at(2, 1), "5"), paid(7, 4, at(2, 1), "5")])
    rows = jobs.client_account_statements(spark, str(tmp_path)).orderBy("client_id", "entry_time", "entry_type", "entry_id").collect()
    assert [(r.client_id, r.entry_type, r.entry_id, r.amount, r.balance) for r in rows] == [
        (7, "payment", 3, D(-100), D(-100)), (7, "invoice", 1, D(100), D(0)), (7, "invoice", 6, D(1), D(1)), (7, "payment", 1, D(-40), D(-39)),
        (7, "invoice", 2, D(100), D(61)), (7, "payment", 4, D(100), D(161)), (7, "payment", 2, D(-60), D(101)), (8, "payment", 5, D(-5), D(-5))]


def test_ended_contracts_are_billed_once(spark, tmp_path):
    from voltledger.sources.sinks import InvoiceStore

    folder, store = str(tmp_path / "t"), InvoiceStore(spark, str(tmp_path / "store"))

    def ended(id, day=dt.date(2026, 2, 10), tariff_id=1, status="cancelled"):
        return contract(id, 1, tariff_id, status, end_date=day)

    def sent(id, contract_id, period, status, amount):
        return invoice(id, contract_id, period, status, amount) | {"issued_at": dt.datetime(2026, 3, 1)}

    write_tables(
        spark, folder, holders=[holder(1, "ES")], tariffs=[tariff(1, "FIX_A", "1", "0"), tariff(2, "OTHER", "1", "0")],
        contracts=[ended(1), ended(2, tariff_id=2), ended(3), ended(4, dt.date(2026, 3, 15)), ended(5, status="active"), ended(6, None)],
        meter_readings=[reading(1, 1, dt.date(2026, 1, 5), "100"), reading(2, 1, FEBRUARY, "10"), reading(2, 1, FEBRUARY, "10"),
                        reading(3, 1, dt.date(2026, 2, 11), "999"), reading(4, 1, dt.date(2025, 12, 1), "50"), reading(5, 2, FEBRUARY, "10"),
                        reading(6, 3, FEBRUARY, None), reading(7, 5, FEBRUARY, "10")],
        invoices=[sent(1, 1, "2025-12", "issued", "60.50"), sent(2, 3, "2026-01", "paid", "20.00"), sent(3, 3, "2025-12", "draft", "5.00"),
                  sent(4, 3, "2025-12", "draft", "7.00")],
        payments=[{"id": 1, "invoice_id": 1, "paid_at": dt.datetime(2026, 3, 2), "amount": D("60.00"), "method": None},
                  {"id": 2, "invoice_id": 2, "paid_at": dt.datetime(2026, 3, 2), "amount": D("50.00"), "method": None}])
    first = {r.contract_id: tuple(r)[1:] for r in jobs.settle_ended_contracts(spark, folder, store=store).collect()}
    assert first == {1: (2, 0, D("133.10"), D("0.50"), D("133.60")), 2: (0, 1, D(0), D(0), D(0)), 3: (0, 0, D(0), D("-25.00"), D("-25.00"))}
    again = {r.contract_id: tuple(r)[1:] for r in jobs.settle_ended_contracts(spark, folder, store=store).collect()}
    assert again[1] == (0, 0, D(0), D("133.60"), D("133.60")) and store.read().count() == 2


def test_loading_accepted_rows_again_rejects_nothing(spark, tmp_path):
    folder = str(tmp_path / "t")
    write_tables(
        spark, folder, holders=[holder(1, "ES", fiscal_id="A"), holder(2, "ES", fiscal_id="A"), holder(3, "ESP", fiscal_id="B"), holder(4, "ES", fiscal_id="B")],
        tariffs=[tariff(1, "FIX", "1", "0"), tariff(2, "FIX", "1", None)],
        contracts=[contract(1, 1, 1), contract(2, 2, 1), contract(3, 4, 2), contract(4, 4, 1, "Active"), contract(5, 4, 1)],
        meter_readings=[reading(1, 1, FEBRUARY, "1"), reading(1, 1, FEBRUARY, "1"), reading(2, 2, FEBRUARY, "1"), reading(3, 77, FEBRUARY, "1"), reading(4, 5, None, "1")],
        invoices=[invoice(1, 2, "2026-01"), invoice(2, 1, "2026-01", "PAID"), invoice(3, 1, "2026-01"), invoice(4, 1, "2026-01")])
    got = {(r.table_name, r.row_id): r.reason for r in jobs.load_constrained_tables(spark, folder, store_dir=str(tmp_path / "out")).collect()}
    assert got == {("holders", 2): "REPEATED", ("holders", 3): "LENGTH", ("tariffs", 2): "NULL", ("contracts", 2): "PARENT", ("contracts", 3): "PARENT",
                   ("contracts", 4): "DOMAIN", ("meter_readings", 2): "PARENT", ("meter_readings", 3): "PARENT", ("meter_readings", 4): "NULL",
                   ("invoices", 1): "PARENT", ("invoices", 2): "DOMAIN", ("invoices", 4): "REPEATED"}
    tables = {name: spark.read.parquet(f"{tmp_path}/out/accepted/{name}") for name in jobs.loading.LOAD_ORDER}
    assert tables["meter_readings"].count() == 1
    assert jobs.loading.load_constrained_tables(tables, str(tmp_path / "again")).count() == 0
