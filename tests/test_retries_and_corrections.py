"""Hand-computed cases for registration retries, repeated requests and corrections of stored invoices."""

import datetime as dt
import json
from decimal import Decimal

from tests.builders import contract, holder, invoice, reading, spot, tariff, write_tables
from voltledger import jobs

AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
EARLIER = AS_OF - dt.timedelta(hours=2)


def attempt(id, contract_id, status, response=None, version=1, request_id=None, created=EARLIER, updated=EARLIER):
    return {"id": id, "contract_id": contract_id, "request_id": request_id or id, "version": version, "status": status,
            "response_status": response, "created_at": created, "updated_at": updated}


def test_retries_due(spark, tmp_path):
    limit = AS_OF - dt.timedelta(minutes=5)
    log = [
        attempt(1, 1, "pending", version=0), attempt(1, 1, "failed", 500),
        attempt(2, 2, "failed", 400),
        attempt(3, 3, "failed", 503), attempt(4, 3, "success", 201, created=EARLIER + dt.timedelta(hours=1)),
        attempt(5, 4, "pending", version=0, updated=limit),
        attempt(6, 5, "pending", version=0, updated=limit + dt.timedelta(seconds=1)),
        attempt(7, 6, "pending", version=0), attempt(8, 6, "failed"),  # begun together: the greater id is the latest
    ]
    write_tables(spark, str(tmp_path), sync_log=log + log[:1])
    due = {(r.contract_id, r.attempt_id, r.reason) for r in jobs.sync_retries_due(spark, str(tmp_path), AS_OF).collect()}
    assert due == {(1, 1, "outage"), (4, 5, "pending"), (6, 8, "outage")}


def test_repeated_requests(spark, tmp_path):
    # Request bodies, made up for the test: (request, minute of arrival, contract).
    arrivals = [(1, 2, 1), (2, 1, 1), (3, 5, 2), (4, 5, 2), (5, 0, 3), (6, 0, 4), (7, 0, "x"), (8, 0, None), (9, 0, 5)]
    requests = [{"request_id": r, "requested_at": AS_OF + dt.timedelta(minutes=m), "body": json.dumps({"contract_id": c})}
                for r, m, c in arrivals]
    log = [attempt(1, 3, "pending", version=0, request_id=99), attempt(2, 4, "pending", version=0, request_id=6),
           attempt(3, 5, "pending", version=0, request_id=98), attempt(3, 5, "success", 201, request_id=98)]
    write_tables(spark, str(tmp_path), sync_requests=requests, sync_log=log)
    kept = {(r.request_id, r.contract_id) for r in jobs.dedupe_sync_requests(spark, str(tmp_path)).collect()}
    assert kept == {(2, 1), (3, 2), (6, 4), (7, None), (8, None), (9, 5)}


def test_delivery_in_rounds(spark, tmp_path):
    folder = str(tmp_path)
    # Regulator answers, made up for the test: request -> its answers, one per attempt.
    answers = {1: [(500, "down"), (201, '{"erse_id":"E1"}')], 2: [(500, "down")], 3: [(400, "{}"), (201, "{}")],
               4: [(409, '{"existing_id":"E9"}')], 5: [], 6: [(None, None), (503, ""), (201, "{}")]}
    write_tables(
        spark, folder, holders=[holder(1, "PT")], tariffs=[tariff(1, "INDEX_PT", "0.1", "1.00")],
        contracts=[contract(c, 1, 1) for c in [*answers, 7]],
        sync_requests=[{"request_id": r, "requested_at": EARLIER, "body": json.dumps({"contract_id": r})} for r in answers],
        sync_responses=[{"request_id": r, "attempt": k, "response_status": s, "body": b, "error": None if s else "timeout"}
                        for r, given in answers.items() for k, (s, b) in enumerate(given, start=1)])
    got = {tuple(r) for r in jobs.sync_retry_rounds(spark, folder).collect()}
    assert got == {(1, 2, "success", "E1"), (2, 2, "failed", None), (3, 1, "failed", None), (4, 1, "success", "E9"),
                   (5, 1, "failed", None), (6, 3, "success", None)}

    first = {r.request_id: r for r in jobs.deliver_payloads(spark, folder).collect()}
    assert {r: (d.response_status, d.body, d.answered) for r, d in first.items()} == {
        r: (*given[0], True) if given else (None, None, False) for r, given in answers.items()}
    assert all(json.loads(d.payload)["cups"] == f"ES{r:018d}XX" and d.attempt == 1 for r, d in first.items())
    assert sorted(d.id for d in first.values()) == [1, 2, 3, 4, 5, 6]


def test_stored_drafts_priced_again(spark, tmp_path):
    day = dt.date(2026, 2, 10)
    write_tables(
        spark, str(tmp_path), holders=[holder(1, "ES")], tariffs=[tariff(1, "FIX_2024", "0.15", "10.00")],
        contracts=[contract(1, 1, 1), contract(2, 1, 1, status="cancelled"), contract(3, 1, 1)],
        meter_readings=[reading(1, 1, day, "100"), reading(2, 1, day, "200"), reading(2, 1, day, "200")],
        invoices=[invoice(1, 1, "2026-02", amount="30.25"), invoice(2, 2, "2026-02"), invoice(3, 3, "2026-02", "paid"),
                  invoice(4, 3, "2026-13"), invoice(5, 3, "2026-02", amount="12.10")],
        spot_quotes=[spot("2026-02", "0.085")])
    got = {r.id: (r.recomputed_amount, r.difference) for r in jobs.reprice_stored_invoices(spark, str(tmp_path)).collect()}
    # (300 kWh at 0.15 + 10.00) with 21 % VAT; a cancelled contract is refused; without readings the fee is left
    assert got == {1: (Decimal("66.55"), Decimal("36.30")), 2: (None, None), 5: (Decimal("12.10"), Decimal("0.00"))}


def test_readings_after_their_invoice(spark, tmp_path):
    billed = dt.datetime(2026, 3, 1)
    late, day = billed + dt.timedelta(seconds=1), dt.date(2026, 2, 28)
    readings = [reading(1, 1, day, "5", created_at=late), reading(2, 1, day, "5", created_at=billed),
                reading(3, 1, dt.date(2026, 3, 1), "5", created_at=late), reading(4, 2, day, "5", created_at=late),
                reading(5, 1, None, "5", created_at=late), reading(6, 1, day, None, created_at=late)]
    write_tables(spark, str(tmp_path), meter_readings=readings + readings[:1],
                 invoices=[invoice(1, 1, "2026-02", created_at=billed), invoice(2, 1, "2026-02", created_at=late),
                           invoice(3, 1, "2026-01", created_at=billed)])
    got = sorted(tuple(r) for r in jobs.late_readings_for_invoiced_periods(spark, str(tmp_path)).collect())
    assert got == [(1, 1, 1, "2026-02", Decimal("5.000")), (6, 1, 1, "2026-02", None)]
