"""Hand-built cases for the reports, the constraint checks and the registration flow."""

import datetime as dt
import json

import pytest

from tests.builders import contract, holder, invoice, reading, write_tables, tariff
from voltledger import jobs
from voltledger.operators.filters import trailing_start


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    holders = [holder(1, "ES", name="Ana Ruiz"), holder(2, "ES", name="Ana Ruiz"), holder(3, "PT"),
               holder(4, "PT"), holder(5, "ES")]
    contracts = [contract(1, 1, 1), contract(2, 2, 1), contract(3, 3, 1), contract(4, 4, 1),
                 contract(5, 4, 1), contract(6, 3, 1, status="Active")]
    readings = [
        reading(1, 1, dt.date(2026, 1, 5), "10"), reading(2, 2, dt.date(2026, 1, 6), "20"),
        reading(3, 3, dt.date(2025, 9, 15), "100"), reading(4, 3, dt.date(2025, 9, 16), "50"),
        reading(5, 3, dt.date(2026, 1, 20), "50"), reading(6, 4, dt.date(2025, 5, 1), "7"),
        reading(7, 3, dt.date(2026, 7, 1), None), reading(8, 3, None, "5"),
    ]
    invoices = [invoice(1, 4, "2026-01")]
    write_tables(spark, folder, holders=holders, contracts=contracts, meter_readings=readings,
                 invoices=invoices, tariffs=[tariff(1, "FIX_2024", "0.15", "10.00")])
    return folder


def test_namesakes_share_a_yearly_row(spark, reports):
    rows = jobs.yearly_consumption_report(spark, reports).collect()
    ana = [r for r in rows if r.full_name == "Ana Ruiz"]
    assert len(ana) == 1 and str(ana[0].total_kwh) == "30.000"
    per = {r.contract_id: r.total_kwh for r in jobs.yearly_consumption_per_contract(spark, reports).collect()}
    assert str(per[1]) == "10.000" and str(per[2]) == "20.000"
    assert per[4] is None and rows[-1].total_kwh is None  # no 2026 readings: null, sorted last


def test_trailing_window_leaves_the_cutoff_day_out_at_noon():
    assert trailing_start(dt.datetime(2026, 3, 15, 12), 6) == dt.date(2025, 9, 16)
    assert trailing_start(dt.datetime(2026, 3, 15), 6) == dt.date(2025, 9, 15)
    assert trailing_start(dt.datetime(2026, 8, 31, 12), 6) == dt.date(2026, 3, 1)


def test_country_average_counts_only_months_with_readings(spark, reports):
    got = {r.country: r for r in jobs.country_consumption_report(spark, reports).collect()}
    # PT: contract 3 has 50 (Sept 16) and 50 (Jan) in two months; contracts 4 and 5 have none in the window.
    assert got["PT"].total_active_contracts == 3 and got["PT"].avg_monthly_consumption == 50.0
    assert got["ES"].total_active_contracts == 2 and got["ES"].avg_monthly_consumption == 15.0


def test_uninvoiced_as_written_and_as_meant(spark, reports):
    q3 = {(r.full_name, r.fiscal_id): r.contract_count for r in jobs.clients_with_uninvoiced_contracts(spark, reports).collect()}
    q4 = {r.client_id: r.contract_count for r in jobs.never_invoiced_clients(spark, reports).collect()}
    assert q3[("Holder 4", "NIF000000004")] == 1  # one of two contracts invoiced
    assert 4 not in q4 and 5 not in q4  # partly invoiced; no contracts at all
    assert q4[3] == 2
    assert all(any(k == (f"Holder {cid}", f"NIF{cid:09d}") or k[0] == "Ana Ruiz" for k in q3) for cid in q4)


def test_checks_find_each_planted_fault(spark, tmp_path):
    folder = str(tmp_path)
    holders = [holder(1, "ES"), dict(holder(2, "ES"), fiscal_id=None)]
    tariffs = [tariff(1, "FIX_A", "0.1", "1.00"), tariff(2, "FIX_A", "0.1", "1.00")]
    contracts = [contract(1, 1, 1), contract(2, 1, 2, status="closed"), contract(3, 1, 1, cups="X" * 26)]
    readings = [reading(1, 1, dt.date(2026, 1, 1), "1"), reading(2, 99, dt.date(2026, 1, 1), "1")]
    write_tables(spark, folder, holders=holders, tariffs=tariffs, contracts=contracts, meter_readings=readings)
    found = {(r.table_name, r.rule, r.row_id) for r in jobs.validate_billing_tables(spark, folder).collect()}
    assert found == {
        ("holders", "not_null:fiscal_id", 2), ("contracts", "domain:status", 2),
        ("tariffs", "unique:code", 1), ("tariffs", "unique:code", 2),
        ("meter_readings", "fk:contract_id", 2), ("contracts", "length:cups", 3),
    }


def test_clean_tables_give_no_findings(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder, holders=[holder(1, "PT")], tariffs=[tariff(1, "FIX_A", "0.1", "1.00")],
                 contracts=[contract(1, 1, 1)], meter_readings=[reading(1, 1, dt.date(2026, 1, 1), "1")])
    assert jobs.validate_billing_tables(spark, folder).count() == 0


@pytest.fixture(scope="module")
def sync_case(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sync"))
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    holders = [holder(1, "PT"), holder(2, "ES"), holder(3, "FR"), holder(4, "pt")]
    contracts = [contract(c, c, 1) for c in range(1, 5)] + [contract(5, 1, 1, status="cancelled")] + [
        contract(c, 1, 1) for c in range(6, 12)]
    # Request bodies, made up for the test: every shape the regulator endpoint may receive.
    bodies = {1: "oops", 2: "{}", 3: '{"contract_id":"1"}', 4: '{"contract_id":1.0}', 5: '{"contract_id":true}',
              6: '{"contract_id":0}', 7: '{"contract_id":null}', 8: '{"contract_id":-1}', 9: '{"contract_id":999}',
              10: '{"contract_id":2}', 11: '{"contract_id":3}', 12: '{"contract_id":4}', 13: '{"contract_id":5}',
              14: '{ "contract_id" : 6, "note": "x" }', 15: '{"contract_id":7}', 16: '{"contract_id":8}',
              17: '{"contract_id":9}', 18: '{"contract_id":10}', 19: '{"contract_id":11}', 20: None,
              21: '{"a":{"contract_id":6}}'}
    requests = [{"request_id": k, "requested_at": at + dt.timedelta(minutes=k), "body": v} for k, v in bodies.items()]
    # Regulator answers, made up for the test.
    answers = {13: (201, '{"erse_id":"E1"}'), 14: (201, "{}"), 15: (201, "not json"),
               16: (409, '{"existing_id":"E9"}'), 17: (200, "{}"), 18: (400, '{"error":"x"}'),
               19: (500, "<html>down</html>")}
    responses = [{"request_id": k, "attempt": 1, "response_status": s, "body": b, "error": None}
                 for k, (s, b) in answers.items()]
    write_tables(spark, folder, holders=holders, contracts=contracts, sync_requests=requests,
                 sync_responses=responses, tariffs=[tariff(1, "INDEX_PT", "0.1", "1.00")])
    return folder


def test_request_validation(spark, sync_case):
    got = {r.request_id: r.http_status for r in jobs.validate_sync_requests(spark, sync_case).collect()}
    assert [got[k] for k in range(1, 8)] == [400] * 7 and got[20] == 400 and got[21] == 400
    assert got[8] == 404 and got[9] == 404
    assert got[10] == 422 and got[11] == 422 and got[12] == 422
    assert got[13] == 200  # a cancelled Portuguese contract is eligible


def test_answers_classified_and_stored(spark, sync_case):
    out = {r.request_id: r for r in jobs.sync_contracts(spark, sync_case).collect()}
    assert (out[13].sync_status, out[13].erse_external_id) == ("success", "E1")
    assert (out[14].sync_status, out[14].erse_external_id) == ("success", None)
    assert (out[15].sync_status, out[15].erse_external_id) == ("success", None)
    assert (out[16].sync_status, out[16].erse_external_id, out[16].already_synced) == ("success", "E9", True)
    assert out[17].sync_status == out[18].sync_status == out[19].sync_status == "failed"
    assert out[10].sync_status is None and out[10].http_status == 422
    log = {(r.request_id, r.version): r for r in jobs.append_sync_log(spark, sync_case).collect()}
    assert json.loads(log[(15, 1)].response_payload) == {"raw_response": "not json"}
    assert json.loads(log[(19, 1)].response_payload) == {"raw_response": "<html>down</html>"}
    assert json.loads(log[(14, 1)].response_payload) == {}


def test_payload_keeps_null_keys(spark, sync_case):
    payloads = {r.contract_id: json.loads(r.payload) for r in jobs.build_sync_payloads(spark, sync_case).collect()}
    assert set(payloads) == {1, 5, 6, 7, 8, 9, 10, 11}
    doc = payloads[1]
    assert set(doc) == {"nif", "cups", "supply_address", "tariff_code", "start_date", "estimated_annual_kwh"}
    assert doc["supply_address"] == {"street": None, "city": None, "postal_code": None}
    assert doc["start_date"] == "2024-01-01" and doc["tariff_code"] == "INDEX_PT"


def test_http_transport_posts_each_document(spark, sync_case):
    from voltledger.plans.sync import HttpTransport, RecordedTransport

    class StubClient:
        """An in-process stand-in for the regulator's endpoint: no sockets."""

        def post(self, path, body):
            doc = json.loads(body)
            if doc["nif"].endswith("1"):
                return 201, json.dumps({"erse_id": "E-" + doc["cups"][-4:]})
            raise TimeoutError("timeout after 2.0 seconds")

    attempts = spark.createDataFrame([(1, 1, 1, '{"nif":"NIF1","cups":"ES0001"}'), (2, 2, 1, '{"nif":"NIF2","cups":"ES0002"}')],
                                     "request_id long, contract_id long, attempt int, payload string")
    got = {r.request_id: r for r in HttpTransport(lambda: StubClient(), partitions=2).deliver(attempts).collect()}
    assert got[1].response_status == 201 and json.loads(got[1].body) == {"erse_id": "E-0001"}
    assert got[2].response_status is None and got[2].error == "timeout after 2.0 seconds"
    recorded = RecordedTransport(spark.createDataFrame([], "request_id long, attempt int, response_status int, body string, error string"))
    assert [r.answered for r in recorded.deliver(attempts).collect()] == [False, False]


def test_suspect_readings(spark, tmp_path):
    folder = str(tmp_path)
    day = dt.date(2026, 1, 1)
    readings = [reading(i, 1, day, "10") for i in range(1, 10)] + [
        reading(20, 1, day, "987654321"), reading(21, 1, day, "-5000"), reading(22, 1, day, "900"),
        reading(23, 2, day, "0"), reading(24, 2, day, "50")]
    write_tables(spark, folder, meter_readings=readings + [readings[-1]])
    got = {r.reading_id: r.reason for r in jobs.suspect_readings(spark, folder).collect()}
    assert got == {20: "mis_keyed", 21: "large_correction"}
