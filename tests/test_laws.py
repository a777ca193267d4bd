"""Laws that hold between queries on the real tables, and behaviour under a hot key."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.builders import reading, write_tables
from voltledger import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(path)
    return path


def test_monthly_sums_add_up_to_all_dated_readings(spark, tables):
    monthly = defaultdict(Decimal)
    for r in jobs.monthly_consumption(spark, tables).collect():
        monthly[r.contract_id] += r.total_kwh
    seen, total = set(), defaultdict(Decimal)
    for r in jobs.readers.read_table(spark, tables, "meter_readings").collect():
        key = (r.id, r.contract_id, r.reading_date, r.kwh_consumed)
        if r.reading_date is None or r.kwh_consumed is None or key in seen:
            continue
        seen.add(key)
        total[r.contract_id] += r.kwh_consumed
    assert dict(monthly) == dict(total)


def test_per_contract_rows_add_up_to_the_report(spark, tables):
    report = {(r.full_name, r.code): r.total_kwh for r in jobs.yearly_consumption_report(spark, tables).collect()}
    sums = defaultdict(lambda: None)
    for r in jobs.yearly_consumption_per_contract(spark, tables).collect():
        if r.total_kwh is not None:
            sums[(r.full_name, r.code)] = (sums[(r.full_name, r.code)] or 0) + r.total_kwh
    assert {k: sums[k] for k in report} == report


def test_never_invoiced_is_within_uninvoiced(spark, tables):
    q3 = {(r.full_name, r.fiscal_id) for r in jobs.clients_with_uninvoiced_contracts(spark, tables).collect()}
    q4 = {(r.full_name, r.fiscal_id) for r in jobs.never_invoiced_clients(spark, tables).collect()}
    assert q4 <= q3


def test_never_invoiced_ever_implies_none_in_period(spark, tables):
    assert all(r.no_invoice_in_period for r in jobs.contracts_without_invoice(spark, tables).collect()
               if r.no_invoice_ever)


def test_validation_is_the_union_of_the_checks(spark, tables):
    parts = set()
    for name in ("check_not_null", "check_domains", "check_unique", "check_foreign_keys", "check_bounds"):
        parts |= {tuple(r) for r in getattr(jobs, name)(spark, tables).collect()}
    assert {tuple(r) for r in jobs.validate_billing_tables(spark, tables).collect()} == parts


def test_rejections_plus_drafts_are_the_distinct_requests(spark, tables):
    pairs = {(r.contract_id, r.billing_period) for r in jobs.readers.read_table(spark, tables, "invoice_requests").collect()}
    for profile in ("procedure", "legacy", "strategy"):
        rows = getattr(jobs, f"generate_invoices_{profile}")(spark, tables).collect()
        assert {(r.contract_id, r.billing_period) for r in rows} == pairs and len(rows) == len(pairs)
        assert all((r.status == "draft") != (r.reject_reason is not None) for r in rows)


def test_a_hot_contract_is_summed_exactly_and_partially_first(spark, tmp_path):
    folder = str(tmp_path)
    day = dt.date(2026, 2, 1)
    rows = [reading(i, 1, day + dt.timedelta(days=i % 28), "1.5") for i in range(1, 3001)]
    rows += [reading(10000 + i, 2 + i % 200, day, "2") for i in range(6000)]
    rows += rows[:500]  # re-sent copies of the hot contract's readings
    write_tables(spark, folder, meter_readings=rows)
    df = jobs.period_consumption(spark, folder)
    got = {r.contract_id: r.total_kwh for r in df.collect()}
    assert got[1] == Decimal("4500.000") and got[2] == Decimal("60.000") and len(got) == 201
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
