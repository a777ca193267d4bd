"""Approximate reports against exact answers, and the annual estimate against a brute force."""

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest

from voltledger import jobs


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _monthly(spark, tables):
    m = jobs.monthly_consumption(spark, tables).toPandas()
    c = jobs.readers.read_table(spark, tables, "contracts").select("id", "client_id").toPandas()
    h = jobs.readers.read_table(spark, tables, "holders").select("id", "country").toPandas()
    df = m.merge(c, left_on="contract_id", right_on="id").merge(h, left_on="client_id", right_on="id")
    df["kwh"] = df["total_kwh"].astype(float)
    return df


def test_quantiles_within_one_percent_of_rank(spark, tables):
    got = jobs.approx_monthly_consumption_quantiles(spark, tables).toPandas()
    exact = _monthly(spark, tables)
    assert len(got) == exact.groupby(["country", "month"], dropna=False).ngroups
    for _, row in got.iterrows():
        grp = exact[(exact["month"] == row["month"]) & (
            exact["country"].isna() if row["country"] is None else exact["country"] == row["country"])]
        values = sorted(grp["kwh"])
        n = len(values)
        assert row["contract_months"] == n
        for q, v in (("p50", 0.5), ("p90", 0.9)):
            ranks = [i + 1 for i, x in enumerate(values) if x == row[q]]
            assert ranks, (row, q)
            target = v * n
            assert min(abs(r - target) for r in ranks) <= max(1.0, 0.01 * n), (row, q)


def test_active_meters_within_two_percent(spark, tables):
    got = {r.month: r.contracts for r in jobs.approx_active_meters_per_month(spark, tables).collect()}
    r = jobs.readers.read_table(spark, tables, "meter_readings").toPandas()
    r = r[r["reading_date"].notna() & r["kwh_consumed"].notna()]
    exact = r.groupby(pd.to_datetime(r["reading_date"]).dt.strftime("%Y-%m"))["contract_id"].nunique()
    assert set(got) == set(exact.index)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.02 * n, (month, got[month], n)


def test_annual_estimate_brute_force(spark, tables):
    got = {r.contract_id: r for r in jobs.estimate_annual_kwh(spark, tables).collect()}
    c = jobs.readers.read_table(spark, tables, "contracts").toPandas()
    r = jobs.readers.read_table(spark, tables, "meter_readings").toPandas()
    r = r[r["reading_date"].notna() & r["kwh_consumed"].notna()].drop_duplicates(
        ["id", "contract_id", "reading_date", "kwh_consumed"])
    start, end = pd.Timestamp("2025-03-15").date(), pd.Timestamp("2026-03-15").date()
    r = r[(r["reading_date"] >= start) & (r["reading_date"] < end)]
    lacking = c[c["estimated_annual_kwh"].isna()]["id"]
    assert set(got) == set(lacking)
    for cid in lacking:
        rows = r[r["contract_id"] == cid]
        if rows.empty:
            assert got[cid].estimated_annual_kwh is None and got[cid].method == "no_history"
            continue
        days = max((end - rows["reading_date"].min()).days, 1)
        expected = (sum(rows["kwh_consumed"], Decimal(0)) * 365 / days).quantize(Decimal("0.001"))
        if abs(expected) >= Decimal("1000000000"):
            assert got[cid].estimated_annual_kwh is None and got[cid].method == "out_of_range", cid
            continue
        assert abs(got[cid].estimated_annual_kwh - expected) <= Decimal("0.001"), cid


def test_invoice_aging_brute_force(spark, tables):
    got = {(r.country, r.age_bucket): (r.invoices, r.total_amount) for r in jobs.invoice_aging(spark, tables).collect()}
    inv = jobs.readers.read_table(spark, tables, "invoices").toPandas()
    c = jobs.readers.read_table(spark, tables, "contracts").select("id", "client_id").toPandas()
    h = jobs.readers.read_table(spark, tables, "holders").select("id", "country").toPandas()
    unpaid = inv[inv["status"].isin(["issued", "overdue"]) & inv["issued_at"].notna()]
    expected = {}
    for _, r in unpaid.iterrows():
        crow = c[c["id"] == r["contract_id"]]
        hrow = h[h["id"] == crow["client_id"].iloc[0]] if len(crow) else h.iloc[0:0]
        country = hrow["country"].iloc[0] if len(hrow) else None
        days = (dt.date(2026, 3, 15) - r["issued_at"].date()).days
        bucket = "future" if days < 0 else "0-30" if days <= 30 else "31-60" if days <= 60 else \
            "61-90" if days <= 90 else "90+"
        n, amount = expected.get((country, bucket), (0, None))
        if r["total_amount"] is not None and r["total_amount"] == r["total_amount"]:
            amount = (amount or Decimal(0)) + r["total_amount"]
        expected[(country, bucket)] = (n + 1, amount)
    assert got == expected
