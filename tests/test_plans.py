"""Plan shape: date ranges reach the scan, small dimensions are broadcast, pricing has no Python."""

import os

import pytest

from voltledger import jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_readings_scan(spark, small):
    plan = _plan(jobs.period_consumption(spark, small))
    assert "GreaterThanOrEqual(reading_date,2026-02-01)" in plan and "LessThan(reading_date,2026-03-01)" in plan


def test_readings_scan_is_pruned(spark, small):
    plan = _plan(jobs.monthly_consumption(spark, small))
    assert "ReadSchema: struct<id:bigint,contract_id:bigint,reading_date:date,kwh_consumed:decimal(12,3)>" in plan


def test_pricing_runs_without_python(spark, small):
    for name in ("generate_invoices_strategy", "total_with_tax", "price_with_rules"):
        df = jobs.invoicing.price_requests(
            jobs.readers.read_table(spark, small, "invoice_requests"),
            contracts=jobs.readers.read_table(spark, small, "contracts"),
            holders=jobs.readers.read_table(spark, small, "holders"),
            tariffs=jobs.readers.read_table(spark, small, "tariffs"),
            invoices=jobs.readers.read_table(spark, small, "invoices"),
            readings=jobs.readers.read_table(spark, small, "meter_readings"),
            spot_prices=jobs._parse_spot(jobs.readers.read_table(spark, small, "spot_quotes")),
        ) if name == "generate_invoices_strategy" else getattr(jobs, name)(spark, small)
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_tariffs_are_broadcast(spark, small):
    plan = _plan(jobs.contract_details(spark, small))
    assert "BroadcastExchange" in plan


def test_reference_checks_leave_readings_where_they_are(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")  # contracts and readings are both larger
    try:
        df = jobs.check_foreign_keys(spark, os.path.join(data_root, "sf0.1"))
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "hashpartitioning(contract_id" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
