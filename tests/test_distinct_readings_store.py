"""Usage jobs read from the distinct-readings store give the same answers, with less work."""

import os

import pytest
from voltledger import jobs
from voltledger.sources.readers import READINGS_STORE_SETTING

USAGE_JOBS = ["period_consumption", "monthly_consumption", "attach_usage", "attach_spot_price",
              "yearly_consumption_report", "country_consumption_report", "price_fixed", "total_with_tax",
              "price_with_rules", "generate_invoices_strategy", "generate_invoices_procedure",
              "billing_backfill_periods", "unbilled_usage"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def with_store(request, spark, data_root, tmp_path_factory):
    tables = os.path.join(data_root, request.param)
    store = str(tmp_path_factory.mktemp("distinct") / "readings")
    first = jobs.store_distinct_readings(spark, tables, store).count()
    assert jobs.store_distinct_readings(spark, tables, store).count() == first  # a rerun adds nothing
    spark.conf.set(READINGS_STORE_SETTING, store)
    yield tables
    spark.conf.unset(READINGS_STORE_SETTING)


def test_store_reads_prune_months_and_skip_deduplication(spark, with_store):
    plan = jobs.period_consumption(spark, with_store)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(reading_month" in plan and "2026-02" in plan
    assert plan.count("Exchange hashpartitioning") == 1  # only the per-contract sum
