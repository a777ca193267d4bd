"""New ids stay unique on large batches; scheduled runs on one store bill nothing twice."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from voltledger import jobs
from voltledger.__main__ import main
from voltledger.operators.ids import assign_ids
from voltledger.operators.usage import usage_in_periods
from voltledger.sources.readers import READINGS_STORE_SETTING, StaleReadings
from voltledger.sources.sinks import InvoiceStore


def test_ids_follow_the_maximum_without_gap_or_repeat(spark):
    rows = spark.range(500_000).select(F.xxhash64("id").alias("key"), "id", F.repeat(F.lit("x"), 20).alias("extra"))
    got = assign_ids(rows, 1000, ["key"], id_col="new").agg(
        F.count("*"), F.countDistinct("new"), F.min("new"), F.max("new")).first()
    assert tuple(got) == (500_000, 500_000, 1001, 501_000)


def test_stored_ids_are_unique_on_large_tables(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.1")
    store = InvoiceStore(spark, str(tmp_path / "invoices"))
    jobs.run_monthly_billing(spark, tables, store=store)
    rows, ids = store.read().agg(F.count("*"), F.countDistinct("id")).first()
    assert rows == ids > 10_000
    log = jobs.open_sync_attempts(spark, tables)
    assert log.count() == log.select("id").distinct().count() > 1000


def test_nightly_command_adds_nothing_on_a_second_run(spark, data_root, tmp_path):
    tables, store = os.path.join(data_root, "sf0.001"), str(tmp_path / "store")
    for night in (1, 2):
        main(["run_monthly_billing", tables, str(tmp_path / f"out{night}"), "--as-of", "2026-03-15T03:00", "--store", store])
        assert (rows := InvoiceStore(spark, store).read().count()) > 0
        assert night == 1 or rows == first
        first = rows
    with pytest.raises(SystemExit):
        main(["store_distinct_readings", tables, str(tmp_path / "none")])
    with pytest.raises(SystemExit):
        main(["active_contracts", tables, str(tmp_path / "none"), "--store", store])


def test_readings_store_of_other_tables_is_refused(spark, data_root, tmp_path):
    store = str(tmp_path / "readings")
    main(["store_distinct_readings", os.path.join(data_root, "sf0.001"), str(tmp_path / "out"), "--store", store])
    spark.conf.set(READINGS_STORE_SETTING, store)
    try:
        assert jobs.period_consumption(spark, os.path.join(data_root, "sf0.001")).count() > 0
        with pytest.raises(StaleReadings):
            jobs.period_consumption(spark, os.path.join(data_root, "odd" if os.path.isdir(f"{data_root}/odd") else "sf0.01"))
    finally:
        spark.conf.unset(READINGS_STORE_SETTING)


def test_scattered_months_return_only_those(spark):
    months = [f"{2000 + k // 6:04d}-{k % 6 * 2 + 1:02d}" for k in range(30)]
    days = [(i, 1, dt.date(2000 + i // 12, i % 12 + 1, 5)) for i in range(72)]
    readings = spark.createDataFrame(days, "id long, contract_id long, reading_date date").withColumn(
        "kwh_consumed", F.lit(1).cast("decimal(12,3)"))
    got = usage_in_periods(readings, months)
    column = next(c for c in got.columns if c in ("billing_period", "month", "period"))
    assert sorted(r[0] for r in got.select(column).collect()) == months
