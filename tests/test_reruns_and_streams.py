"""Reruns store nothing twice; streams agree with their batch form and survive a restart."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import compare
from voltledger import jobs
from voltledger.session import new_run_dir
from voltledger.sources.sinks import ContractSyncLogStore, InvoiceStore, SyncLogStore


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_monthly_billing_rerun_adds_nothing(spark, small):
    store = InvoiceStore(spark, new_run_dir(spark, "rerun") + "/invoices")
    first = {r.contract_id: r for r in jobs.run_monthly_billing(spark, small, store=store).collect()}
    stored = store.read().count()
    assert stored == sum(1 for r in first.values() if r.status == "draft") > 0
    second = {r.contract_id: r for r in jobs.run_monthly_billing(spark, small, store=store).collect()}
    rejected_before = {c: r.reject_reason for c, r in first.items() if r.reject_reason}
    assert {c: r.reject_reason for c, r in second.items()} == rejected_before
    assert store.read().count() == stored


def test_append_invoices_laws(spark, small):
    store = InvoiceStore(spark, new_run_dir(spark, "append") + "/invoices")
    created = jobs.append_invoices(spark, small, store=store).collect()
    base = jobs.readers.read_table(spark, small, "invoices")
    top = base.agg(F.max("id")).first()[0]
    pairs = {(r.contract_id, r.billing_period) for r in created}
    assert len(pairs) == len(created) == len({r.id for r in created})
    assert all(r.id > top and r.status == "draft" and r.issued_at is None for r in created)
    assert {str(r.created_at) for r in created} == {"2026-03-15 12:00:00"}
    held = {(r.contract_id, r.billing_period) for r in base.collect()}
    assert not pairs & held
    again = jobs.append_invoices(spark, small, store=store).collect()
    assert again == [] and store.read().count() == len(created)


def test_ingest_rerun_adds_nothing(spark, small):
    folder = new_run_dir(spark, "ingest-store")
    first = jobs.ingest_meter_readings(spark, small, store_dir=folder).count()
    stored = spark.read.parquet(f"{folder}/meter_readings").count()
    quarantined = spark.read.parquet(f"{folder}/quarantine").count()
    assert first == stored
    jobs.ingest_meter_readings(spark, small, store_dir=folder).count()
    assert spark.read.parquet(f"{folder}/meter_readings").count() == stored
    assert spark.read.parquet(f"{folder}/quarantine").count() == quarantined
    months = {r.reading_month for r in spark.read.parquet(f"{folder}/meter_readings").select("reading_month").distinct().collect()}
    assert all(len(m) == 7 for m in months)


def test_monthly_stream_matches_batch_and_restarts(spark, small, tmp_path):
    # A source folder fed in two drops; the second repeats rows of the first.
    src = tmp_path / "readings"
    src.mkdir()
    full = jobs.readers.read_table(spark, small, "meter_readings")
    part_a = full.filter(F.col("id") % 2 == 0)
    part_a.write.parquet(str(tmp_path / "a"))
    full.write.parquet(str(tmp_path / "b"))
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    for f in os.listdir(tmp_path / "a"):
        if f.endswith(".parquet"):
            shutil.copy(tmp_path / "a" / f, os.path.join(feed, "a-" + f))
    run = str(tmp_path / "run")
    from voltledger.sources.schemas import SCHEMAS
    from voltledger.streaming import streams

    def run_once():
        stream = spark.readStream.schema(SCHEMAS["meter_readings"]).parquet(feed)
        streams.monthly_consumption_stream(stream, f"{run}/totals", f"{run}/checkpoint").awaitTermination()

    run_once()
    for f in os.listdir(tmp_path / "b"):
        if f.endswith(".parquet"):
            shutil.copy(tmp_path / "b" / f, os.path.join(feed, "b-" + f))
    run_once()  # restart from the checkpoint: the second drop only
    run_once()  # nothing new: nothing changes
    totals = streams.read_monthly_totals(spark, f"{run}/totals")
    compare(totals, small, "monthly_consumption")


def test_sync_stream_loses_no_request(spark, small):
    run = new_run_dir(spark, "sync-stream-test")
    out = jobs.stream_sync_requests(spark, small, run_dir=run)
    rows = out.collect()
    validated = {r.request_id: r for r in jobs.validate_sync_requests(spark, small).collect()}
    assert {r.request_id for r in rows} == set(validated) and len(rows) == len(validated)
    for r in rows:
        assert r.http_status == validated[r.request_id].http_status
        assert (r.outcome == "rejected") == (r.http_status != 200)
    delivered = {r.contract_id for r in rows if r.outcome in ("success", "failed")}
    assert delivered == {r.contract_id for r in rows if r.http_status == 200}
    log = SyncLogStore(spark, f"{run}/sync_log").read()
    assert log.filter("version = 0").count() == log.filter("version = 1").count() == len(delivered) or \
        log.filter("version = 0").count() == log.filter("version = 1").count()
    before = log.count()
    jobs.stream_sync_requests(spark, small, run_dir=run).count()  # restart adds no attempt
    assert SyncLogStore(spark, f"{run}/sync_log").read().count() == before


def test_hourly_monitor_matches_batch(spark, small):
    compare(jobs.sync_outcomes_by_hour(spark, small), small, "sync_outcomes_by_hour")


def test_sync_run_logs_pending_and_final_once(spark, small):
    store = SyncLogStore(spark, new_run_dir(spark, "sync-log") + "/log")
    out = jobs.sync_contracts(spark, small, store=store).collect()
    eligible = sum(1 for r in out if r.http_status == 200)
    log = store.read()
    assert log.filter("version = 0 AND status = 'pending'").count() == eligible
    assert log.filter("version = 1").count() == eligible
    assert log.select("id").distinct().count() == eligible


def test_sync_stream_over_several_batches_and_a_restart(spark, small, tmp_path):
    from voltledger.plans import sync as sync_plan
    from voltledger.sources.schemas import SCHEMAS
    from voltledger.sources.sinks import Store
    from voltledger.streaming import streams

    requests = jobs.readers.read_table(spark, small, "sync_requests")
    feed = tmp_path / "feed"
    for k in range(3):
        requests.filter(F.col("request_id") % 3 == k).coalesce(1).write.parquet(str(tmp_path / f"drop{k}"))
    feed.mkdir()
    run = str(tmp_path / "run")
    t = jobs.readers.Tables(spark, small)
    log_store = ContractSyncLogStore(spark, f"{run}/sync_log")
    outcomes = Store(spark, f"{run}/outcomes", "sync_requests", schema=streams.OUTCOME_SCHEMA)

    def run_once():
        stream = (spark.readStream.schema(SCHEMAS["sync_requests"]).option("maxFilesPerTrigger", "1")
                  .parquet(str(feed)))
        streams.stream_sync_requests(
            stream, lambda p: sync_plan.validate_sync_requests(p, t.contracts, t.holders),
            sync_plan.build_sync_payloads(t.contracts, t.holders, t.tariffs),
            sync_plan.RecordedTransport(t.sync_responses), log_store, t.sync_log, outcomes, jobs.SYNC_AS_OF,
            f"{run}/checkpoint").awaitTermination()

    for k in range(3):
        for f in os.listdir(tmp_path / f"drop{k}"):
            if f.endswith(".parquet"):
                shutil.copy(tmp_path / f"drop{k}" / f, feed / f"drop{k}-{f}")
        if k == 1:
            run_once()  # a stop after two drops; the restart picks up the third
    run_once()
    rows = outcomes.read().collect()
    assert sorted(r.request_id for r in rows) == sorted(r.request_id for r in requests.collect())
    assert len({r.batch_id for r in rows}) == 3
    log = log_store.read()
    assert log.groupBy("request_id").count().filter("count <> 2").count() == 0
    attempted = {r.request_id for r in rows if r.outcome in ("success", "failed")}
    assert {r.request_id for r in log.select("request_id").distinct().collect()} == attempted
    assert log.filter("version = 0").select("id").distinct().count() == log.filter("version = 0").count()


def test_a_contract_log_reads_only_the_parts_asked_for(spark, small, tmp_path):
    log = jobs.readers.read_table(spark, small, "sync_log").distinct()
    store = ContractSyncLogStore(spark, str(tmp_path / "log"))
    store.append(log)
    one = log.filter("contract_id is not null").select("contract_id").limit(1)
    found = store.of_contracts(one)
    assert found.count() == log.join(one, "contract_id", "left_semi").count() > 0
    read = store.read().filter(F.col("log_part").isin([r[0] for r in one.select(store.part(F.col("contract_id"))).collect()]))
    assert read.count() < log.count()
    assert "PartitionFilters: [isnotnull(log_part" in read._jdf.queryExecution().executedPlan().toString()
    assert store.last_id(log.limit(0)) == log.agg(F.max("id")).first()[0]
    assert store.of_contracts(one.limit(0)).count() == 0


def test_hourly_monitor_restart_counts_nothing_twice(spark, small, tmp_path):
    from voltledger.sources.schemas import SCHEMAS
    from voltledger.streaming import streams

    log = jobs.readers.read_table(spark, small, "sync_log")
    feed = tmp_path / "feed"
    feed.mkdir()
    for k in range(2):
        log.filter(F.col("id") % 2 == k).coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
    run = str(tmp_path / "run")

    def run_once():
        stream = spark.readStream.schema(SCHEMAS["sync_log"]).parquet(str(feed))
        streams.sync_outcomes_by_hour(stream, f"{run}/hourly", f"{run}/checkpoint").awaitTermination()

    for k in range(2):
        for f in os.listdir(tmp_path / f"part{k}"):
            if f.endswith(".parquet"):
                shutil.copy(tmp_path / f"part{k}" / f, feed / f"part{k}-{f}")
        run_once()
    run_once()
    compare(streams.read_hourly_outcomes(spark, f"{run}/hourly"), small, "sync_outcomes_by_hour")
