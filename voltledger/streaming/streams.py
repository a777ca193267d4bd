"""The streaming jobs.

``foreachBatch`` sinks write plain Parquet folders: an update written for a key in
batch *b* supersedes earlier batches, and a replayed batch rewrites the same rows
under the same batch id, which readers collapse (:func:`latest_by_key`).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from voltledger.functions.time import month_of
from voltledger.plans import invoicing
from voltledger.plans import sync as sync_plan
from voltledger.session import new_run_dir, temporary_runs
from voltledger.sources.schemas import KWH_SUM
from voltledger.sources.sinks import (
    ContractSyncLogStore,
    InvoiceStore,
    Store,
    append_invoices,
    append_sync_log,
    materialise,
)

BATCH = "batch_id"


def latest_by_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The value columns of each key from its highest batch id."""
    values = [c for c in updates.columns if c not in keys and c != BATCH]
    return updates.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_v")).select(*keys, "_v.*")


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- monthly consumption ---------------------------------------------------------------

MONTHLY_SCHEMA = T.StructType([
    T.StructField("contract_id", T.LongType()), T.StructField("month", T.StringType()),
    T.StructField("total_kwh", KWH_SUM), T.StructField(BATCH, T.LongType()),
])


def monthly_consumption_stream(readings: DataFrame, totals_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keeps kWh per contract and month current as readings arrive.

    A re-sent reading is recognised by its id in the de-duplication state however
    late it comes, and a late reading updates its own month. Each micro-batch appends
    the totals it changed, tagged with its batch id.
    """
    unique = (
        readings.filter(F.col("reading_date").isNotNull() & F.col("kwh_consumed").isNotNull())
        .select("id", "contract_id", "reading_date", "kwh_consumed")
        .dropDuplicates(["id", "contract_id", "reading_date", "kwh_consumed"])
    )
    totals = unique.groupBy("contract_id", month_of(F.col("reading_date")).alias("month")).agg(
        F.sum("kwh_consumed").cast(KWH_SUM).alias("total_kwh"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(totals_path)

    return _start(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_monthly_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    updates = spark.read.schema(MONTHLY_SCHEMA).parquet(totals_path)
    return latest_by_key(updates, ["contract_id", "month"])


# --- regulator outcome monitor ---------------------------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("attempts", T.LongType()), T.StructField("outages", T.LongType()),
    T.StructField(BATCH, T.LongType()),
])


def sync_outcomes_by_hour(sync_log: DataFrame, out_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Finished attempts per UTC hour and status, and how many met an outage (5xx or no status).

    Hours are cut from epoch seconds, so the session time zone plays no part. Final
    rows repeated in the log count once.
    """
    finals = sync_log.filter(F.col("version") == 1).dropDuplicates(["id", "version"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("updated_at")) / 3600) * 3600)
    outage = F.coalesce(F.col("response_status") >= 500, F.lit(True)).cast("int")
    agg = finals.groupBy(hour.alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum(outage).cast("bigint").alias("outages"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_path)

    return _start(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_hourly_outcomes(spark: SparkSession, out_path: str) -> DataFrame:
    updates = spark.read.schema(HOURLY_SCHEMA).parquet(out_path)
    return latest_by_key(updates, ["window_start", "status"])


# --- billing requests ------------------------------------------------------------------

RESULT_SCHEMA = T.StructType([
    T.StructField("contract_id", T.LongType()), T.StructField("billing_period", T.StringType()),
    T.StructField("total_kwh", T.DecimalType(12, 3)), T.StructField("total_amount", T.DecimalType(10, 2)),
    T.StructField("status", T.StringType()), T.StructField("reject_code", T.IntegerType()),
    T.StructField("reject_reason", T.StringType()), T.StructField(BATCH, T.LongType()),
])


def stream_invoice_requests(requests: DataFrame, price: Callable[[DataFrame], DataFrame],
                            base_invoices: DataFrame, store: InvoiceStore, results: Store,
                            as_of: datetime, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Bills (contract, period) pairs as they arrive; each pair is decided and stored once.

    ``price(pairs)`` returns the priced or rejected rows (see
    :func:`voltledger.plans.invoicing.price_requests`), judged against the invoices
    present before the stream started. A later repeat of a decided pair adds nothing.
    On a replayed batch the decided rows are found in ``results`` and only drafts
    still missing from the store are appended.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select(*invoicing.PAIR).distinct()
        decided = results.read().select(*invoicing.PAIR)
        cond = [pairs[c].eqNullSafe(decided[c]) for c in invoicing.PAIR]
        new_pairs = pairs.join(decided, cond[0] & cond[1], "left_anti")
        with temporary_runs(batch.sparkSession):
            priced = price(new_pairs).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            results.append(materialise(priced, new_run_dir(batch.sparkSession, "invoice-batch")))
            mine = results.read().filter(F.col(BATCH) == batch_id)
            append_invoices(mine, store.with_base(base_invoices), store, as_of)

    return _start(requests.writeStream.foreachBatch(process), checkpoint, available_now)


# --- registration requests -------------------------------------------------------------

OUTCOME_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("contract_id", T.LongType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("outcome", T.StringType()),
    T.StructField(BATCH, T.LongType()),
])


def stream_sync_requests(requests: DataFrame, validate: Callable[[DataFrame], DataFrame], payloads: DataFrame,
                         transport, log_store: ContractSyncLogStore, base_log: DataFrame, outcomes: Store,
                         as_of: datetime, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Registers contracts as requests arrive, losing none, one attempt in flight per contract.

    Per micro-batch: requests already answered are skipped; the eligible ones are
    reduced to the earliest per contract, unless the contract has an attempt of this
    stream still pending for another request; pending rows are logged, documents
    delivered, final rows logged, and one outcome per request appended. A replayed
    batch finds its own pending attempts and resumes them instead of opening new ones.
    Of the log, only the rows of the batch's contracts are read, however long it grows.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        with temporary_runs(batch.sparkSession):
            register(batch, batch_id, new_run_dir(batch.sparkSession, "registration-batch"))

    def register(batch: DataFrame, batch_id: int, run: str) -> None:
        parsed = sync_plan.parse_sync_requests(batch)
        validated = validate(parsed)
        done = outcomes.read().select("request_id")
        todo = materialise(validated.join(done, "request_id", "left_anti"), f"{run}/todo")
        eligible = todo.filter(F.col("http_status") == sync_plan.ELIGIBLE)
        own_log = materialise(log_store.of_contracts(eligible), f"{run}/log")
        kept = sync_plan.dedupe_sync_requests(eligible.select("request_id", "requested_at", "contract_id"), own_log)
        kept = materialise(eligible.join(kept.select("request_id"), "request_id", "left_semi"), f"{run}/kept")
        own = sync_plan.current_sync_log(own_log).join(kept.select("request_id"), "request_id", "left_semi")
        resumed = own.filter(F.col("status") == sync_plan.PENDING).select("id", "contract_id", "request_id")
        finished = own.filter(F.col("status") != sync_plan.PENDING).select(
            "request_id", F.col("status").alias("_sync"))
        fresh = kept.join(own.select("request_id"), "request_id", "left_anti")
        opened = materialise(sync_plan.open_sync_attempts(fresh, log_store.last_id(base_log), as_of), f"{run}/pending")
        log_store.reserve_ids(opened)
        append_sync_log(opened, log_store)
        attempts = opened.select("id", "contract_id", "request_id").unionByName(resumed)
        documents = sync_plan.payloads_for(kept, payloads)
        docs = attempts.join(documents, "contract_id", "left").withColumn("attempt", F.lit(1))
        delivered = materialise(transport.deliver(docs), f"{run}/delivered")
        final = materialise(sync_plan.final_states(delivered, as_of), f"{run}/final")
        append_sync_log(final, log_store)
        status = final.select("request_id", F.col("status").alias("_sync")).unionByName(finished)
        out = todo.join(status, "request_id", "left").select(
            "request_id", "contract_id", "http_status",
            F.when(F.col("http_status") != sync_plan.ELIGIBLE, F.lit("rejected"))
            .when(F.col("_sync").isNotNull(), F.col("_sync"))
            .otherwise(F.lit("skipped")).alias("outcome"),
            F.lit(batch_id).cast("bigint").alias(BATCH))
        outcomes.append(out)

    return _start(requests.writeStream.foreachBatch(process), checkpoint, available_now)
