"""Registering supply contracts with the regulator.

A run validates registration requests, logs one ``pending`` attempt per eligible
request before anything is sent, delivers each contract's document, decodes and
classifies the answers, and logs the final state of every attempt. Attempt states
are appended rows keyed by ``(id, version)`` -- 0 pending, 1 final -- so the log is
never updated in place and the current state is the highest version.

Delivery is the one step that leaves Spark: :class:`HttpTransport` posts documents
from Python workers, one client per partition; :class:`RecordedTransport` answers
from a table of recorded regulator responses. Task retries can repeat a POST, so
delivery is at least once; a repeated registration is answered 409, which counts as
success.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltledger.functions.json import integer_field, is_object_or_array, string_field, with_parsed
from voltledger.functions.time import utc_instant
from voltledger.operators.filters import ACTIVE
from voltledger.operators.ids import assign_ids, max_id
from voltledger.sources.sinks import SYNC_LOG_COLUMNS, append_sync_log, materialise

BAD_REQUEST, NOT_FOUND, WRONG_MARKET, ELIGIBLE = 400, 404, 422, 200
CREATED, CONFLICT = 201, 409
# Only contracts of Portuguese holders are registered with this regulator.
REGULATOR_COUNTRY = "PT"
PENDING, SUCCESS, FAILED = "pending", "success", "failed"
NO_NULL_DROP = {"ignoreNullFields": "false"}
RESPONSE_FIELDS = [
    T.StructField("response_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("answered", T.BooleanType()),
]


# --- requests ----------------------------------------------------------------------------

def parse_sync_requests(requests: DataFrame) -> DataFrame:
    """(request_id, requested_at, contract_id): the id only when a non-zero JSON integer."""
    cid = integer_field(F.col("_doc"), "contract_id")
    return with_parsed(requests, "body", "_doc").select(
        "request_id", "requested_at", F.when(cid != 0, cid).alias("contract_id"))


def validate_sync_requests(parsed_requests: DataFrame, contracts: DataFrame, holders: DataFrame) -> DataFrame:
    """Adds ``http_status``: 400 bad id, 404 unknown contract, 422 not Portuguese, else 200.

    Contract status is not tested: a cancelled Portuguese contract is eligible.
    """
    c = contracts.select(F.col("id").alias("contract_id"), "client_id", F.lit(True).alias("_known"))
    h = holders.select(F.col("id").alias("client_id"), "country")
    status = (
        F.when(F.col("contract_id").isNull(), F.lit(BAD_REQUEST))
        .when(F.col("_known").isNull(), F.lit(NOT_FOUND))
        .when(~F.coalesce(F.col("country") == REGULATOR_COUNTRY, F.lit(False)), F.lit(WRONG_MARKET))
        .otherwise(F.lit(ELIGIBLE))
    )
    return (
        parsed_requests.join(c, "contract_id", "left").join(h, "client_id", "left")
        .select("request_id", "requested_at", "contract_id", status.cast("int").alias("http_status"))
    )


def dedupe_sync_requests(parsed_requests: DataFrame, sync_log: DataFrame) -> DataFrame:
    """At most one request per contract: the earliest, unless another attempt is pending.

    Requests without a contract id all pass, to be answered 400. A pending attempt
    made for the kept request itself does not block it, so a replay can resume it.
    """
    with_id = parsed_requests.filter(F.col("contract_id").isNotNull())
    first = with_id.groupBy("contract_id").agg(
        F.min_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"))
    pending = current_sync_log(sync_log, PENDING).select("contract_id", F.col("request_id").alias("_pending"))
    blocked = first.join(pending, "contract_id").filter(F.col("_pending") != F.col("request_id")).select(
        "contract_id").distinct()
    kept = first.join(blocked, "contract_id", "left_anti").select("request_id", "contract_id")
    no_id = parsed_requests.filter(F.col("contract_id").isNull()).select("request_id", "contract_id")
    return kept.unionByName(no_id)


# --- documents ---------------------------------------------------------------------------

def build_sync_payloads(contracts: DataFrame, holders: DataFrame, tariffs: DataFrame) -> DataFrame:
    """(contract_id, payload): the registration document of every Portuguese holder's contract.

    Null values are written as JSON null; no key is dropped.
    """
    h = holders.filter(F.col("country") == REGULATOR_COUNTRY).select(F.col("id").alias("client_id"), "fiscal_id")
    t = tariffs.select(F.col("id").alias("tariff_id"), "code")
    doc = F.struct(
        F.col("fiscal_id").alias("nif"),
        F.col("cups"),
        F.struct("street", "city", "postal_code").alias("supply_address"),
        F.col("code").alias("tariff_code"),
        F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
        F.col("estimated_annual_kwh"),
    )
    return (
        contracts.select(F.col("id").alias("contract_id"), "client_id", "tariff_id", "cups", "street", "city",
                         "postal_code", "start_date", "estimated_annual_kwh")
        .join(h, "client_id", "inner").join(t, "tariff_id", "left")
        .select("contract_id", F.to_json(doc, NO_NULL_DROP).alias("payload"))
    )


def payloads_for(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """The documents of the requested contracts only; the others are never built."""
    return payloads.join(requests.select("contract_id"), "contract_id", "left_semi")


def eligible_payloads(validated: DataFrame, payloads: DataFrame) -> DataFrame:
    """(request_id, contract_id, payload) of every request answered 200; double clicks keep their row."""
    return validated.filter(F.col("http_status") == ELIGIBLE).select("request_id", "contract_id").join(
        payloads, "contract_id", "inner").select("request_id", "contract_id", "payload")


def export_sync_payloads(documents: DataFrame, path: str) -> None:
    """Writes one JSON line per request: request_id, contract_id and the document itself."""
    line = F.to_json(F.struct("request_id", "contract_id", F.parse_json("payload").alias("document")))
    documents.select(line.alias("value")).write.mode("errorifexists").text(path)


# --- attempts ----------------------------------------------------------------------------

def open_sync_attempts(eligible: DataFrame, sync_log: DataFrame | int, as_of: datetime) -> DataFrame:
    """One pending log row per eligible request, ids after the largest of the log (or this id), in arrival order."""
    stamp = utc_instant(as_of)
    last = sync_log if isinstance(sync_log, int) else max_id(sync_log)
    rows = assign_ids(eligible.select("request_id", "requested_at", "contract_id"), last, ["requested_at", "request_id"])
    return rows.select(
        "id", "contract_id", "request_id", F.lit(0).alias("version"), F.lit(PENDING).alias("status"),
        F.lit(None).cast("string").alias("erse_external_id"), F.lit(None).cast("int").alias("response_status"),
        F.lit(None).cast("string").alias("response_payload"),
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )


class RecordedTransport:
    """Answers deliveries from recorded regulator responses (request_id, attempt, ...).

    A delivery with no recorded answer comes back unanswered: no status, no body and
    no error text.
    """

    def __init__(self, responses: DataFrame):
        self.responses = responses.select("request_id", "attempt", "response_status", "body", "error").dropDuplicates(
            ["request_id", "attempt"])

    def deliver(self, attempts: DataFrame) -> DataFrame:
        answers = self.responses.withColumn("answered", F.lit(True))
        return attempts.join(answers, ["request_id", "attempt"], "left").withColumn(
            "answered", F.coalesce("answered", F.lit(False)))


class HttpTransport:
    """POSTs each attempt's ``payload`` with a client made once per partition.

    ``client_factory()`` returns an object with ``post(path, body) -> (status, text)``;
    an exception becomes the attempt's transport error. ``partitions`` caps how many
    deliveries run at once.
    """

    def __init__(self, client_factory: Callable[[], object], partitions: int = 8, path: str = "/contracts"):
        self.client_factory, self.partitions, self.path = client_factory, partitions, path

    def deliver(self, attempts: DataFrame) -> DataFrame:
        factory, path = self.client_factory, self.path
        schema = T.StructType(list(attempts.schema.fields) + RESPONSE_FIELDS)

        def post_all(batches):
            client = factory()
            for pdf in batches:
                statuses, bodies, errors = [], [], []
                for payload in pdf["payload"]:
                    try:
                        status, text = client.post(path, payload)
                        statuses.append(status)
                        bodies.append(text)
                        errors.append(None)
                    except Exception as exc:  # a failed call is data: it is logged and retried
                        statuses.append(None)
                        bodies.append(None)
                        errors.append(str(exc))
                yield pdf.assign(response_status=statuses, body=bodies, error=errors, answered=True).astype(
                    {"response_status": "Int32"})

        return attempts.repartition(self.partitions, "request_id").mapInPandas(post_all, schema)


# --- answers -----------------------------------------------------------------------------

def decoded_payload(status: Column, body: Column, doc: Column, error: Column) -> Column:
    """The JSON stored in the log: the body if it is a JSON object or array, else a wrapper.

    ``doc`` is ``body`` parsed to VARIANT.
    """
    return (
        F.when(status.isNull(), F.to_json(F.struct(error.alias("exception")), NO_NULL_DROP))
        .when(is_object_or_array(doc), body)
        .otherwise(F.to_json(F.struct(body.alias("raw_response")), NO_NULL_DROP))
    )


def sync_status_of(status: Column) -> Column:
    return F.when(status.isin(CREATED, CONFLICT), F.lit(SUCCESS)).otherwise(F.lit(FAILED))


def external_id_of(status: Column, doc: Column) -> Column:
    """The regulator's id: 'erse_id' of a 201 answer, 'existing_id' of a 409; ``doc`` is the parsed body."""
    return (F.when(status == CREATED, string_field(doc, "erse_id"))
            .when(status == CONFLICT, string_field(doc, "existing_id")))


def retryable_of(status: Column) -> Column:
    return F.coalesce(status >= 500, F.lit(True))


def decode_sync_responses(responses: DataFrame) -> DataFrame:
    """(request_id, attempt, response_status, payload) for every recorded answer."""
    s, b, doc = F.col("response_status"), F.col("body"), F.col("_doc")
    return with_parsed(responses, "body", "_doc").select(
        "request_id", "attempt", "response_status", decoded_payload(s, b, doc, F.col("error")).alias("payload"))


def classify_sync_responses(responses: DataFrame) -> DataFrame:
    """201 and 409 are success with the regulator's id; anything else failed. 5xx and no status retry."""
    s, doc = F.col("response_status"), F.col("_doc")
    return with_parsed(responses, "body", "_doc").select(
        "request_id", "attempt", sync_status_of(s).alias("sync_status"), external_id_of(s, doc).alias("erse_external_id"),
        F.coalesce(s == CONFLICT, F.lit(False)).alias("already_synced"), retryable_of(s).alias("retryable"),
    )


def final_states(delivered: DataFrame, as_of: datetime) -> DataFrame:
    """Version-1 log rows for delivered attempts (id, contract_id, request_id, answer columns)."""
    s, b, doc = F.col("response_status"), F.col("body"), F.col("_doc")
    stamp = utc_instant(as_of)
    return with_parsed(delivered, "body", "_doc").select(
        "id", "contract_id", "request_id", F.lit(1).alias("version"), sync_status_of(s).alias("status"),
        external_id_of(s, doc).alias("erse_external_id"), s.alias("response_status"),
        decoded_payload(s, b, doc, F.col("error")).alias("response_payload"),
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )


# --- log views ---------------------------------------------------------------------------

def current_sync_log(sync_log: DataFrame, status: str | None = None) -> DataFrame:
    """Each attempt's highest-version row; with ``status``, only attempts now in it.

    The status filter runs after the latest state is picked, never before.
    """
    cols = [c for c in SYNC_LOG_COLUMNS if c not in ("id", "version")]
    latest = sync_log.groupBy("id").agg(F.max_by(F.struct(*cols), "version").alias("_s")).select("id", "_s.*")
    return latest if status is None else latest.filter(F.col("status") == status)


def latest_attempts(sync_log: DataFrame) -> DataFrame:
    """Per contract, its latest attempt (greatest created_at, then greatest id) in its current state."""
    states = current_sync_log(sync_log)
    pick = F.max_by(F.struct(F.col("id").alias("attempt_id"), "status", "erse_external_id", "response_status",
                             "updated_at"), F.struct("created_at", "id"))
    return states.groupBy("contract_id").agg(pick.alias("_a")).select("contract_id", "_a.*")


def contract_sync_state(sync_log: DataFrame) -> DataFrame:
    return latest_attempts(sync_log).select("contract_id", "attempt_id", "status", "erse_external_id", "updated_at")


def sync_retries_due(sync_log: DataFrame, as_of: datetime, backoff: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Contracts whose latest attempt met an outage or is still pending, once ``backoff`` has passed.

    A 4xx refusal or a success is never retried.
    """
    latest = latest_attempts(sync_log)
    outage = (F.col("status") == FAILED) & F.coalesce(F.col("response_status") >= 500, F.lit(True))
    reason = F.when(outage, F.lit("outage")).when(F.col("status") == PENDING, F.lit("pending"))
    return (
        latest.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull() & (F.col("updated_at") <= utc_instant(as_of - backoff)))
        .select("contract_id", "attempt_id", "reason", "updated_at")
    )


def contracts_pending_sync(contracts: DataFrame, holders: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Active Portuguese contracts never registered, with the state of their latest attempt."""
    h = holders.filter(F.col("country") == REGULATOR_COUNTRY).select(F.col("id").alias("client_id"))
    live = contracts.filter(F.col("status") == ACTIVE).select(F.col("id").alias("contract_id"), "client_id").join(
        h, "client_id", "left_semi")
    registered = current_sync_log(sync_log, SUCCESS).select("contract_id").distinct()
    last = latest_attempts(sync_log).select("contract_id", F.col("status").alias("last_status"))
    return live.join(registered, "contract_id", "left_anti").join(last, "contract_id", "left").select(
        "contract_id", "last_status")


# --- whole runs --------------------------------------------------------------------------

def _deliver_round(attempts: DataFrame, payloads: DataFrame, transport, round_no: int) -> DataFrame:
    docs = attempts.select("id", "contract_id", "request_id").join(payloads, "contract_id", "left")
    return transport.deliver(docs.withColumn("attempt", F.lit(round_no).cast("int")))


def _log_pending(eligible: DataFrame, log_store, base_log: DataFrame, as_of: datetime) -> DataFrame:
    """Appends one pending row per eligible request and returns those rows, read back by id."""
    first = max_id(log_store.with_base(base_log))
    log_store.append(open_sync_attempts(eligible, log_store.with_base(base_log), as_of))
    return log_store.read().filter((F.col("id") > first) & (F.col("version") == 0))


def run_sync(validated: DataFrame, payloads: DataFrame, transport, log_store, base_log: DataFrame,
             as_of: datetime, run_dir: str) -> DataFrame:
    """One registration run over validated requests; returns one outcome per request.

    Three actions, in order: the pending rows are written; the documents are
    delivered and the raw answers written once; the final rows are written. Each
    eligible request is delivered once, as attempt 1.
    """
    validated = materialise(validated, f"{run_dir}/validated")
    pending = _log_pending(validated.filter(F.col("http_status") == ELIGIBLE), log_store, base_log, as_of)
    delivered = materialise(_deliver_round(pending, payloads_for(pending, payloads), transport, 1), f"{run_dir}/delivered")
    final = final_states(delivered, as_of)
    append_sync_log(final, log_store)
    final = log_store.read().filter(F.col("version") == 1).join(pending.select("id"), "id", "left_semi")
    answers = final.select(
        "request_id", F.col("status").alias("sync_status"), "erse_external_id",
        F.coalesce(F.col("response_status") == CONFLICT, F.lit(False)).alias("already_synced"))
    out = validated.join(answers, "request_id", "left").select(
        "request_id", "contract_id", "http_status", "sync_status", "erse_external_id", "already_synced")
    return materialise(out, f"{run_dir}/outcomes")


def run_retry_rounds(validated: DataFrame, payloads: DataFrame, transport, log_store, base_log: DataFrame,
                     as_of: datetime, run_dir: str, max_rounds: int | None = None) -> DataFrame:
    """Delivers eligible requests in rounds until each succeeds, is refused or gets no answer.

    Round k delivers attempt k of every open request. Success and non-retryable
    failures (4xx, 200) close a request; an outage (5xx or a transport error) keeps it
    open; no answer at all closes it as failed. Every attempt logs a pending and a
    final row. Returns (request_id, attempts, sync_status, erse_external_id).
    """
    open_now = materialise(validated.filter(F.col("http_status") == ELIGIBLE).select(
        "request_id", "requested_at", "contract_id"), f"{run_dir}/eligible")
    documents = materialise(payloads_for(open_now, payloads), f"{run_dir}/documents")
    closed = []
    round_no = 1
    while (max_rounds is None or round_no <= max_rounds) and open_now.limit(1).count() > 0:
        pending = _log_pending(open_now, log_store, base_log, as_of)
        delivered = materialise(_deliver_round(pending, documents, transport, round_no),
                                f"{run_dir}/delivered-{round_no}")
        append_sync_log(final_states(delivered, as_of), log_store)
        s = F.col("response_status")
        stays_open = F.col("answered") & (sync_status_of(s) == FAILED) & retryable_of(s)
        decided = with_parsed(delivered, "body", "_doc").select(
            "request_id", F.lit(round_no).alias("attempts"),
            F.when(F.col("answered"), sync_status_of(s)).otherwise(F.lit(FAILED)).alias("sync_status"),
            F.when(F.col("answered"), external_id_of(s, F.col("_doc"))).alias("erse_external_id"),
            stays_open.alias("_open"))
        # Both follow from the written answers of this round, so they need no write of their own.
        closed.append(decided.filter(~F.col("_open")).drop("_open"))
        open_now = open_now.join(decided.filter(F.col("_open")).select("request_id"), "request_id", "left_semi")
        round_no += 1
    out = closed[0] if closed else open_now.select(
        "request_id", F.lit(0).alias("attempts"), F.lit(None).cast("string").alias("sync_status"),
        F.lit(None).cast("string").alias("erse_external_id"))
    for c in closed[1:]:
        out = out.unionByName(c)
    return out.withColumn("attempts", F.col("attempts").cast("int"))
