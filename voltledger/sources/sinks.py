"""Append-only stores the jobs write to, and the defaults of new rows.

Parquet tables have no MERGE, identity column or unique index, so idempotence comes
from writing new rows only: a new batch is anti-joined against what is stored,
materialised, and then appended. Stored periods are never overwritten; they may
hold issued and paid invoices. This is safe for one writer per store at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltledger.functions.time import utc_instant, wall_clock
from voltledger.operators.ids import assign_ids, max_id
from voltledger.sources.schemas import SCHEMAS

INVOICE_COLUMNS = [f.name for f in SCHEMAS["invoices"].fields]
SYNC_LOG_COLUMNS = [f.name for f in SCHEMAS["sync_log"].fields]


def defaults(table: str, as_of: datetime) -> dict:
    """Column defaults of a table at run time ``as_of``, as the billing database declares them."""
    stamp = wall_clock(as_of)
    return {
        "holders": {"created_at": stamp},
        "tariffs": {"fixed_monthly": F.lit(0).cast("decimal(10,2)"), "active": F.lit(True)},
        "contracts": {"created_at": stamp},
        "meter_readings": {"created_at": stamp},
        "invoices": {"status": F.lit("draft"), "created_at": stamp},
        "sync_log": {"status": F.lit("pending"), "created_at": utc_instant(as_of),
                     "updated_at": utc_instant(as_of)},
    }[table]


def apply_defaults(df: DataFrame, table: str, as_of: datetime) -> DataFrame:
    """Fills columns ``df`` omits with the table's defaults; explicit nulls stay null."""
    missing = {c: v for c, v in defaults(table, as_of).items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` once and reads it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Store:
    """An append-only Parquet table in a folder, optionally partitioned."""

    def __init__(self, spark: SparkSession, path: str, table: str, partition_by: str | None = None,
                 schema: T.StructType | str | None = None):
        self.spark, self.path, self.table, self.partition_by = spark, path, table, partition_by
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema or SCHEMAS[table]

    def read(self) -> DataFrame:
        """The stored rows; an empty table with the store's schema before the first append."""
        try:
            df = self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], self.schema)
        return df.select(*self.schema.fieldNames())

    def append(self, rows: DataFrame) -> None:
        rows = rows.select(*self.schema.fieldNames())
        if self.partition_by:  # few files for each partition, large ones split over tasks
            rows = rows.hint("rebalance", self.partition_by)
        writer = rows.write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(self.path)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Appends the rows whose ``keys`` no stored row has; nulls equal each other.

        The stored files are listed before anything is written, so the table can be
        read and added to in one go.
        """
        held = self.read().select(*keys).distinct()
        same = [rows[k].eqNullSafe(held[k]) for k in keys]
        self.append(rows.join(held, reduce(and_, same), "left_anti"))

    def beside(self, name: str, schema: T.StructType | str) -> Store:
        """A further table kept next to this one, such as its changes."""
        return Store(self.spark, f"{self.path.rstrip('/')}.{name}", self.table, schema=schema)


INVOICE_CHANGES = "id long, version int, status string, issued_at timestamp_ntz, changed_at timestamp_ntz"


class InvoiceStore(Store):
    """Invoices created by billing jobs, partitioned by billing period.

    The invoices a job must respect are the loaded table plus this store. Rows are never
    rewritten: a new status is a further version of its invoice, kept in a table beside
    the store, and the latest version counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "invoices", partition_by="billing_period")
        self.changes = self.beside("changes", INVOICE_CHANGES)

    def with_base(self, base: DataFrame) -> DataFrame:
        """All invoices as they were first stored."""
        return base.select(*INVOICE_COLUMNS).unionByName(self.read())

    def current(self, base: DataFrame) -> DataFrame:
        """All invoices with their latest status and issue time."""
        latest = self.changes.read().groupBy("id").agg(
            F.max_by(F.struct("status", "issued_at"), "version").alias("_latest"))
        changed = F.col("_latest").isNotNull()
        return self.with_base(base).join(latest, "id", "left").withColumns({
            c: F.when(changed, F.col("_latest")[c]).otherwise(F.col(c)) for c in ("status", "issued_at")
        }).select(*INVOICE_COLUMNS)

    def change(self, invoices: DataFrame, as_of: datetime) -> None:
        """Stores ``status`` and ``issued_at`` of these invoices (by ``id``) as their next version."""
        version = self.changes.read().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0] + 1
        self.changes.append(invoices.select(
            "id", F.lit(version).cast("int").alias("version"), "status", "issued_at", wall_clock(as_of).alias("changed_at")))


def append_invoices(drafts: DataFrame, invoices: DataFrame, store: InvoiceStore, as_of: datetime) -> DataFrame:
    """Stores accepted drafts at most once per contract and period; returns the created rows.

    ``invoices`` is every invoice already held (loaded table and store). New ids are
    unique and above all existing ids, so the rows this call created are read back
    from the store by their id range. ``drafts`` must be materialised: it is read
    after the store has changed.
    """
    pairs = ["contract_id", "billing_period"]
    first_new = max_id(invoices)
    new = (
        drafts.filter(F.col("status") == "draft")
        .select(*pairs, "total_kwh", "total_amount")
        .dropDuplicates(pairs)
        .join(invoices.select(*pairs).distinct(), pairs, "left_anti")
    )
    new = assign_ids(new, first_new, ["billing_period", "contract_id"])
    new = apply_defaults(new.withColumn("issued_at", F.lit(None).cast("timestamp_ntz")), "invoices", as_of)
    store.append(new.select(*INVOICE_COLUMNS))
    return store.read().filter(F.col("id") > first_new)


class SyncLogStore(Store):
    """States of registration attempts written by sync jobs: rows are appended, never updated."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "sync_log")

    def with_base(self, base: DataFrame) -> DataFrame:
        return base.select(*SYNC_LOG_COLUMNS).unionByName(self.read().select(*SYNC_LOG_COLUMNS))


LOG_PARTS = 64


class ContractSyncLogStore(SyncLogStore):
    """A sync log dealt into parts by contract, for jobs that look up a few contracts at a time.

    The largest attempt id is kept in a table beside it, so that new ids need no pass over the log.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.partition_by = "log_part"
        self.schema = T.StructType(SCHEMAS["sync_log"].fields + [T.StructField("log_part", T.IntegerType())])
        self.last_ids = self.beside("last_ids", "id long")

    @staticmethod
    def part(contract_id: Column) -> Column:
        return F.coalesce(F.pmod(F.xxhash64(contract_id), F.lit(LOG_PARTS)), F.lit(0)).cast("int")

    def append(self, rows: DataFrame) -> None:
        super().append(rows.withColumn("log_part", self.part(F.col("contract_id"))))

    def of_contracts(self, contracts: DataFrame) -> DataFrame:
        """The log rows of these contracts (``contract_id``); the other parts of the log are not read."""
        wanted = contracts.select("contract_id").distinct()
        parts = [r[0] for r in wanted.select(self.part(F.col("contract_id"))).distinct().collect()]
        return self.read().filter(F.col("log_part").isin(parts)).join(wanted, "contract_id", "left_semi").select(*SYNC_LOG_COLUMNS)

    def last_id(self, base: DataFrame) -> int:
        """The largest attempt id given so far, in this log or in ``base``, which is looked through once."""
        known = max_id(self.last_ids.read())
        return known or max_id(self.with_base(base))

    def reserve_ids(self, attempts: DataFrame) -> None:
        """Notes the ids of new attempts before the attempts themselves are stored, so that none is given twice."""
        self.last_ids.append(attempts.agg(F.max("id").alias("id")).filter("id is not null"))


def append_sync_log(states: DataFrame, store: SyncLogStore) -> None:
    """Appends attempt states, one row per (id, version)."""
    store.append(states.select(*SYNC_LOG_COLUMNS))


__all__ = [
    "InvoiceStore", "Store", "SyncLogStore", "append_invoices", "append_sync_log", "apply_defaults",
    "assign_ids", "defaults", "materialise", "max_id",
]


DISTINCT_READINGS_SCHEMA = T.StructType(
    SCHEMAS["meter_readings"].fields + [T.StructField("reading_month", T.StringType())])


class DistinctReadingStore(Store):
    """Every distinct meter reading once, partitioned by the month of its date.

    Unlike the ingested readings store it quarantines nothing, so usage computed from
    it equals usage computed from the raw table, without the copy-removal shuffle.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "meter_readings", partition_by="reading_month",
                         schema=DISTINCT_READINGS_SCHEMA)


def store_distinct_readings(raw: DataFrame, store: DistinctReadingStore) -> None:
    """Adds readings not yet held (by id) to the distinct-readings store.

    A copy is the same row under the same id, so the id decides; a rerun adds nothing.
    """
    cols = [f.name for f in SCHEMAS["meter_readings"].fields]
    new = raw.select(*cols).dropDuplicates().join(store.read().select("id"), "id", "left_anti")
    store.append(new.withColumn("reading_month", F.date_format("reading_date", "yyyy-MM")))
