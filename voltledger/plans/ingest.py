"""Loading delivered meter readings into the month-partitioned readings store.

Accepted readings are stored once per id, partitioned by reading month, so period
queries prune to the months they need. Bad rows go to a quarantine table with the
first rule they fail. Rows already stored are skipped, so a rerun or a restart after
a stop adds nothing twice. The store's file list is fixed when the anti-join is
planned, so new rows are appended straight into the store they were checked against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltledger.functions.time import month_of
from voltledger.operators.checks import missing_keys
from voltledger.sources.schemas import READING_SOURCES, SCHEMAS
from voltledger.sources.sinks import Store, materialise

READING_COLUMNS = [f.name for f in SCHEMAS["meter_readings"].fields]
STORE_SCHEMA = T.StructType(SCHEMAS["meter_readings"].fields + [T.StructField("reading_month", T.StringType())])
QUARANTINE_SCHEMA = T.StructType(SCHEMAS["meter_readings"].fields + [T.StructField("reason", T.StringType())])


class ReadingStore(Store):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "meter_readings", partition_by="reading_month", schema=STORE_SCHEMA)


class QuarantineStore(Store):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "meter_readings", schema=QUARANTINE_SCHEMA)


def rejection_reason(known_contract) -> F.Column:
    """First failing rule: unknown contract, no date, no kWh, then a source outside the list."""
    return (
        F.when(~known_contract, F.lit("orphan_contract"))
        .when(F.col("reading_date").isNull(), F.lit("null_date"))
        .when(F.col("kwh_consumed").isNull(), F.lit("null_kwh"))
        .when(~F.coalesce(F.col("source").isin(list(READING_SOURCES)), F.lit(False)), F.lit("bad_source"))
    )


def ingest_meter_readings(raw: DataFrame, contracts: DataFrame, store: ReadingStore,
                          quarantine: QuarantineStore, staging: str) -> DataFrame:
    """Stores new accepted readings and quarantines bad ones; returns every accepted reading."""
    rows = raw.select(*READING_COLUMNS).dropDuplicates()
    # Contract ids come straight from the delivered rows: copies cannot add an id.
    unknown = missing_keys(raw, "contract_id", contracts, "id")
    flagged = rows.join(unknown.withColumn("_orphan", F.lit(True)), "contract_id", "left")
    flagged = flagged.withColumn("reason", rejection_reason(F.col("_orphan").isNull() & F.col("contract_id").isNotNull()))
    flagged = materialise(flagged.drop("_orphan"), f"{staging}/checked")

    accepted = flagged.filter(F.col("reason").isNull()).select(*READING_COLUMNS)
    accepted_months = accepted.withColumn("reading_month", month_of(F.col("reading_date")))
    # A copy has the date of its reading, so only the delivered months can hold it.
    months = [r[0] for r in accepted_months.select("reading_month").distinct().collect()]
    held = store.read().filter(F.col("reading_month").isin(months)).select("id")
    store.append(accepted_months.join(held, "id", "left_anti"))

    rejected = flagged.filter(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")
    held = quarantine.read().select(*READING_COLUMNS, "reason")
    # Quarantined rows are compared null-safely: their faults are often nulls.
    same = None
    for c in READING_COLUMNS + ["reason"]:
        eq = rejected[c].eqNullSafe(held[c])
        same = eq if same is None else same & eq
    fresh = rejected.join(held, same, "left_anti")
    quarantine.append(fresh)
    return accepted
