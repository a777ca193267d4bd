"""Typed scans of the billing tables.

Each table is one Parquet dataset ``<root>/<name>.parquet`` (a file or a folder of
files). Reading applies the declared schema, so column pruning and filter pushdown
reach the scan, and fails loudly when a declared column is missing or a value cannot
take its declared type.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltledger.sources.schemas import BILLING_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared column names and types."""
    declared = SCHEMAS[name]
    path = table_path(root, name)
    df = spark.read.parquet(path)  # one listing; the schema comes from a footer
    missing = [f.name for f in declared.fields if f.name not in df.schema.fieldNames()]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    # A cast to the type already stored is removed by the optimizer; any other cast
    # runs under ANSI rules, so a value that cannot take the declared type fails.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


# Session setting naming a distinct-readings store for usage jobs to read instead of
# the raw readings (see voltledger.sources.sinks.DistinctReadingStore).
READINGS_STORE_SETTING = "voltledger.readings.store"


class StaleReadings(ValueError):
    """A distinct-readings store that does not hold the readings of the tables in use."""


def _source_path(store_dir: str) -> str:
    return store_dir.rstrip("/") + ".source"


def record_readings_source(spark: SparkSession, store_dir: str, root: str, rows: int) -> None:
    """Notes that the store holds all ``rows`` delivered readings of the tables under ``root``."""
    (spark.range(1).select(F.lit(root.rstrip("/")).alias("root"), F.lit(rows).cast("long").alias("rows"),
                           F.current_timestamp().alias("loaded_at"))
     .write.mode("append").parquet(_source_path(store_dir)))


def check_readings_source(spark: SparkSession, store_dir: str, root: str, rows: int) -> None:
    """Fails unless the store was last loaded from ``root`` when it held ``rows`` readings."""
    loads = spark.read.schema("root string, rows long, loaded_at timestamp").parquet(_source_path(store_dir))
    last = loads.orderBy(F.desc("loaded_at")).first()
    if last is None or (last["root"], last["rows"]) != (root.rstrip("/"), rows):
        raise StaleReadings(f"{store_dir} does not hold the current readings of {root}; load them with "
                            "store_distinct_readings")


@dataclass
class Tables:
    """Lazily loaded billing tables under one folder."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def readings(self) -> DataFrame:
        """Readings for usage sums: the distinct-readings store when the session names one.

        The store holds each reading once, partitioned by month, so usage read from it
        equals usage from the raw table without its copy-removal shuffle. A store loaded
        from other tables, or before the latest readings arrived, raises ``StaleReadings``.
        """
        store = self.spark.conf.get(READINGS_STORE_SETTING, None)
        if not store:
            return self.meter_readings
        if "_readings_store" not in self._cache:
            check_readings_source(self.spark, store, self.root, self.meter_readings.count())
            from voltledger.sources.sinks import DistinctReadingStore

            self._cache["_readings_store"] = DistinctReadingStore(self.spark, store).read()
        return self._cache["_readings_store"]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def load_billing_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each billing table, every row counted, read with its declared schema.

    A count alone would never read a column, so each column whose stored type differs
    from the declared one is converted in the same pass, and the job fails when a
    non-null value cannot take the declared type.
    """
    frames = []
    for name in BILLING_TABLES:
        declared = SCHEMAS[name]
        raw = spark.read.parquet(table_path(root, name))
        missing = [f.name for f in declared.fields if f.name not in raw.schema.fieldNames()]
        if missing:
            raise SchemaMismatch(f"{name}: missing columns {missing}")
        stored = {f.name: f.dataType for f in raw.schema.fields}
        converted = [f for f in declared.fields if stored[f.name] != f.dataType]
        bad = F.lit(0)
        for f in converted:
            bad = bad + F.sum(F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), 1)
                              .otherwise(0))
        counted = raw.agg(F.count(F.lit(1)).alias("rows"), bad.alias("_bad"))
        frames.append(counted.select(
            F.lit(name).alias("table_name"),
            F.when(F.col("_bad") > 0, F.raise_error(F.lit(f"{name}: values that cannot take the declared types")))
            .otherwise(F.col("rows")).cast("bigint").alias("rows"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of its files, with the declared schema.

    A table stored as one file beside others is picked out of its folder by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    partitions: int = 64, table: str | None = None) -> DataFrame:
    """Table ``name`` from a relational database, read in ``partitions`` id ranges.

    The id bounds come from one ``min``/``max`` query; each partition then reads its own
    id range in parallel, and the declared column types are applied as for Parquet.
    """
    source = table or name
    bounds = (spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {source}) b", properties=properties)
              .first())
    declared = SCHEMAS[name]
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, source, properties=properties)
    else:
        df = spark.read.jdbc(url, source, column="id", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                             numPartitions=partitions, properties=properties)
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
