"""Loading the billing tables so that every declared constraint holds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltledger.operators.checks import missing_keys, row_fault
from voltledger.session import new_run_dir
from voltledger.sources.schemas import FOREIGN_KEYS, UNIQUE
from voltledger.sources.sinks import materialise

LOAD_ORDER = ("holders", "tariffs", "contracts", "meter_readings", "invoices")  # parents first


def load_constrained_tables(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Writes ``accepted`` and ``rejected`` rows of each table under ``out_dir``; returns the rejections.

    A row is rejected for the first constraint it breaks: a missing or unknown value, a
    value that is too long, a parent that is missing or was rejected itself, or a unique
    key that an accepted row with a smaller id holds. Rows repeated exactly count as one.
    """
    accepted: dict[str, DataFrame] = {}
    rejections = []
    for name in LOAD_ORDER:
        checked = _checked(name, tables[name].dropDuplicates(), accepted)
        accepted[name] = materialise(checked.filter(F.col("reason").isNull()).drop("reason"), f"{out_dir}/accepted/{name}")
        rejected = materialise(checked.filter(F.col("reason").isNotNull()), f"{out_dir}/rejected/{name}")
        rejections.append(rejected.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "reason"))
    out = rejections[0]
    for more in rejections[1:]:
        out = out.unionByName(more)
    return out


def _checked(name: str, rows: DataFrame, accepted: Mapping[str, DataFrame]) -> DataFrame:
    """The rows with the ``reason`` they are rejected for, if any."""
    orphan = F.lit(False)
    for child, key, parent, parent_key in FOREIGN_KEYS:
        if child == name:
            # Few keys lack a parent, so a large child table stays where it is.
            missing = missing_keys(rows, key, accepted[parent], parent_key).withColumn(f"_no_{key}", F.lit(True))
            rows = rows.join(missing, key, "left")
            orphan = orphan | F.col(f"_no_{key}").isNotNull()
    reason = F.coalesce(row_fault(name), F.when(orphan, F.lit("PARENT")))
    columns = [c for c in rows.columns if not c.startswith("_no_")]
    rows = materialise(rows.withColumn("reason", reason).select(*columns, "reason"), new_run_dir(rows.sparkSession, f"checked-{name}"))
    for keys in UNIQUE[name]:
        if keys == ("id",):
            continue
        first = rows.filter(F.col("reason").isNull()).groupBy(*keys).agg(F.min("id").alias("_first"))
        rows = rows.join(first, list(keys), "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("id") > F.col("_first"), F.lit("REPEATED")))).select(*columns, "reason")
    return rows
