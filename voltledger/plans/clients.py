"""Merging clients that were entered more than once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltledger.sources.sinks import materialise

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class MergedClients:
    clients: DataFrame    # one row for each client
    contracts: DataFrame  # all contracts, pointing to merged clients
    members: DataFrame    # holder_id -> client_id


def cleaned_fiscal_id(fiscal_id: Column) -> Column:
    """The id without spaces around it and with A-Z in lower case; null when nothing is left."""
    key = F.translate(F.trim(fiscal_id), UPPER, LOWER)
    return F.when(key != "", key)


def merge_clients(holders: DataFrame, contracts: DataFrame, out_dir: str) -> MergedClients:
    """Merges holders with the same fiscal id, and writes the three tables under ``out_dir``.

    A merged client has the smallest id of its holders and takes each value from the first
    holder that has one. Holders without a fiscal id stay on their own: the
    id itself is their key, so that they do not pile up under null.
    """
    keyed = holders.withColumn("_key", F.coalesce(cleaned_fiscal_id(F.col("fiscal_id")), F.concat(F.lit(" "), F.col("id"))))
    values = ["fiscal_id", "full_name", "email", "country", "created_at"]
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in values]
    merged = materialise(keyed.groupBy("_key").agg(F.min("id").alias("client_id"), *first, F.count(F.lit(1)).alias("holder_rows")),
                         f"{out_dir}/keys")
    members = materialise(keyed.select(F.col("id").alias("holder_id"), "_key").join(merged.select("_key", "client_id"), "_key")
                          .select("holder_id", "client_id"), f"{out_dir}/members")
    moved = contracts.join(members.withColumnRenamed("client_id", "_client"), F.col("client_id") == F.col("holder_id"), "left")
    moved = materialise(moved.withColumn("client_id", F.coalesce("_client", "client_id")).select(*contracts.columns),
                        f"{out_dir}/contracts")
    held = moved.groupBy("client_id").agg(F.count(F.lit(1)).alias("contracts"))
    clients = merged.join(held, "client_id", "left").select(
        F.col("client_id").alias("id"), *values, "holder_rows", F.coalesce("contracts", F.lit(0)).alias("contracts"))
    return MergedClients(materialise(clients, f"{out_dir}/clients"), moved, members)
