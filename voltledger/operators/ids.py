"""Distributed id assignment: increasing ids after the current maximum.

A global ``row_number()`` would pull every row into one task. Instead rows are
range-partitioned on the ordering key, numbered inside each partition, and shifted
by the row count of all earlier partitions. Only one row per partition (the counts)
is ever combined in a single place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltledger.session import new_run_dir

_PART, _POS, _START = "_id_part", "_id_pos", "_id_start"
_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _shuffle_partitions(df: DataFrame, fallback: int = 200) -> int:
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(fallback))
    return int(value) if str(value).isdigit() else fallback


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest value of ``col`` (0 for an empty table)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, after: int | Column, order_by: Sequence[str], id_col: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Adds ``id_col`` = ``after`` + the row's 1-based rank in ``order_by`` order.

    ``order_by`` must identify rows uniquely for the ids to be deterministic.
    """
    n = partitions or _shuffle_partitions(df)
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
    )
    # Range bounds are sampled anew each time a plan runs, so the positions are stored
    # before anything is counted: counts and ids must come from the same partitions.
    path = new_run_dir(df.sparkSession, "ids")
    ranged.write.parquet(path)
    placed = df.sparkSession.read.schema(ranged.schema).parquet(path)
    counts = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total over them is tiny.
    starts = counts.select(
        _PART, (F.sum("_n").over(Window.orderBy(_PART)) - F.col("_n")).alias(_START)
    )
    base = after if isinstance(after, Column) else F.lit(int(after))
    return (
        placed.join(F.broadcast(starts), _PART, "inner")
        .withColumn(id_col, (base + F.col(_START) + F.col(_POS) + 1).cast("bigint"))
        .drop(_PART, _POS, _START)
    )
