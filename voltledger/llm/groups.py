"""Comparing the members of many groups in bounded tasks, and joining linked rows into classes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltledger.session import new_run_dir
from voltledger.sources.sinks import materialise

LINK_SCHEMA = "id long, links long, anchor long"


def into_cells(members: DataFrame, size: int) -> DataFrame:
    """Deals ``members`` (``bucket``, its row count ``n``, ``id``) into cells of about ``2 * size`` rows.

    A bucket of up to ``size`` rows is one cell. A larger one is cut into blocks, and each
    pair of blocks forms a cell, so that every two members meet in exactly one cell as
    (``left`` block, ``right`` block) and no task holds a whole bucket.
    """
    blocks = F.ceil(F.col("n") / size).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return (members.withColumn("blocks", blocks).withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
            .withColumn("cell", F.xxhash64("bucket", "left", "right"))
            .drop("blocks", "other"))


def by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell after the other, from batches sorted by ``cell``."""
    open_parts: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
        if open_parts and open_parts[-1].column("cell")[-1].as_py() != cell[0]:
            yield pa.Table.from_batches(open_parts)
            open_parts = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            open_parts.append(batch.slice(a, b - a))
            if b < len(cell):
                yield pa.Table.from_batches(open_parts)
                open_parts = []
    if open_parts:
        yield pa.Table.from_batches(open_parts)


def star(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row it is connected with."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, near)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def compare_cells(cells: DataFrame, compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links among the members of each cell, without listing the pairs.

    ``compare`` gets a cell's rows and returns the symmetric matrix of its links and each
    row's weight. Repeated ids count once. Returns ``id``, ``links`` (the summed weights of the rows it links with
    in the cell) and ``anchor`` (a row that it is connected with).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_cell(batches):
            _, one = np.unique(rows.column("id").to_numpy(), return_index=True)
            if len(one) < 2:
                continue
            if len(one) < rows.num_rows:
                rows = rows.take(one)
            linked, weight = compare(rows)
            count = linked @ weight
            some = np.flatnonzero(count)
            if len(some):
                ids = rows.column("id").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (ids[some], count[some].astype(np.int64), ids[star(linked)[some]])],
                    ["id", "links", "anchor"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, LINK_SCHEMA)


def classes(links: DataFrame, job: str) -> DataFrame:
    """``id``, the sum of its ``links`` and ``root``, the smallest id it is connected with over any way.

    Every round gives each row the smallest root among its neighbours, then that root's
    own root, so distances halve; rounds end when nothing changes. ``links`` is read in
    each round and should be a stored table. Rows of one hub are spread by Spark's
    handling of skewed joins, since both sides of each join are stored tables.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, job)
    edges = materialise(
        links.filter("id != anchor").select(F.col("id").alias("a"), F.col("anchor").alias("b"))
        .union(links.filter("id != anchor").select(F.col("anchor").alias("a"), F.col("id").alias("b"))).distinct(),
        f"{folder}/edges")
    roots = materialise(
        links.groupBy("id").agg(F.sum("links").alias("links"), F.min(F.least("id", "anchor")).alias("root")),
        f"{folder}/roots-0")
    turn = 0
    while True:
        turn += 1
        near = (edges.join(roots.select(F.col("id").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("near")))
        nearer = materialise(
            roots.join(near.withColumnRenamed("a", "id"), "id", "left")
            .select("id", "links", F.col("root").alias("before"), F.least("root", "near").alias("root")),
            f"{folder}/near-{turn}")
        roots = materialise(
            nearer.join(nearer.select(F.col("id").alias("root"), F.col("root").alias("next")), "root", "left")
            .select("id", "links", "before", F.least("root", "next").alias("root")), f"{folder}/roots-{turn}")
        changed = roots.filter("root != before").limit(1).count()
        roots = roots.drop("before")
        if not changed:
            return roots
