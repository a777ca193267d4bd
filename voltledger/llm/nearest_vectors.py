"""Nearest neighbours by cosine, found by scanning a part of each vector's coordinates.

Vectors are turned by a random rotation and dealt into lists around centroids. A query
looks through its nearest lists only. There, distances grow column block by column block;
after each block a hypothesis test drops the candidates whose distance so far says that
they are hardly among the nearest, so that few are read to the end. How many lists a query
looks through is set by comparing a sample of queries with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltledger.llm.groups import by_cell
from voltledger.session import new_run_dir
from voltledger.sources.sinks import materialise

NEIGHBOURS, RECALL = 5, 0.98  # recall aimed at by the choice of lists; the scan loses a little more
SAMPLE, TRIALS = 32768, 256  # vectors that centroids are fitted on; queries that set the number of lists
BLOCK, DOUBT = 16, 2.1  # coordinates added at once; how sure the test is before it drops a candidate
CELL_ENTRIES, CELL_QUERIES = 1 << 22, 16384  # coordinates of all vectors, and queries, compared by one task at a time
_TILE, _PORTION, _DENSE = 1024, 65536, 0.125
_PLACED = "cell long, asks boolean, print string, ids array<long>, vector array<double>"


@dataclass(frozen=True)
class Lists:
    """Centroids of the lists for vectors of one length and how many lists a query looks through."""

    centroids: np.ndarray
    probes: int = 1

    def nearest(self, turned: np.ndarray) -> np.ndarray:
        return np.argmax(turned @ self.centroids.T - (self.centroids ** 2).sum(axis=1) / 2, axis=1)

    def order(self, turned: np.ndarray) -> np.ndarray:
        """All lists for each query, nearest first."""
        return np.argsort((self.centroids ** 2).sum(axis=1) / 2 - turned @ self.centroids.T, axis=1, kind="stable")

    def probed(self, turned: np.ndarray) -> np.ndarray:
        """Which lists each query looks through."""
        wanted = np.zeros((len(turned), len(self.centroids)), bool)
        for start in range(0, len(turned), _TILE):
            part = slice(start, start + _TILE)
            np.put_along_axis(wanted[part], self.order(turned[part])[:, :self.probes], True, axis=1)
        return wanted


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(23).normal(size=(dims, dims)))[0]


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def turn(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors, rotated."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``left`` with the same row of ``right``."""
    size = np.sqrt(np.einsum("ij,ij->i", left, left)) * np.sqrt(np.einsum("ij,ij->i", right, right))
    return np.einsum("ij,ij->i", left, right) / size


def fit_lists(sample: np.ndarray, rows: int, turns: int = 8) -> Lists:
    """Centroids by k-means on a sample; about as many lists as vectors in one, for ``rows`` in all."""
    count = max(1, min(int(np.sqrt(rows)), len(sample) // 8))
    lists = Lists(sample[np.random.default_rng(29).choice(len(sample), count, replace=False)])
    for _ in range(turns):
        own = lists.nearest(sample)
        sums = np.zeros_like(lists.centroids)
        np.add.at(sums, own, sample)
        held = np.bincount(own, minlength=count)[:, None]
        lists = Lists(np.where(held > 0, sums / np.maximum(held, 1), lists.centroids))
    return lists


def _survivors(queries: np.ndarray, points: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs whose squared distance, tested after every block of columns, may be within ``limit`` (one for each query).

    While many pairs are left, a block is added for all of them by one matrix product;
    after that only the pairs left are read.
    """
    dims = queries.shape[1]
    so_far, q, p = np.zeros((len(queries), len(points)), np.float32), None, None
    for start in range(0, dims, BLOCK):
        a, b = queries[:, start:start + BLOCK], points[:, start:start + BLOCK]
        seen = min(start + BLOCK, dims)
        bound = limit * (seen / dims) * (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < dims else limit + 1e-5
        if q is None:
            so_far += (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * (a @ b.T)
            alive = so_far <= bound[:, None]
            if seen == dims or alive.mean() < _DENSE:
                q, p = np.nonzero(alive)
                so_far = so_far[q, p]
        else:
            for at in range(0, len(q), _PORTION):
                part = slice(at, at + _PORTION)
                so_far[part] += ((a[q[part]] - b[p[part]]) ** 2).sum(axis=1)
            alive = so_far <= bound[q]
            q, p, so_far = q[alive], p[alive], so_far[alive]
    return q, p


class Nearest:
    """The highest scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, count: int, ids: np.ndarray):
        self.score, self.point = np.full((queries, count), -np.inf), np.zeros((queries, count), int)
        self.ids = ids

    def add(self, query: np.ndarray, point: np.ndarray, score: np.ndarray) -> None:
        old, count = np.unique(query), self.score.shape[1]
        query = np.concatenate([query, np.repeat(old, count)])
        point = np.concatenate([point, self.point[old].ravel()])
        score = np.concatenate([score, self.score[old].ravel()])
        order = np.lexsort((self.ids[point], -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, place = order[place < count], place[place < count]
        self.score[query[order], place], self.point[query[order], place] = score[order], point[order]

    def limit(self) -> np.ndarray:
        """Squared distances of unit vectors that a further point must not exceed."""
        return (2 - 2 * self.score[:, -1] + 1e-6).astype(np.float32)


def scan_cell(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, lists: Lists, count: int) -> Nearest:
    """The ``count`` nearest points of each query among its lists."""
    near, far = turn(queries), turn(points)
    own, wanted = lists.nearest(far), lists.probed(near)
    near, far = near.astype(np.float32), far.astype(np.float32)
    found = Nearest(len(queries), count, ids)
    order = np.argsort(own, kind="stable")
    edges = np.searchsorted(own[order], np.arange(len(lists.centroids) + 1))
    for number in np.flatnonzero(np.diff(edges)):
        asked = np.flatnonzero(wanted[:, number])
        start = edges[number]
        while start < edges[number + 1] and len(asked):
            # A first small tile gives every query a limit.
            size = _TILE if np.isfinite(found.score[asked, -1]).all() else 8 * count
            held = order[start:min(edges[number + 1], start + size)]
            start += len(held)
            for some in np.split(asked, range(_TILE, len(asked), _TILE)):
                q, p = _survivors(near[some], far[held], found.limit()[some])
                q, p = some[q], held[p]
                for at in range(0, len(q), _PORTION):
                    a, b = q[at:at + _PORTION], p[at:at + _PORTION]
                    found.add(a, b, cosines(queries[a], points[b]))
    return found


def _exact_lists(points: DataFrame, trials: dict[int, np.ndarray], lists: dict[int, Lists], count: int) -> DataFrame:
    """The lists that hold the trial queries' nearest vectors, by comparing them with all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            for dims in np.unique(sizes):
                far = turn(matrix(vectors.take(pa.array(np.flatnonzero(sizes == dims)))))
                own, score = lists[dims].nearest(far), trials[dims] @ far.T
                top = np.argsort(-score, axis=1)[:, :count]
                trial = np.repeat(np.arange(len(score)), top.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(trial), dims, np.int32)), pa.array(trial), pa.array(own[top.ravel()]),
                     pa.array(score[trial, top.ravel()])], ["dims", "trial", "list", "score"])

    place = F.row_number().over(Window.partitionBy("dims", "trial").orderBy(F.desc("score")))
    return points.mapInArrow(run, "dims int, trial long, list long, score double").withColumn("place", place).filter(
        F.col("place") <= count)


def build_lists(points: DataFrame, queries: DataFrame, count: int = NEIGHBOURS + 1, recall: float = RECALL) -> dict[int, Lists]:
    """Lists for vectors of each length, with as many probes as ``recall`` needs.

    Centroids are fitted on at most about ``SAMPLE`` vectors of each length, chosen by their hashes. About
    ``TRIALS`` queries are compared with all vectors; the number of probes is the
    smallest that reaches the lists of a share ``recall`` of their ``count`` nearest.
    """
    def sample(rows: DataFrame, size: int) -> dict[int, tuple[int, np.ndarray]]:
        sizes = {r["dims"]: r["n"] for r in rows.groupBy(F.size("vector").alias("dims")).agg(F.count(F.lit(1)).alias("n")).collect()}
        share = F.create_map(*[F.lit(x) for dims, n in sizes.items() for x in (dims, min(1.0, size / n))]) if sizes else None
        picked = [] if share is None else rows.filter(
            F.pmod(F.xxhash64("print"), F.lit(1 << 20)) < share[F.size("vector")] * (1 << 20)).select("vector").toArrow()
        if not len(picked):
            return {}
        vectors = picked.column("vector").combine_chunks()
        length = vectors.value_lengths().to_numpy()
        return {int(d): (sizes[d], turn(matrix(vectors.take(pa.array(np.flatnonzero(length == d)))))) for d in np.unique(length)}

    lists = {dims: fit_lists(vectors, rows) for dims, (rows, vectors) in sample(points, SAMPLE).items()}
    trials = {dims: vectors for dims, (_, vectors) in sample(queries, TRIALS).items() if dims in lists}
    exact = _exact_lists(points.filter(F.size("vector").isin(list(trials))), trials, lists, count).toPandas()
    for dims, near in trials.items():
        rank = np.argsort(lists[dims].order(near), axis=1)
        found = exact[exact["dims"] == dims]
        needed = np.sort(rank[found["trial"], found["list"]])
        lists[dims] = Lists(lists[dims].centroids, int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1)
    return lists


def _place(batches: Iterator[pa.RecordBatch], lists: dict[int, Lists], starts: dict[int, np.ndarray],
           parts: int) -> Iterator[pa.RecordBatch]:
    """Sends vectors to cells of bounded size, and queries to all cells that hold their lists.

    The lists of one length follow one another; ``starts`` says where each begins. A vector
    takes a place in its list by its hash, and cells are cut from the row of places, so a
    long list lies in several cells. Each cell exists once for every part of the queries.
    """
    for batch in batches:
        vectors, asks = batch.column("vector"), batch.column("asks").to_numpy(zero_copy_only=False)
        mark, sizes = batch.column("mark").to_numpy(), vectors.value_lengths().to_numpy()
        for dims in np.unique(sizes):
            if int(dims) not in lists:
                continue
            rows, own, start = np.flatnonzero(sizes == dims), lists[int(dims)], starts[int(dims)]
            turned, width = turn(matrix(vectors.take(pa.array(rows)))), max(1, CELL_ENTRIES // int(dims))
            stored, asking = np.flatnonzero(~asks[rows]), np.flatnonzero(asks[rows])
            number = own.nearest(turned[stored])
            cell = (start[number] + mark[rows[stored]] % np.maximum(start[number + 1] - start[number], 1)) // width
            row, cell = np.repeat(rows[stored], parts), np.repeat(cell, parts) * parts + np.tile(np.arange(parts), len(stored))
            # The cells from the first to the last place of each list, as a table of lists and cells.
            spans = np.arange(start[-1] // width + 1)
            held = (start[:-1, None] // width <= spans) & (spans <= (start[1:, None] - 1) // width) & (np.diff(start) > 0)[:, None]
            for at in range(0, len(asking), _TILE):
                part = asking[at:at + _TILE]
                q, c = np.nonzero(own.probed(turned[part]).astype(np.float32) @ held.astype(np.float32))
                row = np.append(row, rows[part[q]])
                cell = np.append(cell, c * parts + mark[rows[part[q]]] % parts)
            for at in range(0, len(row), _PORTION):
                taken = batch.take(pa.array(row[at:at + _PORTION]))
                key = pa.array(cell[at:at + _PORTION] * 65536 + int(dims))
                yield pa.RecordBatch.from_arrays([key, *(taken.column(c) for c in ("asks", "print", "ids", "vector"))],
                                                 ["cell", "asks", "print", "ids", "vector"])


def _scan(batches: Iterator[pa.RecordBatch], lists: dict[int, Lists], count: int) -> Iterator[pa.RecordBatch]:
    for cell in by_cell(batches):
        asks = cell.column("asks").to_numpy()
        queries, points = cell.filter(pa.array(asks)), cell.filter(pa.array(~asks))
        if not queries.num_rows or not points.num_rows:
            continue
        ids = points.column("ids").combine_chunks()
        near, far = matrix(queries.column("vector")), matrix(points.column("vector"))
        found = scan_cell(near, far, ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()], lists[far.shape[1]], count)
        q, place = np.nonzero(np.isfinite(found.score))
        yield pa.RecordBatch.from_arrays([
            queries.column("print").combine_chunks().take(pa.array(q)), ids.take(pa.array(found.point[q, place])),
            pa.array(found.score[q, place])], ["print", "ids", "score"])


def find_nearest(embeddings: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the nearest vectors found for each query.

    Nearness is the cosine in double precision, ties go to the smaller ``vec_id``; a query never
    finds its own id. Both tables need ``vec_id`` (a whole number) and ``embedding``;
    other columns are ignored. Vectors that are null, empty, all zero or hold null or
    non-finite numbers and rows without an id take no part; vectors of different length are never compared. Rows that
    repeat an id and vector count once; an id with several vectors asks
    with each and may be found for each.
    Equal vectors are searched for once and share their result, however many there are.
    """
    folder, count = new_run_dir(embeddings.sparkSession, "nearest-vectors"), neighbours + 1
    asked = _usable(queries).dropDuplicates(["id", "print"])
    rows = _usable(embeddings)
    place = F.row_number().over(Window.partitionBy("print").orderBy("id"))
    ids = (rows.select("print", "id").distinct().withColumn("place", place).filter(F.col("place") <= count)
           .groupBy("print").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    points = materialise(_vectors(rows).join(ids, "print"), f"{folder}/points")
    asking = materialise(_vectors(asked), f"{folder}/queries")
    lists = build_lists(points, asking, count, recall)
    held = points.mapInArrow(lambda b: _lists_of(b, lists), "dims int, list int").groupBy("dims", "list").count().toPandas()
    starts = {}
    for dims, own in lists.items():
        sizes = np.zeros(len(own.centroids), np.int64)
        some = held[held["dims"] == dims]
        sizes[some["list"]] = some["count"]
        starts[dims] = np.append(0, np.cumsum(sizes))
    parts = -(-asking.count() // CELL_QUERIES) or 1
    mark = F.xxhash64("print").bitwiseAND(F.lit((1 << 62) - 1)).alias("mark")
    both = points.select(F.lit(False).alias("asks"), "print", mark, "ids", "vector").unionByName(
        asking.select(F.lit(True).alias("asks"), "print", mark, F.array().cast("array<long>").alias("ids"), "vector"))
    cells = both.mapInArrow(lambda b: _place(b, lists, starts, parts), _PLACED).repartition("cell").sortWithinPartitions("cell")
    found = cells.mapInArrow(lambda b: _scan(b, lists, count), "print string, ids array<long>, score double")
    best = F.row_number().over(Window.partitionBy("print").orderBy(F.desc("score"), F.col("ids")[0]))
    near = found.withColumn("place", best).filter(F.col("place") <= count).select(
        "print", F.explode("ids").alias("id"), (-F.col("score")).alias("least")).groupBy("print").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("least", "id"))), 1, count).alias("near"))
    near = materialise(near, f"{folder}/found")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, neighbours)
    return asked.select(F.col("id").alias("query_id"), "print").join(near, "print").select(
        "query_id", F.posexplode(others).alias("rank", "of")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("of.id").alias("vec_id"), (-F.col("of.least")).alias("score"))


def _usable(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    good = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
            & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull())
    # Two hashes of 64 bits tell vectors apart.
    name = F.concat_ws(".", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    return rows.filter(F.coalesce(good, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")).withColumn("print", name)


def _vectors(rows: DataFrame) -> DataFrame:
    return rows.groupBy("print").agg(F.any_value("vector").alias("vector"))


def _lists_of(batches: Iterator[pa.RecordBatch], lists: dict[int, Lists]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy()
        for dims in np.unique(sizes):
            own = lists[int(dims)].nearest(turn(matrix(batch.column("vector").take(pa.array(np.flatnonzero(sizes == dims))))))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), dims, np.int32)), pa.array(own.astype(np.int32))], ["dims", "list"])
