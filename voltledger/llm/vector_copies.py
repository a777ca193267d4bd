"""Near-copies among embeddings: pairs with a cosine of at least 0.95.

Unit vectors with cosine c lie at squared distance 2 - 2c. After a rotation that spreads
their variance evenly, vectors are cut into blocks; two vectors within the distance must,
in at least one block, lie within that block's share of the squared distance. Each block
is a range join over a grid of its first coordinates. The union of its candidates is
checked by the exact cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from voltledger.llm.groups import LINK_SCHEMA, by_cell, classes, into_cells
from voltledger.llm.words import mix
from voltledger.session import new_run_dir
from voltledger.sources.sinks import materialise

COSINE = 0.95
BLOCKS, GRID = 8, 2  # blocks of a vector; coordinates of a block that form its grid
CELL_ROWS = 65536  # large cells, since every vector is sent to all cells of its bucket's row
SLICE, PORTION = 1024, 65536  # rows compared at once; pairs checked at once
_SLACK = 1e-5
_ROUNDING = 1e-5  # of squared distances between unit vectors in single precision


@lru_cache(maxsize=8)
def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(dims, dims)))[0]


def block_edges(dims: int) -> np.ndarray:
    return np.linspace(0, dims, min(BLOCKS, dims) + 1).astype(int)


def _matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Unit vectors in double precision, from lists of ``dims`` numbers."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _radius(width: int, dims: int, cosine: float) -> float:
    """The distance that a block of ``width`` coordinates may take up."""
    return np.sqrt((2 - 2 * cosine) * width / dims) + _SLACK


def _places(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """The grid cells of each vector in every block; cells overlap by the block's radius."""
    for batch in batches:
        ids, marks, vectors = batch.column("id").to_numpy(), batch.column("mark").to_numpy(), batch.column("vector")
        sizes = vectors.value_lengths().to_numpy()
        for dims in np.unique(sizes):
            rows = np.flatnonzero(sizes == dims)
            turned = _matrix(vectors.take(pa.array(rows)), int(dims)) @ rotation(int(dims))
            edges = block_edges(int(dims))
            for block, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                grid = turned[:, a:min(b, a + GRID)] / (2 * _radius(b - a, dims, cosine))
                lowest = np.floor(grid - 0.5).astype(np.int64)
                for step in product((0, 1), repeat=grid.shape[1]):
                    cell = lowest + np.array(step)
                    inside = (cell <= grid).all(axis=1) & (grid < cell + 1.5).all(axis=1)
                    key = np.full(inside.sum(), dims * 64 + block, np.uint64)
                    for c in cell[inside].T:
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + c.astype(np.uint64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[rows[inside]]), pa.array(marks[rows[inside]]), pa.array(key.view(np.int64)),
                         pa.array(np.full(len(key), block, np.int32)),
                         pa.array(list(cell[inside]), pa.list_(pa.int64()))],
                        ["id", "mark", "bucket", "part", "place"])


def _pairs(rows: pa.Table, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked rows of a cell, in bounded portions.

    Pairs within the block's budget are found in single precision, with room for its
    rounding, and checked in double precision. A pair counts in its first block within
    budget, and there in one grid cell.
    """
    left, right, block = (rows.column(c).to_numpy() for c in ("left", "right", "block"))
    part, place = rows.column("part")[0].as_py(), np.array(rows.column("place")[0].as_py())
    dims = len(rows.column("vector")[0])
    vectors, edges = _matrix(rows.column("vector"), dims), block_edges(dims)
    turned, budget = vectors @ rotation(dims), (2 - 2 * cosine) * np.diff(edges) / dims + _SLACK ** 2
    a, b = edges[part], edges[part + 1]
    grid = np.floor(turned[:, a:a + len(place)] / (2 * _radius(b - a, dims, cosine))).astype(np.int64)
    own = turned[:, a:b].astype(np.float32)
    half, one = (own * own).sum(axis=1, keepdims=True) / 2, np.ones((len(own), 1), np.float32)
    # the product of a row of ``near`` and one of ``far`` is minus half their squared distance
    near, far = np.hstack([own, -half, -one]), np.hstack([own, one, half])
    least = np.float32(-budget[part] / 2 - _ROUNDING)
    same = left[0] == right[0]
    ours = np.arange(len(own)) if same else np.flatnonzero(block == left[0])
    theirs = ours if same else np.flatnonzero(block != left[0])
    for i in range(0, len(ours), SLICE):
        for j in range(i if same else 0, len(theirs), SLICE):
            x, y = ours[i:i + SLICE], theirs[j:j + SLICE]
            close = np.flatnonzero(near[x] @ far[y].T >= least)
            for start in range(0, len(close), PORTION):
                p, q = np.divmod(close[start:start + PORTION], len(y))
                p, q = x[p], y[q]
                if same:
                    p, q = p[p < q], q[p < q]
                keep = (np.minimum(grid[p], grid[q]) == place).all(axis=1)
                p, q = p[keep], q[keep]
                keep = np.einsum("ij,ij->i", vectors[p], vectors[q]) >= cosine
                p, q = p[keep], q[keep]
                within = np.add.reduceat((turned[p] - turned[q]) ** 2, edges[:-1], axis=1) <= budget
                keep = within[:, part] & ~within[:, :part].any(axis=1)
                if keep.any():
                    yield p[keep], q[keep]


def _links(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """For each linked row of a cell, how many vectors it links with there and a row it is connected with."""
    for rows in by_cell(batches):
        ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for p, q in _pairs(rows, cosine):
            np.add.at(links, p, copies[q])
            np.add.at(links, q, copies[p])
            join_roots(root, p, q)
        some = np.flatnonzero(links)
        if len(some):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids[some], links[some], ids[root[some]])], ["id", "links", "anchor"])


def join_roots(root: np.ndarray, p: np.ndarray, q: np.ndarray) -> None:
    """Merges the classes of linked rows in place; ``root`` holds each row's smallest connected row."""
    while True:
        a, b = root[p], root[q]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def find_near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``n_links`` counts the other vectors with at least this cosine, ``component_id`` is
    the smallest id reachable over such links, the vector's own included, and ``kept``
    marks that vector. ``embeddings`` needs ``vec_id`` (a whole number) and ``embedding``;
    other columns are ignored. Vectors that are null, empty, all zero or hold null or
    non-finite numbers link with nothing, nor do vectors of different length. Repeated
    rows each count; different vectors under one id share its links. Rows without an id link with
    nothing and have no component.
    """
    folder = new_run_dir(embeddings.sparkSession, "near-vectors")
    vector = F.col("embedding")
    if embeddings.schema["embedding"].dataType != ArrayType(FloatType()):
        vector = vector.cast("array<double>")
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
              & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull())
    rows = embeddings.select(F.col("vec_id").cast("long").alias("id"), F.when(usable, vector).alias("vector"))
    rows = rows.withColumn("print", F.when(F.col("vector").isNotNull(), F.sha2(F.array_join("vector", ","), 256)))
    single = materialise(rows.filter("print is not null").groupBy("print").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"))
        .withColumn("mark", F.xxhash64("vector")), f"{folder}/single")
    placed = materialise(
        single.select("id", "mark", "vector").mapInArrow(
            lambda b: _places(b, cosine), "id long, mark long, bucket long, part int, place array<long>"), f"{folder}/places")
    counts = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    cells = into_cells(placed.join(counts, "bucket"), CELL_ROWS).select(
        "cell", "left", "right", "block", "part", "place", "id", "mark")
    cells = cells.join(single.select("id", "mark", "copies", "vector"), ["id", "mark"]).drop("mark")
    cells = cells.repartition("cell").sortWithinPartitions("cell")
    links = materialise(cells.mapInArrow(lambda b: _links(b, cosine), LINK_SCHEMA), f"{folder}/links")
    found = materialise(
        single.select("print", "id", "copies").join(classes(links, "near-vector-classes"), "id", "left").select(
            "print", F.coalesce("root", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), f"{folder}/classes")
    component = F.coalesce("component_id", "id")
    return rows.select("id", "print").join(found, "print", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
