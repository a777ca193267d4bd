"""Whitening of embeddings: components without correlation and of unit variance.

Covariances come from variances alone: var(a + b) - var(a) - var(b) is twice cov(a, b).
Tasks add up the exact squares of the centred values of every dimension and of every sum of
two dimensions, in whole numbers; only these totals, as many as a vector has pairs of
dimensions, reach the driver, where the covariance matrix is put together and decomposed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltledger.session import new_run_dir
from voltledger.sources.sinks import materialise

SCALE, OFFSET = 1024, 100_000  # a vector's entries as whole numbers: floor(SCALE * entry) + OFFSET
COMPONENTS = 8
_ROWS = 1024  # rows whose squares are added at once without leaving 64 bits
_LIMB, _LIMBS = 31, 8  # totals travel as limbs of 31 bits, which Spark adds without overflow
_TOTALS = "dims int, a int, b int, " + ", ".join(f"limb{k} long" for k in range(_LIMBS))


@dataclass(frozen=True)
class Whitening:
    """What was learnt from the vectors of one length; columns of ``axes`` are the components."""

    rows: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is there and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.filter(F.coalesce(finite, F.lit(False)))


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Portions of a batch: the batch, row numbers, and their whole-number vectors, all of one length."""
    for batch in batches:
        vectors = batch.column("embedding")
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for dims in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == dims)
            for start in range(0, len(rows), _ROWS):
                part = rows[start:start + _ROWS]
                entries = vectors.take(pa.array(part)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                # entries beyond the range of a long count as its end
                whole = np.clip(np.floor(entries * SCALE), -2.0 ** 62, 2.0 ** 62).astype(np.int64) + OFFSET
                yield batch, part, whole.reshape(-1, dims)


def centred(x: np.ndarray, rows: int, sums: tuple[int, ...]) -> np.ndarray:
    """``rows`` times the distance from the mean, exact: in 64 bits where they suffice."""
    if rows * int(np.abs(x).max(initial=0)) < 2 ** 62:
        return x * rows - np.array(sums, np.int64)
    return x.astype(object) * rows - np.array(sums, object)


def squares(x: np.ndarray) -> list[int]:
    """The exact sum of squares of each column."""
    if x.dtype == object or int(np.abs(x).max(initial=0)) >= 2 ** 52:
        return [int(s) for s in (x.astype(object) ** 2).sum(axis=0)]
    high, low = x >> 26, x & (2 ** 26 - 1)
    parts = [np.einsum("ij,ij->j", a, b).tolist() for a, b in ((high, high), (high, low), (low, low))]
    return [(hh << 52) + (hl << 27) + ll for hh, hl, ll in zip(*parts, strict=True)]


def _pairs_of(x: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Totals of a column's squares as (a, a), those of the sum of two columns as (a, b)."""
    for a in range(x.shape[1]):
        both = x[:, a:] + x[:, a:a + 1]
        both[:, 0] = x[:, a]
        yield from ((a, a + k, total) for k, total in enumerate(squares(both)))


def _sums_of(x: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The number of rows as (-1, -1) and the sum of each column a as (a, a)."""
    yield -1, -1, len(x)
    small = int(np.abs(x).max()) < 2 ** 52
    yield from ((a, a, int(s)) for a, s in enumerate((x if small else x.astype(object)).sum(axis=0)))


def _totals(vectors: DataFrame, of: Callable[[int, np.ndarray], Iterator[tuple[int, int, int]]]) -> dict[int, dict]:
    """``of``'s values for all rows together: vector length -> (a, b) -> total."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int, int], int] = {}
        for _, _, x in _whole(batches):
            for a, b, total in of(x.shape[1], x):
                key = x.shape[1], a, b
                held[key] = held.get(key, 0) + total
        if held:
            limbs = [[(v >> _LIMB * k) & ((1 << _LIMB) - 1) for v in held.values()] for k in range(_LIMBS - 1)]
            limbs.append([v >> _LIMB * (_LIMBS - 1) for v in held.values()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(k, pa.int32()) for k in zip(*held, strict=True)] + [pa.array(x, pa.int64()) for x in limbs],
                ["dims", "a", "b", *(f"limb{k}" for k in range(_LIMBS))])

    table = vectors.select("embedding").mapInArrow(run, _TOTALS).groupBy("dims", "a", "b").agg(
        *[F.sum(f"limb{k}").alias(f"limb{k}") for k in range(_LIMBS)])
    out: dict[int, dict] = {}
    for dims, a, b, *limbs in table.collect():
        out.setdefault(dims, {})[a, b] = sum(v << _LIMB * k for k, v in enumerate(limbs))
    return out


def fit_whitening(embeddings: DataFrame) -> dict[int, Whitening]:
    """Learns from all usable vectors; vectors of each length are a set of their own."""
    vectors = usable_vectors(embeddings)
    sums = {dims: (t[-1, -1], tuple(t[a, a] for a in range(dims)))
            for dims, t in _totals(vectors, lambda dims, x: _sums_of(x)).items()}
    squared = _totals(vectors, lambda dims, x: _pairs_of(centred(x, *sums[dims])))
    return {dims: _decompose(*sums[dims], squared[dims]) for dims in sums}


def _decompose(rows: int, sums: tuple[int, ...], squared: dict[tuple[int, int], int]) -> Whitening:
    dims = len(sums)
    cov = np.zeros((dims, dims))
    for (a, b), total in squared.items():
        # Centred values are ``rows`` times too large and the total covers ``rows`` of them.
        twice = 2 * total if a == b else total - squared[a, a] - squared[b, b]
        cov[a, b] = cov[b, a] = twice / (2 * rows ** 3)
    variances, axes = np.linalg.eigh(cov)
    variances, axes = variances[::-1], axes[:, ::-1]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(dims)] < 0, -1, 1)
    trace = np.trace(cov)
    variances = np.where(variances > max(trace, 0) * 1e-13, variances, 0)
    return Whitening(rows, sums, axes, variances, variances / trace if trace > 0 else variances)


def whiten(embeddings: DataFrame, fits: dict[int, Whitening], components: int = COMPONENTS) -> DataFrame:
    """``vec_id``, ``dims``, ``n``, ``deviation``, ``whitened`` and ``explained`` of every usable vector.

    ``whitened`` lists the first ``components`` components, by falling variance, null where all
    vectors are equal in one; ``explained`` gives each one's share of the whole variance. ``deviation`` is the exact
    squared distance from the mean of whole-number vectors, times n squared; null beyond 38
    digits. Rows whose vector is null, empty or holds null or non-finite numbers are left
    out. Repeated rows each count and are returned, rows without an id too. Other columns are
    ignored; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, x in _whole(batches):
            fit = fits[x.shape[1]]
            apart = centred(x, fit.rows, fit.sums)
            if apart.dtype != object and int(np.abs(apart).max()) ** 2 * x.shape[1] < 2 ** 63:
                deviation = pa.array(np.einsum("ij,ij->i", apart, apart)).cast(pa.decimal128(38, 0))
            else:
                exact = (int(v) for v in (apart.astype(object) ** 2).sum(axis=1))
                deviation = pa.array([str(v) if v < 10 ** 38 else None for v in exact], pa.string()).cast(pa.decimal128(38, 0))
            some = min(components, x.shape[1])
            spread = np.sqrt(fit.variances[:some])
            values = (apart / fit.rows).astype(np.float64) @ fit.axes[:, :some]
            values = np.divide(values, spread, out=np.full(values.shape, np.nan), where=spread > 0)
            shares = np.tile(fit.explained[:some], len(x))
            at = np.arange(0, values.size + 1, some, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)), pa.array(np.full(len(x), x.shape[1], np.int32)),
                pa.array(np.full(len(x), fit.rows)), deviation,
                pa.ListArray.from_arrays(at, pc.if_else(pa.array(np.isnan(values.ravel())), None, pa.array(values.ravel()))),
                pa.ListArray.from_arrays(at, shares)], ["vec_id", "dims", "n", "deviation", "whitened", "explained"])

    return usable_vectors(embeddings).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        run, "vec_id long, dims int, n long, deviation decimal(38,0), whitened array<double>, explained array<double>")


def identity_error(whitened: DataFrame, components: int = COMPONENTS) -> float | None:
    """How far the covariance of the ``whitened`` values is from the identity, at most in any entry.

    Vectors of each length are a set of their own. None if no component has any variance.
    """
    pairs = [(a, b) for a in range(components) for b in range(a, components)]
    value = [F.get("whitened", F.lit(a)) for a in range(components)]
    covariances = [F.covar_pop(value[a], value[b]).alias(f"c{a}_{b}") for a, b in pairs]
    errors = [abs(row[f"c{a}_{b}"] - (a == b)) for row in whitened.groupBy("dims").agg(*covariances).collect()
              for a, b in pairs if row[f"c{a}_{b}"] is not None]
    return max(errors, default=None)


def whitened_components(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from 1; see :func:`whiten`.

    ``identity_error`` is measured on the returned values.
    """
    folder = new_run_dir(embeddings.sparkSession, "whitening")
    rows = materialise(whiten(embeddings, fit_whitening(embeddings), components), f"{folder}/whitened")
    error = F.lit(identity_error(rows, components)).cast("double").alias("identity_error")
    return rows.select("vec_id", "n", "deviation", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value"),
                       error).select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "value.whitened",
                                     "value.explained", "identity_error")
