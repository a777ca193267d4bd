"""Whitened components against a plain computation; vectors that take no part or have their own length."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltledger.llm.jobs import whitened_vectors
from voltledger.llm.whitening import centred, squares, whitened_components

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)


def by_vector(df):
    out = {}
    for r in df.orderBy("component").collect():
        out.setdefault(r.vec_id, []).append(r)
    return out


def test_components_match_a_plain_computation(spark, data_root):
    got = by_vector(whitened_vectors(spark, f"{data_root}/sf0.01"))
    rows = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").collect()
    x = np.floor(1024 * np.array([r.embedding for r in rows])).astype(np.int64) + 100_000
    apart = len(x) * x - x.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    mine = np.array([[c.whitened for c in got[r.vec_id]] for r in rows])
    assert np.abs(mine * np.sign((mine * values).sum(axis=0)) - values).max() < 1e-8
    assert [got[r.vec_id][0].deviation for r in rows] == (apart ** 2).sum(axis=1).tolist()
    assert got[rows[0].vec_id][0].identity_error < 1e-9
    assert [c.explained for c in got[rows[0].vec_id]] == pytest.approx(variances[::-1][:8] / variances.sum())


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    plain = [(i, rng.normal(size=3).tolist()) for i in range(40)]
    odd = [(100, None), (101, []), (102, [1.0, None, 2.0]), (103, [math.nan, 0.0, 0.0]), (104, [math.inf, 0.0, 0.0])]
    short = [(200, [1.0]), (201, [3.0]), (None, [3.0])]
    got = by_vector(whitened_components(frame(spark, plain + plain[:1] + odd + short)))
    assert set(got) == {i for i, _ in plain + short}
    assert {r.n for r in got[1]} == {41} and len(got[0]) == 2 * len(got[1]) == 6
    assert {r.n for r in got[200]} == {3} and len(got[200]) == 1
    assert whitened_components(frame(spark, [])).count() == 0


def test_equal_vectors_have_no_whitened_value(spark):
    rows = whitened_components(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert len(rows) == 4 and all(r.whitened is None and r.deviation == 0 and r.identity_error is None for r in rows)


def test_huge_entries_stay_exact(spark):
    rows = whitened_components(frame(spark, [(1, [1e30, 0.0]), (2, [-1e30, 1.0]), (3, [0.5, 2.0])]))
    assert rows.filter(F.col("whitened").isNotNull()).count() >= 3
    x = np.array([[2 ** 60, -5], [3, 2 ** 61]])
    sums = tuple(int(s) for s in x.astype(object).sum(axis=0))
    apart = centred(x, 2, sums)
    assert squares(apart) == [sum((2 * int(v) - s) ** 2 for v in column) for column, s in zip(x.T, sums)]
