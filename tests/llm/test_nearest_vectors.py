"""Nearest neighbours against a comparison with all vectors; copies, ties and odd vectors."""

import math

import numpy as np

from voltledger.llm.jobs import nearest_vectors
from voltledger.llm.nearest_vectors import find_nearest

SCHEMA = "vec_id long, embedding array<double>, score string, cell string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)


def answers(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def test_recall_against_all_vectors(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = answers(nearest_vectors(spark, f"{data_root}/sf0.1"))
    hits = []
    for q in np.flatnonzero(ids % 50 == 0):
        score = np.where(ids == ids[q], -2, x @ x[q])
        best = np.argsort(-score)[:5]
        found = got[ids[q]]
        assert [r for r, _, _ in found] == [1, 2, 3, 4, 5]
        assert np.allclose([s for _, _, s in found], [score[ids == i][0] for _, i, _ in found])
        hits.append(len(set(ids[best]) & {i for _, i, _ in found}) / 5)
    assert np.mean(hits) >= 0.9


def test_copies_ties_and_odd_vectors(spark):
    copies = [(i, [1.0, 0.0, 0.0]) for i in (9, 3, 7, 5, 1, 8, 2, 0)]
    others = [(20, [0.0, 1.0, 0.0]), (21, [0.0, 2.0, 0.0]), (22, [0.0, -1.0, 0.0])]
    odd = [(30, None), (31, []), (32, [0.0, 0.0, 0.0]), (33, [math.nan, 1.0, 1.0]), (34, [None, 1.0, 1.0]),
           (None, [1.0, 0.0, 0.0]), (35, [1.0, 1.0])]
    table = frame(spark, copies + copies[:2] + others + odd)
    got = answers(find_nearest(table, table))
    assert set(got) == {i for i, _ in copies + others}
    assert [i for _, i, _ in got[0]] == [1, 2, 3, 5, 7] and [i for _, i, _ in got[7]] == [0, 1, 2, 3, 5]
    assert got[20] == [(1, 21, 1.0), (2, 0, 0.0), (3, 1, 0.0), (4, 2, 0.0), (5, 3, 0.0)]
    few = frame(spark, others)
    assert [(i, s) for _, i, s in answers(find_nearest(few, few))[20]] == [(21, 1.0), (22, -1.0)]
    none = frame(spark, [])
    assert find_nearest(none, none).count() == find_nearest(none, few).count() == find_nearest(few, none).count() == 0
