import random
import re
from collections import Counter

import numpy as np

from tests.llm.support import documents, sentence, table
from voltledger.llm import near_copies, vector_copies
from voltledger.llm.near_copies import find_near_copies, prefix_length
from voltledger.llm.vector_copies import find_near_vectors

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def components(ids, links):
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        x, y = sorted((top(a), top(b)))
        root[y] = x
    return {i: top(i) for i in ids}


def expected(docs, threshold=0.8, size=5):
    sets, ids = [], [i for i, _ in docs]
    for _, text in docs:
        w = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    holders = {}
    for n, s in enumerate(sets):
        for x in s or {()}:
            holders.setdefault(x, []).append(n)
    common = Counter((a, b) for h in holders.values() for i, a in enumerate(h) for b in h[i + 1:])
    links = [(a, b) for (a, b), n in common.items()
             if not (sets[a] or sets[b]) or n >= threshold * (len(sets[a]) + len(sets[b]) - n)]
    count = Counter(x for pair in links for x in pair)
    roots = components(ids, [(ids[a], ids[b]) for a, b in links])
    return {(i, roots[i], count[n]) for n, i in enumerate(ids)}


def test_whole_table_matches_all_pairs(spark, data_root):
    docs = documents(data_root)
    got = {tuple(r) for r in near_copies.find_near_copies(table(spark, docs)).collect()}
    assert got == expected(docs)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(4)
    base = sentence(rng, 120).split()
    docs = []
    for i in range(120):  # a chain of edits: its ends have little in common
        base[rng.randrange(len(base))] = f"edit{i}"
        docs.append((i, " ".join(base)))
    docs += [(500 + i, sentence(rng, 80)) for i in range(20)]
    want = expected(docs)
    monkeypatch.setattr(near_copies, "CELL_ROWS", 16)
    assert {tuple(r) for r in find_near_copies(table(spark, docs)).collect()} == want


def test_odd_rows(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (2, text.upper() + "!"), (3, None), (4, ""), (5, "..."), (6, "word"), (7, "Word"), (8, "word word"),
            (9, "long " * 30_000), (10, "long " * 40_000), (None, text)]
    got = {tuple(r) for r in find_near_copies(table(spark, rows)).collect()}
    assert got == expected(rows[:-1]) | {(None, None, 0)}
    assert find_near_copies(table(spark, [])).count() == 0
    twice = find_near_copies(table(spark, [(1, text), (1, text), (2, "other words")])).collect()
    assert sorted(map(tuple, twice)) == [(1, 1, 1), (1, 1, 1), (2, 2, 0)]


def test_near_copies_whose_rows_repeat(spark):
    rng = random.Random(8)
    rows = []
    for i in range(4):
        text = sentence(rng, 100)
        rows += [(2 * i, text), (2 * i + 1, text + " more")] * 2
    got = sorted(tuple(r) for r in find_near_copies(table(spark, rows)).collect())
    assert got == sorted((i, i - i % 2, 3) for i, _ in rows)


def test_different_texts_under_one_id(spark):
    rng = random.Random(9)
    one, two = sentence(rng, 100), sentence(rng, 100)
    got = find_near_copies(table(spark, [(3, one), (3, two), (1, one + " more"), (2, two + " more")])).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1), (2, 2, 1), (3, 1, 1), (3, 2, 1)]


def test_prefix_is_as_long_as_the_recall_allows():
    length = prefix_length(0.8, 0.9999, 24, 8)
    assert 1 - (1 - 0.8 ** length) ** 24 >= 0.9999 > 1 - (1 - 0.8 ** (length + 1)) ** 24


def vectors(n, dims=16):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(n // 4, dims))
    noisy = base[rng.integers(0, len(base), n - len(base))] + rng.normal(size=(n - len(base), dims)) * 0.23
    return np.concatenate([base, noisy]).astype(np.float32)


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "CELL_ROWS", 64)
    x = vectors(600)
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    roots = components(range(len(x)), np.argwhere(near))
    want = {(i, int(near[i].sum()), roots[i], roots[i] == i) for i in range(len(x))}
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    assert near.sum() > 200
    assert {tuple(r) for r in find_near_vectors(frame).collect()} == want


def test_different_vectors_under_one_id(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (2, [0.0, 1.0]), (3, [0.01, 1.0]), (4, [-1.0, 0.0])]
    got = find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 1, 1, False), (4, 0, 4, True)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [nan, 1.0]), (8, [inf, 1.0]),
            (9, [1.0, 0.0, 0.0]), (10, [1.0, 0.0]), (11, [-1.0, 0.0]), (None, [1.0, 0.0]), (12, [3.0]), (13, [5.0])]
    got = {tuple(r) for r in find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    alone = {(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, 11)}
    assert got == alone | {(1, 2, 1, True), (2, 2, 1, False), (10, 2, 1, False), (12, 1, 12, True), (13, 1, 12, False), (None, 0, None, None)}
    assert find_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
