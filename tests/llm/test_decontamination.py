import hashlib
import re

import duckdb
import numpy as np
import pytest

from tests.llm.support import documents, table
from voltledger.llm import jobs
from voltledger.llm.decontamination import cut_benchmark_passages, find_benchmark_passages
from voltledger.llm.fm_index import FmIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    places = {}
    for size in range(1, 11):
        for i in range(len(own) - size + 1):
            places.setdefault(tuple(own[i:i + size]), []).append(i)
    for item, phrase in items:
        w = words(phrase)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for at in places.get(tuple(w[i:i + size]), []):
                found.add(item)
                hit.update(range(at, at + size))
    return len(own), len(hit), found


def test_fm_index_finds_what_a_scan_finds():
    rng = np.random.default_rng(1)
    for _ in range(100):
        symbols = np.append(rng.choice([0, 1, 1, 2, 3], rng.integers(1, 80)), 0)
        index, phrase = FmIndex(symbols, 3, sample=4), rng.integers(1, 4, rng.integers(1, 5))
        matrix = np.zeros((1, 5), np.int64)
        matrix[0, 5 - len(phrase):] = phrase
        low, high = index.search(matrix, np.array([len(phrase)]))
        at = [i for i in range(len(symbols) - len(phrase) + 1) if (symbols[i:i + len(phrase)] == phrase).all()]
        assert sorted(index.locate(np.arange(low[0], max(low[0], high[0])))) == at


def test_whole_tables_match_a_brute_force_search(spark, data_root):
    folder = f"{data_root}/sf0.01"
    items = duckdb.sql(f"SELECT * FROM '{folder}/benchmark.parquet'").fetchall()
    got = {r["doc_id"]: r for r in jobs.benchmark_overlap(spark, folder).collect()}
    hits = 0
    for doc, text in documents(data_root):
        n_words, n_hit, found = expected(text, items)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(got[doc]) == (doc, n_words, n_hit, len(found), digest, n_hit > 0)
        hits += n_hit > 0
    assert hits > 0


def test_odd_rows_and_cutting(spark):
    phrase = "one two three four five six seven eight nine ten"
    docs = [(1, None), (2, ""), (3, f"Before, {phrase.upper()}; after"), (3, f"Before, {phrase.upper()}; after"),
            (None, "tiny é"), (4, "x " * 50_000 + phrase + " " + phrase), (5, phrase[:-4])]
    items = [(7, phrase), (8, "Tiny é!"), (9, None), (10, "..."), (7, phrase)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(table(spark, docs), benchmark)
    for row in found.collect():
        assert (row["n_words"], sum(s["end"] - s["start"] for s in row["spans"]), set(row["items"])) == expected(row["text"], items)
    cut = sorted((r["doc_id"] or 0, r["text"]) for r in cut_benchmark_passages(table(spark, docs), benchmark).collect() if r["doc_id"] in (None, 3))
    assert cut == [(0, " "), (3, "Before,  ; after"), (3, "Before,  ; after")]
    assert find_benchmark_passages(table(spark, docs), benchmark.limit(0)).filter("size(spans) > 0").count() == 0
    assert find_benchmark_passages(table(spark, []), benchmark).count() == 0


@pytest.mark.parametrize("block", [1, 30])
def test_benchmark_blocks_add_up(spark, monkeypatch, block):
    from voltledger.llm import decontamination

    items = [(i, f"alpha{i} beta{i} gamma{i} delta{i}") for i in range(6)]
    docs = table(spark, [(1, " ".join(t for _, t in items[:4])), (2, items[5][1] + " end")])
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    got = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["items"], [tuple(s) for s in r["spans"]]) for r in got} == {
        1: ([0, 1, 2, 3], [(0, 16)]), 2: ([5], [(0, 4)])}
