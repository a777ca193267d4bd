"""Collocations against plain counting, and the trie against a dictionary."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from voltledger.llm import collocations
from voltledger.llm.collocations import find_collocations
from voltledger.llm.phrase_trie import WORD_BITS, HashTable, Node

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
COLUMNS = "doc_id long, text string, lang string, phrase string, n string"


def plain(rows, least=10, covered=50, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, n in counts.items():
        longer, scored = Counter(), []
        phrases = [p for p, a in n.items() if a >= least and len(p) > 1]
        for p in phrases:
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], n[p])
        for p in phrases:
            if len(p) == 2 and longer[p] and 100 * longer[p] >= covered * n[p]:
                continue
            score, _, left, right = min((10 ** 6 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_whole_table_matches_plain_counting(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [(r.text, r.lang) for r in documents.collect()]
    assert found(find_collocations(documents)) == plain(rows)


@pytest.mark.parametrize("room, words", [(1 << 21, 1 << 20), (50, 1 << 20), (1 << 21, 20)])
def test_odd_texts_and_full_tries(spark, monkeypatch, room, words):
    # Tasks run in processes of their own, so the bounds are tried on the task's function.
    monkeypatch.setattr(collocations, "ROOM", room)
    monkeypatch.setattr(collocations, "VOCABULARY", words)
    import pyarrow as pa

    rng = random.Random(3)
    pool = ["Alpha", "beta", "ÉTÉ", "été", "ga-mma", "d\x00elta", "d elta", "'x'", "zeta\t", "eta.", "theta\x0b", "日本"]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randrange(60))) for _ in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(["en"] * 200), pa.array(np.full(200, 7))], ["text", "lang", "mark"])
    counts = Counter()
    for out in collocations._count(iter([batch.slice(i, 20) for i in range(0, 200, 20)]), None):
        for row in out.to_pylist():
            counts[row["phrase"]] += row["n"]
    expected = Counter()
    for text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text.translate(LOWER)):
            words_of = re.findall(r"[^\x20\x09]+", piece)
            expected[""] += len(words_of)
            expected.update(words_of)
            expected.update(map(" ".join, zip(words_of, words_of[1:])))
    assert counts == expected


def test_languages_nulls_and_repeats(spark):
    rows = [("New York City", "en")] * 12 + [("new york", None)] * 11 + [("a a a a", "xx")] * 10 + [
        (None, "en"), ("", "en"), (" \t. ,", None), ("rare pair", "en"), ("x" * 100_000 + " end", "en")]
    table = spark.createDataFrame([(1, t, lang, "p", "q") for t, lang in rows], COLUMNS)
    assert found(find_collocations(table)) == plain(rows)
    assert {r.lang for r in find_collocations(table, top=1).collect()} == {"en", "und", "xx"}
    assert find_collocations(table.limit(0)).count() == 0


def test_trie_counts_like_a_dictionary():
    rng, expected = np.random.default_rng(5), Counter()
    trie, out = Node(0, 64), Counter()
    for _ in range(60):
        words = np.minimum(rng.geometric(0.2, (200, 3)), 40).astype(np.uint64)  # one word begins a fifth of all
        keys = (words[:, 0] << np.uint64(2 * WORD_BITS)) | (words[:, 1] << np.uint64(WORD_BITS)) | words[:, 2]
        expected.update(keys.tolist())
        trie.add(*np.unique(keys, return_counts=True))
        if trie.size > 1500:
            for run in trie.spill(700):
                out.update(dict(zip(*(x.tolist() for x in run))))
            assert trie.size <= 700
    assert any(isinstance(child, Node) for child in trie.children)
    for run in trie.runs():
        out.update(dict(zip(*(x.tolist() for x in run))))
    assert out == expected
    assert HashTable().items()[0].size == 0
