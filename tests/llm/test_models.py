import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa

from tests.llm.support import WORDS, documents, sentence, table
from voltledger.llm import jobs, language_model
from voltledger.llm.language_model import fit_language_model, score_likelihood
from voltledger.llm.toxicity import fit_toxicity, score_toxicity
from voltledger.llm.words import split_words, text_buffer


def test_toxicity_of_held_out_documents(spark, data_root):
    got = {r["doc_id"]: r for r in jobs.toxic_documents(spark, f"{data_root}/sf0.1").collect()}
    labels = duckdb.sql(f"SELECT doc_id, toxic, lang = 'en' FROM '{data_root}/sf0.1/labels.parquet' "
                        f"JOIN '{data_root}/sf0.1/documents.parquet' USING (doc_id)").fetchall()
    for english in (True, False):
        held = [(got[i]["score"], t) for i, t, e in labels if got[i]["held_out"] and e == english]
        right = [(s >= 0.5) == t for s, t in held]
        caught = [s >= 0.5 for s, t in held if t]
        assert np.mean(right) > 0.97 and np.mean(caught) > 0.85
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got.values())


def test_toxicity_of_odd_rows(spark):
    # Made-up insults and labels.
    rng = random.Random(6)
    rows = [(i, sentence(rng, 40) + (" zorgblat vexling" if i % 3 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), None) for i in range(400)] + [(None, 1, None), (5, None, None)],
                                   "doc_id long, toxic int, text string")
    model = fit_toxicity(table(spark, rows), labels)
    odd = [(1, None), (2, ""), (None, "zorgblat vexling"), (3, "..."), (3, "..."), (4, "pines " * 50_000), (5, sentence(rng, 30))]
    got = score_toxicity(table(spark, odd), model).collect()
    assert len(got) == len(odd)
    score = {r["doc_id"]: r["score"] for r in got}
    assert score[None] > 0.5 and all(s < 0.5 for i, s in score.items() if i)
    none = fit_toxicity(table(spark, rows), labels.limit(0))
    assert all(r["score"] < 0.5 for r in score_toxicity(table(spark, rows[:5]), none).collect())
    assert score_toxicity(table(spark, []), model).count() == 0


def test_order_of_words_matters_to_the_language_model(spark):
    ordered = "the river runs past the old mill and the river turns the wheel . " * 6
    own = fit_language_model(table(spark, [(i, ordered) for i in range(300)]))
    shuffled = ordered.split()
    random.Random(7).shuffle(shuffled)
    got = {r["doc_id"]: r for r in score_likelihood(table(spark, [(1, ordered), (2, " ".join(shuffled)), (3, None), (4, "...")]), own).collect()}
    assert got[1]["mean_log_likelihood"] > got[2]["mean_log_likelihood"] + 0.5
    assert (got[3]["n_words"], got[3]["log_likelihood"], got[3]["mean_log_likelihood"]) == (0, 0.0, None) == tuple(got[4])[1:]
    assert score_likelihood(table(spark, []), own).count() == 0
    empty = table(spark, [])
    assert score_likelihood(empty, fit_language_model(empty), fitted=True).count() == 0


def plain_words(text):
    return split_words(*text_buffer(pa.array([text], pa.string()))).hashes.tolist()


def test_unseen_documents_score_better_than_by_word_frequency(spark, data_root):
    docs = documents(data_root)
    model = fit_language_model(table(spark, [d for d in docs if d[0] % 10]))
    counts = Counter(w for i, t in docs if i % 10 for w in plain_words(t))
    assert {r["word"] % 2**64: r["n"] for r in model.counts.collect()} == counts
    held, whole = [d for d in docs if d[0] % 10 == 0], sum(counts.values()) + 0.5 * len(counts) + 0.5
    got = score_likelihood(table(spark, held), model).agg({"log_likelihood": "sum"}).first()[0]
    by_frequency = sum(np.log((counts[w] + 0.5) / whole) for _, t in held for w in plain_words(t))
    assert got > by_frequency


def test_chances_of_all_words_add_up_to_one(spark):
    rng = random.Random(8)
    model = fit_language_model(table(spark, [(i, sentence(rng, 30)) for i in range(50)]))
    guesses = [(i, f"amber {word} birch") for i, word in enumerate(WORDS)]
    around = {r["doc_id"]: r["log_likelihood"] for r in score_likelihood(table(spark, guesses), model).collect()}
    vocabulary = model.vocabulary
    kinds, logs, rare = vocabulary.classes(np.array([plain_words(w)[0] for w in WORDS], np.uint64))
    assert not rare.any() and len(around) == len(WORDS)
    for kind in np.unique(kinds[kinds >= vocabulary.own]):
        unseen = 0.5 / vocabulary.masses[kind - vocabulary.own]
        assert np.isclose(np.exp(logs[kinds == kind]).sum() + unseen, 1)


def test_repeated_documents_score_higher(spark):
    rng = random.Random(9)
    docs = [(i, sentence(rng, 80)) for i in range(200)]
    docs += [(i + 1000, t) for i, t in docs[:20]] + [(None, docs[0][1]), (5, None), (6, "")]
    columns = table(spark, docs)
    got = score_likelihood(columns, fit_language_model(columns), fitted=True).collect()
    assert len(got) == len(docs)
    mean = {r["doc_id"]: r["mean_log_likelihood"] for r in got if r["n_words"]}
    once, twice = [mean[i] for i in range(20, 200)], [mean[i] for i in range(20)]
    assert np.mean(np.array(twice) > np.quantile(once, 0.95)) > 0.8
    assert all(np.isclose(mean[i], mean[i + 1000]) for i in range(20))


def test_all_repeated_surroundings_count(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PLACES", 500)  # several groups
    monkeypatch.setattr(language_model, "COMMON", 4)  # most words have to be looked up
    rng = random.Random(10)
    docs = [(i, " ".join(f"{rng.choice(WORDS)}{rng.randrange(9)}" for _ in range(5))) for i in range(400)]
    docs += [(i + 1000, t) for i, t in docs[:200]]
    docs += [(i + 2000, " ".join([*t.split()[:2], "moss", *t.split()[3:]])) for i, t in docs[:100]]
    columns = table(spark, docs)
    model = fit_language_model(columns)
    alone, together = ({r["doc_id"]: r["log_likelihood"] for r in score_likelihood(columns, model, fitted=f).collect()}
                       for f in (False, True))

    def places(text):
        words = ["", "", *text.split(), "", ""]
        return [((*words[i - 2:i], *words[i + 1:i + 3]), words[i]) for i in range(2, len(words) - 2)]

    vocabulary, counts = model.vocabulary, Counter(w for _, t in docs for w in plain_words(t))

    def guesses(text):
        """The network's probability of each word."""
        words = np.array(plain_words(text), np.uint64)
        kinds, logs, rare = vocabulary.classes(words)
        seen = language_model.neighbours(kinds, np.array([0, len(kinds)]), vocabulary.size)
        _, weights, total = language_model._forward(model.net, seen, np.empty((len(kinds), vocabulary.size), np.float32))
        shares = [(counts[w] + 0.5) / vocabulary.masses[k - vocabulary.own] if r else np.exp(log)
                  for w, k, log, r in zip(words.tolist(), kinds.astype(int), logs, rare, strict=True)]
        return shares * weights[np.arange(len(kinds)), kinds] / total

    both = Counter(p for _, t in docs for p in places(t))
    around = Counter(a for _, t in docs for a, _ in places(t))
    for i, text in docs:
        own = guesses(text)
        chances = [(both[a, w] - 1 + p) / around[a] if around[a] > 1 else p for (a, w), p in zip(places(text), own, strict=True)]
        assert np.isclose(alone[i], np.log(own).sum(), rtol=1e-4)
        assert np.isclose(together[i], np.log(chances).sum(), rtol=1e-4)
