"""Scores texts for toxicity with Kneser-Ney models of toxic and of ordinary texts.

One pair of models predicts each character from the three before it, another from its
whole word up to there, so that a word built from common syllables can still be a sign.
What only one of a pair has seen often tells them apart; where a model knows little, it
backs off to counts that both share, so that rare expressions do not count against
either. Characters are reduced to a small alphabet and beginnings of words are hashed,
which bounds the models whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltledger.llm.words import WORD_BYTES, mix, prefix_hashes, slices, text_buffer

ORDER, SYMBOLS = 4, 48
SEQUENCES = SYMBOLS ** ORDER
BEGINNING_BITS = 21
BEGINNINGS = 1 << BEGINNING_BITS  # buckets of word beginnings; one more number stands for the empty beginning
SHARED_WEIGHT = 100  # of what both word models share, in occurrences of a beginning
SAMPLE_ROWS = 20_000  # labelled documents of either class that the models are fitted on
CHECK_ROWS = 5_000  # further ones of either class that calibrate the score
PASSAGES = (8, 24)  # lengths of the passages whose worst counts, in characters
TOP_WORDS = (1, 3, 8)  # numbers of most telling words whose mean counts
FEATURES = 1 + len(PASSAGES) + len(TOP_WORDS)
HELD_OUT_FOLD, FOLDS = 0, 5


def _alphabet() -> np.ndarray:
    """Byte -> symbol: 0 between words, 1 for digits, then letters, then bytes beyond ASCII in a few groups."""
    table = np.zeros(256, np.int32)
    for byte in range(256):
        low = int(WORD_BYTES[byte])
        if low >= 0x80:
            table[byte] = 28 + low % (SYMBOLS - 28)
        elif low:
            table[byte] = 1 if low < 0x61 else low - 0x61 + 2
    return table


ALPHABET = _alphabet()


def fold(doc_id: Column) -> Column:
    """The fold of a document, by the checksum of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def character_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of every four-character sequence, and where each text's begin.

    Runs of characters outside words count as one; each text starts and ends with one.
    """
    data, at = text_buffer(column)
    symbols = ALPHABET[data]
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > 0
    edge = at[:-1][at[:-1] < len(data)]
    keep[edge] = symbols[edge] > 0
    before = np.concatenate([[0], np.cumsum(keep)])[at]  # kept symbols ahead of each text
    sizes, pad = np.diff(before), ORDER
    text = np.repeat(np.arange(len(sizes)), sizes)
    padded = np.zeros(int(before[-1]) + pad * len(sizes) + 1, np.int32)
    padded[np.arange(int(before[-1])) + pad * (text + 1) - 1] = symbols[keep]
    grams = np.zeros(len(padded) - ORDER, np.int32)
    for i in range(ORDER):
        grams = grams * SYMBOLS + padded[i:i + len(grams)]
    return grams, before + pad * np.arange(len(before))


def word_beginnings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every beginning of every word, from its first character to the whole word with its end.

    Also the bucket of the beginning one character shorter, where each word begins among
    them, and the first word of each text.
    """
    hashes, words, first = prefix_hashes(*text_buffer(column))
    own = (mix(hashes) >> np.uint64(64 - BEGINNING_BITS)).astype(np.int64)
    shorter = np.concatenate([[BEGINNINGS], own[:-1]])[:len(own)]
    shorter[words] = BEGINNINGS
    return own, shorter, words, first


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of four-character sequences and of word beginnings, and how features become a score."""

    ratios: np.ndarray
    word_ratios: np.ndarray
    weights: np.ndarray

    def features(self, column: pa.Array) -> np.ndarray:
        """For each text, its mean ratio, the highest mean of a passage of each length, and the most telling words."""
        return np.column_stack([self._passages(column), self._words(column)])

    def _words(self, column: pa.Array) -> np.ndarray:
        own, _, words, first = word_beginnings(column)
        out = np.zeros((len(column), len(TOP_WORDS)))
        if not len(words):
            return out
        ratio = np.maximum(np.add.reduceat(self.word_ratios[own].astype(np.float64), words), 0)
        text = np.repeat(np.arange(len(column)), np.diff(first))
        ratio = ratio[np.lexsort((-ratio, text))]
        rank = np.arange(len(ratio)) - first[text]
        for i, top in enumerate(TOP_WORDS):
            out[:, i] = np.bincount(text, weights=ratio * (rank < top), minlength=len(column)) / top
        return out

    def _passages(self, column: pa.Array) -> np.ndarray:
        grams, first = character_grams(column)
        ratio = self.ratios[grams].astype(np.float64)
        sums = np.concatenate([[0.0], np.cumsum(ratio)])
        sizes = np.diff(first)
        out = np.zeros((len(sizes), 1 + len(PASSAGES)))
        some = np.flatnonzero(sizes > ORDER)
        if not len(some):
            return out
        start, stop = first[:-1][some], first[1:][some]
        stop = np.minimum(stop, len(ratio))
        out[some, 0] = (sums[stop] - sums[start]) / (stop - start)
        for i, width in enumerate(PASSAGES, 1):
            # A passage that would run into the next text ends with its own.
            ends = np.minimum(np.arange(len(ratio)) + width, np.repeat(np.append(stop, len(ratio)), np.diff(
                np.concatenate([[0], stop, [len(ratio)]]))))
            mean = (sums[ends] - sums[:-1]) / width
            out[some, i] = np.maximum.reduceat(mean, start)
        return out

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[1:] + self.weights[0], -50, 50)))


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log-likelihood ratios under interpolated Kneser-Ney models from counts of (class, sequence)."""
    shape = (SYMBOLS,) * ORDER
    classes = counts.reshape(2, *shape).astype(np.float64)

    def discount(c: np.ndarray) -> float:
        once, twice = (c == 1).sum(), (c == 2).sum()
        return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9))

    # Shared backoff: how many different characters precede each shorter sequence.
    levels = [(classes.sum(axis=0) > 0).sum(axis=0)]
    while levels[-1].ndim > 1:
        levels.append((levels[-1] > 0).sum(axis=0))
    shared = np.full(SYMBOLS, 1 / SYMBOLS)

    def interpolate(c: np.ndarray, below: np.ndarray) -> np.ndarray:
        d, total = discount(c), c.sum(axis=-1, keepdims=True)
        kinds = (c > 0).sum(axis=-1, keepdims=True)
        known = (np.maximum(c - d, 0) + d * kinds * below) / np.maximum(total, 1)
        return np.where(total > 0, known, below)

    for level in reversed(levels):
        shared = interpolate(level.astype(np.float64), shared)
    ordinary, toxic = (np.log(np.maximum(interpolate(c, shared), 1e-12)).astype(np.float32) for c in classes)
    return (toxic - ordinary).ravel()


def word_log_ratios(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Log-likelihood ratios of word beginnings, given the beginning one character ``shorter``.

    From counts of (class, beginning). A beginning that neither class has says nothing.
    """
    def next_to(n: np.ndarray) -> np.ndarray:
        return np.bincount(shorter, weights=n, minlength=BEGINNINGS + 1)[shorter]

    both = counts.sum(axis=0)
    shared = (both + 0.5) / (next_to(both) + 0.5 * SYMBOLS)
    ordinary, toxic = (np.log((n + SHARED_WEIGHT * shared) / (next_to(n) + SHARED_WEIGHT)) for n in counts)
    return np.where(both > 0, toxic - ordinary, 0).astype(np.float32)


def fit_scores(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a small penalty."""
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(features)), (features - centre) / scale])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + 0.1 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    w[1:] /= scale
    w[0] -= w[1:] @ centre
    return w


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by class of sequences and, numbered after them, of word beginnings with the beginning one shorter."""
    counts = np.zeros((2, SEQUENCES + BEGINNINGS), np.int32)
    shorter = np.full(BEGINNINGS, -1, np.int32)
    for batch in slices(batches):
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for kind in (0, 1):
            rows = pa.array(np.flatnonzero(toxic == kind))
            if len(rows):
                texts = batch.column("text").take(rows)
                own, before, _, _ = word_beginnings(texts)
                shorter[own] = before
                number, times = np.unique(np.concatenate([character_grams(texts)[0], own + SEQUENCES]), return_counts=True)
                counts[kind, number] += times
    for kind in (0, 1):
        number = np.flatnonzero(counts[kind])
        before = np.concatenate([np.full(SEQUENCES, -1, np.int32), shorter])[number]
        yield pa.RecordBatch.from_arrays(
            [pa.array(number + kind * counts.shape[1]), pa.array(counts[kind, number], pa.int64()), pa.array(before, pa.int32())],
            ["gram", "n", "shorter"])


def untrained() -> ToxicityModel:
    """A model by which no text is toxic."""
    return ToxicityModel(np.zeros(SEQUENCES, np.float32), np.zeros(BEGINNINGS, np.float32), np.array([-50.0] + [0.0] * FEATURES))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits the models on labelled documents outside the held-out fold.

    ``labels`` gives ``doc_id`` and ``toxic`` (1 or 0); other values are ignored. Of each
    class at most ``SAMPLE_ROWS`` documents train the models and ``CHECK_ROWS`` others
    calibrate the score, chosen by a hash of their ids. Without labelled documents of both
    classes, every text scores 0.
    """
    known = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (fold(F.col("doc_id")) != HELD_OUT_FOLD))
             .select("doc_id", F.col("toxic").cast("int").alias("toxic"), (fold(F.col("doc_id")) == 1).alias("check"))
             .distinct())
    shares = {(r["toxic"], r["check"]): r["n"] for r in known.groupBy("toxic", "check").agg(F.count("*").alias("n")).collect()}
    if {toxic for toxic, _ in shares} != {0, 1}:
        return untrained()
    order = F.xxhash64("doc_id")
    parts = [known.filter((F.col("toxic") == toxic) & (F.col("check") == check)).orderBy(order, "doc_id")
             .limit(CHECK_ROWS if check else SAMPLE_ROWS) for toxic in (0, 1) for check in (False, True)]
    chosen = F.broadcast(parts[0].union(parts[1]).union(parts[2]).union(parts[3]))  # bounded by the limits
    texts = documents.select("doc_id", "text").join(chosen, "doc_id")
    rows = (texts.filter("not check").select("text", "toxic").mapInArrow(_counts, "gram long, n long, shorter int")
            .groupBy("gram").agg(F.sum("n").alias("n"), F.max("shorter").alias("shorter")).toArrow())  # bounded by the alphabet and the buckets
    number = rows.column("gram").to_numpy()
    counts = np.zeros(2 * (SEQUENCES + BEGINNINGS), np.int64)
    counts[number] = rows.column("n").to_numpy()
    counts = counts.reshape(2, -1)
    place, before = number % counts.shape[1] - SEQUENCES, rows.column("shorter").to_numpy()
    shorter = np.full(BEGINNINGS, BEGINNINGS)
    shorter[place[place >= 0]] = before[place >= 0]
    model = ToxicityModel(log_ratios(counts[:, :SEQUENCES]), word_log_ratios(counts[:, SEQUENCES:], shorter), np.zeros(1 + FEATURES))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(list(model.features(batch.column("text"))))],
                                             ["toxic", "features"])

    checked = texts.filter("check").select("text", "toxic").mapInArrow(measure, "toxic int, features array<double>").toArrow()
    toxic = checked.column("toxic").to_numpy()
    if len(np.unique(toxic)) < 2:  # too few labels to calibrate apart
        checked = texts.select("text", "toxic").mapInArrow(measure, "toxic int, features array<double>").toArrow()
        toxic = checked.column("toxic").to_numpy()
    if len(np.unique(toxic)) < 2:  # labels whose documents are not there
        return untrained()
    # Each class weighs as it does among all labelled documents.
    whole = np.array([sum(n for (t, _), n in shares.items() if t == kind) for kind in (0, 1)])
    weight = (whole / np.maximum(np.bincount(toxic, minlength=2), 1) / whole.sum() * len(toxic))[toxic]
    model.weights = fit_scores(np.array(checked.column("features").to_pylist()), toxic, weight)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``text`` and ``score`` (0 to 1, higher is likelier toxic) of every document.

    A null text scores as an empty one. One row for each input row, repeated rows and rows
    without an id included; other columns are ignored.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kept = documents.select("doc_id", "text")
    id_type = to_arrow_type(kept.schema["doc_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(id_type), batch.column("text"),
                 pa.array(model.score(model.features(batch.column("text"))))], ["doc_id", "text", "score"])

    return kept.mapInArrow(run, kept.withColumn("score", F.lit(0.0)).schema)
