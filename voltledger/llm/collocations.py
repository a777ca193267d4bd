"""Phrases whose words stand together more often than apart, for each language.

Tasks count words and phrases in tries of bounded size and give out whole subtrees, each sorted
by its text, whenever a trie is full. Spark merges these runs, the whole phrase deciding
where, so that no common first word fills one task. Phrases of three words are counted only
where both of their pairs are frequent: a filter of fixed size, which may let others
pass but never holds one back, tells the tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltledger.llm.phrase_trie import WORD_BITS, WORDS, HashTable, Node
from voltledger.llm.words import mix, slices, split_words, spread, text_buffer
from voltledger.session import new_run_dir
from voltledger.sources.sinks import materialise

LEAST, COVERED, TOP = 10, 50, 2000  # occurrences of a phrase; percent of them inside a longer one; rows of a language
NO_LANGUAGE = "und"
ROOM, TABLE = 1 << 21, 1 << 16  # phrases that a task holds, and those of one hash table
VOCABULARY, VOCABULARY_BYTES = 1 << 20, 1 << 27  # words that a task tells apart before it starts anew
FILTER_BITS = 27  # the filter of frequent pairs has 2**27 bits, 16 MB, whatever the corpus
_CUTS, _BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_SALTS = 64
_COUNTS = "lang string, phrase string, n long"


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte -> its lower-case form; the same with 0 outside words; and whether it ends a piece."""
    lower = np.arange(256, dtype=np.uint8)
    lower[0x41:0x5B] += 32
    words, cuts = lower.copy(), np.zeros(256, bool)
    words[0] = 0x20  # a zero byte belongs to a word and takes the place of the blank, which does not
    words[list(_CUTS + _BLANKS)] = 0
    cuts[list(_CUTS)] = True
    return lower, words, cuts


_LOWER, _WORD_BYTES, _IS_CUT = _tables()


class Vocabulary:
    """Numbers for words, from 1; a word of two languages counts as two."""

    def __init__(self) -> None:
        self._known, self._texts, self._langs, self._bytes = HashTable(1 << 16), [], [], 0

    @property
    def full(self) -> bool:
        return self._known.size > VOCABULARY or self._bytes > VOCABULARY_BYTES

    def numbers(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, langs: pa.Array) -> np.ndarray:
        """The number of each word, given its hash, place in ``data`` and language."""
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        before = self._known.size
        slots, new = self._known.slots(distinct)
        self._known.values[slots[new]] = before + 1 + np.arange(new.sum())
        at = at[new]
        if len(at):
            sizes = ends[at] - starts[at]
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
            self._texts.append(pa.StringArray.from_buffers(
                len(at), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[spread(starts[at], sizes)]])))
            self._langs.append(langs.take(pa.array(at)))
            self._bytes += int(offsets[-1])
        return self._known.values[slots][back]

    def phrases(self, runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """Runs of keys and counts as texts, each run sorted."""
        texts = langs = rank = None
        for keys, counts in runs:
            if texts is None:
                texts, langs = pa.concat_arrays(self._texts), pa.concat_arrays(self._langs)
                rank = np.zeros(len(texts) + 1, np.uint64)
                rank[1 + pc.sort_indices(texts).to_numpy()] = np.arange(1, len(texts) + 1)
            parts = [(keys >> np.uint64(WORD_BITS * (WORDS - 1 - w))) & np.uint64((1 << WORD_BITS) - 1) for w in range(WORDS)]
            order = np.lexsort([rank[part] for part in reversed(parts)])
            parts = [part[order].astype(np.int64) - 1 for part in parts]
            words = [texts.take(pa.array(part, mask=part < 0)) for part in parts]
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(parts[0])), pc.binary_join_element_wise(*words, " ", null_handling="skip"),
                 pa.array(counts[order])], ["lang", "phrase", "n"])


class Slice:
    """The words of some texts, and which of them follow one another within a piece."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, at = text_buffer(batch.column("text"))
        words = split_words(self.data, at, _WORD_BYTES)
        self.starts, self.ends, self.counts = words.starts, words.ends, words.counts
        text = np.repeat(np.arange(batch.num_rows), words.counts)
        self.langs = batch.column("lang").take(pa.array(text))
        mark = batch.column("mark").to_numpy().view(np.uint64)
        self.hashes = np.maximum(mix(words.hashes ^ mark[text]), np.uint64(1))
        piece = np.append(0, np.cumsum(_IS_CUT[self.data]))[self.starts] + text
        self.joined = piece[1:] == piece[:-1]

    def pairs(self) -> np.ndarray:
        """A hash for every two words in a row."""
        return mix(self.hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[1:]) if len(self.hashes) else self.hashes


def _bits(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the filter that stand for a pair."""
    return pairs >> np.uint64(64 - FILTER_BITS), pairs & np.uint64((1 << FILTER_BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch], frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs or, given the filter of frequent pairs, of three words in a row."""
    words, trie, totals = Vocabulary(), Node(0, TABLE), Counter()
    for batch in slices(batches):
        part = Slice(batch)
        if frequent is None:
            for lang, n in zip(batch.column("lang").to_pylist(), part.counts.tolist(), strict=True):
                totals[lang] += n
            used, first, width = np.arange(len(part.hashes)), np.flatnonzero(part.joined), 2
        else:
            good = part.joined.copy()
            for bit in _bits(part.pairs()):
                good &= (frequent[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
            first, width = np.flatnonzero(good[1:] & good[:-1]), 3
            used = np.unique(np.concatenate([first, first + 1, first + 2]))
        if not len(used):
            continue
        number = np.zeros(len(part.hashes), np.uint64)
        number[used] = words.numbers(part.hashes[used], part.data, part.starts[used], part.ends[used],
                                     part.langs.take(pa.array(used)))
        keys = np.zeros(len(first), np.uint64)
        for w in range(width):
            keys |= number[first + w] << np.uint64(WORD_BITS * (WORDS - 1 - w))
        if frequent is None:
            keys = np.concatenate([keys, number << np.uint64(WORD_BITS * (WORDS - 1))])
        trie.add(*np.unique(keys, return_counts=True))
        if words.full:
            yield from words.phrases(trie.runs())
            words, trie = Vocabulary(), Node(0, TABLE)
        elif trie.size > ROOM:
            yield from words.phrases(trie.spill(ROOM // 2))
    yield from words.phrases(trie.runs())
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([""] * len(totals)),
                                          pa.array(list(totals.values()), pa.int64())], ["lang", "phrase", "n"])


def _merged(runs: DataFrame, least: int) -> DataFrame:
    """Phrases that occur at least ``least`` times in all runs together."""
    # Runs repeat few phrases, so they are not added up before they are dealt out.
    return runs.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """The filter of these pairs, as words of 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            part = Slice(batch)
            bits = np.concatenate(_bits(part.pairs()[part.joined]))
            yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(6)).astype(np.int64)), pa.array(
                (np.uint64(1) << (bits & np.uint64(63))).view(np.int64))], ["word", "bits"])

    held = _marked(pairs.select("lang", F.col("phrase").alias("text"))).mapInArrow(run, "word long, bits long").groupBy(
        "word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[held.column("word").to_numpy()] = held.column("bits").to_numpy().view(np.uint64)
    return out


def _marked(texts: DataFrame) -> DataFrame:
    return texts.select("text", "lang", F.xxhash64("lang").alias("mark"))


def count_phrases(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of one to three words that occur ``least`` times or more.

    The empty phrase has the number of words of its language.
    """
    folder = new_run_dir(documents.sparkSession, "phrases")
    texts = _marked(documents.select(F.col("text").cast("string").alias("text"),
                                     F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang")))
    short = materialise(_merged(texts.mapInArrow(lambda b: _count(b, None), _COUNTS), least), f"{folder}/short")
    frequent = _frequent_pairs(short.filter(F.col("phrase").contains(" ")))
    long = materialise(_merged(texts.mapInArrow(lambda b: _count(b, frequent), _COUNTS), least), f"{folder}/long")
    return short.unionByName(long)


def find_collocations(documents: DataFrame, least: int = LEAST, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how their words stick together.

    Texts are split into pieces at line ends and ``.,;:!?`` and these at blanks and tabs; A-Z
    become lower-case. With ``a`` occurrences of a phrase and ``l`` and ``r`` of its two parts, the score is a * a / (l * r) in
    millionths, rounded down, for the cut with the lowest one. Phrases with fewer than ``least``
    occurrences are left out, as are those of which a longer one covers ``covered`` percent or more.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``; ties go to the more frequent, then the first by its bytes.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored. A null text is empty,
    a null language is ``und``. Repeated rows each count; an empty table gives an empty result.
    """
    folder = new_run_dir(documents.sparkSession, "collocations")
    counts = count_phrases(documents, least)
    words = F.split("phrase", " ")
    phrases = counts.filter(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("1000000BD * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    scored = materialise(cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")), f"{folder}/scored")
    longer = phrases.filter(F.size("words") == WORDS).select("lang", "a", F.explode(F.array(
        *[F.array_join(F.slice("words", start, WORDS - 1), " ") for start in (1, 2)])).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # Ranks within parts of a language leave few rows for the rank within all of it.
    part = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))
    first = kept.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    totals = counts.filter("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                              "n", "cut.score")
