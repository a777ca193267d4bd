"""Scores documents by masked pseudo-likelihood.

A small network sees the two words on either side of each word and predicts the hidden
one. A document's score is the sum of the log-probabilities of all its words. The most
frequent words are predicted one by one, the others in classes; within a class, a word is
as likely as its share of the corpus. The number of words predicted by themselves grows
with the corpus, and every word keeps its exact count in a stored table.

Documents that the model was fitted on are also compared with each other: wherever the
surroundings of a hidden word occur again in the corpus, the words that stood in them
outweigh the network, so repeated texts score higher than texts that occur once. For this,
every word travels once, in packed form, to the group that counts its surroundings.

Every task trains on its own documents from the same start, and Spark averages the
parameters, weighted by words; each round continues from the average of the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from voltledger.llm.words import mix, slices, split_words, text_buffer
from voltledger.session import new_run_dir
from voltledger.sources.sinks import materialise

CLASSES = 32  # of words that are not predicted by themselves
COMMON = 1024  # words whose share every task knows, for each one predicted by itself
UNSEEN = 0.5  # occurrences added to every word, and to all unseen ones of a class together
PLACES = 1 << 21  # words whose surroundings are counted in one group
REACH = (-2, -1, 1, 2)  # seen words, by distance
HIDDEN, BATCH, RATE, ROUNDS = 16, 4096, 0.1, 2


def own_words(total: int) -> int:
    """How many words are predicted by themselves in a corpus of ``total`` words."""
    return round(2 * total ** 0.25)


@dataclass
class Vocabulary:
    """Classes of words, and the log-probability of common words within their class."""

    words: np.ndarray  # sorted hashes of common words
    kinds: np.ndarray
    logs: np.ndarray
    own: int  # classes of a single word; the others follow
    masses: np.ndarray  # occurrences in each of the others
    total: int  # words in the corpus

    @property
    def size(self) -> int:
        return self.own + CLASSES

    def classes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's class, its log-probability within it, and whether that has to be looked up."""
        kinds, logs = (hashes % np.uint64(CLASSES)).astype(np.uint16) + np.uint16(self.own), np.zeros(len(hashes))
        if not len(self.words):
            return kinds, logs, np.ones(len(hashes), bool)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        common = self.words[place] == hashes
        return np.where(common, self.kinds[place], kinds), np.where(common, self.logs[place], logs), ~common


def neighbours(values: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """For each word, the values of the seen words; ``end`` stands for what lies outside its text."""
    gap = max(REACH)
    place = np.arange(len(values)) + gap * (np.searchsorted(first, np.arange(len(values)), "right"))
    padded = np.full(len(values) + gap * (len(first) + 1), end, values.dtype)
    padded[place] = values
    return np.stack([padded[place + step] for step in REACH])


def surroundings(hashes: np.ndarray, first: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the group of its surroundings, and a key: 40 bits of the surroundings, then 24 of the word in them."""
    around = np.zeros(len(hashes), np.uint64)
    for near in neighbours(hashes, first, 0):
        around = mix(around * np.uint64(0x9E3779B97F4A7C15) + near)
    both = mix(around * np.uint64(0x9E3779B97F4A7C15) + hashes)
    group = (around >> np.uint64(40)) % np.uint64(groups)
    return group.astype(np.min_scalar_type(groups)), around << np.uint64(24) | both >> np.uint64(40)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, n = np.unique(split_words(*text_buffer(batch.column("text"))).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def fit_vocabulary(words: DataFrame) -> Vocabulary:
    """Classes from the counts of all words; the driver receives the common ones, a fourth root of the corpus."""
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    own = own_words(total)
    top = words.orderBy(F.desc("n"), "word").limit(own * COMMON).toArrow()
    hashes, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    own = min(own, len(hashes))
    kind = F.pmod(F.col("word"), F.lit(CLASSES)).cast("int")
    masses = np.full(CLASSES, UNSEEN)
    for row in words.groupBy(kind.alias("kind")).agg((F.sum("n") + UNSEEN * F.count("*")).alias("mass")).collect():
        masses[row["kind"]] += row["mass"]
    kinds = (hashes % np.uint64(CLASSES)).astype(np.int64)
    np.subtract.at(masses, kinds[:own], n[:own] + UNSEEN)
    logs = np.log((n + UNSEEN) / masses[kinds])
    kinds += own
    kinds[:own], logs[:own] = np.arange(own), 0
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], kinds[order].astype(np.uint16), logs[order].astype(np.float32), own, masses, total)


def _shapes(classes: int) -> tuple[tuple[int, ...], ...]:
    """Tables of the seen words, what is added to the hidden layer, and the weights of the classes, the last row constant."""
    return (len(REACH), classes + 1, HIDDEN), (HIDDEN,), (HIDDEN + 1, classes)


def start_parameters(classes: int) -> list[np.ndarray]:
    made = np.random.default_rng(5)
    net = [(made.normal(size=s) * (0.1 if len(s) > 1 else 0)).astype(np.float32) for s in _shapes(classes)]
    net[2][-1] = 0
    return net


def _forward(net: list[np.ndarray], seen: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hidden layer with a constant 1, a weight for every class (kept in ``room``), and their sum for each word."""
    hidden = np.ones((seen.shape[1], HIDDEN + 1), np.float32)
    hidden[:, :-1] = np.tanh(sum(table.take(s, axis=0) for table, s in zip(net[0], seen, strict=True)) + net[1])
    weights = np.matmul(hidden, net[2], out=room[:len(hidden)])
    if np.abs(net[2]).sum(axis=0).max() > 80:  # only then can the exponential overflow
        weights -= weights.max(axis=1, keepdims=True)
    np.exp(weights, out=weights)
    return hidden, weights, weights @ np.ones(weights.shape[1], np.float32)


def train(net: list[np.ndarray], sums: list[np.ndarray], kinds: np.ndarray, seen: np.ndarray) -> None:
    """One pass of Adagrad over the words, in place; ``sums`` holds the squared gradients so far."""
    room = np.empty((BATCH, net[2].shape[1]), np.float32)
    for at in range(0, len(kinds), BATCH):
        target, near = kinds[at:at + BATCH], seen[:, at:at + BATCH]
        hidden, wrong, total = _forward(net, near, room)
        wrong[np.arange(len(target)), target] -= total
        scale = (1 / (total * len(target)))[:, None]  # applied to the narrow matrices, not to all classes
        back = (wrong @ net[2][:-1].T) * scale * (1 - hidden[:, :-1] ** 2)
        tables = np.zeros_like(net[0])
        for table, s in zip(tables, near, strict=True):
            order = np.argsort(s, kind="stable")
            s = s[order]
            begin = np.flatnonzero(np.concatenate([[True], s[1:] != s[:-1]]))
            table[s[begin]] = np.add.reduceat(back[order], begin)
        for value, squares, slope in zip(net, sums, (tables, back.sum(axis=0), (hidden * scale).T @ wrong), strict=True):
            squares += slope * slope
            value -= RATE * slope / np.sqrt(squares + 1e-8)


def _train_part(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary,
                net: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    net, sums, words = [x.copy() for x in net], [np.zeros_like(x) for x in net], 0
    for batch in slices(batches):
        found = split_words(*text_buffer(batch.column("text")))
        kinds, _, _ = vocabulary.classes(found.hashes)
        train(net, sums, kinds, neighbours(kinds, found.first, vocabulary.size))
        words += len(kinds)
    if words:
        flat = np.concatenate([x.ravel() for x in net])
        yield pa.RecordBatch.from_arrays([pa.array([words]), pa.array([flat])], ["words", "net"])


@dataclass
class LanguageModel:
    """``counts`` holds every word (``word``, ``n``)."""

    vocabulary: Vocabulary
    net: list[np.ndarray]
    counts: DataFrame


def fit_language_model(documents: DataFrame, rounds: int = ROUNDS) -> LanguageModel:
    """Trains on the ``text`` of all documents, each in one of ``rounds`` rounds."""
    counts = materialise(documents.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                         new_run_dir(documents.sparkSession, "language-model"))
    vocabulary = fit_vocabulary(counts)
    net = start_parameters(vocabulary.size)
    turn = F.pmod(F.xxhash64("text"), F.lit(rounds))
    for number in range(rounds):
        parts = documents.select("text").filter(turn == number).mapInArrow(
            lambda b, n=net: _train_part(b, vocabulary, n), "words long, net array<float>")
        mean = (parts.select("words", F.posexplode("net").alias("place", "value")).groupBy("place")
                .agg((F.sum(F.col("value") * F.col("words")) / F.sum("words")).alias("value")).toArrow())
        if mean.num_rows:
            flat = np.zeros(mean.num_rows, np.float32)
            flat[mean.column("place").to_numpy()] = mean.column("value").to_numpy()
            shapes = _shapes(vocabulary.size)
            edges = np.cumsum([0, *(int(np.prod(s)) for s in shapes)])
            net = [flat[a:b].reshape(s) for a, b, s in zip(edges[:-1], edges[1:], shapes, strict=True)]
    return LanguageModel(vocabulary, net, counts)


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value for each range of ``values`` between two ``edges``."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(table: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column made by ``_packed``, and where those of each row begin."""
    data, at = text_buffer(table.column(name).combine_chunks())
    return data.view(kind), at // np.dtype(kind).itemsize


def _rows(schema: pa.Schema, **columns: pa.Array) -> pa.RecordBatch:
    """A batch with these columns, and nulls in all others."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema],
                                      schema=schema)


def _predict(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, net: list[np.ndarray], groups: int,
             schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each document's sum over the common words, and its rare ones in ``open``.

    With ``groups``, further rows hold all words of a slice of documents by the group of their
    surroundings: packed keys, log-probabilities (none for rare words), and places in the slice.
    """
    room = np.empty((BATCH, vocabulary.size), np.float32)
    for batch in slices(b.slice(at, 1 << 16) for b in batches for at in range(0, b.num_rows, 1 << 16)):
        found = split_words(*text_buffer(batch.column("text")))
        kinds, logs, rare = vocabulary.classes(found.hashes)
        seen = neighbours(kinds, found.first, vocabulary.size)
        for at in range(0, len(kinds), BATCH):
            target = kinds[at:at + BATCH]
            _, weights, total = _forward(net, seen[:, at:at + BATCH], room)
            logs[at:at + BATCH] += np.log(np.maximum(weights[np.arange(len(target)), target] / total, 1e-30))
        ask, keys = np.flatnonzero(rare), np.zeros(len(kinds), np.uint64)
        row = batch.column("row").to_numpy()
        if groups:
            group, keys = surroundings(found.hashes, found.first, groups)
            order = np.argsort(group, kind="stable")
            edges = np.searchsorted(group[order], np.arange(groups + 1))
            some = np.flatnonzero(np.diff(edges))
            edges = np.append(edges[some], len(order))
            document = np.repeat(np.arange(len(row), dtype=np.uint16), found.counts)
            yield _rows(schema, group=pa.array(some), start=pa.array(np.full(len(some), row[0])), keys=_packed(keys[order], edges),
                        logs=_packed(np.where(rare, np.nan, logs).astype(np.float32)[order], edges),
                        places=_packed(document[order], edges))
        sums = np.concatenate([[0.0], np.cumsum(np.where(rare, 0, logs))])[found.first]
        places = pa.StructArray.from_arrays([pa.array(found.hashes[ask].view(np.int64)), pa.array(keys[ask].view(np.int64)),
                                             pa.array(logs[ask])], ["word", "key", "log"])
        yield _rows(schema, group=pa.array(row % max(groups, 1)), row=batch.column("row"), doc_id=batch.column("doc_id"),
                    n_words=pa.array(found.counts), log=pa.array(np.diff(sums)),
                    open=pa.ListArray.from_arrays(np.searchsorted(ask, found.first).astype(np.int32), places))


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins, and its length."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    begin = np.flatnonzero(new)
    return begin, np.diff(np.append(begin, len(values)))


def _recall(table: pa.Table) -> pa.Table:
    """Counts the surroundings of one group, and adds up by document what they change in the log-probabilities.

    The network's guess counts as one occurrence, in place of the hidden word itself. Rare
    words, whose guess is not known yet, get their counts in ``memory``.
    """
    (keys, at), (logs, _), (places, _) = (
        _unpacked(table, name, kind) for name, kind in (("keys", np.uint64), ("logs", np.float32), ("places", np.uint16)))
    order = np.argsort(keys)
    ordered = keys[order]
    begin, n = _runs(ordered)
    first, kinds = _runs(ordered[begin] >> np.uint64(24))
    total = np.repeat(np.diff(np.append(begin[first], len(keys))), kinds)
    again = total > 1
    place = order[np.repeat(again, n)]
    begin, n, total = begin[again], n[again], total[again]
    log, change = logs[place].astype(float), np.zeros(len(keys))
    change[place] = np.nan_to_num(np.log((np.repeat(n, n) - 1 + np.exp(log)) / np.repeat(total, n)) - log)
    kept = np.flatnonzero(change)
    document, _ = _runs(np.searchsorted(at, kept, "right") << 16 | places[kept])
    sums = np.add.reduceat(change[kept], document) if len(kept) else change[kept]
    kept = kept[document]
    rare = np.isnan(logs[order[begin]])
    memory = pa.StructArray.from_arrays([pa.array(ordered[begin[rare]].view(np.int64)), pa.array(n[rare]), pa.array(total[rare])],
                                        ["key", "n", "total"])
    edges, ends = np.searchsorted(kept, at), np.full(table.num_rows + 1, len(memory), np.int32)
    ends[0] = 0
    return (table.drop_columns(["group", "keys", "logs", "places"])
            .append_column("places", _packed(places[kept], edges)).append_column("changes", _packed(sums.astype(np.float32), edges))
            .append_column("memory", pa.ListArray.from_arrays(ends, memory)))


def _add_up(table: pa.Table) -> pa.Table:
    """The changes of all groups to each document of one slice."""
    (places, _), (changes, _) = _unpacked(table, "places", np.uint16), _unpacked(table, "changes", np.float32)
    sums = np.bincount(places, changes)
    return pa.table({"row": np.arange(len(sums)) + table.column("start")[0].as_py(), "log": sums.astype(float)})


def score_likelihood(documents: DataFrame, model: LanguageModel, fitted: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (summed) and ``mean_log_likelihood`` of every document.

    Set ``fitted`` if the model was fitted on these very documents. All surroundings that occur
    in them more than once then count too, but for the hidden word itself; other documents are
    scored by the network alone. A null or wordless text has a sum of 0 and no mean. One row for
    each input row, repeated rows and rows without an id included; other columns are ignored.
    """
    vocabulary, net = model.vocabulary, model.net
    groups = 1 + vocabulary.total // PLACES if fitted else 0
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scored = StructType([StructField("doc_id", rows.schema["doc_id"].dataType), *StructType.fromDDL(
        "start long, row long, n_words long, log double, open array<struct<word:long,key:long,log:double>>").fields])
    schema = StructType([*scored.fields, *StructType.fromDDL("group int, keys binary, logs binary, places binary").fields])
    arrow = to_arrow_schema(schema)
    found = rows.mapInArrow(lambda b: _predict(b, vocabulary, net, groups, arrow), schema)
    if fitted:
        found = found.repartition(groups, "group").groupBy("group").applyInArrow(_recall, StructType([
            *scored.fields, *StructType.fromDDL("places binary, changes binary, memory array<struct<key:long,n:long,total:long>>").fields]))
    found = materialise(found, new_run_dir(documents.sparkSession, "likelihood"))
    rows = found.filter("row is not null").select("row", "doc_id", "n_words", "log", "open")
    mass = F.element_at(F.array(*map(F.lit, vocabulary.masses.tolist())), F.pmod("word", F.lit(CLASSES)).cast("int") + 1)
    known = (rows.select("row", F.inline("open")).join(model.counts, "word", "left")
             .select("row", "key", (F.col("log") + F.log((F.coalesce("n", F.lit(0)) + UNSEEN) / mass)).alias("log")))
    if fitted:
        recalled = F.log((F.col("n") - 1 + F.exp("log")) / F.col("total"))
        changes = (found.filter("row is null").select("start", "places", "changes").groupBy("start")
                   .applyInArrow(_add_up, "row long, log double"))
        known = (known.join(found.select(F.inline("memory")), "key", "left").select("row", F.coalesce(recalled, "log").alias("log"))
                 .unionByName(changes))
    looked_up = known.groupBy("row").agg(F.sum("log").alias("looked_up"))
    total = F.col("log") + F.coalesce("looked_up", F.lit(0.0))
    return (rows.drop("open").join(looked_up, "row", "left")
            .select("doc_id", "n_words", total.alias("log_likelihood"),
                    F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood")))
