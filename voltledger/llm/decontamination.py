"""Finds and removes passages of evaluation benchmarks in training documents.

Every task builds an FM-index over its shard of the documents and searches it backwards
for all benchmark phrases at once. Only words that benchmarks use can take part in an
occurrence, so the index holds just the runs of such words that are long enough for the
shortest phrase. The benchmark travels to the tasks in blocks of bounded size, one pass
over the documents for each; the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from voltledger.llm.fm_index import FmIndex
from voltledger.llm.words import slices, split_words, spread, text_buffer

WINDOW = 10  # words of a phrase
BLOCK_BYTES = 8 << 20  # benchmark text sent to the tasks at once


@dataclass
class Phrases:
    """Distinct phrases of a benchmark block as rows of vocabulary numbers, and the items that hold each."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    owners: list[list]


def phrases_of(ids: list, texts: list[str | None], window: int) -> Phrases:
    """Every ``window`` consecutive words of each item; a shorter item is one phrase, an empty one none."""
    words = split_words(*text_buffer(pa.array(texts, pa.string())))
    vocabulary = np.unique(words.hashes)
    symbols = np.searchsorted(vocabulary, words.hashes) + 1
    owners: dict[bytes, list] = {}
    for item, first, last in zip(ids, words.first[:-1], words.first[1:], strict=True):
        size = min(window, last - first)
        for start in range(first, last - size + 1) if size else ():
            held = owners.setdefault(symbols[start:start + size].astype(np.int64).tobytes(), [])
            if item not in held:
                held.append(item)
    rows = [np.frombuffer(p, np.int64) for p in owners]
    matrix = np.zeros((len(rows), window), np.int64)
    for i, row in enumerate(rows):
        matrix[i, window - len(row):] = row
    return Phrases(vocabulary, matrix, np.array([len(r) for r in rows], np.int64), list(owners.values()))


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    ids, texts, size, made = [], [], 0, False
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
        if size > BLOCK_BYTES:
            yield phrases_of(ids, texts, window)
            ids, texts, size, made = [], [], 0, True
    if ids or not made:
        yield phrases_of(ids, texts, window)


def occurrences(hashes: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase number, first word) of every occurrence within one text of the shard."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(hashes) or not len(phrases.lengths):
        return nothing
    symbol = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[symbol] == hashes
    # Runs of known words within a text.
    begins, ends = known.copy(), known.copy()
    begins[1:] &= ~known[:-1]
    ends[:-1] &= ~known[1:]
    edge = first[:-1][first[:-1] < len(hashes)]
    begins[edge] = known[edge]
    edge = first[1:][first[1:] > 0] - 1
    ends[edge] = known[edge]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    long = lengths >= phrases.lengths.min()
    starts, lengths = starts[long], lengths[long]
    if not len(starts):
        return nothing
    place = spread(starts, lengths + 1)  # one more for the zero that ends the run
    closing = np.cumsum(lengths + 1) - 1
    text = symbol[np.minimum(place, len(hashes) - 1)] + 1
    text[closing] = 0
    index = FmIndex(text, len(phrases.vocabulary))
    low, high = index.search(phrases.symbols, phrases.lengths)
    count = high - low
    return np.repeat(np.arange(len(count)), count), place[index.locate(spread(low, count))]


def _merged(covered: np.ndarray) -> list[dict[str, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edge[::2], edge[1::2], strict=True)]


def _scan(batches: Iterator[pa.RecordBatch], phrases: Phrases, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, at = text_buffer(batch.column("text"))
        words = split_words(data, at)
        which, where = occurrences(words.hashes, words.first, phrases)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, where, 1)
        np.add.at(change, where + phrases.lengths[which], -1)
        covered = np.cumsum(change)[:-1] > 0
        doc = np.searchsorted(words.first, where, "right") - 1
        items = {i: set() for i in np.unique(doc)}
        for d, p in set(zip(doc.tolist(), which.tolist(), strict=True)):
            items[d].update(phrases.owners[p])
        earlier_spans, earlier_items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
        for d, held in items.items():
            first, last = words.first[d], words.first[d + 1]
            hit = covered[first:last]
            for s in earlier_spans[d]:
                hit[s["start"]:s["end"]] = True
            earlier_spans[d] = _merged(hit)
            earlier_items[d] = sorted(held.union(earlier_items[d]), key=lambda x: (x is None, x))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text"), pa.array(words.counts, pa.int64()), pa.array(earlier_spans, schema.field("spans").type),
            pa.array(earlier_items, schema.field("items").type)], schema=schema)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            cut: bool = False) -> DataFrame:
    """Each document with the word ranges that benchmark phrases cover and the items they belong to.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id``, ``text``, ``n_words``,
    ``spans`` (merged word ranges, end exclusive) and ``items``, one row for each input
    row, repeated rows and rows without an id included. A null text has no words and
    matches nothing, as does a null or wordless item; without benchmark rows nothing
    matches. With ``cut``, only ``doc_id`` and ``text`` are returned, a space in place of
    each passage.
    """
    found = documents.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:long,end:long>>").alias("spans"),
        F.array().cast(ArrayType(benchmark.schema["item_id"].dataType)).alias("items"))
    schema = found.schema
    arrow = _arrow_schema(found)
    texts = found.select("doc_id", "text")
    arrow_texts, blocks = _arrow_schema(texts), _blocks(benchmark, window)
    phrases = next(blocks)
    for following in blocks:
        found = found.mapInArrow(lambda batches, p=phrases: _scan(batches, p, arrow), schema)
        phrases = following
    if cut:
        return found.mapInArrow(lambda batches: _cut(_scan(batches, phrases, arrow), arrow_texts), texts.schema)
    return found.mapInArrow(lambda batches: _scan(batches, phrases, arrow), schema)


def _cut(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts, spans = batch.column("text").to_pylist(), batch.column("spans").to_pylist()
        data, at = text_buffer(batch.column("text"))
        words = split_words(data, at)
        for d in (d for d, s in enumerate(spans) if s):
            kept, done = [], at[d]
            for span in spans[d]:
                kept.append(data[done:words.starts[words.first[d] + span["start"]]].tobytes())
                done = words.ends[words.first[d] + span["end"] - 1]
            texts[d] = b" ".join([*kept, data[done:at[d + 1]].tobytes()]).decode()
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, schema.field("text").type)],
                                         schema=schema)


def cut_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``text`` of every document, a space in place of each passage found."""
    return find_benchmark_passages(documents, benchmark, window, cut=True)


def _arrow_schema(df: DataFrame) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.schema)
