"""Near-copies of documents: pairs whose five-word shingles overlap by at least 0.8 (Jaccard).

Texts with equal shingles are collapsed first. Each remaining text gets a short MinHash
signature in every one of ``TREES`` bands; texts that agree in a whole band are candidates.
The length of the signatures follows from the threshold and the wanted recall.
Candidates are then compared by their whole shingle sets, in cells of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltledger.llm.groups import classes, compare_cells, into_cells
from voltledger.llm.words import mix, slices, split_words, spread, text_buffer
from voltledger.session import new_run_dir
from voltledger.sources.sinks import materialise

WORDS, THRESHOLD = 5, 0.8
TREES, DEPTH, RECALL = 24, 8, 0.9999
CELL_ROWS = 512
_TREE_BITS = 57  # a node's id holds its tree above these bits


def prefix_length(threshold: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix by which ``trees`` trees find a pair at ``threshold`` with at least ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def shingle_hashes(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin.

    A text of fewer words is one shingle; one without words has none.
    """
    words = split_words(*text_buffer(column))
    counts = words.counts
    take = np.minimum(counts, size)
    number = np.where(counts > 0, counts - take + 1, 0)
    at = spread(words.first[:-1], number)
    text = np.repeat(np.arange(len(counts)), number)
    hashes = np.zeros(len(at), np.uint64)
    for i in range(size):
        inside = i < take[text]
        word = words.hashes[np.minimum(at + i, max(len(words.hashes) - 1, 0))] if len(at) else hashes
        hashes = np.where(inside, hashes * np.uint64(0x9E3779B97F4A7C15) + word, hashes)
    hashes = mix(hashes)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(counts) + 1))


def forest_nodes(hashes: np.ndarray, first: np.ndarray, trees: int, length: int) -> np.ndarray:
    """A matrix of each text's node in every tree, at prefix ``length``; texts need a shingle."""
    seeds = np.random.default_rng(7).integers(0, 2**32, (trees, length, 2), np.uint32) | np.uint32(1)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    nodes = np.zeros((len(first) - 1, trees), np.uint64)
    for tree in range(trees):
        for by, flip in seeds[tree]:
            least = np.minimum.reduceat((low ^ flip) * by, first[:-1])
            nodes[:, tree] = mix(nodes[:, tree] * np.uint64(0x9E3779B97F4A7C15) + least + np.uint64(1))
    return (nodes >> np.uint64(64 - _TREE_BITS)) | (np.arange(trees, dtype=np.uint64) << np.uint64(_TREE_BITS))


def _prints(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """One value for each text, equal where the shingles are."""
    return pa.array([hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest()
                     for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())


def _sketch(batches: Iterator[pa.RecordBatch], size: int, trees: int, length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, first = shingle_hashes(batch.column("text"), size)
        some = np.flatnonzero(np.diff(first))
        nodes = np.zeros((batch.num_rows, trees), np.int64)
        if len(some):
            nodes[some] = forest_nodes(hashes, np.append(first[some], len(hashes)), trees, length).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), _prints(hashes, first), pa.array(np.diff(first), pa.int64()),
            pa.ListArray.from_arrays(np.arange(0, nodes.size + 1, trees, dtype=np.int32), nodes.ravel())],
            ["id", "print", "shingles", "nodes"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, first = shingle_hashes(batch.column("text"), size)
        raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [
            None, pa.py_buffer((first * 8).astype(np.int64)), pa.py_buffer(hashes)])
        yield pa.RecordBatch.from_arrays([_prints(hashes, first), raw.cast(pa.binary())], ["print", "hashes"])


def _compare(rows: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the two blocks of a cell that no earlier tree has brought together."""
    sets = [np.frombuffer(s, np.uint64) for s in rows.column("hashes").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    n = len(sets)
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    held = np.bincount(number)
    shared = held[number] > 1
    number, owner = (np.cumsum(held > 1) - 1)[number[shared]], owner[shared]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        a, b = np.searchsorted(number, (start, start + 4096))
        part = np.zeros((n, min(4096, int(number[-1]) + 1 - start)), np.float32)
        part[owner[a:b], number[a:b] - start] = 1
        common += part @ part.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    linked &= common / (sizes[:, None] + sizes[None, :] - common).astype(np.float64) >= threshold
    np.fill_diagonal(linked, False)
    left, right, block = (rows.column(c).to_numpy() for c in ("left", "right", "block"))
    if left[0] != right[0]:
        linked &= block[:, None] != block[None, :]
    nodes = np.array(rows.column("nodes").to_pylist())
    for tree in range(int(rows.column("bucket")[0].as_py()) >> _TREE_BITS):
        linked &= nodes[:, tree][:, None] != nodes[:, tree][None, :]
    return linked, rows.column("copies").to_numpy()


def find_near_copies(documents: DataFrame, threshold: float = THRESHOLD, words: int = WORDS,
                     recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    ``n_links`` counts the other documents whose shingles overlap by at least
    ``threshold``; ``class_id`` is the smallest id reachable over such links, the
    document's own included. ``documents`` needs ``doc_id`` (a whole number) and
    ``text``; other columns are ignored. Texts without words, null ones included, are
    copies of each other; a text of fewer than ``words`` words is one shingle. Repeated
    rows each count and are returned; different texts under one id link each on its own.
    Rows without an id link with nothing and have no
    class. An empty table gives an empty result.
    """
    spark, length = documents.sparkSession, prefix_length(threshold, recall)
    folder = new_run_dir(spark, "near-copies")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = materialise(
        texts.mapInArrow(lambda b: _sketch(b, words, TREES, length),
                         "id long, print binary, shingles long, nodes array<long>"), f"{folder}/sketches")
    copies = materialise(sketches.filter("id is not null").groupBy("print").agg(
        F.min("id").alias("doc"), F.count(F.lit(1)).alias("copies"), F.any_value("shingles").alias("shingles"),
        F.any_value("nodes").alias("nodes")).withColumn("id", F.xxhash64("print")), f"{folder}/copies")
    # From here on, ``id`` stands for a set of shingles, however many rows have it.
    nodes = copies.filter("shingles > 0").select("id", "doc", "copies", "nodes")
    placed = nodes.select("id", F.explode("nodes").alias("bucket"))
    # Nodes with the same members in several trees are compared once, in the first of them.
    shared = (placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"))
              .filter("n > 1").groupBy("n", "members").agg(F.min("bucket").alias("bucket")).drop("members"))
    cells = materialise(into_cells(placed.join(shared, "bucket"), CELL_ROWS), f"{folder}/cells")
    wanted = nodes.join(cells.select("id").distinct(), "id", "left_semi").select(F.col("doc").alias("id")).distinct()
    sets = (texts.join(wanted.hint("shuffle_hash"), "id", "left_semi")
            .mapInArrow(lambda b: _sets(b, words), "print binary, hashes binary")
            .groupBy(F.xxhash64("print").alias("id")).agg(F.any_value("hashes").alias("hashes")))
    described = sets.join(nodes.drop("doc"), "id")
    links = materialise(compare_cells(cells.join(described, "id"), lambda rows: _compare(rows, threshold)),
                        f"{folder}/links")
    rooted = materialise(
        copies.drop("nodes").join(classes(links, "near-copy-classes"), "id", "left").select(
            "print", "doc", F.coalesce("root", "id").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), f"{folder}/roots")
    # Stored, so that Spark can split the join where a class is very large.
    least = materialise(rooted.groupBy("root").agg(F.min("doc").alias("class_id")), f"{folder}/least")
    found = materialise(rooted.join(least, "root").select("print", "class_id", "n_links"), f"{folder}/classes")
    return (sketches.select("id", F.when(F.col("id").isNotNull(), F.col("print")).alias("print"))
            .join(found, "print", "left")
            .select(F.col("id").alias("doc_id"), "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links")))
