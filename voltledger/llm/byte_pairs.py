"""Byte-level BPE encoding and decoding of whole texts.

The distinct pieces of a batch are encoded together: pieces of similar length form the
rows of a padded matrix, and in each round every row merges its leftmost pair of lowest
rank, looked up in a hash table of all mergeable pairs. Finished rows leave the matrix.
Pieces too long for a matrix are merged with a heap, in the same order.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltledger.llm.words import slices, spread, text_buffer

# How texts are split before merging, as the vocabulary's authors publish it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDTHS = (2, 4, 6, 8, 12, 16, 24, 32, 64)  # columns of the matrices; longer pieces use the heap
MEMO_PIECES = 200_000  # encoded pieces a task remembers before it starts afresh
NO_PAIR = np.int32(2**31 - 1)
_SLOT_BITS = 21


def ranks_path(folder: str | None = None) -> str:
    """The rank file of the 50k vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The byte string of every token, in the order of their ids."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (max(int(rank) for _, rank in pairs) + 1)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tuple(tokens)


class PairTable:
    """Hash table from a pair of neighbouring ids to the id that replaces them (which is its rank)."""

    def __init__(self, keys: np.ndarray, ids: np.ndarray):
        self.keys = np.full(1 << _SLOT_BITS, -1, np.int64)
        self.ids = np.full(1 << _SLOT_BITS, NO_PAIR, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            _, one = np.unique(slot, return_index=True)
            taken = np.zeros(len(keys), bool)
            taken[one] = True
            taken &= free
            self.keys[slot[taken]], self.ids[slot[taken]] = keys[taken], ids[taken]
            keys, ids, slot = keys[~taken], ids[~taken], (slot[~taken] + 1) & (len(self.keys) - 1)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) | right
        slot = self._slot(keys)
        held = self.keys[slot]
        out = np.where(held == keys, self.ids[slot], NO_PAIR)
        missed = np.flatnonzero((held != keys) & (held != -1))
        while len(missed):
            slot[missed] = (slot[missed] + 1) & (len(self.keys) - 1)
            held = self.keys[slot[missed]]
            hit = held == keys[missed]
            out[missed[hit]] = self.ids[slot[missed[hit]]]
            missed = missed[~hit & (held != -1)]
        return out


class Encoder:
    """Encodes pieces of text; remembers the pieces it has met."""

    def __init__(self, tokens: tuple[bytes, ...]):
        ids = {token: i for i, token in enumerate(tokens) if token}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ids[t[:k]] << 32 | ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t))
                 if t[:k] in ids and t[k:] in ids]
        self.table = PairTable(*np.array(pairs, np.int64).reshape(-1, 2).T)
        self.pairs = dict(pairs)
        self.forget()

    def forget(self) -> None:
        self.memo = _Numbering()
        self.flat, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        if len(self.memo) > MEMO_PIECES:
            self.forget()
        number = np.fromiter(map(self.memo.__getitem__, pieces), np.int64, len(pieces))
        if self.memo.new:
            flat, lengths = self._merge([p.encode() for p in self.memo.new])
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.flat = np.concatenate([self.flat, flat])
            self.memo.new.clear()
        lengths = self.lengths[number]
        return self.flat[spread(self.starts[number], lengths)], lengths

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        at = np.cumsum(sizes) - sizes
        flat = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        lengths = sizes.copy()
        narrower = 1
        for width in WIDTHS:
            rows = np.flatnonzero((sizes > narrower) & (sizes <= width))
            narrower = width
            if len(rows):
                column = np.arange(width)
                inside = column < sizes[rows, None]
                matrix = np.where(inside, flat[np.minimum(at[rows, None] + column, len(flat) - 1)], -1)
                merged, lengths[rows] = self._merge_rows(matrix, sizes[rows])
                kept = column < lengths[rows, None]
                flat[(at[rows, None] + column)[kept]] = merged[kept]
        for row in np.flatnonzero(sizes > WIDTHS[-1]):
            merged = self.merge_long(flat[at[row]:at[row] + sizes[row]])
            flat[at[row]:at[row] + len(merged)] = merged
            lengths[row] = len(merged)
        return flat[spread(at, lengths)], lengths

    def _merge_rows(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges every row to the end; ids beyond a row's length mean nothing."""
        done, lengths = ids.copy(), lengths.copy()
        rows, count, width = np.arange(len(ids)), lengths.copy(), ids.shape[1]
        column = np.arange(width - 1)
        ranks = np.full((len(ids), width - 1), NO_PAIR, np.int32)
        real = column < (count - 1)[:, None]
        ranks[real] = self.table.look_up(ids[:, :-1][real], ids[:, 1:][real])
        while len(rows):
            place = ranks.argmin(axis=1)  # the leftmost of the lowest
            best = ranks[np.arange(len(rows)), place]
            live = best != NO_PAIR
            if not live.all():
                over = ~live
                done[rows[over]], lengths[rows[over]] = ids[over], count[over]
                rows, ids, count, ranks = rows[live], ids[live], count[live], ranks[live]
                place, best = place[live], best[live]
                if not len(rows):
                    break
            each = np.arange(len(rows))
            ids[each, place] = best
            after = column > place[:, None]
            ids[:, 1:-1] = np.where(after[:, :-1] | (column[:-1] == place[:, None]), ids[:, 2:], ids[:, 1:-1])
            ranks[:, :-1] = np.where(column[:-1] >= place[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_PAIR
            count = count - 1
            for left in (place - 1, place):  # the pairs that the merged id is part of
                some = np.flatnonzero((left >= 0) & (left + 1 < count))
                ranks[some, left[some]] = self.table.look_up(ids[some, left[some]], ids[some, left[some] + 1])
            ends = np.flatnonzero(place + 1 >= count)
            ranks[ends, np.minimum(place[ends], width - 2)] = NO_PAIR
        return done, lengths

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The same merges for one long piece, with a heap of (rank, position) over a linked list."""
        ids, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = self.pairs
        heap = [(r, i) for i in range(n - 1) if (r := pairs.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or pairs.get(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                if (r := pairs.get(rank << 32 | ids[j])) is not None:
                    heapq.heappush(heap, (r, i))
            if (j := before[i]) >= 0 and (r := pairs.get(ids[j] << 32 | rank)) is not None:
                heapq.heappush(heap, (r, j))
        return np.array([i for i in ids if i >= 0], np.int32)


class _Numbering(dict):
    """Numbers pieces in the order they are first asked for, and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


def _encode(batches: Iterator[pa.RecordBatch], tokens: tuple[bytes, ...], pattern: str) -> Iterator[pa.RecordBatch]:
    encoder, split = Encoder(tokens), regex.compile(pattern).findall
    for batch in slices(batches):
        pieces: list[str] = []
        ends = []
        for text in batch.column("text").to_pylist():
            if text:
                pieces += split(text)
            ends.append(len(pieces))
        ids, lengths = encoder.encode(pieces)
        at = np.concatenate([[0], np.cumsum(lengths)])[np.array([0, *ends])] * 4
        raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [
            None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), raw.cast(pa.binary())], ["doc_id", "ids"])


def encode_texts(documents: DataFrame, ranks_file: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and the token ids of each text, as little-endian unsigned 32-bit integers in ``ids``.

    One row for each input row, repeated rows and rows without an id included; columns
    other than ``doc_id`` and ``text`` are ignored. A null or empty text has no tokens.
    Strings that look like special tokens are ordinary text.
    """
    tokens = read_ranks(ranks_file or ranks_path())
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _encode(batches, tokens, pattern), f"doc_id {kind}, ids binary")


def _decode(batches: Iterator[pa.RecordBatch], tokens: tuple[bytes, ...]) -> Iterator[pa.RecordBatch]:
    sizes = np.array([len(t) for t in tokens], np.int64)
    starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)
    for batch in slices(batches, "ids"):
        data, at = text_buffer(batch.column("ids"))
        ids = np.frombuffer(data.tobytes(), "<u4")
        lengths = sizes[ids]
        text = flat[spread(starts[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[at // 4]
        raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows,
                                               [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), raw.cast(pa.binary())],
                                         ["doc_id", "ids", "decoded"])


def decode_ids(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for; null ids decode to nothing."""
    tokens = read_ranks(ranks_file or ranks_path())
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decode(batches, tokens), f"doc_id {kind}, ids binary, decoded binary")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded bytes of each row of :func:`decode_ids`."""
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
