"""Vectorised word hashing over Arrow batches of texts.

A word is a run of ASCII letters and digits and of any characters beyond ASCII, with
A-Z lower-cased. Words are told apart by 64-bit hashes computed for a whole batch at
once, so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts handled at once; one longer text forms its own slice
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _word_bytes() -> np.ndarray:
    """Byte -> its lower-case form inside a word, 0 outside."""
    table = np.zeros(256, np.uint8)
    for first, last, shift in ((0x30, 0x39, 0), (0x41, 0x5A, 32), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
        table[first:last + 1] = np.arange(first, last + 1) + shift
    return table


WORD_BYTES = _word_bytes()
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= SLICE_BYTES + 1:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (UTF-8) or binary values and where each begins (one more entry than texts); null is empty."""
    texts = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or a single longer one."""
    for batch in batches:
        _, at = text_buffer(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """The words of a batch in order: hashes, byte ranges, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """All words of the texts in ``data``, of bytes that ``word_bytes`` maps to other than 0; a word never spans two texts."""
    low = word_bytes[data]
    inside = low != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = at[:-1][at[:-1] < len(data)]
    begins[edges] = inside[edges]
    edges = at[1:][at[1:] > 0] - 1
    stops[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(low * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data))[starts]
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, at))


def prefix_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One hash for every beginning of every word, the last one including the word's end.

    Also where each word begins among them, and the first word of each text.
    """
    low = WORD_BYTES[data]
    inside = low != 0
    begins, ends = inside.copy(), np.zeros(len(data), bool)
    begins[1:] &= ~inside[:-1]
    ends[1:] = inside[:-1] & ~inside[1:]
    edges = at[:-1][at[:-1] < len(data)]
    begins[edges], ends[edges] = inside[edges], False
    kept = np.flatnonzero(inside | ends)
    begins = begins[kept]
    words, word = np.flatnonzero(begins), np.cumsum(begins) - 1
    sums = np.zeros(len(kept) + 1, np.uint64)
    np.cumsum(np.maximum(low[kept], 1) * _powers_of(_BASE, len(kept)), out=sums[1:])
    hashes = (sums[1:] - sums[words][word]) * _powers_of(_BASE_INVERSE, len(kept))[words][word]
    return hashes, words, np.searchsorted(kept[words], at)


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each ``width`` consecutive values; empty if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + hashes[i:i + n]
    return mix(out)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges [start, start + length), one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
