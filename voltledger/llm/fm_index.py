"""An FM-index over a sequence of small integers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions sorted by their suffix; zeros end a run and differ from one another by position."""
    n = len(symbols)
    stops = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(stops)
    rank[stops] = np.arange(len(stops))
    order = np.argsort(rank, kind="stable")
    width = 1
    while True:
        key = rank[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
        # Only suffixes that still tie are sorted by what follows the compared width.
        tied = ~new
        tied[:-1] |= ~new[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            return order
        at = order[places]
        after = rank[np.minimum(at + width, n - 1)]
        by = np.lexsort((after, rank[at]))
        order[places] = at[by]
        # Ties whose continuations differ get their own ranks; the others keep a shared one.
        group, after = rank[order[places]], after[by]
        split = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        fresh = places[np.flatnonzero(split)[np.cumsum(split) - 1]]
        rank[order[places]] = fresh
        width *= 2


class FmIndex:
    """Counts and locates phrases in runs of symbols 1..``sigma``; 0 ends each run.

    The Burrows-Wheeler transform lies in a wavelet tree, one bit of the symbols to a
    level. Text positions are kept for every ``sample``-th symbol and each run's first;
    others are found by stepping back through the text.
    """

    def __init__(self, symbols: np.ndarray, sigma: int, sample: int = 8):
        order = suffix_order(symbols)
        before = np.where(order > 0, symbols[order - 1], 0)
        self.size = len(symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=sigma + 1))])
        self.zeros: list[np.ndarray] = []  # by level: how many zero bits lie before each place
        level = before
        self.bits = max(1, int(sigma).bit_length())
        for bit in range(self.bits - 1, -1, -1):
            one = (level >> bit) & 1
            self.zeros.append(np.concatenate([[0], np.cumsum(1 - one)]))
            level = np.concatenate([level[one == 0], level[one == 1]])
        kept = (order % sample == 0) | (before == 0)
        self.position = np.where(kept, order, -1)

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before ``place`` in the transform."""
        start = np.zeros_like(place)
        for level, zeros in enumerate(self.zeros):
            one = (symbol >> (self.bits - 1 - level)) & 1
            place = np.where(one == 1, zeros[-1] + place - zeros[place], zeros[place])
            start = np.where(one == 1, zeros[-1] + start - zeros[start], zeros[start])
        return place - start

    def step_back(self, place: np.ndarray) -> np.ndarray:
        """The places of the suffixes that are longer by one symbol."""
        at, start, symbol = place, np.zeros_like(place), np.zeros_like(place)
        for zeros in self.zeros:
            one = zeros[at + 1] == zeros[at]
            symbol = symbol * 2 + one
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
        return self.smaller[symbol] + at - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``phrases`` (right-aligned), the range of suffixes that begin with it."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        width = phrases.shape[1]
        for column in range(width - 1, -1, -1):
            live = np.flatnonzero((width - column <= lengths) & (low < high))
            if not len(live):
                break
            symbol = phrases[live, column]
            low[live] = self.smaller[symbol] + self.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, place: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes at ``place``."""
        found, steps = np.full(len(place), -1, np.int64), 0
        live = np.arange(len(place))
        while len(live):
            known = self.position[place]
            hit = known >= 0
            found[live[hit]] = known[hit] + steps
            live, place = live[~hit], place[~hit]
            place, steps = self.step_back(place), steps + 1
        return found
