"""Counts of short phrases in a trie of word ids whose lower levels are hash tables.

A hash table holds all phrases under a range of prefixes. When it grows beyond its limit it
bursts: into two tables with half of the range's words each or, where one word is left,
into a node of its own over the next word. So common prefixes become short paths, rare ones share a
table, and every subtree can leave memory on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from voltledger.llm.words import mix

WORDS, WORD_BITS = 3, 21  # words of a phrase and bits of each in a key; absent words are 0
_ONE = (1 << WORD_BITS) - 1


class HashTable:
    """Whole numbers above 0, each with a value, in open addressing over arrays."""

    def __init__(self, room: int = 1024):
        self.keys, self.values, self.size = np.zeros(2 * room, np.uint64), np.zeros(2 * room, np.int64), 0

    def slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each of ``keys``, all different, lies, and which were put in just now."""
        if 2 * (self.size + len(keys)) > len(self.keys):
            self._grow(self.size + len(keys))
        last = np.uint64(len(self.keys) - 1)
        at, new = mix(keys) & last, np.zeros(len(keys), bool)
        left = np.arange(len(keys))
        while len(left):
            key, slot = keys[left], at[left]
            free = self.keys[slot] == 0
            self.keys[slot[free]] = key[free]  # of several keys for one slot, one stays
            settled = self.keys[slot] == key
            new[left[settled & free]] = True
            left = left[~settled]
            at[left] = (at[left] + np.uint64(1)) & last
        self.size += int(new.sum())
        return at, new

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        at, _ = self.slots(keys)
        self.values[at] += values

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        held = np.flatnonzero(self.keys)
        return self.keys[held], self.values[held]

    def _grow(self, size: int) -> None:
        keys, values = self.items()
        room = 1024
        while room < 2 * size:
            room *= 2
        self.__init__(room)
        self.add(keys, values)


class Node:
    """Children by ranges of the word at one depth: ``first`` holds the first word of each."""

    def __init__(self, depth: int, limit: int):
        self.depth, self.limit = depth, limit
        self.first, self.children = [0], [HashTable()]

    @property
    def size(self) -> int:
        return sum(child.size for child in self.children)

    def word(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(WORD_BITS * (WORDS - 1 - self.depth))) & np.uint64(_ONE)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Adds to the counts of sorted ``keys``, all different."""
        edges = np.append(np.searchsorted(self.word(keys), np.array(self.first, np.uint64)), len(keys))
        for n in reversed(np.flatnonzero(np.diff(edges)).tolist()):  # from the back, as bursting moves what follows
            self.children[n].add(keys[edges[n]:edges[n + 1]], values[edges[n]:edges[n + 1]])
            if isinstance(self.children[n], HashTable) and self.children[n].size > self.limit:
                self._burst(n)

    def _burst(self, n: int) -> None:
        keys, values = self.children[n].items()
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        words = self.word(keys)
        if words[0] != words[-1]:
            middle = words[len(words) // 2]
            middle = middle if middle != words[0] else words[np.searchsorted(words, middle, "right")]
            cut = int(np.searchsorted(words, middle))
            halves = [HashTable(), HashTable()]
            for half, part in zip(halves, (slice(0, cut), slice(cut, None)), strict=True):
                half.add(keys[part], values[part])
            self.children[n:n + 1] = halves
            self.first.insert(n + 1, int(middle))
        elif self.depth + 1 < WORDS:
            # A table for one word: the words beside it, if they come, are in the range too.
            node = Node(self.depth + 1, self.limit)
            word = int(words[0])
            tables = [node]
            if n + 1 == len(self.first) or self.first[n + 1] > word + 1:
                self.first.insert(n + 1, word + 1)
                tables.append(HashTable())
            if self.first[n] < word:
                self.first.insert(n + 1, word)
                tables.insert(0, HashTable())
            self.children[n:n + 1] = tables
            node.add(keys, values)

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The phrases of each table below, table by table."""
        for child in self.children:
            if isinstance(child, Node):
                yield from child.runs()
            elif child.size:
                yield child.items()

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Takes out whole subtrees, the largest first, until at most ``keep`` phrases are left."""
        size = self.size
        for n in sorted(range(len(self.children)), key=lambda n: -self.children[n].size):
            if size <= keep:
                return
            child = self.children[n]
            size -= child.size
            yield from child.runs() if isinstance(child, Node) else [child.items()]
            self.children[n] = HashTable()
