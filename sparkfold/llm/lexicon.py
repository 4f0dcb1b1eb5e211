"""A minimal acyclic transducer that maps words to token ids.

Words share prefixes and suffixes: states with the same continuations are merged, so
frequent words take little room.  Each arc holds how many words sort before those that
take it, so a path adds up to the word's rank, which points to its ids.  All arrays lie
in one file of 64-bit integers that workers map into memory, and many words are looked
up at once, one byte position at a time.
"""

from __future__ import annotations

import numpy as np


class Lexicon:
    """Look up words in a compiled lexicon."""

    def __init__(self, data: np.ndarray):
        sizes, at, parts = data[:5], 5, []
        for size in sizes:
            parts.append(data[at : at + size])
            at += size
        self.arcs, self.targets, self.ranks, self.offsets, self.ids = parts

    @classmethod
    def open(cls, path: str) -> Lexicon:
        return cls(np.memmap(path, np.int64, "r"))

    def find(self, words: list[bytes]) -> np.ndarray:
        """Rank of each word, or -1 where the lexicon lacks it."""
        if not words or not len(self.arcs):
            return np.full(len(words), -1)
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(words), np.uint8)
        state, rank, alive = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.arange(len(words))
        found = np.full(len(words), -1)
        position = 0
        while len(alive):
            # A word's end is an arc of its own, numbered 0; letters are numbered from 1.
            ended = lengths[alive] == position
            letter = np.where(ended, 0, letters[np.minimum(starts[alive] + position, max(0, len(letters) - 1))].astype(np.int64) + 1)
            arc = state[alive] * 257 + letter
            at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            hit = self.arcs[at] == arc
            rank[alive[hit]] += self.ranks[at[hit]]
            state[alive[hit]] = self.targets[at[hit]]
            found[alive[hit & ended]] = rank[alive[hit & ended]]
            alive = alive[hit & ~ended]
            position += 1
        return found

    def packed_ids(self, rank: int) -> bytes:
        """The word's token ids as little-endian 32-bit integers."""
        return self.ids[self.offsets[rank] : self.offsets[rank + 1]].astype("<u4").tobytes()


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """Build the minimal automaton from words in sorted order, merging finished states bottom-up."""
    register: dict[tuple, int] = {}
    counts: list[int] = []
    arcs_of: list[tuple] = []

    def settle(node: dict) -> int:
        key = tuple(node.items())
        if key not in register:
            register[key] = len(arcs_of)
            arcs_of.append(key)
            counts.append(sum(counts[t] if letter else 1 for letter, t in key))
        return register[key]

    words = sorted(entries)
    path: list[dict] = [{}]
    previous = b""
    for word in [*words, None]:
        shared = 0
        if word is not None:
            while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
                shared += 1
        # States below the shared prefix get no more arcs.
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][previous[len(path) - 1] + 1] = settle(node)
        if word is None:
            break
        path.extend({} for _ in word[shared:])
        path[-1][0] = -1
        previous = word
    root = settle(path[0])
    number = {root: 0, **{s: s + 1 for s in range(len(arcs_of)) if s != root}}
    arcs, targets, ranks = [], [], []
    for state, key in enumerate(arcs_of):
        before = 0
        for letter, target in sorted(key):
            arcs.append(number[state] * 257 + letter)
            targets.append(number.get(target, -1))
            ranks.append(before)
            before += counts[target] if letter else 1
    order = np.argsort(np.array(arcs, np.int64))
    ids = [entries[w] for w in words]
    parts = [
        np.array(arcs, np.int64)[order],
        np.array(targets, np.int64)[order],
        np.array(ranks, np.int64)[order],
        np.cumsum([0, *map(len, ids)]),
        np.array([i for row in ids for i in row], np.int64),
    ]
    return np.concatenate([np.array([len(p) for p in parts], np.int64), *parts]).astype(np.int64)
