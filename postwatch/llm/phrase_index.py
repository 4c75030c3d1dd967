"""A full-text index over a sequence of word numbers.

The index holds the Burrows-Wheeler transform of the sequence as a wavelet
matrix, which answers how often a word occurs before any row.  Backward
search narrows all phrases at once, word by word from their last; each
occurrence is then placed by walking back to the next sampled position.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 8  # every such position of the sequence is stored


def suffix_order(seq: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling compared lengths."""
    n, width = len(seq), 1
    rank = np.unique(seq, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.concatenate(([0], np.diff(key[order]) != 0)))
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class PhraseIndex:
    """Index over ``seq``, whose entries are at least 1."""

    def __init__(self, seq: np.ndarray):
        seq = np.append(seq, 0)  # an end below all words keeps rows in the order of their suffixes
        self.n = len(seq)
        order = suffix_order(seq)
        self.last = seq[order - 1]
        self.bits = range(int(seq.max()).bit_length() - 1, -1, -1)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(seq))))
        self.ones, column = [], self.last
        for bit in self.bits:
            one = (column >> bit & 1).astype(bool)
            self.ones.append(np.concatenate(([0], np.cumsum(one))))
            column = np.concatenate((column[~one], column[one]))
        self.sampled = np.where(order % SAMPLED == 0, order, -1)

    def rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each word stands in the transform before each row."""
        first = np.zeros_like(row)
        for bit, ones in zip(self.bits, self.ones):
            one, zeros = (word >> bit & 1).astype(bool), self.n - ones[-1]
            row = np.where(one, zeros + ones[row], row - ones[row])
            first = np.where(one, zeros + ones[first], first - ones[first])
        return row - first

    def rows(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of one length, the range of rows that begin with each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for word in phrases.T[::-1]:
            known = word < len(self.before) - 1
            word = np.where(known, word, 0)
            low = np.where(known, self.before[word] + self.rank(word, low), 0)
            high = np.where(known, self.before[word] + self.rank(word, high), 0)
        return low, np.maximum(low, high)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences, as numbers of the phrase and positions in the sequence."""
        low, high = self.rows(phrases)
        count = high - low
        which = np.repeat(np.arange(len(phrases)), count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        place, steps = self.sampled[row], 0
        found = np.where(place >= 0, place, 0)
        walking = np.flatnonzero(place < 0)
        row = row[walking]
        while len(walking):
            steps += 1
            row = self.before[self.last[row]] + self.rank(self.last[row], row)
            place = self.sampled[row]
            found[walking[place >= 0]] = place[place >= 0] + steps
            walking, row = walking[place < 0], row[place < 0]
        return which, found
