"""An FM-index over a sequence of word numbers: find all places of many phrases at once.

The index is the sequence's Burrows-Wheeler transform with ranks from a wavelet matrix, so a
phrase is searched from its last word to its first in one step per word, and sampled suffix
positions tell where its occurrences are. All phrases are searched together, in numpy.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Zeros separate; each differs from all others, in order."""
    n = len(sequence)
    separator = sequence == 0
    rank = np.where(separator, np.cumsum(separator) - 1, separator.sum() + sequence)
    order, step = np.argsort(rank, kind="stable"), 1
    while True:
        key = rank * (rank.max() + 2)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.append(False, key[order][1:] != key[order][:-1])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """``sequence``: word numbers from 1, with zeros between texts and at both ends."""

    def __init__(self, sequence: np.ndarray):
        order = suffix_order(sequence)
        self._last = sequence[order - 1]
        self._before = np.concatenate([[0], np.cumsum(np.bincount(sequence))])
        self._sampled = (order % SAMPLE_EVERY == 0) | (self._last == 0)
        self._position = order
        self._levels = []
        symbols = self._last
        for bit in reversed(range(max(1, int(sequence.max()).bit_length()))):
            ones = (symbols >> bit) & 1
            self._levels.append((bit, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each place."""
        begin = np.zeros_like(at)
        for bit, ones, zeros in self._levels:
            high = (symbol >> bit) & 1 == 1
            at = np.where(high, zeros + ones[at], at - ones[at])
            begin = np.where(high, zeros + ones[begin], begin - ones[begin])
        return at - begin

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence. ``phrases``: rows of words, padded with zeros."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self._last), np.int64)
        for k in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((lengths > k) & (low < high))
            word = phrases[live, k]
            known = word < len(self._before) - 1
            high[live[~known]] = 0
            live, word = live[known], word[known]
            low[live], high[live] = (self._before[word] + self._rank(word, x[live]) for x in (low, high))
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), counts)
        row = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        steps, moving = np.zeros(len(row), np.int64), np.flatnonzero(~self._sampled[row])
        while len(moving):
            word = self._last[row[moving]]
            row[moving] = self._before[word] + self._rank(word, row[moving])
            steps[moving] += 1
            moving = moving[~self._sampled[row[moving]]]
        return phrase, self._position[row] + steps
