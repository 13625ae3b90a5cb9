"""A full-text index of word numbers: backward search over the Burrows-Wheeler
transform, with ranks from a wavelet matrix and sampled suffix positions.

All searches run side by side, so each step is a few array operations for all
phrases at once.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling. ``text`` ends in 0; zeros are separators
    that all differ and sort by position, so no comparison runs past one."""
    separator = text == 0
    rank = np.where(separator, np.cumsum(separator) - 1, text + separator.sum()).astype(np.int64)
    step = 1
    while True:
        following = np.full(len(text), -1, np.int64)
        following[:-step] = rank[step:]
        key = rank * (rank.max() + 2) + following + 1
        order = np.argsort(key, kind="stable")
        new = np.empty(len(text), np.int64)
        new[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0) - 1
        if new[order[-1]] == len(text) - 1 or step * 2 >= len(text):
            return order
        rank, step = new, step * 2


class FMIndex:
    """Index of ``text``: numbers from 1 to ``most``, each run ended by a 0."""

    def __init__(self, text: np.ndarray, most: int, sample: int = 8):
        order = suffix_array(text)
        last = text[order - 1]
        self.first = np.searchsorted(np.sort(text), np.arange(most + 2))
        self.levels = []  # per bit, highest first: ones before each place, number of zeros
        for bit in reversed(range(max(1, int(most).bit_length()))):
            one = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(one)]), int((~one).sum())))
            last = np.concatenate([last[~one], last[one]])
        # Walks back from a place must not pass a separator: sample after each one.
        sampled = (order % sample == 0) | (text[order - 1] == 0)
        self.sampled, self.before = sampled, np.cumsum(sampled) - 1
        self.positions = order[sampled]

    def _rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place in the transform."""
        start = np.zeros_like(place)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit & 1).astype(bool)
            place = np.where(up, zeros + ones[place], place - ones[place])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return place - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that start with each phrase, as ranges. A phrase is
        a row of ``phrases``, of which the first ``lengths`` numbers count."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.sampled), np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[live, lengths[live] - back]
            low[live] = self.first[symbol] + self._rank(symbol, low[live])
            high[live] = self.first[symbol] + self._rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back to a sampled one and count."""
        rows, steps, found = rows.copy(), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        live = np.arange(len(rows))
        while len(live):
            there = self.sampled[rows[live]]
            done = live[there]
            found[done] = self.positions[self.before[rows[done]]] + steps[done]
            live = live[~there]
            place, start, symbol = rows[live], np.zeros(len(live), np.int64), np.zeros(len(live), np.int64)
            for bit, ones, zeros in self.levels:
                up = ones[place + 1] > ones[place]
                symbol |= up.astype(np.int64) << bit
                place = np.where(up, zeros + ones[place], place - ones[place])
                start = np.where(up, zeros + ones[start], start - ones[start])
            rows[live] = self.first[symbol] + place - start
            steps[live] += 1
        return found
