"""A full-text index over the words of a shard of documents (an FM-index).

The words are integers above 0. Backward search finds the range of suffixes
that begin with a phrase by counting symbols in the transformed text with a
wavelet tree. Suffix positions are kept for one place in ``SAMPLE`` only; the
others are found by stepping back to the nearest kept one.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    Doubles the compared length each time and sorts only what is still tied.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    ordered = symbols[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    places, length = np.arange(n), 1
    while True:
        # places in the order whose suffix shares its rank with a neighbour
        ranks = rank[order[places]]
        same = ranks[1:] == ranks[:-1]
        tied = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        places = places[tied]
        if not len(places):
            return order
        suffixes, ranks = order[places], ranks[tied]
        after = rank[np.minimum(suffixes + length, n)]
        resort = np.argsort(ranks * (n + 1) + after + 1, kind="stable")
        suffixes, ranks, after = suffixes[resort], ranks[resort], after[resort]
        order[places] = suffixes
        new = np.concatenate([[True], (ranks[1:] != ranks[:-1]) | (after[1:] != after[:-1])])
        rank[suffixes] = np.maximum.accumulate(np.where(new, places, 0))
        length *= 2


class WaveletTree:
    """Counts how often a symbol stands before a position, one bit per level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            position = np.where(one, zeros + before[position], position - before[position])
        return position - start


class PhraseIndex:
    """``runs`` are the words of all texts with a 0 after each run of words."""

    def __init__(self, runs: np.ndarray, n_symbols: int):
        # each separator sorts as a symbol of its own, so that suffixes end there
        breaks = runs == 0
        unique = np.where(breaks, np.cumsum(breaks) - 1, runs + int(breaks.sum()))
        order = suffix_order(unique)
        self.last = runs[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(runs, minlength=n_symbols + 1))])
        self.tree = WaveletTree(self.last, max(int(n_symbols).bit_length(), 1))
        self.kept = (order % SAMPLE == 0) | (self.last == 0)
        self.kept_before = np.concatenate([[0], np.cumsum(self.kept)])
        self.positions = order[self.kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence.

        ``phrases`` has one phrase a row, its last word in the last column.
        """
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for step in range(phrases.shape[1]):
            ended = lengths[which] == step
            done.append((which[ended], low[ended], high[ended]))
            which, low, high = which[~ended], low[~ended], high[~ended]
            symbol = phrases[which, phrases.shape[1] - 1 - step]
            low = self.first[symbol] + self.tree.rank(symbol, low)
            high = self.first[symbol] + self.tree.rank(symbol, high)
            some = low < high
            which, low, high = which[some], low[some], high[some]
        done.append((which, low, high))
        which, low, high = (np.concatenate(x) for x in zip(*done))
        counts = high - low
        places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self._locate(places)

    def _locate(self, places: np.ndarray) -> np.ndarray:
        found, steps = np.zeros(len(places), np.int64), 0
        waiting = np.arange(len(places))
        while len(waiting):
            known = self.kept[places]
            found[waiting[known]] = self.positions[self.kept_before[places[known]]] + steps
            waiting, places = waiting[~known], places[~known]
            symbol = self.last[places]
            places = self.first[symbol] + self.tree.rank(symbol, places)
            steps += 1
        return found
