"""Suffix arrays by induced sorting, and permuted common prefixes, with NumPy.

A suffix is S when it is smaller than the next one and L when it is larger. The
S suffixes that follow an L suffix are the leftmost smaller ones. Once those
are sorted, every other suffix follows from them in two linear sweeps over the
buckets of first bytes. The sweeps handle all entries of a bucket at a time.
"""

from __future__ import annotations

import numpy as np

from tillwise.llm.phrase_index import suffix_order


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next (the last one never is)."""
    n = len(text)
    change = np.zeros(n, dtype=np.int8)
    change[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    change[-1] = -1
    at = np.where(change != 0, np.arange(n), n)
    return change[np.minimum.accumulate(at[::-1])[::-1]] > 0


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The suffix array that the given order of leftmost smaller suffixes implies."""
    n = len(text)
    ends = np.cumsum(np.bincount(text, minlength=256))
    starts = ends - np.bincount(text, minlength=256)
    array = np.empty(n, dtype=np.int32)
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    seed_bounds = np.searchsorted(text[seeds], np.arange(257))

    def place(before, heads, step):
        """Append suffixes to their buckets in order; returns those by bucket."""
        keys = text[before]
        order = np.argsort(keys, kind="stable")
        keys, before = keys[order], before[order]
        counts = np.bincount(keys, minlength=256)
        rank = np.arange(len(keys)) - (np.cumsum(counts) - counts)[keys]
        array[heads[keys] + step * rank] = before
        heads += step * counts

    heads = starts.copy()
    place(np.array([n - 1]), heads, 1)
    for c in range(256):
        done = starts[c]
        while done < heads[c]:
            entries, done = array[done:heads[c]], heads[c]
            before = entries[entries > 0] - 1
            place(before[~small[before]], heads, 1)
        if seed_bounds[c] < seed_bounds[c + 1]:
            place(seeds[seed_bounds[c]:seed_bounds[c + 1]] - 1, heads, 1)
    tails = ends - 1
    for c in reversed(range(256)):
        done = ends[c] - 1
        while done > tails[c]:
            entries, done = array[tails[c] + 1:done + 1][::-1], tails[c]
            before = entries[entries > 0] - 1
            place(before[small[before]], tails, -1)
        entries = array[starts[c]:heads[c]][::-1]
        before = entries[entries > 0] - 1
        place(before[small[before]], tails, -1)
    return array


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array in sorted order."""
    if not len(text):
        return np.zeros(0, np.int32)
    small = smaller_than_next(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        # A first pass sorts the substrings between leftmost smaller suffixes;
        # equal ones get one name, and the text of names is sorted recursively.
        rough = _induce(text, small, leftmost)
        number = np.full(len(text), -1, dtype=np.int32)
        number[leftmost] = np.arange(len(leftmost))
        ranked = number[rough]
        ranked = ranked[ranked >= 0]
        lengths = np.diff(np.append(leftmost, len(text) - 1)) + 1
        new = np.concatenate([[True], ~_same_ranges(text, leftmost[ranked[1:]], leftmost[ranked[:-1]],
                                                    lengths[ranked[1:]], lengths[ranked[:-1]])])
        names = np.empty(len(leftmost), dtype=np.int64)
        names[ranked] = np.cumsum(new)
        leftmost = leftmost[suffix_order(names)]
    return _induce(text, small, leftmost)


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number (zeros past the end)."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray((len(text) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray, enough: np.ndarray | None = None) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``.

    Comparing stops once a prefix is long ``enough``.
    """
    n, words = len(text), _eight_bytes(text)
    out = np.zeros(len(a), dtype=np.int64)
    active = np.arange(len(a))
    while len(active):
        differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        low = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, (np.bitwise_count(low - np.uint64(1)) >> 3).astype(np.int64))
        out[active] += same
        on = (differ == 0) & (np.maximum(a, b) + 8 < n)
        if enough is not None:
            on &= out[active] < enough[active]
        active, a, b = active[on], a[on] + 8, b[on] + 8
    return out


def _same_ranges(text, a, b, length_a, length_b) -> np.ndarray:
    same = length_a == length_b
    at = np.flatnonzero(same)
    same[at] = _common(text, a[at].astype(np.int64), b[at].astype(np.int64), length_a[at]) >= length_a[at]
    return same


def common_prefixes(text: np.ndarray, array: np.ndarray) -> np.ndarray:
    """Per text position: common prefix with the suffix before it in the array.

    Only positions whose preceding bytes differ are compared. At the others the
    value is one less than at the position before. Values may count up to seven
    bytes past the end of the text.
    """
    before = np.empty(len(text), dtype=np.int64)
    before[array[1:]] = array[:-1]
    before[array[0]] = -1
    here = np.arange(len(text))
    fresh = (here == 0) | (before <= 0) | (text[here - 1] != text[np.maximum(before, 1) - 1])
    fresh[1:] |= before[:-1] < 0
    at = np.flatnonzero(fresh)
    values = np.zeros(len(text), dtype=np.int64)
    some = at[before[at] >= 0]
    values[some] = _common(text, some, before[some])
    source = np.maximum.accumulate(np.where(fresh, here, 0))
    return np.maximum(values[source] - (here - source), 0)
