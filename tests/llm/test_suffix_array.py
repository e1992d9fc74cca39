"""Suffix arrays and common prefixes against plain sorting."""

import numpy as np
import pytest

from tillwise.llm.suffix_array import common_prefixes, suffix_array


@pytest.mark.parametrize("letters,size", [(1, 1), (1, 40), (2, 3), (2, 300), (3, 500), (26, 700), (256, 900)])
def test_matches_plain_sorting(letters, size):
    rng = np.random.default_rng(size)
    for _ in range(8):
        text = rng.integers(0, letters, size).astype(np.uint8)
        if size > 100:
            text[size // 2:size // 2 + 60] = text[:60]
        raw = text.tobytes()
        want = sorted(range(size), key=lambda i: raw[i:])
        array = suffix_array(text)
        assert array.tolist() == want
        prefixes = common_prefixes(text, array)
        for low, high in zip(want, want[1:]):
            common = next((k for k in range(size - max(low, high)) if raw[low + k] != raw[high + k]), size - max(low, high))
            assert common <= prefixes[high] <= common + 7
            assert prefixes[high] == common or max(low, high) + common == size
