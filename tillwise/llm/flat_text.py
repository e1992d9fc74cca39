"""Vectorised byte and word helpers over the Arrow buffers of a text column.

A slice of documents is one flat byte array plus the offset at which each
document starts, so words and hashes are computed for many documents at once
without building Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Bytes that separate words: space and the ASCII controls tab to carriage return.
SPACE_BYTES = (0x20, *range(0x09, 0x0E))
#: Text bytes handled at a time; bounds the memory of a task.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def lower_ascii() -> np.ndarray:
    """Lookup table that lower-cases A-Z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (wraps around)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def byte_codes(table: np.ndarray) -> np.ndarray:
    """A 64-bit code for each byte, equal for bytes that ``table`` makes equal."""
    return mix(table.astype(np.uint64) + np.uint64(0x51ED270B))


def prefix_sums(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hashes`` hashes any byte range."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * _power("up", _BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range, equal for equal bytes wherever they stand."""
    shift = _power("down", _BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def slices(texts: pa.Array, most: int = SLICE_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of whole texts.

    A run holds about ``most`` bytes, or one text that is longer.
    """
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offset_buffer, data_buffer = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, side="right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_ranges(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text.

    ``is_word`` says for each byte value whether it belongs to a word. Words
    never cross texts.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    finishes[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def word_table(separators=SPACE_BYTES) -> np.ndarray:
    """``is_word`` for words that are runs of anything but ``separators``."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words, and the number of runs before each text.

    A text with fewer words, but not none, counts as one run.
    """
    counts = np.diff(bounds)
    factors = np.array([pow(int(_BASE), k, 1 << 64) for k in range(size)], dtype=np.uint64)
    total = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        total += words[k:k + len(total)] * factors[k]
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    run_bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(bounds[:-1] - run_bounds[:-1], runs) + np.arange(run_bounds[-1])
    short = np.flatnonzero((counts < size) & (counts > 0))
    out = total[np.minimum(first, len(total) - 1)] if len(total) else np.zeros(len(first), np.uint64)
    for i in short:
        whole = words[bounds[i]:bounds[i + 1]]
        out[run_bounds[i]] = (whole * factors[:len(whole)]).sum(dtype=np.uint64) ^ factors[len(whole)]
    return mix(out), run_bounds


def map_texts(docs: DataFrame, text_col: str, compute: Callable[[pa.Array], list], fields: str) -> DataFrame:
    """Add columns that ``compute`` derives from the texts of a batch.

    The result has the input row as the struct ``row``, so no column of the
    input can clash with the new ones, and the columns named in ``fields``.
    ``compute`` takes an Arrow array of texts (null texts are empty) and returns
    one array for each field.
    """
    names = [x.split()[0] for x in fields.split(", ")]

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *compute(batch.column(1))], ["row", *names])

    packed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, {fields}")
