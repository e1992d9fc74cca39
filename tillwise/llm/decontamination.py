"""Find and cut benchmark passages in training documents.

Each shard of documents gets a full-text index of its words, which every
benchmark phrase is looked up in. Occurrences merge into spans that can be cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillwise.config import materialize
from tillwise.llm import flat_text as ft
from tillwise.llm.phrase_index import PhraseIndex

#: Words are runs of digits, letters a-z and characters beyond ASCII.
NOT_WORD_BYTES = (*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))


def _words(data: np.ndarray, offsets: np.ndarray):
    """Start, end and hash of each lower-cased word, and the words before each text."""
    lower = ft.lower_ascii()
    starts, ends, bounds = ft.word_ranges(data, offsets, ft.word_table(NOT_WORD_BYTES)[lower])
    return starts, ends, ft.range_hashes(ft.prefix_sums(data, ft.byte_codes(lower)), starts, ends), bounds


class Phrases:
    """The windows of a block of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = pa.array([text for _, text in items] or [""], pa.large_string())
        _, _, data, offsets = next(ft.slices(texts, 1 << 62))
        _, _, hashes, bounds = _words(data, offsets)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        numbers = numbers + 1
        rows, owners = [], []
        for i in range(len(items)):
            words = numbers[bounds[i]:bounds[i + 1]]
            if len(words) >= window:
                rows.append(np.lib.stride_tricks.sliding_window_view(words, window))
            elif len(words):
                rows.append(np.concatenate([np.zeros(window - len(words), np.int64), words])[None])
            else:
                continue
            owners += [i] * len(rows[-1])
        every = np.concatenate(rows) if rows else np.zeros((0, window), np.int64)
        self.rows, inverse = np.unique(every, axis=0, return_inverse=True)
        self.lengths = (self.rows > 0).sum(axis=1)
        self.shortest = int(self.lengths.min()) if len(self.rows) else 1
        # items of each phrase, as a flat list with offsets
        by_phrase = np.argsort(inverse.ravel(), kind="stable")
        self.owners = np.asarray(owners, np.int64)[by_phrase]
        self.owner_bounds = np.searchsorted(inverse.ravel()[by_phrase], np.arange(len(self.rows) + 1))
        self.names = [name for name, _ in items]


def _search(texts: pa.Array, phrases: Phrases):
    """Per text: number of words, hit word ranges, their byte ranges, and items."""
    counts, ranges, cuts, items = [], [], [], []
    for _, _, data, offsets in ft.slices(texts):
        starts, ends, hashes, bounds = _words(data, offsets)
        n_texts = len(offsets) - 1
        counts.append(np.diff(bounds))
        own_ranges, own_cuts, own_items = ([[] for _ in range(n_texts)] for _ in range(3))
        ranges += own_ranges
        cuts += own_cuts
        items += own_items
        if not len(hashes) or not len(phrases.rows):
            continue
        at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
        number = np.where(phrases.vocabulary[at] == hashes, at + 1, 0)
        # Runs of words that the benchmark uses, cut at text ends. Shorter runs
        # than the shortest phrase hold no occurrence and stay out of the index.
        text_of = np.repeat(np.arange(n_texts), np.diff(bounds))
        first = np.concatenate([[True], (text_of[1:] != text_of[:-1]) | (number[1:] == 0) | (number[:-1] == 0)])
        begin = np.flatnonzero(first)
        length = np.diff(np.append(begin, len(number)))
        keep = (number[begin] > 0) & (length >= phrases.shortest)
        begin, length = begin[keep], length[keep]
        if not len(begin):
            continue
        places = np.repeat(begin - np.cumsum(length + 1) + length + 1, length + 1) + np.arange((length + 1).sum())
        stops = np.cumsum(length + 1) - 1
        runs = number[np.minimum(places, len(number) - 1)]
        runs[stops] = 0
        which, position = PhraseIndex(runs, len(phrases.vocabulary)).search(phrases.rows, phrases.lengths)
        word = places[position]
        # merge overlapping and touching occurrences within a text
        hit = np.zeros(len(number) + 1, np.int64)
        np.add.at(hit, word, 1)
        np.add.at(hit, word + phrases.lengths[which], -1)
        covered = np.cumsum(hit[:-1]) > 0
        opens = np.flatnonzero(covered & np.concatenate([[True], ~covered[:-1] | (text_of[1:] != text_of[:-1])]))
        closes = np.flatnonzero(covered & np.concatenate([~covered[1:] | (text_of[1:] != text_of[:-1]), [True]]))
        for a, b in zip(opens, closes):
            i = text_of[a]
            own_ranges[i] += [int(a - bounds[i]), int(b + 1 - bounds[i])]
            own_cuts[i] += [int(starts[a] - offsets[i]), int(ends[b] - offsets[i])]
        for i, phrase in set(zip(text_of[word].tolist(), which.tolist())):
            own_items[i] += phrases.owners[phrases.owner_bounds[phrase]:phrases.owner_bounds[phrase + 1]].tolist()
    names = [sorted({phrases.names[k] for k in found}) for found in items]
    return [pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64)),
            pa.array(ranges, pa.list_(pa.int64())), pa.array(cuts, pa.list_(pa.int64())),
            pa.array(names, pa.list_(pa.string()))]


def _flat_ranges(ranges: list[int]) -> list[int]:
    """Sorted, merged [start, end, ...] of possibly overlapping ranges."""
    out: list[int] = []
    for a, b in sorted(zip(ranges[::2], ranges[1::2])):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", window: int = 10, block_words: int = 2_000_000) -> DataFrame:
    """Where benchmark text stands in each document.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter item. Returns ``row`` (the input row as a struct), ``n_words``,
    ``hits`` (merged word ranges as start, end, start, end, ...), ``cuts`` (the
    same as byte ranges of the UTF-8 text) and ``items`` (sorted distinct item
    ids as text). Null and empty texts have no words. Items without an id or
    without words match nothing. Documents need not have unique ids.

    The benchmark is looked up in blocks of about ``block_words`` words, so a
    task never holds more of it than that; each further block is a further pass.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("id"),
                             F.col(item_text_col).cast("string").alias("text")).dropna()
    n_words = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    blocks = 1 + int(n_words // block_words)
    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        phrases = Phrases([tuple(r) for r in rows], window)
        source, column = (docs, text_col) if result is None else (result.withColumn("__text", F.col(f"row.{text_col}")), "__text")
        found = ft.map_texts(source, column, lambda texts, phrases=phrases: _search(texts, phrases),
                             "n_words long, hits array<long>, cuts array<long>, items array<string>")
        if result is not None:
            merged = F.udf(lambda a, b: _flat_ranges(a + b), "array<long>")
            found = found.select("row.row", "n_words", merged("row.hits", "hits").alias("hits"),
                                 merged("row.cuts", "cuts").alias("cuts"),
                                 F.array_sort(F.array_union("row.items", "items")).alias("items"))
        result = found if block == blocks - 1 else materialize(found, "passages")
    return result


def passage_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Per document: words, words inside passages, and a digest of the items found."""
    hits = F.aggregate(F.transform("hits", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)),
                       F.lit(0).cast("long"), lambda total, x: total + x)
    return (find_passages(docs, benchmark, **options)
            .select(F.col(f"row.{id_col}").alias("doc_id"), "n_words", hits.alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text.

    A line break takes the place of a passage. Other texts stay as they are,
    null ones included.
    """
    def cut(batches):
        for batch in batches:
            texts = [data if len(at) == 0 else
                     b"\n".join(data[a:b] for a, b in zip([0, *at[1::2]], [*at[::2], len(data)]))
                     for data, at in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()).cast(pa.string())], ["row", "text"])

    found = find_passages(docs, benchmark, text_col, **options)
    texts = F.coalesce(F.col(f"row.{text_col}").cast("string"), F.lit("")).alias("text")
    done = found.select("row", texts, "cuts").mapInArrow(cut, f"row {found.schema['row'].dataType.simpleString()}, text string")
    return done.select(*[F.when(F.col(f"row.`{text_col}`").isNotNull(), F.col("text")).alias(c) if c == text_col
                         else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
