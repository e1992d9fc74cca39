"""The best documents for each query text by matched words.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower
case. Documents are read once. Each task turns its documents into blocks that
hold only the occurrences of words that some query uses. For a query, the
documents of a block are grouped by a bit mask of the query words they contain.
A mask has a highest possible score, so masks are scored from the highest bound
down until the documents found beat every bound left.

A word that occurs in ``df`` of the ``N`` documents with words weighs
``floor(1000 ln((2 N + 2) / (2 df + 1)))``. A document in which it stands ``tf``
times gains that weight times ``10^9 tf div (1000 tf + 12 m)`` for each
occurrence in the query, where ``m = 75 + 25 n N div L`` grows with its number
of words ``n`` over the mean ``L / N``.

Null and empty texts have no words: such documents are never found, such queries
find nothing. Texts are read whole; memory grows with the longest. Queries are
the distinct (id, text) rows. Equal scores rank by document id, a missing id
last. Only the named columns are used, so others may have any name.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tillwise.config import materialize
from tillwise.llm import flat_text as ft

#: Characters of query text handled in one pass over the documents; bounds what tasks receive.
QUERY_CHARS = 20_000_000
#: A block is closed at this many documents or occurrences of query words.
BLOCK_DOCS, BLOCK_ENTRIES = 20_000, 4_000_000
#: Documents scored at least before the next masks' bounds are looked at.
SCORED_AT_ONCE = 256
NO_ID = np.iinfo(np.int64).max

_IS_WORD = ft.word_table(b for b in range(128) if not chr(b).isalnum())
_CODES = ft.byte_codes(ft.lower_ascii())


def word_hashes(texts: pa.Array):
    """Slices of (first text, hash of each word, number of words before each text)."""
    for first, _, data, offsets in ft.slices(texts):
        starts, ends, bounds = ft.word_ranges(data, offsets, _IS_WORD)
        yield first, ft.range_hashes(ft.prefix_sums(data, _CODES), starts, ends), bounds


@dataclass
class Query:
    """Distinct words of a query as positions in the vocabulary, and how often each stands in it."""

    words: np.ndarray
    times: np.ndarray


def parse_queries(texts: list[str]) -> tuple[np.ndarray, list[Query]]:
    """Sorted hashes of all query words, and the queries over them."""
    counts = [Counter() for _ in texts]
    for first, hashes, bounds in word_hashes(pa.array(texts, pa.large_string())):
        for i in range(len(bounds) - 1):
            counts[first + i].update(hashes[bounds[i]:bounds[i + 1]].tolist())
    vocabulary = np.array(sorted(set().union(*counts)), dtype=np.uint64)
    return vocabulary, [Query(np.searchsorted(vocabulary, np.array(sorted(c), dtype=np.uint64)),
                              np.array([c[w] for w in sorted(c)], dtype=np.int64)) for c in counts]


def _blocks(vocabulary: np.ndarray):
    """Turn batches of (id, text) into blocks sorted by word."""

    def block(ids, lengths, docs, words, times):
        docs, words, times = (np.concatenate(x) for x in (docs, words, times))
        order = np.argsort(words, kind="stable")
        per_word = np.bincount(words, minlength=len(vocabulary))
        binary = [x.tobytes() for x in (np.concatenate(ids), np.concatenate(lengths), docs[order].astype(np.int32),
                                        times[order].astype(np.int32))]
        used = np.flatnonzero(per_word)
        lists = [pa.array([x.tolist()], pa.list_(pa.int32())) for x in (used, per_word[used])]
        n_words = sum(int(n.sum()) for n in lengths)
        n_docs = sum(int((n > 0).sum()) for n in lengths)
        return pa.RecordBatch.from_arrays([*(pa.array([b], pa.binary()) for b in binary), *lists, pa.array([n_docs], pa.int64()),
                                           pa.array([n_words], pa.int64())],
                                          ["ids", "lengths", "docs", "times", "words", "frequency", "n_docs", "n_words"])

    def run(batches):
        held, n_docs, n_entries = ([], [], [], [], []), 0, 0
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, hashes, bounds in word_hashes(batch.column(1)):
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hits = np.flatnonzero(vocabulary[at] == hashes)
                doc = np.searchsorted(bounds, hits, side="right") - 1
                entries, times = np.unique(doc * len(vocabulary) + at[hits], return_counts=True)
                new = (doc_ids[first:first + len(bounds) - 1], np.diff(bounds), entries // len(vocabulary) + n_docs,
                       entries % len(vocabulary), times)
                for part, rows in zip(held, new):
                    part.append(rows)
                n_docs, n_entries = n_docs + len(bounds) - 1, n_entries + len(entries)
                if n_docs >= BLOCK_DOCS or n_entries >= BLOCK_ENTRIES:
                    yield block(*held)
                    held, n_docs, n_entries = ([], [], [], [], []), 0, 0
        if n_docs:
            yield block(*held)

    return run


_BLOCK = "ids binary, lengths binary, docs binary, times binary, words array<int>, frequency array<int>, n_docs long, n_words long"


def _masks(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group documents by the words they hold: one document of each group, and the group of each.

    ``present`` has a row for each word; every 64 words make one number.
    """
    group = np.zeros(present.shape[1], dtype=np.int64)
    first = np.zeros(1, dtype=np.int64)
    for k in range(0, len(present), 64):
        bits = np.zeros(present.shape[1], dtype=np.uint64)
        for i, row in enumerate(present[k:k + 64]):
            bits |= row.astype(np.uint64) << np.uint64(i)
        _, part = np.unique(bits, return_inverse=True)
        _, first, group = np.unique(group * (part.max() + 1) + part, return_index=True, return_inverse=True)
    return first, group


def best_in_block(query: Query, weights: np.ndarray, postings, norms: np.ndarray, ids: np.ndarray, k: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best documents of a block for one query.

    ``postings(word)`` gives the documents that hold a word and how often.
    """
    found = [postings(w) for w in query.words]
    docs = np.unique(np.concatenate([d for d, _ in found])) if found else np.zeros(0, np.int64)
    if not len(docs):
        return docs, docs
    times = np.zeros((len(found), len(docs)), dtype=np.int64)
    for row, (d, t) in zip(times, found):
        row[np.searchsorted(docs, d)] = t
    value = weights[query.words] * query.times
    gains = 1_000_000_000 * times // (1000 * times + 12 * norms[docs])
    first, group = _masks(times > 0)
    bounds = (value * gains.max(axis=1)) @ (times[:, first] > 0)
    by_bound = np.argsort(-bounds, kind="stable")
    place = np.empty(len(first), dtype=np.int64)
    place[by_bound] = np.arange(len(first))
    members = np.argsort(place[group], kind="stable")
    ends = np.cumsum(np.bincount(place[group], minlength=len(first)))
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    done = 0
    while done < len(first):
        lo = ends[done - 1] if done else 0
        upto = min(int(np.searchsorted(ends, lo + SCORED_AT_ONCE)) + 1, len(first))
        some = members[lo:ends[upto - 1]]
        best = np.concatenate([best, value @ gains[:, some]])
        best_ids = np.concatenate([best_ids, ids[docs[some]]])
        top = np.lexsort((best_ids, -best))[:k]
        best, best_ids = best[top], best_ids[top]
        done = upto
        if len(best) == k and done < len(first) and best[-1] > bounds[by_bound[done]]:
            break
    keep = best > 0
    return best_ids[keep], best[keep]


def _searcher(queries: list[Query], weights: np.ndarray, n_docs: int, n_words: int, k: int):
    """Score every query against each block."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
                docs, times = np.frombuffer(row["docs"], np.int32), np.frombuffer(row["times"], np.int32)
                norms = 75 + 25 * lengths * n_docs // n_words
                ends = np.zeros(len(weights) + 1, dtype=np.int64)
                ends[np.array(row["words"], dtype=np.int64) + 1] = row["frequency"]
                ends = np.cumsum(ends)
                found = [best_in_block(q, weights, lambda w: (docs[ends[w]:ends[w + 1]], times[ends[w]:ends[w + 1]]), norms, ids, k)
                         for q in queries]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(len(queries)), [len(i) for i, _ in found]), pa.int64()),
                     pa.array(np.concatenate([i for i, _ in found]), pa.int64()),
                     pa.array(np.concatenate([s for _, s in found]), pa.int64())], ["query", "id", "score"])

    return run


def _rank(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """(position of the query, rank, id, score) for queries that fit into every task."""
    vocabulary, parsed = parse_queries([text or "" for _, text in queries])
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "query long, rank int, id long, score long")
    blocks = materialize(docs.mapInArrow(_blocks(vocabulary), _BLOCK), "word-blocks")
    totals = blocks.agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words")).first()
    n = totals["n_docs"] or 0
    frequency = np.zeros(len(vocabulary), dtype=np.int64)
    pairs = blocks.select(F.explode(F.arrays_zip("words", "frequency")).alias("x")).groupBy("x.words").agg(F.sum("x.frequency").alias("df"))
    for row in pairs.collect():  # one row for each query word at most
        frequency[row["words"]] = row["df"]
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in frequency], dtype=np.int64)
    found = blocks.select("ids", "lengths", "docs", "times", "words", "frequency").mapInArrow(
        _searcher(parsed, weights, n, totals["n_words"] or 1, k), "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each query, with rank and score.

    Many queries are dealt into parts of about ``QUERY_CHARS`` characters, each
    with its own pass over the documents.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text")).distinct()
    parts = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID))).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    results = []
    for part in range(parts):
        chosen = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(parts)) == part).collect()
        names = spark.createDataFrame([(i, row["query_id"]) for i, row in enumerate(chosen)],
                                      f"query long, {query_id} {asked.schema['query_id'].dataType.simpleString()}")
        ranked = _rank(texts, [tuple(row) for row in chosen], k)
        results.append(ranked.join(F.broadcast(names), "query").select(
            query_id, "rank", F.when(F.col("id") != int(NO_ID), F.col("id")).alias(id_col), "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
