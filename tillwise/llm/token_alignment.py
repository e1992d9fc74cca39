"""Align the tokens of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a piece BPE that writes a space in
front of each text, so A encodes the text with that space too. Both token lists
then cover the same bytes. Wherever an A token and a B token end at the same
byte, the two are linked and the text is cut; the tokens between two cuts form a
group.

A task merges the token ends of many documents in lockstep: arrays hold the
current A and B token of each document, every step compares all of them at once,
emits the links found and moves the pointer that is behind, and finished
documents leave the arrays. A long document takes part as several stretches.

Null and empty texts have no tokens, nor have texts that a tokenizer does not
give back byte for byte. Strings of special tokens are plain text. Texts are
encoded whole; memory grows with the longest. Only the id and text columns are
used by the report, so other columns may have any name.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tillwise.config import materialize
from tillwise.llm import flat_text as ft
from tillwise.llm.token_counts import PATTERN

#: Text bytes encoded at a time.
SLICE_BYTES = 2 << 20
#: Longest stretch of a document, in bytes, that is merged as one.
STRETCH_BYTES = 2048
#: The faster encoder cannot take longer runs of white space.
LONG_SPACE = re.compile(r"\s{5000}")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, the other bytes in
    order for the characters from 256 on.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """Tokenizer A, from the text of its JSON file."""

    def __init__(self, source: str):
        import tiktoken

        self.source = source
        letters = byte_alphabet()
        spec = json.loads(source)
        special = {token["id"] for token in spec["added_tokens"] if token["special"]}
        vocabulary = {bytes(letters[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if i not in special}
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for piece, i in vocabulary.items():
            self.lengths[i] = len(piece)
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})

    @cached_property
    def patient(self):
        """The same tokenizer in a library that is slower, but takes any text."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= 5000 and LONG_SPACE.search(text):
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, dtype=np.int64)
        return np.array(self.encoding.encode_ordinary(text), dtype=np.int64)


class PieceTokens:
    """Tokenizer B, from the bytes of its model file."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                  else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(self.model.get_piece_size())]
        self.lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(pieces), dtype=np.uint8)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), dtype=np.int64)

    def text(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the tokens stand for."""
        sizes = self.lengths[ids]
        shift = np.repeat(self.starts[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self.data[shift + np.arange(len(shift))]


def merge_ends(ends_a: np.ndarray, ends_b: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the A and B tokens that end together, in text order.

    The arrays hold ascending end offsets. ``stretches`` are offsets that cut
    the text into parts, which are merged in lockstep.
    """
    i, j = (np.searchsorted(e, stretches[:-1], side="right") for e in (ends_a, ends_b))
    last_i, last_j = (np.searchsorted(e, stretches[1:], side="right") for e in (ends_a, ends_b))
    partner = np.full(len(ends_a), -1, dtype=np.int64)
    while True:
        going = (i < last_i) & (j < last_j)
        if not going.all():
            i, j, last_i, last_j = i[going], j[going], last_i[going], last_j[going]
        if not len(i):
            break
        a, b = ends_a[i], ends_b[j]
        together = a == b
        partner[i[together]] = j[together]
        i, j = i + (a <= b), j + (b <= a)
    linked = np.flatnonzero(partner >= 0)
    return linked, partner[linked]


@dataclass
class Alignment:
    """Tokens of a run of documents and the pairs that end together.

    ``docs_a``, ``docs_b`` and ``docs_links`` count what comes before each document.
    """

    a: np.ndarray
    b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    docs_a: np.ndarray
    docs_b: np.ndarray
    docs_links: np.ndarray


def align(texts: list[str], tokens_a: ByteTokens, tokens_b: PieceTokens) -> Alignment:
    """Encode and align texts; those that B does not give back have no tokens."""
    nothing = np.zeros(0, dtype=np.int64)
    all_a, all_b, sizes = [], [], []
    for text in texts:
        a = b = nothing
        size = 0
        if text:
            b = tokens_b.encode(text)
            whole = " " + text
            raw = np.frombuffer(whole.encode(), dtype=np.uint8)
            if np.array_equal(tokens_b.text(b), raw):
                a, size = tokens_a.encode(whole), len(raw)
            else:
                b = nothing
        all_a.append(a)
        all_b.append(b)
        sizes.append(size)
    a, b = np.concatenate([nothing, *all_a]), np.concatenate([nothing, *all_b])
    ends_a, ends_b = np.cumsum(tokens_a.lengths[a]), np.cumsum(tokens_b.lengths[b])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    cuts = np.union1d(bounds, np.arange(0, bounds[-1], STRETCH_BYTES))
    link_a, link_b = merge_ends(ends_a, ends_b, cuts)
    docs_a, docs_b = (np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64) for lists in (all_a, all_b))
    return Alignment(a, b, link_a, link_b, docs_a, docs_b, np.searchsorted(link_a, docs_a))


def group_texts(x: Alignment) -> Iterator[bytes]:
    """Each document's groups as text: A ids, a bar and B ids, joined by semicolons.

    An A token stands behind all B tokens of earlier groups and a B token behind
    all A tokens of its own and earlier groups, which gives every token's place.
    """
    before_b = np.concatenate([[0], x.link_b + 1])
    before_a = np.concatenate([x.link_a + 1, [len(x.a)]])
    ids = np.empty(len(x.a) + len(x.b), dtype=np.int64)
    marks = np.full(len(ids), ord(","), dtype=np.uint8)
    place_a = np.arange(len(x.a)) + before_b[np.searchsorted(x.link_a, np.arange(len(x.a)))]
    place_b = np.arange(len(x.b)) + before_a[np.searchsorted(x.link_b, np.arange(len(x.b)))]
    ids[place_a], ids[place_b] = x.a, x.b
    marks[place_a[x.link_a]], marks[place_b[x.link_b]] = ord("|"), ord(";")
    width = len(str(ids.max())) if len(ids) else 1
    powers = 10 ** np.arange(width - 1, -1, -1)
    cells = np.empty((len(ids), width + 1), dtype=np.uint8)
    for column, power in enumerate(powers):
        cells[:, column] = ids // power % 10 + ord("0")
    cells[:, width] = marks
    shown = np.ones(cells.shape, dtype=bool)
    shown[:, :width - 1] = ids[:, None] >= powers[:-1]
    ends = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])[x.docs_a + x.docs_b]
    written = cells[shown].tobytes()
    for lo, hi in zip(ends[:-1], ends[1:]):
        yield written[lo:max(lo, hi - 1)]


def _aligned_slices(texts: pa.Array, tokenizers: list, source: tuple[str, bytes]) -> Iterator[tuple[int, int, Alignment]]:
    if not tokenizers:
        tokenizers += [ByteTokens(source[0]), PieceTokens(source[1])]
    for lo, hi, _, _ in ft.slices(texts, SLICE_BYTES):
        yield lo, hi, align(texts[lo:hi].to_pylist(), *tokenizers)


def _read(a_path: str, b_path: str) -> tuple[str, bytes]:
    """Both files, read where the job is submitted; tasks receive their content."""
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        return a.read(), b.read()


def align_tokens(docs: DataFrame, a_path: str, b_path: str, text_col: str = "text") -> DataFrame:
    """``row`` (the input row as a struct), the token ids and the linked positions.

    ``a_links[k]`` and ``b_links[k]`` are the positions, from 0, of the k-th pair
    of tokens that end together.
    """
    source, tokenizers = _read(a_path, b_path), []

    def compute(texts: pa.Array) -> list:
        columns = [[], [], [], []]
        for _, _, x in _aligned_slices(texts, tokenizers, source):
            for column, values, bounds, base in ((columns[0], x.a, x.docs_a, None), (columns[1], x.b, x.docs_b, None),
                                                 (columns[2], x.link_a, x.docs_links, x.docs_a), (columns[3], x.link_b, x.docs_links, x.docs_b)):
                column += [values[lo:hi] - (0 if base is None else base[k]) for k, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]))]
        return [pa.array(column, pa.list_(pa.int32())) for column in columns]

    return ft.map_texts(docs, text_col, compute, "a_ids array<int>, b_ids array<int>, a_links array<int>, b_links array<int>")


_SLICE = "slice string, docs array<struct<id:long,n_a:long,n_b:long,n_links:long,groups:string>>, links binary, pairs array<long>, counts array<int>"


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers as four runs of bytes, so that small ones compress well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _link_slices(docs: DataFrame, a_path: str, b_path: str, id_col: str, text_col: str) -> DataFrame:
    """One row for each slice of documents, with its distinct id pairs and its links."""
    source, tokenizers = _read(a_path, b_path), []

    def run(batches):
        from pyspark import TaskContext

        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo, hi, x in _aligned_slices(batch.column(1), tokenizers, source):
                links, pairs = pd.factorize(x.a[x.link_a] << 32 | x.b[x.link_b])
                by_use = np.argsort(-np.bincount(links, minlength=len(pairs)), kind="stable")
                place = np.empty(len(pairs), dtype=np.int64)
                place[by_use] = np.arange(len(pairs))
                links = place[links]
                rows = [{"id": i, "n_a": int(a), "n_b": int(b), "n_links": int(c), "groups": hashlib.sha256(g).hexdigest() if a else ""}
                        for i, a, b, c, g in zip(batch.column(0)[lo:hi].to_pylist(), np.diff(x.docs_a), np.diff(x.docs_b),
                                                 np.diff(x.docs_links), group_texts(x))]
                yield pa.RecordBatch.from_pylist([{
                    "slice": f"{task}-{n}", "docs": rows, "links": _pack(links), "pairs": pairs[by_use].tolist(),
                    "counts": np.bincount(links, minlength=len(pairs)).tolist()}], schema=schema)
                n += 1

    doc = pa.struct([("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string())])
    schema = pa.schema([("slice", pa.string()), ("docs", pa.list_(doc)), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())),
                        ("counts", pa.list_(pa.int32()))])
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, _SLICE)


def _sum_links(one: pa.Table, known: pa.Table) -> pa.Table:
    """Counts of each document's links, from the counts of its slice's pairs."""
    docs = one.column("docs").combine_chunks().flatten()
    links = _unpack(one.column("links")[0].as_py())
    ends = np.concatenate([[0], np.cumsum(docs.field("n_links").to_numpy())]).astype(np.int64)
    sums = []
    for name in ("best", "total"):
        of_pair = np.zeros(known.num_rows, dtype=np.int64)
        of_pair[known.column("at").to_numpy()] = known.column(name).to_numpy()
        sums.append(np.diff(np.concatenate([[0], np.cumsum(of_pair[links])])[ends]))
    return pa.Table.from_arrays([*docs.flatten(), *(pa.array(s, pa.int64()) for s in sums)],
                                names=["id", "n_a", "n_b", "n_links", "groups", "n_best", "count_sum"])


def alignment_report(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: tokens, groups, links, and how common its links are in all documents.

    The count of an id pair is the number of links that hold it. ``n_best``
    counts the links whose pair is the most common one of its B id, ties
    included, and ``count_sum`` adds the counts over all links. Tasks send each
    distinct pair of a slice of documents once, not each link, and meet the
    totals again one slice at a time.
    """
    slices = materialize(_link_slices(docs, a_path, b_path, id_col, text_col), "links")
    used = slices.select("slice", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "x")).select("slice", "at", "x.*")
    totals = used.groupBy("pairs").agg(F.sum("counts").alias("total"))
    piece = Window.partitionBy(F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1)))  # as many pairs as A has ids at most
    totals = totals.select("pairs", "total", (F.col("total") == F.max("total").over(piece)).cast("int").alias("best"))
    known = used.select("slice", "at", "pairs").join(totals, "pairs").select(F.col("slice").alias("of"), "at", "total", "best")
    found = slices.select("slice", "docs", "links").groupBy("slice").cogroup(known.groupBy("of")).applyInArrow(
        _sum_links, "id long, n_a long, n_b long, n_links long, groups string, n_best long, count_sum long")
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))
