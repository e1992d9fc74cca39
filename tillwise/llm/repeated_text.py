"""Remove long byte strings that stand more than once in a corpus.

A string of ``length`` bytes is repeated when it also starts anywhere else, in
the same document or another. Every byte that a repeated string covers goes.

Suffix arrays decide what is repeated. One array over the whole corpus would
not fit anywhere, so the text is cut into pieces that put equal strings into
the same shard: each window of ``length`` bytes picks the part of ``ANCHOR``
bytes with the smallest hash as its anchor. Equal windows pick equal anchors,
so a shard that holds all windows of one anchor sees all their repeats. Only
anchors that stand at two places or more are followed up. Where the text around
one anchor is too much for a shard, its windows are halved by where the anchor
stands in them. All windows of a half share a longer core than the anchor, and
equal windows share it too, so the half falls apart into a group for each core.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tillwise.config import materialize
from tillwise.llm import flat_text as ft
from tillwise.llm.suffix_array import common_prefixes, suffix_array

#: Bytes of an anchor. Longer ones make fewer useless candidates but more pieces.
ANCHOR = 100
#: Bytes of pieces that one suffix array covers.
SHARD_BYTES = 1 << 20
#: Ends each piece in a shard; never part of UTF-8 text.
END = b"\xff"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows inside the texts.

    The last two arrays hold the first and the last window that picks each
    anchor, by their starts. Of equal hashes in a window the first one counts.
    """
    n, anchor = len(data), min(ANCHOR, length)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(n - anchor + 1)
    hashes = ft.range_hashes(ft.prefix_sums(data, ft.byte_codes(np.arange(256))), starts, starts + anchor)
    # The place in the lower bits makes the first of equal hashes the smallest.
    picked = _sliding_minimum((hashes >> np.uint64(32) << np.uint64(32)) | starts.astype(np.uint64), length - anchor + 1)
    picked = (picked & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(n + 1, dtype=np.int32)
    has_window = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][has_window], 1)
    np.add.at(inside, offsets[1:][has_window] - length + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside[:len(picked)]) > 0)
    picked = picked[windows]
    new = np.flatnonzero(np.diff(picked, prepend=-1))
    at = picked[new]
    return at, hashes[at], windows[new], windows[np.append(new[1:], len(windows)) - 1] if len(new) else new


def _anchor_rows(batches, length: int):
    """One row for each anchor of a text, with its places and the windows that pick it there."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for lo, _, data, offsets in ft.slices(batch.column(1)):
            at, keys, first, last = _anchors(data, offsets, length)
            text = np.searchsorted(offsets, at, side="right") - 1
            order = np.lexsort((at, keys, text))
            at, keys, text, first, last = at[order], keys[order], text[order], first[order], last[order]
            new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])])) if len(at) else at
            bounds = pa.array(np.append(new, len(at)), pa.int32())
            places = [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in
                      (at - offsets[text], (at - first).astype(np.int32), (at - last).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), pa.array(ids[lo + text[new]]), *places],
                                             ["anchor", "id", "at", "most", "least"])


def _digest(data: bytes, *context: int) -> int:
    key = b"".join(x.to_bytes(8, "little", signed=True) for x in context)
    return int.from_bytes(hashlib.blake2b(data, digest_size=8, key=key).digest(), "little", signed=True)


def _pieces(batches, length: int):
    """The text around each wanted anchor, as far as the windows that pick it reach.

    ``most`` and ``least`` say how far before the anchor these windows start.
    Equal pieces of a document, as in text that repeats a phrase, are one row.
    """
    for batch in batches:
        rows, size = {name: [] for name in _PIECES.names}, 0
        for i in range(batch.num_rows):
            key, data = batch.column(0)[i].as_py(), batch.column(1)[i].as_py().encode()
            for found in batch.column(2)[i].as_py():
                starts: dict[tuple[int, bytes], list[int]] = {}
                for at, most, least in zip(found["at"], found["most"], found["least"]):
                    starts.setdefault((most, data[at - most:at - least + length]), []).append(at - most)
                for (before, piece), own in starts.items():
                    for name, value in zip(rows, (found["anchor"], _digest(piece, before), key, own, before, piece)):
                        rows[name].append(value)
                    size += len(piece)
            if size > SHARD_BYTES:
                yield pa.RecordBatch.from_pydict(rows, schema=_PIECES)
                rows, size = {name: [] for name in rows}, 0
        yield pa.RecordBatch.from_pydict(rows, schema=_PIECES)


_PIECES = pa.schema([("anchor", pa.int64()), ("piece", pa.int64()), ("id", pa.int64()), ("starts", pa.list_(pa.int64())),
                     ("before", pa.int64()), ("bytes", pa.binary())])
_PLACE = pa.struct([("id", pa.int64()), ("start", pa.int64())])
_HALVES = pa.schema([(name, pa.int64()) for name in ("core", "part", "anchor", "piece", "shift", "before", "low", "high")]
                    + [("first", _PLACE), ("last", _PLACE), ("bytes", pa.binary())])


def _halves(batches, length: int):
    """Each piece cut in two: the windows that start early and those that start late.

    ``low`` and ``high`` bound the starts of a group's windows, counted from the
    anchor. ``core`` names the bytes that all windows of the half share, and
    ``shift`` says where the half begins in the first, uncut piece.
    """
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            data, before, middle = row["bytes"], row["before"], (row["low"] + row["high"]) // 2
            for low, high in ((row["low"], middle), (middle + 1, row["high"])):
                start, end = max(low, -before), min(high, len(data) - before - length)
                if start > end:
                    continue
                cut, half = before + start, data[before + start:before + end + length]
                places = {k: {"id": row[k]["id"], "start": row[k]["start"] + cut} for k in ("first", "last")}
                rows.append(row | places | {
                    "core": _digest(data[before + high:before + low + length], row["core"], low), "part": _digest(half, -start),
                    "shift": row["shift"] + cut, "before": -start, "low": low, "high": high, "bytes": half})
        yield pa.RecordBatch.from_pylist(rows, schema=_HALVES)


def _repeats_in_shard(shard: pa.Table, length: int) -> pa.RecordBatch:
    """The repeated stretches of each piece of a shard, from its suffix array.

    A piece stands for all its copies by the first and the last of them: a
    window is repeated when two different places are among those of the equal
    windows.
    """
    pieces = shard.column("bytes").to_pylist()
    text = np.frombuffer(END.join(pieces) + END, dtype=np.uint8)
    sizes = np.array([len(x) for x in pieces], dtype=np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    array = suffix_array(text)
    prefixes = common_prefixes(text, array)
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    offset = np.arange(len(text)) - begins[piece]
    whole = offset + length <= sizes[piece]
    ranked = array[whole[array]].astype(np.int64)
    # equal windows are neighbours in the array
    opens = np.flatnonzero(np.concatenate([[True], prefixes[ranked[1:]] < length])) if len(ranked) else np.zeros(0, int)
    repeated = np.zeros(len(text), dtype=bool)
    if len(ranked):
        places = []
        for side in ("first", "last"):
            of = shard.column(side).combine_chunks()
            ids, starts = (of.field(k).to_numpy() for k in (0, 1))
            places.append((ids[piece[ranked]], starts[piece[ranked]] + offset[ranked]))
        differ = np.zeros(len(opens), dtype=bool)
        for k in (0, 1):
            low = np.minimum.reduceat(np.minimum(places[0][k], places[1][k]), opens)
            high = np.maximum.reduceat(np.maximum(places[0][k], places[1][k]), opens)
            differ |= low < high
        repeated[ranked] = np.repeat(differ, np.diff(np.append(opens, len(ranked))))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.view(np.int8), [0]])))
    start, end = edges[::2], edges[1::2]
    of = piece[start]
    found = np.stack([start - begins[of], end - 1 - begins[of] + length], axis=1).ravel()
    bounds = np.searchsorted(of, np.arange(len(pieces) + 1)) * 2
    return pa.RecordBatch.from_arrays(
        [shard.column("anchor").combine_chunks(), shard.column("piece").combine_chunks(),
         pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int64()))],
        ["anchor", "piece", "spans"])


def _shards(batches, length: int, shard_bytes: int):
    """Suffix arrays over runs of whole anchor groups of a sorted partition."""
    kept: list[pa.Table] = []
    size = 0
    for batch in batches:
        table = pa.Table.from_batches([batch])
        anchors = table.column("anchor").to_numpy()
        cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(table.column("bytes")).to_numpy())])
        done = 0
        if kept and kept[-1].column("anchor")[-1].as_py() != anchors[0]:
            cuts = np.concatenate([[0], cuts])
        for cut in cuts:
            if size + ends[cut] - ends[done] >= shard_bytes:
                kept.append(table.slice(done, cut - done))
                yield _repeats_in_shard(pa.concat_tables(kept), length)
                kept, size, done = [], 0, cut
        kept.append(table.slice(done))
        size += int(ends[-1] - ends[done])
    if kept:
        yield _repeats_in_shard(pa.concat_tables(kept), length)


def _distinct(pieces: DataFrame, group: str, piece: str, *more: str) -> DataFrame:
    """One row for equal pieces of a group, with the first and the last of their places."""
    return pieces.groupBy(group, piece).agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                            *[F.first(c).alias(c) for c in ("bytes", *more)])


def _group_sizes(pieces: DataFrame, group: str, piece: str) -> DataFrame:
    """Per group with text from two places or more: the bytes of its distinct pieces."""
    one = pieces.groupBy(group, piece).agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                           F.max(F.octet_length("bytes")).alias("size"))
    return materialize(one.groupBy(group).agg(F.sum("size").alias("size"), F.min("first").alias("first"), F.max("last").alias("last"))
                       .where("first <> last").select(group, "size"), "sizes")


def _repeats(distinct: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """(anchor, piece, spans) of the pieces with repeated windows."""
    return (distinct.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(lambda batches: _shards(batches, length, shard_bytes), "anchor long, piece long, spans array<long>")
            .where(F.size("spans") > 0))


def _moved(spans: str, by) -> Column:
    return F.transform(spans, lambda x: x + by)


def _repeats_in_large_groups(distinct: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """The same for anchors with more text than a shard holds.

    Groups that stay too large are halved again. It ends when a group has one
    window, since all its pieces are equal then.
    """
    rows = distinct.select(F.col("anchor").alias("core"), F.col("piece").alias("part"), "anchor", "piece", F.lit(0).cast("long").alias("shift"),
                           "before", F.lit(min(ANCHOR, length) - length).cast("long").alias("low"), F.lit(0).cast("long").alias("high"),
                           "first", "last", "bytes")
    schema, found = rows.schema, None
    while True:
        halves = materialize(rows.mapInArrow(lambda batches: _halves(batches, length), schema), "halves")
        sizes = _group_sizes(halves, "core", "part")
        small = halves.join(sizes.where(F.col("size") <= shard_bytes), "core", "left_semi")
        repeats = _repeats(_distinct(small, "core", "part").withColumnsRenamed({"core": "anchor", "part": "piece"}), length, shard_bytes)
        here = (small.select("core", "part", "anchor", "piece", "shift").join(repeats.toDF("core", "part", "spans"), ["core", "part"])
                .select("anchor", "piece", _moved("spans", F.col("shift")).alias("spans")))
        found = here if found is None else found.union(here)
        large = sizes.where(F.col("size") > shard_bytes)
        if large.isEmpty():
            return found
        rows = halves.join(large, "core", "left_semi").select(schema.names)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(id, spans): the repeated byte ranges of each document that has any.

    ``spans`` holds start, end, start, end, ... in no order, and ranges may
    overlap. Ids must be unique and not null. ``shard_bytes`` bounds the text of
    a suffix array and must be ``length`` at least.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where(
        F.octet_length("text") >= length)
    shared = (texts.mapInArrow(lambda batches: _anchor_rows(batches, length), "anchor long, id long, at array<long>, most array<int>, least array<int>")
              .selectExpr("*", "sum(size(at)) over (partition by anchor) as n").where("n > 1"))
    wanted = shared.groupBy("id").agg(F.collect_list(F.struct("anchor", "at", "most", "least")).alias("anchors"))
    pieces = materialize(texts.join(wanted, "id").select("id", "text", "anchors")
                         .mapInArrow(lambda batches: _pieces(batches, length),
                                     "anchor long, piece long, id long, starts array<long>, before long, bytes binary"), "pieces")
    placed = pieces.select("anchor", "piece", "before", "bytes",
                           *[F.struct("id", pick("starts").alias("start")).alias(name)
                             for name, pick in (("first", F.array_min), ("last", F.array_max))])
    sizes = _group_sizes(placed, "anchor", "piece")
    small, large = (sizes.where(f"size {sign} {shard_bytes}") for sign in ("<=", ">"))
    found = _repeats(_distinct(placed.join(small, "anchor", "left_semi"), "anchor", "piece"), length, shard_bytes)
    if not large.isEmpty():
        found = found.union(_repeats_in_large_groups(
            _distinct(placed.join(large, "anchor", "left_semi"), "anchor", "piece", "before"), length, shard_bytes))
    return (pieces.select("anchor", "piece", "id", "starts").join(found, ["anchor", "piece"])
            .select("id", F.flatten(F.transform("starts", lambda start: _moved("spans", start))).alias("spans"))
            .groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def merged(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs that overlapping or touching ranges cover."""
    order = np.argsort(spans[::2], kind="stable")
    starts, ends = spans[::2][order], np.maximum.accumulate(spans[1::2][order])
    opens = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[opens], ends[np.append(np.flatnonzero(opens)[1:] - 1, len(ends) - 1)]


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                    shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every document.

    ``kept`` has the remaining bytes. They are binary, since a cut can fall
    inside a character. Null texts count as empty. Matches never cross
    documents, and what is repeated is judged on the input.
    """
    def cut(batches):
        for batch in batches:
            kept, removed, runs = [], [], []
            for data, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2)):
                if spans.is_valid:
                    starts, ends = merged(spans.values.to_numpy())
                    kept.append(b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])))
                else:
                    starts = ()
                    kept.append(data)
                runs.append(len(starts))
                removed.append(len(data) - len(kept[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return (texts.join(repeated_spans(docs, id_col, text_col, length, shard_bytes), "id", "left").select("id", "text", "spans")
            .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def repeat_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of what remains."""
    return without_repeats(docs, **options).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
