"""Keep one of each group of near-equal lines across a corpus.

Lines get signatures from hashed character shingles. Lines that agree in one of
several bands of their signature are compared exactly, by the Jaccard
similarity of their shingle sets. Distributed union-find groups the links, and
the first line of each group stays.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillwise.config import materialize
from tillwise.llm import flat_text as ft
from tillwise.llm.components import smallest_linked

#: Characters of a shingle. A changed character changes as many shingles, so short lines need short ones.
SHINGLE = 5
#: Two lines of similarity 0.8 agree in at least one of 12 bands of 5 with a chance of 99 %, of 0.9 with 99.99 %.
BANDS, ROWS = 12, 5
BINS = BANDS * ROWS
#: Times that a line's shingles are dealt to the classes before each class still empty takes its own minimum.
ROUNDS = 4
#: Bytes handled at a time, few enough to stay in a processor cache.
CACHED = 256 << 10
#: Words of 64 bits in a line's bitmap of shingles.
BITMAP = 8
#: Lines of a band on each side of one comparison tile.
TILE = 1000


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and line of every shingle, and the number of shingles of each line."""
    n = len(offsets) - 1
    chars = np.flatnonzero((data & 0xC0) != 0x80)  # where characters begin
    bounds = np.searchsorted(chars, offsets)
    counts = np.diff(bounds)
    shingles = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    line = np.repeat(np.arange(n), shingles)
    first = np.arange(len(line)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + bounds[line]
    past = np.minimum(first + SHINGLE, bounds[line + 1])
    ends = np.where(past < bounds[line + 1], np.append(chars, len(data))[past], offsets[line + 1])
    return ft.range_hashes(ft.prefix_sums(data, ft.byte_codes(np.arange(256))), chars[first], ends), line, shingles


def _bitmaps(hashes: np.ndarray, line: np.ndarray, n: int) -> np.ndarray:
    """A bit for each class of shingles that a line holds."""
    bits = np.zeros((n, 64 * BITMAP), np.uint8)
    bits[line, ((hashes >> np.uint64(40)) % np.uint64(64 * BITMAP)).astype(np.int64)] = 1
    return np.packbits(bits, axis=1).view(np.int64)


def _signatures(hashes: np.ndarray, line: np.ndarray, n: int) -> np.ndarray:
    """One minimum for each of ``BINS`` classes of shingles, a row for each line.

    Two lines agree in a class with a chance of their similarity. Short lines
    leave classes empty; those are filled by dealing the shingles out anew, with
    values above all earlier ones, so that lines of any length stay comparable.
    """
    none = np.iinfo(np.int64).max  # all values fit signed numbers, whose minima NumPy takes far faster
    minima = np.full((n, BINS), none)
    flat = minima.reshape(-1)
    for k in range(ROUNDS):
        dealt = ft.mix(hashes + np.uint64(k)) if k else hashes
        values = (dealt >> np.uint64(6)) + (np.uint64(k) << np.uint64(58))
        np.minimum.at(flat, line * BINS + (dealt % np.uint64(BINS)).astype(np.int64), values.view(np.int64))
        short = (minima == none).any(axis=1)[line]
        hashes, line = hashes[short], line[short]
    if len(line):
        begins = np.flatnonzero(np.diff(line, prepend=-1))
        rows = line[begins]
        for c in range(BINS):
            least = np.minimum.reduceat(ft.mix(hashes + np.uint64(ROUNDS + c)) >> np.uint64(6), begins) + (np.uint64(ROUNDS) << np.uint64(58))
            minima[rows, c] = np.minimum(minima[rows, c], least.view(np.int64))
    return ft.mix(minima.view(np.uint64))


def _lists(rows: list[np.ndarray], width: int) -> pa.Array:
    flat = np.concatenate(rows).ravel() if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, width), pa.int32()), pa.array(flat))


def _summaries(texts: pa.Array) -> list:
    """Per line: its bands, its number of shingles and their bitmap."""
    bands, sizes, bitmaps = [], [np.zeros(0, np.int64)], []
    for _, _, data, offsets in ft.slices(texts, CACHED):
        hashes, line, shingles = _shingles(data, offsets)
        signatures = _signatures(hashes, line, len(shingles)).reshape(-1, BANDS, ROWS)
        factors = np.arange(1, 2 * ROWS, 2, dtype=np.uint64)
        bands.append(ft.mix((signatures * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
        sizes.append(shingles)
        bitmaps.append(_bitmaps(hashes, line, len(shingles)))
    return [_lists(bands, BANDS), pa.array(np.concatenate(sizes)), _lists(bitmaps, BITMAP)]


def _may_be_similar(size_a: Column, bits_a: Column, size_b: Column, bits_b: Column, percent: int) -> Column:
    """Whether sizes and bitmaps leave room for enough similarity.

    A bit set in one bitmap only stands for a shingle that the other line lacks.
    """
    def lacks(mine, other):
        return sum((F.bit_count(F.get(mine, F.lit(k)).bitwiseAND(F.bitwise_not(F.get(other, F.lit(k))))) for k in range(BITMAP)), F.lit(0))

    a_only, b_only = lacks(bits_a, bits_b), lacks(bits_b, bits_a)
    return (100 - percent) * F.least(size_a - a_only, size_b - b_only) >= percent * (a_only + b_only)


def _across_groups(members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of lines that share a band, are in different groups and may be similar.

    ``members`` has band, key, group, size and bits. Lines of a band's largest
    group are compared with the others only. Both sides of a large band are cut
    into tiles, so that no task gets all of it.
    """
    largest = (members.groupBy("band", "group").agg(F.count("*").alias("n")).groupBy("band")
               .agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("total"), F.count("*").alias("groups")).where("groups > 1")
               .selectExpr("band", "top.group as top", "int(total / {0}) as tiles".format(TILE), "int((total - top.n) / {0}) as cuts".format(TILE)))
    mixed = materialize(members.join(largest, "band"), "mixed")
    one = mixed.where("group <> top").selectExpr("*", "pmod(key, cuts + 1) as cut", "explode(sequence(0, tiles)) as tile").alias("one")
    two = mixed.selectExpr("*", "pmod(key, tiles + 1) as tile", "explode(sequence(0, cuts)) as cut").alias("two")
    same_tile = [F.col(f"one.{c}") == F.col(f"two.{c}") for c in ("band", "tile", "cut")]
    return (one.join(two, same_tile[0] & same_tile[1] & same_tile[2] & (F.col("one.group") != F.col("two.group"))
                     & ((F.col("two.group") == F.col("two.top")) | (F.col("one.key") < F.col("two.key")))
                     & _may_be_similar(F.col("one.size"), F.col("one.bits"), F.col("two.size"), F.col("two.bits"), percent))
            .select(F.least("one.key", "two.key").alias("a"), F.greatest("one.key", "two.key").alias("b")).distinct())


def _similar(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts x and y have similar shingle sets."""
    def run(batches):
        @lru_cache(1000)  # the first line of a band is in many pairs
        def shingles(text: str) -> set:
            return {text[i:i + SHINGLE] for i in range(max(len(text) - SHINGLE + 1, 1))}

        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                one, two = shingles(x), shingles(y)
                both = len(one & two)
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """(id, lines): the numbers, from 0, of the lines of each document to remove.

    Every line with more than white space takes part. Equal lines are one line
    from the start. Of each group, the line of the smallest document id and
    number stays.
    """
    lines = (docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col).cast("string"), "\n")).alias("at", "line"))
             .where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("key", F.xxhash64("line")))
    places = materialize(lines.select("id", "at", "key"), "lines")
    first = materialize(places.groupBy("key").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")), "distinct")

    # Signatures of one copy of each line.
    copies = lines.join(first.select(F.col("first.id").alias("id"), F.col("first.at").alias("at")), ["id", "at"], "left_semi")
    summaries = materialize(ft.map_texts(copies.select("key", "line"), "line", _summaries, "bands array<long>, size long, bits array<long>")
                            .select("row.key", "bands", "size", "bits"), "summaries")
    band = "partition by band"
    shared = materialize(
        summaries.select("key", F.explode("bands").alias("band"))
        .selectExpr("key", "band", f"min(key) over ({band}) as low", f"max(key) over ({band}) as high").where("low < high"), "bands")
    marks = materialize(summaries.join(shared.select("key").distinct(), "key", "left_semi").select("key", "size", "bits"), "marks")
    # Places are joined first, so the lines themselves are shuffled only once.
    wanted = first.join(marks, "key").select("first.*", "key", "size", "bits")
    texts = materialize(lines.drop("key").join(wanted, ["id", "at"]).select("key", "line", "size", "bits"), "texts")

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("a", "x", "size_a", "bits_a"), "a").join(texts.toDF("b", "y", "size_b", "bits_b"), "b")
        room = _may_be_similar(F.col("size_a"), F.col("bits_a"), F.col("size_b"), F.col("bits_b"), percent)
        return _similar(both.where(room), percent)

    # First every line with the two ends of its band, which gathers most groups in linear work.
    ends = materialize(
        shared.select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("key").alias("b")),
                                        F.struct(F.col("key").alias("a"), F.col("high").alias("b")))).alias("p"))
        .select("p.*").where("a < b").distinct(), "pairs")
    links = materialize(linked(ends), "links")
    # Then, in bands that still hold several groups, all lines with those of the other groups.
    groups = smallest_linked(links).toDF("key", "group")
    members = materialize(shared.select("band", "key").join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
                          .join(marks, "key"), "members")
    others = _across_groups(members, percent).join(ends, ["a", "b"], "left_anti")
    # The groups so far stand for their links, so the second union-find has little left to do.
    links = groups.where("key <> group").union(linked(others))

    grouped = first.join(smallest_linked(links).toDF("key", "group"), "key", "left").withColumn("group", F.coalesce("group", "key"))
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    repeated = grouped.join(kept.drop("n"), "group").select("key", "kept")
    return (places.join(repeated, "key").where(F.struct("id", "at") != F.col("kept"))
            .groupBy("id").agg(F.collect_set("at").alias("lines")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``row`` (the input row as a struct), ``text`` without repeated lines, ``n_removed``.

    Ids must be unique and not null. Blank lines stay, and so do null and empty
    texts. A text that loses all its lines becomes empty.
    """
    gone = repeated_lines(docs, id_col, text_col, percent)
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("key"))
    text = F.col(f"row.`{text_col}`").cast("string")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("lines", at)), "\n")
    return packed.join(gone, F.col("key") == gone["id"], "left").select(
        "row", F.when(F.col("lines").isNull(), text).otherwise(left).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_removed"))
