"""Documents whose sets of word shingles overlap strongly: an exact join.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join compares documents in tiles (documents that share a rare
shingle), narrowed to a band of similar set sizes. Hashed bitmaps bound each
overlap from above by counting bits, and sorted shingle arrays decide the rest.

Why no link is missed: sort each set by one common order. Two sets that are
similar enough must share a shingle within the first ``n - ceil(t * n) + 1`` of
each. The order puts frequent shingles last, so a licence line in a third of
all documents makes no tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tillwise.config import materialize
from tillwise.llm import flat_text as ft
from tillwise.llm.components import smallest_linked

#: Words of 64 bits in the narrow bitmap of a document, for the many comparisons inside tiles.
NARROW = 8
#: Bits that tell whether the shingles of a class are odd in number, for documents of more than ``LARGE`` shingles.
#: They would fill the narrow bitmap. Unlike it, these bits tell sets of up to about 9,000 shingles apart.
PARITIES, LARGE = 4096, 400
#: Shingles that a task counts at a time when it looks for frequent ones.
COUNTED = 4_000_000


def shingle_sets(batches, words: int, frequent: np.ndarray):
    """Per text of a batch stream: (batch, row, shingle set in the common order)."""
    codes, is_word = ft.byte_codes(ft.lower_ascii()), ft.word_table()
    for batch in batches:
        for lo, _, data, offsets in ft.slices(batch.column(1)):
            starts, ends, bounds = ft.word_ranges(data, offsets, is_word)
            hashes = ft.range_hashes(ft.prefix_sums(data, codes), starts, ends)
            shingles, runs = ft.shingle_hashes(hashes, bounds, words)
            # the top bit says "frequent", so that plain sorting puts those last
            shingles >>= np.uint64(1)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                shingles |= (frequent[at] == shingles).astype(np.uint64) << np.uint64(63)
            for i in range(len(runs) - 1):
                yield batch, lo + i, np.unique(shingles[runs[i]:runs[i + 1]])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def frequent_shingles(texts: DataFrame, words: int, share: float) -> np.ndarray:
    """Sorted shingles that stand in at least ``share`` of all documents.

    Documents hold ``s`` shingles on average, so at most ``s / share`` can
    qualify, however large the corpus is. Only the order of comparison depends
    on this list, never a result.
    """
    none = np.zeros(0, np.uint64)

    def count(batches):
        kept, n, size = [], 0, 0

        def counted():
            values, counts = np.unique(np.concatenate(kept), return_counts=True)
            often = counts >= max(3, share * n)
            return pa.RecordBatch.from_arrays(
                [pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

        for _, _, shingles in shingle_sets(batches, words, none):
            kept.append(shingles)
            n, size = n + 1, size + len(shingles)
            if size >= COUNTED:
                yield counted()
                kept, n, size = [], 0, 0
        if kept:
            yield counted()

    total = texts.count()
    rows = (texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= max(3.0, share * total)).select("shingle").toPandas())
    return np.sort(rows["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def _wide_bits(n: int) -> int:
    """Bits of the bitmap for pairs that the narrow one leaves open: a power of two, four per shingle at least."""
    return max(64, 1 << (4 * n - 1).bit_length())


def _summaries(texts: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document: set size, two set hashes, two bitmaps, and the shingles that make its tiles."""
    def summarise(batches):
        rows = {k: [] for k in ("id", "n", "hash_a", "hash_b", "narrow", "parities", "wide", "tiles")}

        def flush():
            out = pa.RecordBatch.from_arrays(
                [pa.array(rows["id"], pa.int64()), pa.array(rows["n"], pa.int64()),
                 pa.array(rows["hash_a"], pa.int64()), pa.array(rows["hash_b"], pa.int64()),
                 pa.array([x.view(np.int64) for x in rows["narrow"]], pa.list_(pa.int64())),
                 pa.array(rows["parities"], pa.list_(pa.int64())),
                 pa.array([x.tobytes() for x in rows["wide"]], pa.binary()),
                 pa.array(rows["tiles"], pa.list_(pa.int64()))], list(rows))
            for values in rows.values():
                values.clear()
            return out

        for batch, i, shingles in shingle_sets(batches, words, frequent):
            n = len(shingles)
            spread = ft.mix(shingles)
            for name, size in (("narrow", NARROW * 64), ("wide", _wide_bits(n))):
                bits = np.zeros(size, dtype=np.uint8)
                bits[(spread % np.uint64(size)).astype(np.int64)] = 1
                rows[name].append(np.packbits(bits))
            odd = np.bincount((spread % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) % 2 if n > LARGE else None
            rows["parities"].append(None if odd is None else np.packbits(odd.astype(np.uint8)).view(np.int64))
            rows["id"].append(batch.column(0)[i].as_py())
            rows["n"].append(n)
            rows["hash_a"].append(int(spread.sum(dtype=np.uint64).view(np.int64)))
            rows["hash_b"].append(int(ft.mix(spread + np.uint64(7)).sum(dtype=np.uint64).view(np.int64)))
            rows["tiles"].append(shingles[:n - -(-percent * n // 100) + 1 if n else 0].view(np.int64))
            if len(rows["id"]) == 1000:
                yield flush()
        yield flush()

    return texts.mapInArrow(summarise, "id long, n long, hash_a long, hash_b long, "
                                       "narrow array<long>, parities array<long>, wide binary, tiles array<long>")


def _sorted_sets(texts: DataFrame, words: int) -> DataFrame:
    def sets(batches):
        ids, out = [], []
        for batch, i, shingles in shingle_sets(batches, words, np.zeros(0, np.uint64)):
            ids.append(batch.column(0)[i].as_py())
            out.append(shingles.view(np.int64))
            if len(ids) == 500:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()),
                                                  pa.array(out, pa.list_(pa.int64()))], ["id", "shingles"])
                ids, out = [], []
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()),
                                          pa.array(out, pa.list_(pa.int64()))], ["id", "shingles"])

    return texts.mapInArrow(sets, "id long, shingles array<long>")


def _sizes_allow(n_a, n_b, percent: int):
    """Sets can be similar only when the smaller has enough shingles."""
    return 100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)


def _places_allow(n_a, at_a, n_b, at_b, percent: int):
    """Whether the shingles from a shared one on leave room for a link.

    The first shingle that two sets share has all others behind it in both, so
    at that one, no pair of similar sets is lost. It also bounds the sizes.
    """
    return (100 + percent) * F.least(n_a - at_a, n_b - at_b) >= percent * (n_a + n_b)


def _bitmaps_allow(n_a, bits_a, n_b, bits_b, percent: int):
    """Whether two narrow bitmaps leave room for a link.

    A bit set in one bitmap only stands for a shingle that the other set lacks,
    so set size less such bits bounds the overlap from above.
    """
    def room(n, mine, other):
        lacks = F.lit(0)
        for k in range(NARROW):
            lacks += F.bit_count(F.get(mine, F.lit(k)).bitwiseAND(F.bitwise_not(F.get(other, F.lit(k)))))
        return (100 + percent) * (n - lacks) >= percent * (n_a + n_b)

    return room(n_a, bits_a, bits_b) & room(n_b, bits_b, bits_a)


def _parities_allow(n_a, odd_a, n_b, odd_b, percent: int):
    """Whether the parities of two large sets leave room for a link.

    Each class with an odd number in one set only has a shingle that the other
    lacks. Sets without parities are left to the other bounds.
    """
    apart = F.aggregate(F.zip_with(odd_a, odd_b, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
    return F.coalesce((100 + percent) * (n_a + n_b - apart) >= 2 * percent * (n_a + n_b), F.lit(True))


def _open_by_wide_bitmaps(batches, percent: int):
    """The same bound on the wide bitmaps, for a stream of pair batches.

    Of two bitmaps of different widths, the wider one is folded to the other's.
    """
    for batch in batches:
        n_a, n_b = (batch.column(k).to_numpy() for k in (2, 3))
        widths = np.stack([pc.binary_length(batch.column(k)).to_numpy() for k in (4, 5)], axis=1) // 8
        keep = np.zeros(batch.num_rows, dtype=bool)
        for pair in np.unique(widths, axis=0):
            rows = np.flatnonzero((widths == pair).all(axis=1))
            a, b = (np.bitwise_or.reduce(np.frombuffer(b"".join(batch.column(k).take(pa.array(rows)).to_pylist()), np.uint64)
                                         .reshape(len(rows), -1, pair.min()), axis=1) for k in (4, 5))
            most = np.minimum(n_a[rows] - np.bitwise_count(a & ~b).sum(axis=1, dtype=np.int64),
                              n_b[rows] - np.bitwise_count(b & ~a).sum(axis=1, dtype=np.int64))
            keep[rows] = (100 + percent) * most >= percent * (n_a[rows] + n_b[rows])
        yield batch.select([0, 1]).filter(pa.array(keep))


def _linked(pairs: DataFrame, summaries: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets overlap enough."""
    def overlap(batches):
        for batch in batches:
            sides = []
            for name in ("left", "right"):
                lists = batch.column(batch.schema.get_field_index(name))
                ends = np.cumsum(lists.value_lengths().to_numpy())
                sides.append((lists.flatten().to_numpy(), np.concatenate([[0], ends])))
            (x, at_x), (y, at_y) = sides
            keep = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                a, b = x[at_x[i]:at_x[i + 1]], y[at_y[i]:at_y[i + 1]]
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = 100 * both >= percent * (len(a) + len(b) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    wide = summaries.select("id", "n", "wide")
    open_pairs = materialize(
        pairs.join(wide.toDF("a", "n_a", "bits_a"), "a").join(wide.toDF("b", "n_b", "bits_b"), "b")
        .where(_sizes_allow(F.col("n_a"), F.col("n_b"), percent))
        .select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
        .mapInArrow(lambda batches: _open_by_wide_bitmaps(batches, percent), "a long, b long"), "pairs")
    ids = open_pairs.select(F.col("a").alias("id")).union(open_pairs.select("b")).distinct()
    sets = materialize(_sorted_sets(texts.join(ids, "id", "left_semi"), words), "sets")
    return materialize(
        open_pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        .select("a", "b", "left", "right").mapInArrow(overlap, "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, percent: int = 80, frequent_share: float = 0.0002) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text of fewer than ``words`` words is one shingle; one without words (null
    or empty too) has none and links with nothing. ``component_id`` is the
    smallest id reachable over links of ``percent`` similarity or more, the
    document's own where it has no link. Equal sets collapse to one before the
    join, so a large group of copies costs one comparison. Ids must be unique.
    Other columns of ``docs`` are ignored.
    """
    texts = _texts(docs, id_col, text_col)
    frequent = frequent_shingles(texts, words, frequent_share)
    summaries = materialize(_summaries(texts, words, percent, frequent), "summaries")

    copies = materialize(summaries.where("n > 0").groupBy("n", "hash_a", "hash_b")
                         .agg(F.min("id").alias("chosen")), "copies")
    firsts = summaries.join(copies.select(F.col("chosen").alias("id")), "id", "left_semi")

    # One shuffle by tile finds, for each document, whether the tile holds another
    # of similar size, and the smallest document of its own size band.
    sized = "partition by tile order by n"
    near = (f"{percent} * n <= 100 * lag(n) over ({sized}) or "
            f"{percent} * lead(n) over ({sized}) <= 100 * n")
    band = f"floor(ln(n) / ln(100.0 / {percent}))"
    tiles = materialize(
        firsts.select("id", "n", F.posexplode("tiles").alias("at", "tile"))
        .selectExpr("*", f"{near} as near").where("near")
        .selectExpr("id", "n", "at", "tile", f"min(id) over (partition by tile, {band}) as low"), "tiles")

    # First each document against the smallest one of its band: that joins the
    # bulk of a large group without looking at all its pairs.
    stars = _linked(tiles.where("id > low").select(F.col("low").alias("a"), F.col("id").alias("b")).distinct(),
                    summaries, texts, words, percent)
    joined = smallest_linked(stars)

    # Then, in tiles that still hold several groups, the pairs across groups.
    mixed = (tiles.join(joined, "id", "left").withColumn("part", F.coalesce("component", "id"))
             .selectExpr("id", "n", "at", "tile", "part", "min(part) over (partition by tile) as least",
                         "max(part) over (partition by tile) as most")
             .where("least < most").select("id", "n", "at", "tile", "part")
             .join(summaries.select("id", "narrow", "parities"), "id"))
    one, two = mixed.alias("one"), mixed.alias("two")
    across = (one.join(two, (F.col("one.tile") == F.col("two.tile")) & (F.col("one.part") < F.col("two.part"))
                       & _places_allow(F.col("one.n"), F.col("one.at"), F.col("two.n"), F.col("two.at"), percent)
                       & _bitmaps_allow(F.col("one.n"), F.col("one.narrow"), F.col("two.n"),
                                        F.col("two.narrow"), percent)
                       & _parities_allow(F.col("one.n"), F.col("one.parities"), F.col("two.n"),
                                         F.col("two.parities"), percent))
              .select(F.col("one.id").alias("a"), F.col("two.id").alias("b")).distinct())
    groups = smallest_linked(stars.union(_linked(across, summaries, texts, words, percent)))

    of_copies = (copies.join(groups, F.col("chosen") == groups["id"], "left")
                 .select("n", "hash_a", "hash_b", F.coalesce("component", "chosen").alias("component")))
    return (summaries.select("id", "n", "hash_a", "hash_b").join(of_copies, ["n", "hash_a", "hash_b"], "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the near copies: the smallest id of each group stays."""
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__kept"))
    return docs.join(kept, docs[id_col] == kept["__kept"], "left_semi")
