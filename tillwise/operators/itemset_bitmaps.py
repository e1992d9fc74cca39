"""Frequent itemsets of many groups of baskets at once, from bitmaps.

Baskets are numbered, and each item of a group has one bit for every basket that
holds it, 64 baskets to a number. The baskets that hold two itemsets are the bits
both have, so longer itemsets come from joining shorter ones that agree in all
but their last item and counting the common bits. Every pass extends the itemsets
of all groups by one item. The bits of a large group lie on as many rows as it
has baskets by 64, so no task receives a whole group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.config import materialize


def _first_bits(baskets: DataFrame, group: str, basket_id: str) -> DataFrame:
    """(group, head, last, word, bits) of single items; ``head`` is empty.

    Baskets are laid out by group before they are numbered, so that the words of
    a group are full.
    """
    laid_out = baskets.repartitionByRange(group, basket_id).sortWithinPartitions(group)
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    return (laid_out.select(group, F.monotonically_increasing_id().alias("place"), "items")
            .select(group, F.shiftright("place", 6).alias("word"), bit.alias("bit"), F.explode("items").alias("last"))
            .groupBy(group, "last", "word").agg(F.bit_or("bit").alias("bits"))
            .select(group, F.array().cast("array<string>").alias("head"), "last", "word", "bits"))


def frequent_itemsets(baskets: DataFrame, group: str, basket_id: str, min_support: float) -> DataFrame:
    """All itemsets in at least ``min_support`` of their group's baskets.

    ``baskets`` has the group, a basket id and the distinct ``items``. Returns the
    group, the sorted items, their number of baskets ``freq``, and ``n_baskets``
    of the group.
    """
    least = F.greatest(F.ceil(F.lit(Decimal(str(min_support))) * F.col("n_baskets")), F.lit(1)).cast("bigint")
    sizes = materialize(baskets.groupBy(group).agg(F.count("*").alias("n_baskets")).withColumn("least", least), "group-sizes")
    bits = materialize(_first_bits(baskets, group, basket_id), "item-bits")
    found = []
    while True:
        frequent = (bits.groupBy(group, "head", "last").agg(F.sum(F.bit_count("bits")).alias("freq"))
                    .join(sizes, group).where(F.col("freq") >= F.col("least")).drop("least"))
        frequent = materialize(frequent, "itemsets")
        found.append(frequent)
        if frequent.isEmpty():
            break
        known = bits.join(frequent, [group, "head", "last"], "left_semi")
        a = known.select(group, "head", "word", F.col("last").alias("a"), F.col("bits").alias("bits_a"))
        b = known.select(group, "head", "word", F.col("last").alias("b"), F.col("bits").alias("bits_b"))
        both = a.join(b, [group, "head", "word"]).where("a < b and bits_a & bits_b <> 0")
        bits = materialize(both.select(group, F.array_append("head", F.col("a")).alias("head"), F.col("b").alias("last"), "word",
                                       F.expr("bits_a & bits_b").alias("bits")), "item-bits")
    out = found[0]
    for longer in found[1:]:
        out = out.unionByName(longer)
    return out.select(group, F.array_append("head", F.col("last")).alias("items"), "freq", "n_baskets")
