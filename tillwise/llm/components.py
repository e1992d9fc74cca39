"""Distributed union-find: the smallest member of each connected group."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillwise.config import materialize


def _stars(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of each node at the smallest id next to it."""
    if larger_only:
        sides = pairs.union(pairs.select("b", "a")).toDF("node", "near")
    else:
        sides = pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = sides.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
    linked = sides.join(least, "node")
    if larger_only:
        out = linked.where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    else:
        out = (linked.select(F.col("near").alias("a"), F.col("low").alias("b"))
               .union(least.select("node", "low")))
    return out.where("a <> b").distinct()


def smallest_linked(pairs: DataFrame) -> DataFrame:
    """(id, component) for every id that some pair links to another.

    ``pairs`` has two id columns. ``component`` is the smallest id that can be
    reached. Each step replaces links by links to smaller neighbours (the large
    and the small star in turn) and writes them to the shared folder, so a lost
    executor repeats one step at most. Nulls and self links are ignored.
    """
    first, second = pairs.columns[:2]
    links = materialize(pairs.select(F.col(first).alias("a"), F.col(second).alias("b"))
                        .where("a <> b").distinct(), "links")
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        links = materialize(_stars(_stars(links, True), False), "links")
    roots = links.select("b").distinct().select("b", F.col("b").alias("c"))
    return links.union(roots).toDF("id", "component")
