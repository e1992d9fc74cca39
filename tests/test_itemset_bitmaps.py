"""Itemsets of many groups at once against FP-growth on each group. The baskets
are made up for the test."""

import random

from tillwise.operators import baskets as bk
from tillwise.operators.itemset_bitmaps import frequent_itemsets


def test_all_groups_match_their_own_fp_growth(spark):
    draw = random.Random(4)
    sizes = {"large": 900, "Large": 70, "few": 3, "é": 64, "one": 1}
    rows = [(group, f"{i}", sorted(set(draw.choices("abcdefgh", [9, 8, 7, 3, 3, 2, 1, 1], k=draw.randrange(1, 7)))))
            for group, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "country string, invoice string, items array<string>").repartition(5)
    got = frequent_itemsets(frame, "country", "invoice", 0.07).collect()
    for group, n in sizes.items():
        alone = frame.where(frame["country"] == group)
        want = sorted((tuple(r["items"]), r["freq"]) for r in bk.frequent_itemsets(alone, 0.07, n).collect())
        assert sorted((tuple(r["items"]), r["freq"]) for r in got if r["country"] == group) == want and want
        assert {r["n_baskets"] for r in got if r["country"] == group} == {n}


def test_no_baskets(spark):
    none = spark.createDataFrame([], "country string, invoice string, items array<string>")
    assert frequent_itemsets(none, "country", "invoice", 0.05).collect() == []
