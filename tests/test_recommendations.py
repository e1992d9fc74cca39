"""Basket recommendations against every rule tried on every basket. The baskets
are made up for the test."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillwise.operators import baskets as bk
from tillwise.operators import recommendations as rec


def made_up_baskets(n, seed):
    draw = random.Random(seed)
    bundles = [["cup", "saucer", "spoon"], ["Été", "été"], ["a", "b", "c", "d"]]
    return [(str(i), sorted(set(draw.choice(bundles)[:draw.randrange(1, 5)] + draw.sample("abcdefgh", draw.randrange(4))))) for i in range(n)]


def brute_force(baskets, least):
    sets = [set(items) for _, items in baskets]
    items = sorted(set().union(*sets))
    counts = {}
    for size in range(1, 8):
        new = {c: sum(s.issuperset(c) for s in sets) for c in combinations(items, size)}
        new = {c: f for c, f in new.items() if f >= least}
        if not new:
            break
        counts |= new
    rows = []
    for number, held in baskets:
        found = {}
        for whole, f in counts.items():
            for item in whole:
                rest = tuple(x for x in whole if x != item)
                if rest and item not in held and set(rest) <= set(held):
                    lift = Fraction(len(sets) * f, counts[rest] * counts[(item,)])
                    if lift >= 1:
                        found.setdefault(item, []).append((lift, f / counts[rest]))
        order = sorted(found, key=lambda item: (-max(found[item])[0], item))
        rows += [(number, item, k + 1, float(max(found[item])[0]), max(c for _, c in found[item]), len(found[item]))
                 for k, item in enumerate(order)]
    return sorted(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    baskets = made_up_baskets(120, seed)
    frame = spark.createDataFrame(baskets, "invoice_no string, items array<string>")
    sets = bk.frequent_itemsets(frame, 0.05, len(baskets)).cache()
    rules = rec.rules_by_rarest_item(bk.rule_counts(sets, F.lit(len(baskets))), sets)
    got = sorted(map(tuple, rec.recommend(frame, rules, len(baskets)).collect()))
    want = brute_force(baskets, 6)
    assert [r[:3] + r[5:] for r in got] == [r[:3] + r[5:] for r in want] and want
    assert all(abs(g[3] - w[3]) < 1e-9 and abs(g[4] - w[4]) < 1e-12 for g, w in zip(got, want))


def test_ratios_too_close_for_doubles_keep_their_order(spark):
    n = 10**9
    frame = spark.createDataFrame([(1, n - 1, n), (2, n, n + 1), (3, 2 * n, 2 * n + 2)], "id int, a long, b long")
    assert (n - 1) / n == n / (n + 1)
    ratio = rec.exact_ratio(frame["a"], frame["b"].cast("decimal(38,0)"))
    rows = {r["id"]: tuple(r["x"]) for r in frame.select("id", ratio.alias("x")).collect()}
    assert rows[1] < rows[2] == rows[3]
