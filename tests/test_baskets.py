"""Itemsets and rules against brute-force counting on baskets built here."""

import itertools
from fractions import Fraction

import pytest

from tillwise.operators import baskets as bk


def _baskets(spark, rows):
    return spark.createDataFrame([(f"i{n}", sorted(set(b))) for n, b in enumerate(rows)],
                                 "invoice_no string, items array<string>")


def _brute(rows, min_support):
    n = len(rows)
    items = sorted({i for b in rows for i in b})
    freq = {}
    for size in range(1, len(items) + 1):
        for combo in itertools.combinations(items, size):
            f = sum(1 for b in rows if set(combo) <= set(b))
            if Fraction(f) >= Fraction(str(min_support)) * n:
                freq[combo] = f
    rules = {}
    for s, f in freq.items():
        if len(s) < 2:
            continue
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                c = tuple(x for x in s if x not in a)
                if n * f >= freq[a] * freq[c]:
                    rules[(a, c)] = (f / n, f / freq[a], n * f / (freq[a] * freq[c]))
    return freq, rules


def test_small_fixture(spark):
    rows = [["a", "b", "c"], ["a", "b", "c"], ["a", "b"], ["d"]]
    b = _baskets(spark, rows)
    sets = bk.frequent_itemsets(b, 0.5, 4)
    assert sets.count() == 7
    rules = bk.association_rules(sets, 4).collect()
    assert len(rules) == 12
    assert all(abs(r["lift"] - 4 / 3) < 1e-12 for r in rules)
    assert sum(1 for r in rules if len(r["consequent"]) == 2) == 3


def test_support_rounding_keeps_boundary_sets(spark):
    rows = [["a"]] * 7 + [["b"]] * 93
    sets = {tuple(r["items"]) for r in bk.frequent_itemsets(_baskets(spark, rows), 0.07, 100).collect()}
    assert sets == {("a",), ("b",)}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_baskets_match_brute_force(spark, seed):
    import random
    rng = random.Random(seed)
    items = list("abcdefg")
    rows = [rng.sample(items, rng.randint(1, 5)) for _ in range(60)]
    freq, rules = _brute(rows, 0.1)
    b = _baskets(spark, rows)
    sets = bk.frequent_itemsets(b, 0.1, len(rows))
    got = {tuple(r["items"]): r["freq"] for r in sets.collect()}
    assert got == freq
    got_rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["support"], r["confidence"], r["lift"])
                 for r in bk.association_rules(sets, len(rows)).collect()}
    assert set(got_rules) == set(rules)
    for k, v in rules.items():
        assert all(abs(x - y) < 1e-12 for x, y in zip(got_rules[k], v))


def test_labels_lift_matrix_and_top_rules(spark):
    rows = [["a", "b", "c"], ["a", "b", "c"], ["a", "b"], ["d"]]
    sets = bk.frequent_itemsets(_baskets(spark, rows), 0.5, 4)
    rules = bk.association_rules(sets, 4)
    labels = {r["label"] for r in bk.rule_labels(rules).collect()}
    assert "a, b → c" in labels
    lifts = bk.lift_matrix(rules).collect()
    assert len(lifts) == 6
    top = bk.top_rules(rules, 5).collect()
    assert len(top) == 5
    assert [", ".join(r["antecedent"]) for r in top][:2] == ["a", "a"]


def test_basket_matrix_is_dense(spark):
    lines = spark.createDataFrame(
        [("1", "x", 2), ("1", "x", 3), ("2", "y", 1), ("2", "x", -1)],
        "invoice_no string, description string, quantity bigint")
    m = {(r["invoice_no"], r["description"]): r["quantity"]
         for r in bk.basket_matrix(lines, ["x", "y", "z"]).collect()}
    assert m == {("1", "x"): 5, ("1", "y"): 0, ("1", "z"): 0,
                 ("2", "x"): -1, ("2", "y"): 1, ("2", "z"): 0}
    baskets = {r["invoice_no"]: r["items"] for r in bk.baskets(lines).collect()}
    assert baskets == {"1": ["x"], "2": ["y"]}
