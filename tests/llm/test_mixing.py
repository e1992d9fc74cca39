"""Mixing against targets worked out in plain Python."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillwise.llm import mixing
from tillwise.llm.mixing import _hypergeometric, mix, mix_report, split_quotas


def _docs(spark, n=600):
    """Made-up texts of random length in sources of very different size."""
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randint(1, 3) for _ in range(rng.randint(0, 60))),
             rng.choice(["a"] * 12 + ["b", "é", "c", "c", None, "z"]), "x") for i in range(n)]
    return spark.createDataFrame(rows + [(n, None, "only nulls", "x")],
                                 "doc_id long, text string, source string, mix_shard string")


def _targets(sizes, share=1.5):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_report_meets_targets(spark):
    docs = _docs(spark)
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = mix_report(docs).collect()
    assert len(rows) == len(source)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        assert r.taken in (0, r["size"], 2 * r["size"])
    want = _targets(sizes)
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]]
        assert abs(r.target - want[source[r.doc_id]]) < 1e-6
    assert all(want[s] - 10 <= taken[s] <= want[s] + 1e-6 for s in sizes)
    assert sorted(mix_report(docs).collect()) == sorted(rows)


def test_mix_takes_what_the_report_says(spark):
    docs = _docs(spark)
    got = mix(docs, shards=5)
    assert set(got.columns) == set(docs.columns)
    rows = got.collect()
    copies = Counter(r.doc_id for r in rows)
    for r in mix_report(docs).collect():
        assert r["size"] == 0 or copies[r.doc_id] * r["size"] == r.taken
    assert {r.mix_shard for r in rows} == set(range(5))


def test_report_counts_the_rows_of_the_mix(spark, monkeypatch):
    docs = _docs(spark, 60)
    before = {r.doc_id: r.taken for r in mix_report(docs).collect()}
    monkeypatch.setattr(mixing, "mix", lambda *args, **options: mix(*args, **options).where("doc_id % 2 = 0"))
    assert {r.doc_id: r.taken for r in mix_report(docs).collect()} == {i: 0 if i % 2 else n for i, n in before.items()}


def test_quotas_add_up_and_shards_are_even(spark):
    quotas = spark.createDataFrame([(0, 900), (1, 90), (2, 10), (3, 0)], "place int, count long")
    rows = split_quotas(quotas, 7).collect()
    by_place, by_shard = Counter(), Counter()
    for r in rows:
        by_place[r.place] += r["count"]
        by_shard[r.shard] += r["count"]
    assert by_place == {0: 900, 1: 90, 2: 10}
    assert len(by_shard) == 7 and max(by_shard.values()) - min(by_shard.values()) <= 4


def test_hypergeometric_distribution(spark):
    draws = spark.range(4000).select(((F.col("id") + 0.5) / 4000).alias("u")).select(
        _hypergeometric(F.lit(20).cast("long"), F.lit(8).cast("long"), F.lit(5).cast("long"), F.col("u")).alias("k"))
    got = Counter(r.k for r in draws.collect())
    from math import comb
    for k in range(6):
        assert abs(got[k] / 4000 - comb(8, k) * comb(12, 5 - k) / comb(20, 5)) < 0.001


def test_empty_table(spark):
    docs = _docs(spark, 1).limit(0)
    assert mix_report(docs).collect() == [] and mix(docs).collect() == []
