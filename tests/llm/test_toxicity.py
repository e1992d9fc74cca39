"""Held-out accuracy of the toxicity score on made-up labelled texts."""

import random
import tracemalloc

import pyarrow as pa

from tillwise.llm import toxicity


def _texts(n, seed):
    """Made-up texts: neutral invented words, and invented insults in the toxic third."""
    rng = random.Random(seed)
    neutral = ["".join(rng.choices(["ba", "ne", "ro", "ti", "lu", "mo"], k=rng.randint(1, 4))) for _ in range(400)]
    insults = ["grumblefoot", "snotlout", "wretchling", "dungbrain"]
    rows = []
    for i in range(n):
        words = rng.choices(neutral, k=rng.randint(20, 200))
        if i % 3 == 0:
            for _ in range(rng.randint(2, 5)):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_held_out_accuracy(spark):
    rows = _texts(900, 1)
    table = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(-1, None, None), (-2, "", "y")],
                                  "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(-5, 1), (7, None)],
                                   "doc_id long, toxic int")
    model = toxicity.fit(table, labels)
    scored = {r["row"].doc_id: r["score"] for r in toxicity.score(table, model).collect()}
    assert len(scored) == len(rows) + 2 and all(0 <= s <= 1 for s in scored.values())
    held_out = [(scored[i] >= 0.7) == bool(y) for i, _, y in rows if i >= 600]
    assert sum(held_out) > 0.95 * len(held_out)
    kept = toxicity.without_toxic(table, model)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scored.items() if s < 0.7}


def test_labels_of_one_kind_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert all(r["score"] < 0.7 for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect())
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), labels.limit(0))).collect() == []
    both = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    assert len(toxicity.score(docs, toxicity.fit(docs, both)).collect()) == 2


def test_scoring_memory_stays_small():
    texts = pa.array([t for _, t, _ in _texts(2500, 2)])
    assert texts.nbytes > 1 << 20
    toxicity.features(texts[:10], b" toxic", b" ordinary")
    tracemalloc.start()
    toxicity.features(texts, b" toxic", b" ordinary")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * texts.nbytes
