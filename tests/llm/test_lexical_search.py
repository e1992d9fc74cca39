"""Ranked search against scores computed one document at a time."""

import math
import random
import re
from collections import Counter

import numpy as np

from tillwise.llm import lexical_search

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCS, QUERIES = "doc_id long, text string, score string, rank string", "item_id long, text string, query string"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k):
    texts = {i: Counter(words(t)) for i, t in docs}
    n_docs = sum(1 for t in texts.values() if t)
    n_words = sum(t.total() for t in texts.values())
    df = Counter(word for t in texts.values() for word in t)
    out = set()
    for item, query in queries:
        scores = []
        for i, text in texts.items():
            m = 75 + 25 * text.total() * n_docs // max(n_words, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[word] + 1)))
                                * (10**9 * text[word] // (1000 * text[word] + 12 * m)) for word in words(query)), i))
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s < 0}
    return out


def made_up_texts(n, seed, longest=60):
    """Texts made up for the test from few and many words, in mixed case and with odd separators."""
    draw = random.Random(seed)
    vocabulary = ["the", "The", "of", "Été", "été", "x1", "naïve", "語"] + [f"w{i}" for i in range(120)]
    return [draw.choice([" ", ", ", "\n", "_"]).join(draw.choices(vocabulary, [30] * 8 + [1] * 120, k=draw.randrange(longest)))
            for _ in range(n)]


def found(spark, docs, queries, k=20):
    result = lexical_search.search(spark.createDataFrame([(i, t, "", "") for i, t in docs], DOCS).repartition(3),
                                   spark.createDataFrame([(i, t, "") for i, t in queries], QUERIES), k)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in result.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_matches_brute_force(spark, monkeypatch):
    docs = list(enumerate(made_up_texts(400, 1) + [None, "", " .,", "w1 " * 50_000, "w1 w2"] + ["w3 w4 copy"] * 60))
    queries = list(enumerate(made_up_texts(12, 2, 200) + [None, "", "unseen", "w3 copy", "w5 W5 w5"]))
    assert found(spark, docs, queries) == brute_force(docs, queries, 20)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 500)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 50)
    assert found(spark, docs, queries, 3) == brute_force(docs, queries, 3)


def test_masks_of_more_than_64_words():
    rng = np.random.default_rng(5)
    present = rng.random((150, 300)) < 0.02
    present[:, 200:] = present[:, :100]
    first, group = lexical_search._masks(present)
    assert len(first) == len({tuple(column) for column in present.T})
    assert (present[:, first][:, group] == present).all()


def test_masks_below_the_best_are_not_scored(monkeypatch):
    monkeypatch.setattr(lexical_search, "SCORED_AT_ONCE", 1)
    n = 1000
    docs = {0: (np.arange(5), np.ones(5, int)), 1: (np.arange(n), np.ones(n, int))}
    query = lexical_search.Query(np.array([0, 1]), np.array([1, 1]))
    asked = []

    class Ids(np.ndarray):
        def __getitem__(self, key):
            asked.append(np.size(key))
            return np.asarray(self)[key]

    ids, scores = lexical_search.best_in_block(query, np.array([5000, 10]), docs.get, np.full(n, 100), np.arange(n).view(Ids), 3)
    assert ids.tolist() == [0, 1, 2] and len(set(scores.tolist())) == 1 and sum(asked) == 5


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == set()
    assert found(spark, [(1, "a")], []) == set()
