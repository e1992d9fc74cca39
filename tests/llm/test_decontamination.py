"""Benchmark passages against a brute-force search; the index against plain scans."""

import hashlib
import random
import re

import numpy as np
import pytest

from tillwise.llm.decontamination import cut_passages, passage_report
from tillwise.llm.phrase_index import PhraseIndex, suffix_order


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items):
    out = {}
    for i, text in docs:
        words, hit, found = _words(text), set(), set()
        for item, item_text in items:
            phrase = _words(item_text)
            size = min(10, len(phrase))
            for k in range(len(phrase) - size + 1 if phrase else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == phrase[k:k + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[i] = (len(words), len(hit), len(found), digest, bool(hit))
    return out


def _tables(seed=3):
    """Made-up items and documents, some with passages of the items."""
    rng = random.Random(seed)
    vocabulary = [f"é{i}" if i % 5 == 0 else f"Ab{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(15) if i != 4]
    items += [(4, "zz yy"), (50, ""), (51, None), (52, "..."), (7, "second text of a repeated id, made of nine words")]
    docs = []
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 2)):
            source = (rng.choice(items)[1] or "").split(" ")
            a = rng.randrange(len(source))
            at = rng.randint(0, len(words))
            words[at:at] = source[a:a + rng.randint(5, 25)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(words).upper() if i % 3 else " ".join(words)))
    return docs + [(200, None), (201, ""), (202, "zz"), (203, "zz. YY"), (204, "Yy zz")], items


@pytest.mark.parametrize("block_words", [2_000_000, 300])
def test_report_matches_brute_force(spark, block_words):
    docs, items = _tables()
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, items string")
    got = passage_report(table, spark.createDataFrame(items, "item_id long, text string"), block_words=block_words)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected(docs, items)


def test_cut_texts_hold_no_passage_and_clean_texts_stay(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    rows = [(1, f"Before, {item.upper()}! After.", "row"), (2, "Nothing here.", "x"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts string")
    got = cut_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert got.columns == docs.columns
    assert sorted(got.collect()) == [(1, "Before, \n! After.", "row"), (2, "Nothing here.", "x"), (3, None, None)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert passage_report(docs, items).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert passage_report(one, items).first().n_hit == 0


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for size, top in ((1, 2), (50, 2), (400, 3), (400, 30)):
        runs = np.append(rng.integers(0, top, size), 0)
        index = PhraseIndex(runs, top)
        phrases = np.array([[0, 0, 1], [0, 1, 1], [1, 1, 1], [1, 2, 1], [0, 2, 1]])
        lengths = (phrases > 0).sum(axis=1)
        which, position = index.search(phrases, lengths)
        want = {(k, i) for k, n in enumerate(lengths) for i in range(len(runs) - n + 1)
                if (runs[i:i + n] == phrases[k, 3 - n:]).all()}
        assert sorted(zip(which.tolist(), position.tolist())) == sorted(want)
        assert suffix_order(runs).tolist() == sorted(range(len(runs)), key=lambda i: runs[i:].tolist())
