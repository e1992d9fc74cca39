"""Near-duplicate groups against a brute-force join over all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tillwise.llm import near_duplicates
from tillwise.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups


def _set(text, words=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, 1)))


def _expected(rows):
    sets, root = {i: _set(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def _rows():
    """Made-up texts: random words, edited copies, chains of edits, odd cases."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    for _ in range(120):
        words = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", "\n"]).join(words) + rng.choice(["", " extra"]))
    licence = " the same closing line of nine words ends here"
    texts += [" ".join(rng.choices(vocabulary, k=40)) + licence for _ in range(40)]
    texts += [None, "", " \n\t ", "one", "One", "one two", "one\ttwo", "a b c d e", "A b c d e", "a b c d e f"]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("share", [0.002, 0.05])
def test_groups_match_brute_force(spark, share):
    rows = _rows()
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in rows], "text string, doc_id long, n string, tile int")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicate_groups(docs, frequent_share=share).collect()}
    assert got == _expected(rows)


def test_one_document_of_each_group_stays_with_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text, "a"), (1, text + " end", "b"), (2, None, None), (4, "other", "c")],
                                 "doc_id long, text string, source string")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []


def test_late_shared_shingles_leave_no_room_for_a_link(spark):
    places = spark.createDataFrame([(0, 0), (11, 0), (11, 11), (12, 0), (0, 12)], "a int, b int")
    room = near_duplicates._places_allow(F.lit(100), F.col("a"), F.lit(100), F.col("b"), 80)
    assert [r[0] for r in places.select(room).collect()] == [True, True, True, False, False]


def test_long_texts_that_share_a_passage_are_told_apart_early(spark, monkeypatch):
    """Made-up long texts: each shares a passage with the next, and one has an edited copy."""
    rng = random.Random(8)
    passages = [[f"p{rng.randrange(10 ** 6)}" for _ in range(200)] for _ in range(11)]
    texts = [[f"w{rng.randrange(10 ** 6)}" for _ in range(1500)] + passages[i] + passages[i + 1] for i in range(10)]
    texts.append(texts[3][:700] + ["edited"] * 5 + texts[3][700:])
    rows = list(enumerate(map(" ".join, texts)))
    compared, linked = [], near_duplicates._linked

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return linked(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_linked", counted)
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()} == _expected(rows)
    assert compared[1] <= 1
