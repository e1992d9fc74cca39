"""Exact dedup against a dictionary of texts without white space."""

import hashlib
import random
import re

import pytest

from tillwise.config import new_run_dir
from tillwise.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest string"


def brute_force(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return sorted((doc_id, min(members)[1], len(members), min(members)[1] == doc_id, hashlib.sha256(text.encode()).hexdigest())
                  for text, members in groups.items() for _, doc_id in members)


def made_up_rows(n, seed=3):
    """Texts made up for the test: blanks, repeats, other white space and one very long text."""
    draw = random.Random(seed)
    texts = [None, "", " \t\n", " ", "é a", "eá", "a b", "ab ", "a  b", "A b", "x" * 200_000, "a\x0bb\x0cc", "a\x00b"]
    return [(i, draw.choice(texts), "clash") for i in range(n)]


@pytest.mark.parametrize("loads", [1, 2, 5])
def test_any_order_of_loads_gives_the_same_verdicts(spark, loads):
    rows = made_up_rows(300)
    shuffled = random.Random(loads).sample(rows, len(rows))
    prints = exact_dedup.digests(spark.createDataFrame(shuffled, SCHEMA))
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "test-digests"))
    for k in range(loads):
        part = spark.createDataFrame(shuffled[k::loads], SCHEMA)
        assert index.add(exact_dedup.digests(part), f"load{k}")
    assert not index.add(prints, "load0")
    assert sorted(map(tuple, exact_dedup.verdicts(prints, index).collect())) == brute_force(rows)


def test_an_index_opened_again_knows_its_texts(spark):
    root = new_run_dir(spark, "test-digests")
    old = spark.createDataFrame([(5, "one text", ""), (6, "other", "")], SCHEMA)
    exact_dedup.DigestIndex(spark, root, buckets=12).add(exact_dedup.digests(old), "old")
    again = exact_dedup.DigestIndex(spark, root, buckets=16)
    assert again.buckets == 12
    new = spark.createDataFrame([(7, "onetext", "a"), (8, "new", "b"), (9, "o t h e r", "c")], SCHEMA)
    again.add(exact_dedup.digests(new), "new")
    assert sorted(tuple(r) for r in exact_dedup.without_copies(new, again).collect()) == [(8, "new", "b"), (9, "o t h e r", "c")]


def test_the_index_is_not_shuffled(spark):
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "test-digests"))
    rows = exact_dedup.digests(spark.createDataFrame(made_up_rows(50), SCHEMA))
    index.add(rows, "first")
    plan = index._unknown(rows)._jdf.queryExecution().toString()
    assert "Bucketed: true" in plan and plan[plan.index("== Physical Plan =="):].count("Exchange") == 1


def test_empty_table_and_missing_ids(spark):
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "test-digests"))
    none = exact_dedup.digests(spark.createDataFrame([], SCHEMA))
    index.add(none, "none")
    assert exact_dedup.verdicts(none, index).collect() == []
    some = exact_dedup.digests(spark.createDataFrame([(None, "a", ""), (3, "a", ""), (None, "b", "")], SCHEMA))
    index.add(some, "some")
    got = {(r["id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.verdicts(some, index).collect()}
    assert got == {(None, 3, 2, False), (3, 3, 2, True), (None, None, 1, True)}
