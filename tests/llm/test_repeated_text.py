"""Repeated byte strings against a brute-force count of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tillwise.llm import repeated_text


def _expected(rows, length):
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(d[k:k + length] for d in data.values() for k in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d) + 1)
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = sum(gone[k] and not gone[k - 1] for k in range(len(d)))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out[i] = (len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def _rows(length):
    """Made-up texts with shared passages around the wanted length."""
    rng = random.Random(length)
    letters = "abcdefgh é\n"
    text = lambda n: "".join(rng.choices(letters, k=n))
    passages = [text(n) for n in (length // 2, length - 1, length, length + 1, 2 * length, 5 * length)]
    rows = [text(rng.randint(0, 3 * length)) + rng.choice(passages) + text(rng.randint(0, length)) for _ in range(60)]
    rows += [rows[0], rows[0], rows[1] + rows[2], rows[3][:-5], passages[5] * 2, "a" * (3 * length), "ab" * length,
             "", None, "x", text(length), text(40 * length)]
    return list(enumerate(rows))


@pytest.mark.parametrize("length,shard", [(400, 3 << 20), (120, 5000), (30, 2000)])
def test_report_matches_brute_force(spark, length, shard):
    rows = _rows(length)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    got = repeated_text.repeat_report(docs, length=length, shard_bytes=shard)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected(rows, length)


def test_one_phrase_in_many_surroundings(spark):
    """Made-up texts around one phrase: its group outgrows a shard many times."""
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    phrase = text(380)
    rows = [text(rng.randint(0, 300)) + phrase + text(rng.randint(0, 300)) for _ in range(1500)]
    rows += [rows[7][:-3], "x" + rows[8]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = repeated_text.repeat_report(docs, shard_bytes=20_000)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected(list(enumerate(rows)), 400)


def test_each_window_belongs_to_one_anchor():
    texts = [(t or "").encode() for _, t in _rows(120)]
    offsets = np.cumsum([0, *map(len, texts)])
    at, _, first, last = repeated_text._anchors(np.frombuffer(b"".join(texts), np.uint8), offsets, 120)
    windows = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
    assert windows.tolist() == [start + k for start, t in zip(offsets, texts) for k in range(len(t) - 119)]
    assert ((first <= at) & (at <= first + 20) & (last <= at)).all()


def test_empty_table(spark):
    assert repeated_text.repeat_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
