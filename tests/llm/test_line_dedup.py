"""Line dedup against a brute-force comparison of all lines."""

import random

from tillwise.llm.line_dedup import SHINGLE, drop_repeated_lines


def _expected(rows, percent=80):
    places = [(i, at, line) for i, t in rows if t is not None for at, line in enumerate(t.split("\n")) if line.strip(" \t\n\r\x0b\x0c")]
    places.sort()
    sets = [{x[k:k + SHINGLE] for k in range(max(len(x) - SHINGLE + 1, 1))} for _, _, x in places]
    root = list(range(len(places)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(places)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    gone = {places[k][:2] for k in range(len(places)) if find(k) != k}
    return {i: None if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if (i, at) not in gone) for i, t in rows}


def test_lines_match_brute_force(spark):
    """Made-up lines, some copied exactly and some with small edits."""
    rng = random.Random(9)
    line = lambda: " ".join("".join(rng.choices("abcdeéfgh", k=rng.randint(2, 9))) for _ in range(rng.randint(1, 30)))
    pool = [line() for _ in range(60)]
    rows = []
    for i in range(150):
        own = [line() for _ in range(rng.randint(0, 3))]
        for _ in range(rng.randint(0, 2)):
            copied = rng.choice(pool)
            own.append(copied if rng.random() < 0.5 or len(copied) < 120 else copied[:60] + "x" + copied[61:])
        rng.shuffle(own)
        rows.append((i * 7 % 150, "\n".join(own)))
    rows += [(200, None), (201, ""), (202, "\n \n"), (203, "one\none\n\none"), (204, "y"), (205, "y")]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, line string, key int")
    got = {r["row"].doc_id: r["text"] for r in drop_repeated_lines(docs).collect()}
    assert got == _expected(rows)


def test_varied_template_lines_match_brute_force(spark):
    """Made-up lines of a few templates: many links of a group run through lines in the middle of it."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    rows = []
    for _ in range(8):
        words, options = [word() for _ in range(40)], [[word() for _ in range(6)] for _ in range(6)]
        for _ in range(100):
            for k, own in enumerate(options):
                words[6 * k + 3] = rng.choice(own)
            rows.append((len(rows), " ".join(words)))
    got = {r["row"].doc_id: r["text"] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == _expected(rows)


def test_short_lines_with_one_change_go(spark):
    """Made-up lines, each followed by a copy with one character or one word of five letters changed."""
    rng = random.Random(4)
    rows = []
    for k in range(400):
        line = " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(9 if k % 2 else 16))
        at = 24 if k % 2 else 48
        rows += [(2 * k, line), (2 * k + 1, line[:at] + ("x" if k % 2 else "vwxyz") + line[at + (1 if k % 2 else 5):])]
    got = {r["row"].doc_id: r["text"] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == line for i, line in rows if i % 2 == 0)
    assert sum(got[i] == "" for i, _ in rows if i % 2) >= 396


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
