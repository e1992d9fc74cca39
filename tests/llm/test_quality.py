"""Quality counts against plain Python; the verdict on small made-up texts."""

import random
import re

from pyspark.sql import functions as F

from tillwise.llm.quality import clean_lines, line_passes, quality_report


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen = {}
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    hit = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(hit), len(words) < 10 or 100 * len(hit) > 20 * len(words))


def test_counts_match_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "one", "a b c d e", "a b c d e a b c d e", "x " * 3000, "é\x0bü\x1cz q\u0085w 𝒳"]
    for _ in range(80):
        texts.append("".join(rng.choice(["a", "b", "É", "#", "|"]) + rng.choice([" ", " ", "\n", "\t\r\n"])
                             for _ in range(rng.randint(1, 60))))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words string, row int")
    got = {r.doc_id: tuple(r)[1:7] for r in quality_report(docs).collect()}
    assert got == {i: _expected(t) for i, t in enumerate(texts)}


def test_verdict(spark):
    prose = "\n".join(f"Line {i} tells of the {i}th day at sea, and of the weather." for i in range(6))
    menu = "\n".join(["Home | Shop | About", "Contact | Imprint | Help"] * 8)
    texts = {1: prose, 2: menu, 3: prose + "\n" + menu[:70], 4: prose + "\nAll rights reserved.", 5: prose.upper()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["row"].doc_id: (r["kept"], r["clean_text"]) for r in clean_lines(docs, most_repeated=100).collect()}
    assert {i: k for i, (k, _) in got.items()} == {1: True, 2: False, 3: True, 4: True, 5: False}
    assert got[3][1] == got[4][1] == prose


def test_navigation_lines_fail(spark):
    menus = ["Home » News »", "Next page »", "Home, News, Sport,", "Home; Shop; About us;", "You are here: Home › Shop ›)", "Back to top.",
             "Skip to content:", "Page 2 of 10.", "Read more…", "1, 2, 3, 4,", "Start · Forum · Hilfe »"]
    prose = ["He said »yes«.", "« Bonjour »", "nous partirons demain. »", "However, we left early,", "Peter, Paul and Mary sang.",
             "We turned to the next page.", "Paris, Rome, Bonn.", "Una col·lecció nova,", "and the rest, as they say, is history;"]
    lines = spark.createDataFrame([(x,) for x in menus + prose], "line string")
    assert [r.line for r in lines.where(line_passes(F.col("line"))).collect()] == prose


def test_empty_table(spark):
    assert quality_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
