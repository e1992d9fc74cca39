"""Token alignment against sets of token ends worked out one document at a time."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillwise.llm import token_alignment as ta

SCHEMA = "doc_id long, text string, n_a string, row string"
# Made up for the test: special strings, odd white space, characters that B cannot give back, one long text.
TEXTS = [None, "", " ", "a  b", "The cat sat on the mat.", "La niña comió piñas, ¿no?", "<|endoftext|></s>[INST]", "a▁b", "語学 é\r\n\t",
         "tab\tand\n\nlines ", "the mat " * 900, "x" * 3000, "0123456789" * 30, "\x00\x7f", "The cat sat on the mat."]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(files, rows):
    import sentencepiece
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(files[0])
    a_model.encode_special_tokens = True
    letters = ta.byte_alphabet()
    b_model = sentencepiece.SentencePieceProcessor(model_file=files[1])

    def piece(i):
        name = b_model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b_model.is_byte(i) else name.replace("▁", " ").encode()

    counts, docs = Counter(), {}
    for doc_id, text in rows:
        a, b, links, groups = [], [], [], []
        if text and b"".join(map(piece, b_model.encode(text))) == (" " + text).encode():
            a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
            ends_a = np.cumsum([len(bytes(letters[c] for c in a_model.id_to_token(i))) for i in a]).tolist()
            ends_b = np.cumsum([len(piece(i)) for i in b]).tolist()
            last = (0, 0)
            for end in sorted(set(ends_a) & set(ends_b)):
                i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
                links.append((a[i - 1], b[j - 1]))
                groups.append(",".join(map(str, a[last[0]:i])) + "|" + ",".join(map(str, b[last[1]:j])))
                last = i, j
        counts.update(links)
        docs[doc_id] = a, b, links, ";".join(groups)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return sorted((i, len(a), len(b), len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
                   hashlib.sha256(groups.encode()).hexdigest() if a else "") for i, (a, b, links, groups) in docs.items())


def test_report_matches_brute_force(spark, files, monkeypatch):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA).repartition(3)
    got = ta.alignment_report(docs, *files)
    assert sorted(map(tuple, got.collect())) == brute_force(files, rows)
    assert ta.alignment_report(docs.limit(0), *files).collect() == []


def test_links_and_totals_meet_one_slice_at_a_time(spark, files, capsys):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    ta.alignment_report(docs, *files).explain()
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan and "collect_list" not in plan


def test_aligned_rows_hold_the_input_and_both_token_lists(spark, files):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], SCHEMA)
    for row in ta.align_tokens(docs, *files).collect():
        assert tuple(row["row"]) == (row["row"]["doc_id"], TEXTS[row["row"]["doc_id"]], "x", "y")
        assert len(row["a_links"]) == len(row["b_links"])
        if row["a_ids"]:
            assert (row["a_links"][-1] + 1, row["b_links"][-1] + 1) == (len(row["a_ids"]), len(row["b_ids"]))


def test_lockstep_merge_does_not_depend_on_the_stretches():
    rng = np.random.default_rng(1)
    ends_a, ends_b = (np.unique(np.append(rng.integers(1, 5000, 2000), 5000)) for _ in range(2))
    for step in (7, 500, 5000):
        i, j = ta.merge_ends(ends_a, ends_b, np.union1d(np.arange(0, 5000, step), [5000]))
        assert ends_a[i].tolist() == ends_b[j].tolist() == np.intersect1d(ends_a, ends_b).tolist()


def test_a_million_spaces(files):
    a, b = ta._read(*files)
    x = ta.align(["a" + " " * 1_000_000 + "b"], ta.ByteTokens(a), ta.PieceTokens(b))
    assert len(x.a) >= 1 and x.link_a[-1] == len(x.a) - 1 and x.link_b[-1] == len(x.b) - 1
