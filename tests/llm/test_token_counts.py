"""Token totals against counts worked out by hand."""

import base64
import os

import pytest
import tiktoken

from tillwise.config import new_run_dir
from tillwise.llm.token_counts import PATTERN, TokenTotals, count_tokens, insert_documents, text_tokens

COLUMNS = "kind string, source string, lang string, tokenizer string, tokens long, old_tokens long"


@pytest.fixture
def ranks(tmp_path):
    """A vocabulary of all bytes and one merged token."""
    tokens = [bytes([b]) for b in range(256)] + [b"ab"]
    path = tmp_path / "tiny.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    return str(path)


def test_changes_add_up_and_batches_count_once(spark):
    totals = TokenTotals(spark, new_run_dir(spark, "totals"))
    first = spark.createDataFrame([("insert", "a", "en", "v1", 10, None), ("insert", "a", "en", "v1", 5, None),
                                   ("insert", None, "de", "v1", 7, None), ("insert", "b", "en", "v2", None, None)], COLUMNS)
    second = spark.createDataFrame([("revise", "a", "en", "v1", 4, 10), ("delete", None, "de", "v1", 7, None)], COLUMNS)
    assert totals.apply(first, "1") and not totals.apply(first, "1") and totals.apply(second, "2")
    assert not totals.apply(second, "2")
    assert {tuple(r) for r in totals.read().collect()} == {("a", "en", "v1", 2, 9), ("b", "en", "v2", 1, 0)}


def test_unknown_change_is_an_error(spark):
    totals = TokenTotals(spark, new_run_dir(spark, "totals"))
    with pytest.raises(Exception, match="unknown kind"):
        totals.apply(spark.createDataFrame([("move", "a", "en", "v1", 1, None)], COLUMNS), "1")
    assert totals.read().collect() == []


def test_documents(spark, ranks):
    rows = [(1, "ab ab", "en", "s", 5), (2, None, "en", "s", 0), (3, "", None, None, 0), (4, "é", "en", "t", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens int")
    assert {r["row"].doc_id: r["tokens"] for r in count_tokens(docs, ranks).collect()} == {1: 3, 2: 0, 3: 0, 4: 2}
    totals = insert_documents(docs, ranks, TokenTotals(spark, new_run_dir(spark, "totals")), "1")
    assert {tuple(r) for r in totals.collect()} == {
        ("s", "en", "tiny.tiktoken", 2, 3), (None, None, "tiny.tiktoken", 1, 0), ("t", "en", "tiny.tiktoken", 1, 2)}


def test_long_white_space_counts_like_any_other():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for space in (" " * 20_000, " \n" * 7_000 + "\t", "　" * 12_000 + " "):
        for text in (space, "a" + space, space + "b c", "a." + space + "b" + space + "\x1f c"):
            assert text_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    assert text_tokens(encoding, "a" + " " * 1_000_000 + "b") > 1
