"""Token totals kept up to date from signed changes.

Each batch of inserts, deletes and revised counts adds signed amounts to the
totals by source, language and tokenizer version. A batch is committed once
under its id, so sending it again changes nothing, and no batch reads the
corpus or earlier batches.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwise.llm import flat_text as ft
from tillwise.streaming.tables import BatchLog

#: How the byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the tokenizer's pattern cannot take at once.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def text_tokens(encoding, text: str) -> int:
    """Number of tokens of a text of any length.

    The pattern makes one piece of a run of white space, without its last
    character where a word follows. Long runs are cut out and encoded as that
    piece, which gives the same tokens.
    """
    n = at = 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        n += len(encoding.encode_ordinary(text[at:run.start()])) + len(encoding._encode_single_piece(text[run.start():end]))
        at = end
    return n + len(encoding.encode_ordinary(text[at:]))


def count_tokens(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``row`` (the input row as a struct) and ``tokens`` for every document.

    ``ranks_path`` is a vocabulary file of base64 tokens and ranks on the
    machine that submits the job; tasks receive its content. Null and empty
    texts have no tokens. Special tokens in a text count as ordinary text. Texts
    are encoded whole; memory grows with the longest.
    """
    with open(ranks_path, "rb") as lines:
        vocabulary = lines.read()
    encodings = []

    def compute(texts: pa.Array) -> list:
        import tiktoken

        if not encodings:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
            encodings.append(tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))
        return [pa.array([text_tokens(encodings[0], t.as_py()) for t in texts], pa.int64())]

    return ft.map_texts(docs, text_col, compute, "tokens long")


class TokenTotals:
    """Additive totals under ``root``, a folder that all machines share."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchLog(spark, root)

    def apply(self, changes: DataFrame, batch: str) -> bool:
        """Commit a batch of changes; False when ``batch`` was committed before.

        ``changes`` has ``kind`` (insert, delete or revise), ``source``,
        ``lang``, ``tokenizer``, ``tokens`` (the count from now on; of a deleted
        document, the count it had) and ``old_tokens`` (the count before, for
        revise). Null counts are 0. Rows of another kind are an error.
        """
        count, old = (F.coalesce(F.col(c), F.lit(0).cast("long")) for c in ("tokens", "old_tokens"))
        wrong = F.raise_error(F.concat(F.lit("unknown kind of change: "), F.coalesce("kind", F.lit("null"))))
        signed = changes.select(
            "source", "lang", "tokenizer",
            F.when(F.col("kind") == "insert", 1).when(F.col("kind") == "delete", -1).when(F.col("kind") == "revise", 0)
            .otherwise(wrong.cast("int")).alias("documents"),
            F.when(F.col("kind") == "insert", count).when(F.col("kind") == "delete", -count).otherwise(count - old).alias("tokens"))
        return self.log.append_parts({"deltas": self._added(signed)}, batch)

    def read(self) -> DataFrame:
        """Totals of all committed batches, without groups that are empty again."""
        return self._added(self.log.read_part("deltas", TOTALS)).where("documents <> 0 or tokens <> 0")

    @staticmethod
    def _added(rows: DataFrame) -> DataFrame:
        return rows.groupBy("source", "lang", "tokenizer").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def insert_documents(docs: DataFrame, ranks_path: str, totals: TokenTotals, batch: str, text_col: str = "text") -> DataFrame:
    """Count the documents' tokens, add them as one batch and return the totals."""
    name = os.path.basename(ranks_path)
    totals.apply(count_tokens(docs, ranks_path, text_col).select(
        F.lit("insert").alias("kind"), F.col("row.source").alias("source"), F.col("row.lang").alias("lang"),
        F.lit(name).alias("tokenizer"), "tokens", F.lit(None).cast("long").alias("old_tokens")), batch)
    return totals.read()
