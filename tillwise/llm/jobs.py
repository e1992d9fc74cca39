"""Jobs that apply the corpus operators to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwise.config import materialize, new_run_dir, table_path
from tillwise.llm import (decontamination, exact_dedup, lexical_search, line_dedup, main_text, mixing, near_duplicates, quality,
                          repeated_text, token_alignment, token_counts, toxicity)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def held_out(doc_id: str = "doc_id"):
    """The third of the documents whose labels are for evaluation only."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.Model:
    """A model trained on the labels that are not held out."""
    return toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out()))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that a string of 400 bytes found elsewhere covers."""
    return repeated_text.repeat_report(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix at 150 % of the corpus takes from each document."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score(docs, toxicity_model(spark, data_dir, docs))
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def line_dedup_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines that nearly equal an earlier one."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents")).select("row.doc_id", "n_removed", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality counts and verdict of each document."""
    return quality.quality_report(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group id of every document under five-word shingles and 0.8 similarity."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside passages of the benchmark."""
    return decontamination.passage_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_totals(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Token totals of the corpus by source, language and tokenizer.

    The vocabulary file lies in the folder that TOKENIZER_DIR names.
    """
    totals = token_counts.TokenTotals(spark, new_run_dir(spark, "token_totals"))
    return token_counts.insert_documents(read_table(spark, data_dir, "documents"),
                                         os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), totals, "documents")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays of each group of equal texts.

    The corpus is loaded as it grew: documents with lower ids first, the rest
    as new data for the index.
    """
    rows = materialize(exact_dedup.digests(read_table(spark, data_dir, "documents")), "digests")
    size = rows.agg(F.count("*").alias("n"), F.avg("id").alias("middle")).first()
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "exact_dedup"), buckets=size["n"] // 2_000_000)
    early = F.coalesce(F.col("id") <= F.lit(size["middle"]), F.lit(False))
    index.add(rows.where(early), "first")
    index.add(rows.where(~early), "later")
    return exact_dedup.verdicts(rows, index).withColumnRenamed("id", "doc_id")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_alignment_counts(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json",
                           other: str = "piece_bpe_32k.model") -> DataFrame:
    """How the tokens of two tokenizers align in each document.

    The vocabulary files lie in the folder that TOKENIZER_DIR names.
    """
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (tokenizer, other)]
    return token_alignment.alignment_report(read_table(spark, data_dir, "documents"), *paths)
