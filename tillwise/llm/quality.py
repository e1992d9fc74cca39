"""Line-first quality rules.

Each line is judged on its own: closing punctuation, navigation, boilerplate,
symbols, shouting and repetition. Failing lines go, and a document that loses
too much of its text that way is rejected. Everything is a column expression,
so a document is cleaned within its row and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillwise.llm.columns import let

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Ways in which prose closes a line.
CLOSED = r"""[.!?:;,…。！？"'”’»)\]][\x20\x09-\x0D]*$"""
#: Phrases of licence, privacy and site notices, in lower case.
BOILERPLATE = (r"all rights reserved|licensed under|terms of (use|service)|privacy policy|cookie policy|"
               r"use cookies|enable javascript|subscribe to our newsletter|click here to")

#: Up to four words without the end of a sentence, then a mark that parts the steps of a path: ``Home » News »``.
_STEP = r"(?:(?![·•/](?:\s|$))[^\s«»›→|.!?]++\s*+){1,4}+"
_PATH = rf"^\s*+(?:{_STEP}(?:[»›→|]|(?<=\s)[·•/](?=\s|$))++\s*+)++(?:{_STEP})?+$"
#: Three or more capitalised items of up to three words, with nothing after the last comma: ``Home, News, Sport,``.
_ITEMS = r"^\s*+(?:[\p{Lu}\p{N}][^\s,;.!?:]*+(?:\s++[^\s,;.!?:]++){0,2}+\s*+[,;]\s*+){3,}+$"
_PROMPT = (r"(?i)^\W*+(?:(?:next|previous|prev|older|newer|first|last) (?:page|posts?|articles?|entries|entry)|(?:read|show|view|load) (?:more|all)|"
           r"(?:back|return|go) to (?:the )?(?:top|home|homepage|main page|index)|skip to (?:the |main )?(?:content|navigation)|"
           r"(?:main |site )?(?:menu|navigation)|page \d+(?: of \d+)?)\W*+$")
#: Lines that lead to other pages instead of saying something.
NAVIGATION = f"{_PATH}|{_ITEMS}|{_PROMPT}"


def _words_in_repeats(runs: Column, window: int) -> Column:
    """Words that the runs of ``window`` words cover which stand twice or more."""
    def starts(ordered):  # equal hashes are neighbours
        return F.array_sort(F.filter(F.transform(ordered, lambda x, k: F.when(
            (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"]), x["i"])), lambda i: i.isNotNull()))

    def covered(at):  # each start adds the words up to the next one
        return F.aggregate(F.transform(at, lambda i, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - i, F.lit(window)))),
                           F.lit(0).cast("long"), lambda total, x: total + x)

    ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(let(ordered, starts), covered)


def measure(docs: DataFrame, text_col: str = "text", window: int = 5) -> DataFrame:
    """``row`` (the input row as a struct) and the text's basic counts.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words inside runs of ``window`` words that stand twice
    or more in the text). Null and empty texts count zero.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = docs.select(F.struct("*").alias("row"), text.alias("text")).withColumn(
        "words", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    hashed = base.select("row", "text", F.size("words").cast("long").alias("n_words"),
                         F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                         F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                         (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                         F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    runs = let(F.col("codes"), lambda codes: F.transform(
        F.sequence(F.lit(0), F.size(codes) - window), lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(window)])))
    repeats = let(runs, lambda runs: F.when(
        F.size(F.array_distinct(runs)) < F.size(runs), _words_in_repeats(runs, window)).otherwise(F.lit(0).cast("long")))
    return hashed.select("row", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         F.when(F.size("codes") > window, repeats).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"))


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose."""
    words = F.size(F.filter(F.split(line, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    symbols = F.length(F.regexp_replace(line, r"[^#*$%&|<>]+", ""))
    letters = F.regexp_replace(line, r"[^\p{L}]+", "")
    capitals = F.length(F.regexp_replace(letters, r"[^\p{Lu}]+", ""))
    return (line.rlike(CLOSED)
            & (10 * symbols <= words)
            & ~((F.length(letters) >= 20) & (2 * capitals > F.length(letters)))
            & ~F.lower(line).rlike(BOILERPLATE)
            & ~line.rlike(NAVIGATION))


def clean_lines(docs: DataFrame, text_col: str = "text", least_kept: float = 0.5,
                least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """The counts of ``measure``, ``clean_text``, ``base_failed`` and ``kept``.

    ``clean_text`` has the lines that pass, without later copies of a line.
    A document fails its base rules with fewer than ``least_words`` words, or
    with more than ``most_repeated`` percent of them in repeated runs. It is
    kept when it passes those and its clean text holds at least ``least_kept``
    of its characters. Null and empty texts are not kept.
    """
    good = F.array_join(F.array_distinct(F.filter(F.split("text", "\n"), line_passes)), "\n")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (measure(docs, text_col).withColumn("base_failed", failed).withColumn("clean_text", good)
            .withColumn("kept", ~F.col("base_failed") & (F.length("clean_text") >= least_kept * F.length("text")))
            .drop("text"))


def quality_report(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Per document: the counts and the verdict, without its text."""
    return clean_lines(docs, **options).select(
        F.col(f"row.{id_col}").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept")
