"""Invoice lines from CSV files on a path, as the exports arrive.

Files are read as plain lines and each is understood by its own header, so a
folder may mix column orders. A large file is split over many tasks: every part
knows its lines' places, and only one small row for each part (its number of
lines and its first line with text) is put in order to number the lines and find
the header.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.config import materialize
from tillwise.sources.export_records import Exports, judge_header, parse_records
from tillwise.sources.landed import MissingColumnError


class EmptyFileError(ValueError):
    """The input has no header line."""


class MalformedFileError(ValueError):
    """A record does not follow the CSV quoting rule."""


def _file_parts(lines: DataFrame) -> DataFrame:
    """One row for each part of a file: where its numbering starts, and the file's header."""
    parts = lines.groupBy("path", "part").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n"),
        F.min(F.when(F.col("line") != "", F.struct("id", "line"))).alias("head"))
    in_file = Window.partitionBy("path").orderBy("part")
    before = F.coalesce(F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.withColumn("offset", before - F.col("first_id") + 1)
    head = F.when(F.col("head").isNotNull(), F.struct((F.col("head.id") + F.col("offset")).alias("line_no"), F.col("head.line").alias("line")))
    return parts.select("path", "part", "offset", F.min(head).over(Window.partitionBy("path")).alias("header"))


def read_exports(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", line_end: str | None = None) -> Exports:
    """Lines, broken lines and verdicts of the file or folder of files at ``path``.

    ``line_end`` is what ends a line; by default each of CR, LF and CR LF does.
    Sub-folders are read too.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    try:
        text = (reader.option("lineSep", line_end) if line_end else reader).text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(path) from error
        raise
    lines = text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
                        F.monotonically_increasing_id().alias("id"), F.decode(F.col("value").cast("binary"), encoding).alias("line"))
    parts = _file_parts(lines).select("path", "part", "offset", F.col("header.line_no").alias("header_no"), *judge_header(F.col("header.line")))
    parts = materialize(parts, "file-parts")  # its stored size decides whether the join below broadcasts it
    records = (lines.join(parts.where("status = 'accepted'"), ["path", "part"])
               .select("path", (F.col("id") + F.col("offset")).alias("line_no"), "line", "names", "header_no")
               .where((F.col("line") != "") & (F.col("line_no") > F.col("header_no"))))
    # Files without a byte have no part; Spark's own list of the input files names them.
    names = [re.sub("^file:/+", "file:/", url) for url in text.inputFiles()]
    found = spark.createDataFrame([(name,) for name in names], "path string")
    files = found.join(parts.select("path", "status", "missing").distinct(), "path", "left").select(
        "path", F.coalesce("status", F.lit("empty")).alias("status"), "missing")
    return parse_records(files, records)


def read_transactions(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Typed invoice lines from the CSV file(s) at ``path``, or an error.

    Each problem gets its own error: a path with no files, a file with no
    header, a header without a required column, or a broken line.
    """
    exports = read_exports(spark, path, encoding)
    refused = exports.files.where("status <> 'accepted'").orderBy("path").limit(1).collect()
    if refused and refused[0]["missing"]:
        raise MissingColumnError(refused[0]["missing"].split(","))
    if refused:
        raise EmptyFileError(f"no header line in {refused[0]['path']}")
    broken = exports.broken.orderBy("path", "line_no").limit(1).collect()
    if broken:
        raise MalformedFileError(f"malformed record in {broken[0]['path']}, line {broken[0]['line_no']}")
    return exports.lines.drop("path", "line_no")
