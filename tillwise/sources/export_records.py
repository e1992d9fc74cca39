"""Rules that every CSV export follows, however its lines are read.

The first non-empty line of a file is its header; columns are found by name, in
any order. A file without lines or without a required column is refused whole.
A line that breaks the quoting rule or has another field count than its header
is broken and kept apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.csv_record import record_is_well_formed, split_record
from tillwise.sources.landed import CSV_HEADER_NAMES
from tillwise.sources.records import typed_line


@dataclass
class Exports:
    """``lines`` typed, with path and line_no; ``broken`` lines with path,
    line_no and text; ``files`` with the verdict and line counts of each file."""

    lines: DataFrame
    broken: DataFrame
    files: DataFrame


def judge_header(header: Column) -> list[Column]:
    """names, status and missing of a file with this header line (null: no lines)."""
    names = F.when(header.isNotNull(), split_record(header))
    missing = F.array_except(F.array(*[F.lit(n) for n in CSV_HEADER_NAMES]), names)
    status = (F.when(header.isNull(), "empty").when(F.size(missing) > 0, "missing_column").otherwise("accepted"))
    return [names.alias("names"), status.alias("status"),
            F.when(F.size(missing) > 0, F.array_join(missing, ",")).alias("missing")]


def parse_records(files: DataFrame, records: DataFrame) -> Exports:
    """Type the ``records`` (path, line_no, line, names) of the accepted ``files``
    (path, status, missing)."""
    fields = F.when(record_is_well_formed(F.col("line")), split_record(F.col("line")))
    records = records.withColumn("fields", fields)
    records = records.withColumn("broken", F.col("fields").isNull() | (F.size("fields") != F.size("names")))

    def field(name: str) -> Column:
        return F.element_at(F.col("fields"), F.array_position(F.col("names"), F.lit(name)).cast("int"))

    counts = records.groupBy("path").agg(F.count_if(~F.col("broken")).alias("n_records"),
                                         F.count_if(F.col("broken")).alias("n_broken"))
    return Exports(
        lines=records.where(~F.col("broken")).select(*typed_line(field), "path", "line_no"),
        broken=records.where(F.col("broken")).select("path", "line_no", F.col("line").alias("text")),
        files=files.join(counts, "path", "left").select(
            "path", "status", "missing",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_records", "n_broken")]))
