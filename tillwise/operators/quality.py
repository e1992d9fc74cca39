"""Data-quality reports over the landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.landed import SOURCE_COLUMNS


def duplicate_line_report(tx: DataFrame) -> DataFrame:
    """Per export file: rows, distinct lines, and distinct lines another
    file also delivered.

    Lines are first grouped on (line, file), which combines copies map-side;
    a window over the line then counts the files that delivered it. That
    window holds one row per delivering file, never the copies themselves.
    """
    per_file = (tx.groupBy(*SOURCE_COLUMNS, "source_file")
                .agg(F.count("*").alias("rows")))
    n_files = F.count("*").over(Window.partitionBy(*SOURCE_COLUMNS))
    return (per_file.withColumn("n_files", n_files)
            .groupBy("source_file")
            .agg(F.sum("rows").cast("bigint").alias("n_rows"),
                 F.count("*").alias("n_distinct"),
                 F.count_if(F.col("n_files") > 1).alias("n_elsewhere")))
