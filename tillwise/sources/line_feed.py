"""The message feed of invoice lines.

Each message value is one CSV record of the eight export fields in export
order. Null values are tombstones; values that break the quoting rule or
have another field count are broken. A message sent again carries the
same key and value at a later offset and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tillwise.functions.csv_record import record_is_well_formed, split_record
from tillwise.sources.landed import CSV_HEADER_NAMES
from tillwise.sources.records import PLAIN_INTEGER, typed_line

FEED_SCHEMA = StructType([
    StructField("msg_offset", LongType()),
    StructField("feed_partition", IntegerType()),
    StructField("msg_key", StringType()),
    StructField("msg_value", StringType()),
    StructField("msg_time", TimestampNTZType()),
])


def classify(feed: DataFrame) -> DataFrame:
    """Add ``fields`` (null unless well formed with eight fields) and
    ``kind``: 'null', 'broken' or 'good'."""
    v = F.col("msg_value")
    fields = F.when(record_is_well_formed(v), split_record(v))
    out = feed.withColumn("fields", fields)
    ok = F.col("fields").isNotNull() & (F.size("fields") == len(CSV_HEADER_NAMES))
    kind = F.when(v.isNull(), "null").when(ok, "good").otherwise("broken")
    return out.withColumn("kind", kind)


def typed_messages(classified: DataFrame) -> DataFrame:
    """The eight typed columns plus the message columns, good values only."""
    position = {name: i + 1 for i, name in enumerate(CSV_HEADER_NAMES)}

    def field(name: str):
        return F.element_at(F.col("fields"), position[name])

    return classified.where(F.col("kind") == "good").select(
        *typed_line(field, PLAIN_INTEGER), "msg_offset", "msg_time", "msg_key", "msg_value",
        "feed_partition")


def first_copies(typed: DataFrame) -> DataFrame:
    """One row per distinct (msg_key, msg_value): the lowest offset's copy."""
    cols = [c for c in typed.columns if c not in ("msg_key", "msg_value")]
    first = F.min_by(F.struct(*cols), "msg_offset").alias("r")
    return typed.groupBy("msg_key", "msg_value").agg(first).select("r.*")


def quarantine_report(feed: DataFrame) -> DataFrame:
    """Per feed partition: messages, null values, broken values, retries.

    Retries are counted without gathering the copies of a message in one
    place: copies are first counted per (key, value, partition), which
    combines map-side. A window over (key, value) then sees at most one
    row per feed partition and marks the partition holding the first copy.
    """
    c = classify(feed)
    totals = c.groupBy("feed_partition").agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("kind") == "null").alias("n_null"),
        F.count_if(F.col("kind") == "broken").alias("n_broken"))
    good = (c.where(F.col("kind") == "good")
            .groupBy("msg_key", "msg_value", "feed_partition")
            .agg(F.count("*").alias("copies"), F.min("msg_offset").alias("first")))
    w = Window.partitionBy("msg_key", "msg_value").orderBy("first")
    retried = (good.withColumn("is_first", F.row_number().over(w) == 1)
               .groupBy("feed_partition")
               .agg((F.sum("copies") - F.count_if("is_first")).alias("n_retried")))
    return (totals.join(retried, "feed_partition", "left")
            .select("feed_partition", "n_messages", "n_null", "n_broken",
                    F.coalesce("n_retried", F.lit(0)).cast("bigint").alias("n_retried")))
