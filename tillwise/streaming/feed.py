"""Streams over the message feed.

The feed lands as parquet files in a folder; ``feed_stream`` reads the
files whose names match a pattern, in arrival order. Every job keeps a
checkpoint in a stable folder, so a stop and restart resumes where the
last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import line_value, parse_sale_time
from tillwise.sources.landed import SOURCE_COLUMNS
from tillwise.sources.line_feed import FEED_SCHEMA, classify, typed_messages

TYPED_SCHEMA = ("invoice_no: string, stock_code: string, description: string, quantity: bigint, "
                "invoice_date: string, unit_price: decimal(10,2), customer_id: bigint, "
                "country: string, msg_offset: bigint, msg_time: timestamp_ntz")


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk instead of the default
    in-memory store (a session naming another provider keeps it): the
    seen-line sets grow with the feed, too big for the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def feed_stream(spark: SparkSession, folder: str, pattern: str = "line_feed*.parquet",
                files_per_trigger: int | None = None) -> DataFrame:
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The pattern is part of the path: it names files or folders of part files.
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def first_copies(stream: DataFrame) -> DataFrame:
    """Well-formed messages by key and value, each with the typed line, offset and
    time of its first copy. For update mode: a retried message comes again with
    the same row, so the table behind it is upserted by key and value."""
    typed = typed_messages(classify(stream))
    line = F.struct(*[c for c in typed.columns if c not in ("msg_key", "msg_value", "feed_partition")])
    return typed.groupBy("msg_key", "msg_value").agg(F.min_by(line, "msg_offset").alias("line"))


def broken_messages(stream: DataFrame) -> DataFrame:
    return classify(stream).where(F.col("kind") == "broken").select(
        "msg_offset", "feed_partition", "msg_key", "msg_value", "msg_time")


def clean_messages(stream: DataFrame) -> DataFrame:
    """Clean lines of the feed, each distinct line once (state keeps the
    lines seen so far)."""
    typed = typed_messages(classify(stream))
    kept = typed.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0)
                       & (F.col("unit_price") > 0)
                       & parse_sale_time("invoice_date").isNotNull())
    return (kept.select(*SOURCE_COLUMNS).dropDuplicates(SOURCE_COLUMNS)
            .withColumn("line_value", line_value())
            .withColumn("month", F.trunc(F.to_date(parse_sale_time("invoice_date")), "month")))


def run_to_end(writer) -> None:
    """Process everything available, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")

