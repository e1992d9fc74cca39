"""Streaming jobs over the message feed.

Each job reads the feed folder as a stream, runs until everything
available is processed, and returns its result table. Checkpoints and
tables live in a stable folder per job and feed, so running a job again,
or restarting it after a stop, resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.streaming.feed import (TYPED_SCHEMA, broken_messages, clean_messages, feed_stream,
                                     first_copies, run_to_end)
from tillwise.streaming.tables import UpsertTable, stable_root

LINE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                "unit_price", "customer_id", "country", "msg_offset", "msg_time"]


def ingest_line_feed(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Typed invoice lines of the feed, each message once; broken messages
    go to a quarantine table with their offsets.

    The quarantine is a file sink and the lines are an upsert table; both commit
    each micro-batch exactly once.
    """
    root = stable_root(spark, "ingest_line_feed", data_dir)
    stream = feed_stream(spark, data_dir, files_per_trigger=files_per_trigger)
    run_to_end(broken_messages(stream).writeStream.format("parquet")
               .option("path", f"{root}/quarantine").option("checkpointLocation", f"{root}/_ck_quarantine"))
    table = UpsertTable(spark, f"{root}/lines", ["msg_key", "msg_value"])
    run_to_end(first_copies(stream).writeStream.outputMode("update").foreachBatch(_upserting(table))
               .option("checkpointLocation", f"{root}/_ck_lines"))
    return table.current(f"msg_key string, msg_value string, line struct<{TYPED_SCHEMA}>").select("line.*").select(*LINE_COLUMNS)


def _upserting(table: UpsertTable):
    def write(batch: DataFrame, epoch: int) -> None:
        table.upsert(batch, epoch)
    return write


MONTHLY = "month date, sales decimal(38,2), line_count bigint"


def stream_monthly_sales(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Monthly sales kept current as messages arrive; late lines count in
    their sale month."""
    root = stable_root(spark, "stream_monthly_sales", data_dir)
    table = UpsertTable(spark, f"{root}/monthly", ["month"])
    lines = clean_messages(feed_stream(spark, data_dir, files_per_trigger=files_per_trigger))
    agg = lines.groupBy("month").agg(F.sum("line_value").alias("sales"), F.count("*").alias("line_count"))
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(_upserting(table))
               .option("checkpointLocation", f"{root}/_ck"))
    return table.current(MONTHLY).select("month", F.col("sales").cast("double"), "line_count")


TOTALS = "customer_id bigint, spend decimal(38,2), n_lines bigint, qty bigint"
INVOICES = "customer_id bigint, frequency bigint"


def stream_customer_totals(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Per-customer spend, distinct invoices and mean quantity, upserted by
    customer.

    Two streams share the feed: one sums distinct lines per customer, one
    counts distinct (customer, invoice) pairs per customer. Both keep their
    seen sets in the state store, so no customer's history is gathered in
    one place.
    """
    root = stable_root(spark, "stream_customer_totals", data_dir)
    totals = UpsertTable(spark, f"{root}/totals", ["customer_id"])
    invoices = UpsertTable(spark, f"{root}/invoices", ["customer_id"])
    lines = clean_messages(feed_stream(spark, data_dir, files_per_trigger=files_per_trigger))
    sums = lines.groupBy("customer_id").agg(F.sum("line_value").alias("spend"),
                                            F.count("*").alias("n_lines"),
                                            F.sum("quantity").alias("qty"))
    run_to_end(sums.writeStream.outputMode("update").foreachBatch(_upserting(totals))
               .option("checkpointLocation", f"{root}/_ck_totals"))
    lines2 = clean_messages(feed_stream(spark, data_dir, files_per_trigger=files_per_trigger))
    counts = (lines2.dropDuplicates(["customer_id", "invoice_no"])
              .groupBy("customer_id").agg(F.count("*").alias("frequency")))
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(_upserting(invoices))
               .option("checkpointLocation", f"{root}/_ck_invoices"))
    return (totals.current(TOTALS).join(invoices.current(INVOICES), "customer_id")
            .select("customer_id", F.col("spend").cast("double").alias("total_spend"),
                    "frequency", (F.col("qty") / F.col("n_lines")).alias("avg_quantity")))


PRODUCTS = "description string, total_quantity bigint"


def stream_top_products(spark: SparkSession, data_dir: str, n: int = 10,
                        files_per_trigger: int | None = None) -> DataFrame:
    """The n products with the largest quantity in the feed, kept current."""
    root = stable_root(spark, "stream_top_products", data_dir)
    table = UpsertTable(spark, f"{root}/products", ["description"])
    lines = clean_messages(feed_stream(spark, data_dir, files_per_trigger=files_per_trigger))
    sums = (lines.where(F.col("description").isNotNull())
            .groupBy("description").agg(F.sum("quantity").alias("total_quantity")))
    run_to_end(sums.writeStream.outputMode("update").foreachBatch(_upserting(table))
               .option("checkpointLocation", f"{root}/_ck"))
    order = [F.desc("total_quantity"), F.asc("description")]
    top = table.current(PRODUCTS).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "description", "total_quantity")
