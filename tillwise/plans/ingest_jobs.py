"""Batch ingest of CSV export files, feed reports, features over every
channel, and the day-by-day customer-feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import materialize, new_run_dir, table_path
from tillwise.functions import line_value
from tillwise.operators.cleaning import (clean_invoice_lines, clean_lines, drop_missing_customer,
                                         keep_positive_lines, parse_invoice_date)
from tillwise.operators.features import customer_features, label_high_spender
from tillwise.plans.common import landed_lines
from tillwise.sources.csv_drops import LINE_COLUMNS, parse_files
from tillwise.sources.csv_files import read_exports
from tillwise.sources.landed import SOURCE_COLUMNS
from tillwise.sources.line_feed import classify, first_copies, quarantine_report, typed_messages
from tillwise.streaming.tables import BatchLog, stable_root

CSV_LINES = ("invoice_no string, stock_code string, description string, quantity bigint, "
             "invoice_date string, unit_price decimal(10,2), customer_id bigint, country string, "
             "path string, line_no int")
CSV_FILES = "path string, status string, missing string, n_records bigint, n_broken bigint"


def _drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "csv_drops"))


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: accepted, or rejected as empty or missing a column; and
    records read and broken lines of accepted files."""
    return parse_files(_drops(spark, data_dir))[2]


def ingest_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new CSV files into the typed-lines table.

    Files already loaded (accepted or rejected) are skipped, so a rerun or
    a restart adds nothing twice. One run commits its typed lines, its
    quarantined lines and its file verdicts together as one batch.
    """
    root = stable_root(spark, "ingest_csv_drops", data_dir)
    log = BatchLog(spark, f"{root}/drops")
    drops = _drops(spark, data_dir)
    seen = log.read_part("files", CSV_FILES).select("path")
    fresh = drops.join(seen, "path", "left_anti")
    if not fresh.isEmpty():
        # The batch is named by its newest file and a digest of its paths, so
        # a different set of files never reuses a committed name.
        row = fresh.agg(F.max("modification_time").alias("t"), F.count("*").alias("n"),
                        F.sum(F.xxhash64("path").cast("decimal(38,0)")).alias("h")).first()
        batch = f"{row['t']:%Y%m%dT%H%M%S}-{row['n']:08d}-{int(row['h']) % (1 << 64):016x}"
        typed, quarantine, report = parse_files(fresh)
        log.append_parts({"lines": typed, "quarantine": quarantine, "files": report}, batch)
    return log.read_part("lines", CSV_LINES).select(*LINE_COLUMNS)


def load_csv_folder(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """The clean lines of all CSV exports in a folder, whatever their column order.

    Next to them, ``table_dir`` (a fresh folder by default) receives the verdict
    on every file, with the missing column or "empty" for refused ones, and the
    broken lines of the accepted files.
    """
    table_dir = table_dir or new_run_dir(spark, "load_csv_folder")
    exports = read_exports(spark, folder, line_end="\r\n")
    exports.files.write.parquet(f"{table_dir}/files")
    exports.broken.write.parquet(f"{table_dir}/broken_lines")
    clean_invoice_lines(exports.lines).write.parquet(f"{table_dir}/clean_lines")
    return spark.read.parquet(f"{table_dir}/clean_lines")


def feed_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_report(spark.read.parquet(table_path(data_dir, "line_feed")))


def _feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed lines, each message once (batch form of the feed ingest)."""
    feed = spark.read.parquet(table_path(data_dir, "line_feed"))
    return first_copies(typed_messages(classify(feed)))


def all_sources_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features over landed lines, CSV exports and the feed
    together; a line delivered by several channels counts once."""
    landed = landed_lines(spark, data_dir).select(*SOURCE_COLUMNS)
    csv = parse_files(_drops(spark, data_dir))[0].select(*SOURCE_COLUMNS)
    feed = _feed_lines(spark, data_dir).select(*SOURCE_COLUMNS)
    stacked = landed.unionByName(csv).unionByName(feed)
    return customer_features(clean_lines(stacked))


FEATURES = ("customer_id bigint, spend decimal(38,2), n_lines bigint, qty bigint, "
            "frequency bigint")
SEEN_LINES = ("invoice_no string, stock_code string, description string, quantity bigint, "
              "invoice_date timestamp_ntz, unit_price decimal(10,2), customer_id bigint, "
              "country string, day date")
SEEN_INVOICES = "customer_id bigint, invoice_no string, day date"


def upsert_customer_features(spark: SparkSession, data_dir: str,
                             through_day: str | None = None) -> DataFrame:
    """Merge newly loaded days into the customer-features table.

    Batches are calendar days of ``loaded_at``. A clean line counts on the
    first day any copy of it was loaded, and an invoice on the first day
    any of its clean lines was. The store keeps the lines and (customer,
    invoice) pairs already counted, so a run reads only the rows loaded
    since the last merged day and anti-joins them with the store: re-sent
    files and repeats change nothing. All days not yet merged are merged
    in one pass, which gives the same table as merging them one by one.
    The new totals, the newly counted lines and the new pairs are
    committed together under the last day, so a rerun with no new day is
    a no-op. Every customer is relabelled against the new median.

    ``through_day`` (ISO date) merges only the days up to it, so a caller
    who needs the table after each day can step through the days.
    """
    root = stable_root(spark, "upsert_customer_features", data_dir)
    store = BatchLog(spark, f"{root}/store")
    done = sorted(store.committed())
    last = done[-1] if done else None
    tx = landed_lines(spark, data_dir)
    dated = tx.select(*SOURCE_COLUMNS, F.to_date("loaded_at").alias("day"))
    if last is not None:
        # The last merged day is read again: files may have been loaded later that day.
        dated = dated.where(F.col("day") >= F.lit(last[:10]).cast("date"))
    if through_day is not None:
        dated = dated.where(F.col("day") <= F.lit(through_day).cast("date"))
    lines = parse_invoice_date(keep_positive_lines(drop_missing_customer(dated)))
    new_lines = lines.groupBy(*SOURCE_COLUMNS).agg(F.min("day").alias("day"))
    seen = store.read_part("lines", SEEN_LINES)
    same = [new_lines[c].eqNullSafe(seen[c]) for c in SOURCE_COLUMNS]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    fresh = new_lines.join(seen, cond, "left_anti").transform(materialize)
    newest_day = fresh.agg(F.max("day")).first()[0]
    if newest_day is not None:
        pairs = fresh.groupBy("customer_id", "invoice_no").agg(F.min("day").alias("day"))
        seen_pairs = store.read_part("invoices", SEEN_INVOICES)
        new_pairs = pairs.join(seen_pairs.select("customer_id", "invoice_no"),
                               ["customer_id", "invoice_no"], "left_anti")
        delta = (fresh.groupBy("customer_id")
                 .agg(F.sum(line_value()).alias("spend"), F.count("*").alias("n_lines"),
                      F.sum("quantity").alias("qty"))
                 .join(new_pairs.groupBy("customer_id").agg(F.count("*").alias("frequency")),
                       "customer_id", "full"))
        old = store.read_part("features", FEATURES, [last]) if last else \
            spark.createDataFrame([], FEATURES)
        merged = old.alias("o").join(delta.alias("d"), "customer_id", "full").select(
            "customer_id",
            *[(F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).alias(c)
              for c in ("spend", "n_lines", "qty", "frequency")])
        merged = merged.select("customer_id", F.col("spend").cast("decimal(38,2)"),
                               *[F.col(c).cast("bigint") for c in ("n_lines", "qty", "frequency")])
        batch = f"{newest_day.isoformat()}-{len(done):06d}"
        store.append_parts({"features": merged, "lines": fresh.select(*SOURCE_COLUMNS, "day"),
                            "invoices": new_pairs}, batch)
        last = batch
    if last is None:
        return spark.createDataFrame(
            [], "customer_id bigint, total_spend double, frequency bigint, avg_quantity double, "
                "high_spender int")
    current = store.read_part("features", FEATURES, [last])
    totals = current.select("customer_id", F.col("spend").cast("double").alias("total_spend"),
                            "frequency", (F.col("qty") / F.col("n_lines")).alias("avg_quantity"))
    return label_high_spender(totals).select(
        "customer_id", "total_spend", "frequency", "avg_quantity", "high_spender")
