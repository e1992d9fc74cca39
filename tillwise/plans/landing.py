"""Jobs over the landed invoice lines: each cleaning step on its own, the
full clean, and the load report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import materialize, new_run_dir
from tillwise.operators import cleaning, explore, quality, returns
from tillwise.operators.cleaning import CLEAN_COLUMNS
from tillwise.operators.features import customer_features
from tillwise.plans.common import landed_lines, write_table
from tillwise.sources.landed import SOURCE_COLUMNS, require_columns


def drop_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing_customer(landed_lines(spark, data_dir))


def keep_positive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.keep_positive_lines(landed_lines(spark, data_dir))


def parse_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_invoice_date(landed_lines(spark, data_dir))


def add_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.add_total_price(landed_lines(spark, data_dir))


def add_invoice_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.add_invoice_month(landed_lines(spark, data_dir))


def drop_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_lines(landed_lines(spark, data_dir))


def validate_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that a strict load refuses their files for."""
    return cleaning.validate_invoice_dates(landed_lines(spark, data_dir))


def strict_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Clean lines of the export files whose sale times all parse.

    One line that would be clean but for its sale time refuses its whole file.
    ``table_dir`` (a fresh folder by default) receives those lines by file in
    ``refused_lines``, and the result in ``clean_lines``.
    """
    table_dir = table_dir or new_run_dir(spark, "strict_load")
    tx = landed_lines(spark, data_dir)
    cleaning.undated_lines(tx).write.parquet(f"{table_dir}/refused_lines")
    refused = spark.read.parquet(f"{table_dir}/refused_lines")
    cleaning.clean_invoice_lines(cleaning.drop_files(tx, refused)).write.parquet(f"{table_dir}/clean_lines")
    return spark.read.parquet(f"{table_dir}/clean_lines")


def net_invoice_lines(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Clean lines with the units that were returned later, and the value that is left.

    ``table_dir`` (a fresh folder by default) receives the result in
    ``net_lines`` and the number of returned units without a sale in
    ``unmatched_returns``.
    """
    table_dir = table_dir or new_run_dir(spark, "net_invoice_lines")
    tx = landed_lines(spark, data_dir)
    sales = materialize(cleaning.clean_invoice_lines(tx).withColumn("line_id", F.monotonically_increasing_id()), "sales")
    cancelled = materialize(returns.cancelled_units(sales, returns.returned_lines(tx)), "cancelled")
    (cancelled.where("line_id is null").agg(F.coalesce(F.sum("returned_quantity"), F.lit(0)).alias("units"))
     .write.parquet(f"{table_dir}/unmatched_returns"))
    returned = F.coalesce("returned_quantity", F.lit(0))
    kept = (F.col("quantity") - returned).cast("decimal(20,0)") * F.col("unit_price")
    (sales.join(cancelled, "line_id", "left")
     .select(*CLEAN_COLUMNS, returned.alias("returned_quantity"), kept.cast("double").alias("net_total"))
     .write.parquet(f"{table_dir}/net_lines"))
    return spark.read.parquet(f"{table_dir}/net_lines")


def filter_country(spark: SparkSession, data_dir: str, country: str = "Germany",
                   exclude: bool = False) -> DataFrame:
    return cleaning.filter_country(landed_lines(spark, data_dir), country, exclude)


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed lines and publish them as a table for later jobs."""
    clean = cleaning.clean_invoice_lines(landed_lines(spark, data_dir))
    return write_table(clean, "clean_invoice_lines", "clean_lines")


def encode_country(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.plans.common import clean_input
    return cleaning.encode_country(clean_input(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.column_info(landed_lines(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.null_counts(landed_lines(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.late_line_report(landed_lines(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_line_report(landed_lines(spark, data_dir))


def dashboard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load step: check columns, clean, build features, count.

    The column check runs before any work, so a missing column fails with
    its name and nothing is written. The clean lines and the customer
    features are published as tables.
    """
    tx = require_columns(landed_lines(spark, data_dir), SOURCE_COLUMNS)
    clean = write_table(cleaning.clean_lines(tx).select(*CLEAN_COLUMNS, "line_value"),
                        "dashboard_load", "clean_lines")
    features = write_table(customer_features(clean), "dashboard_load", "customer_features")
    n_rows = clean.count()
    n_customers = features.count()
    return spark.createDataFrame([(n_rows, len(SOURCE_COLUMNS) + 1, n_customers)],
                                 "n_rows bigint, n_columns int, n_customers bigint")

