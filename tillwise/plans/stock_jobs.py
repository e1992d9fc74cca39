"""Jobs that tie sales to the product master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import materialize, new_run_dir, table_path
from tillwise.operators import orders
from tillwise.operators import stock_items as stock
from tillwise.operators.cleaning import CLEAN_COLUMNS
from tillwise.operators.personal_offers import personal_offers
from tillwise.plans.common import clean_input


def _tied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.tie_to_items(clean_input(spark, data_dir), spark.read.parquet(table_path(data_dir, "stock_items")))


def stock_item_sales(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Sales of each stock item, whatever spelling its lines use.

    ``table_dir`` (a fresh folder by default) receives all clean lines with their
    item, in ``lines/matched=true``, and those without one in ``lines/matched=false``.
    """
    lines = f"{table_dir or new_run_dir(spark, 'stock_item_sales')}/lines"
    tied = _tied_lines(spark, data_dir).select(*CLEAN_COLUMNS, "line_value", "item_id", "item_description")
    tied.withColumn("matched", tied["item_id"].isNotNull()).write.partitionBy("matched").parquet(lines)
    return stock.item_sales(spark.read.schema(tied.schema).parquet(lines))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of each stock item in the next three months, for stock planning."""
    return stock.demand_forecast(_tied_lines(spark, data_dir))


def next_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers come back for, to time follow-up offers."""
    tied = _tied_lines(spark, data_dir).select("customer_id", "invoice_date", "item_id", "item_description")
    return orders.next_purchases(materialize(tied))


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products that each customer never bought but similar customers did, for personal offers."""
    return personal_offers(_tied_lines(spark, data_dir).select("customer_id", "item_id", "item_description"))
