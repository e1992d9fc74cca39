"""Exploration jobs over the clean lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillwise.config import materialize

from tillwise.operators import explore, sketches
from tillwise.plans.common import clean_input


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.preview_lines(clean_input(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.describe_columns(clean_input(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str, n: int = 10,
                  home: str = "United Kingdom") -> DataFrame:
    return explore.top_countries(clean_input(spark, data_dir), n, home)


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return explore.top_products(clean_input(spark, data_dir), n)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.monthly_sales(clean_input(spark, data_dir))


def monthly_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.monthly_sales_by_country(clean_input(spark, data_dir))


def rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rolling_sales(explore.monthly_sales(clean_input(spark, data_dir)))


def trim_upper_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_input(spark, data_dir).transform(materialize)
    return explore.trim_upper_tail(clean).drop("line_value")


def _trimmed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line values below the 99th percentile. The values are stored once;
    the trim is a filter on them, cheap to repeat for each pass."""
    clean = clean_input(spark, data_dir).select("total_price").transform(materialize)
    return explore.trim_upper_tail(clean)


def value_histogram(spark: SparkSession, data_dir: str, bins: int = 50, trim: bool = True) -> DataFrame:
    """Equal-width bins of line value; ``trim=False, bins=100`` bins the
    full range instead of the lines below the 99th percentile."""
    values = _trimmed_values(spark, data_dir) if trim else \
        clean_input(spark, data_dir).select("total_price").transform(materialize)
    return explore.value_histogram(values, bins=bins)


def value_histogram_full_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hundred bins over all line values, to show the tail that the trimmed histogram leaves out."""
    return value_histogram(spark, data_dir, bins=100, trim=False)


def value_density(spark: SparkSession, data_dir: str, grid: int = 200) -> DataFrame:
    return explore.value_density(_trimmed_values(spark, data_dir), grid=grid)


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_quantiles(clean_input(spark, data_dir), "total_price")


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers(clean_input(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_input(spark, data_dir).select("description").transform(materialize)
    return sketches.heavy_hitter_products(clean)
