"""Customer-feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillwise.config import materialize

from tillwise.operators import cohorts, orders
from tillwise.operators import features as feat
from tillwise.operators import sketches
from tillwise.operators.cleaning import clean_lines
from tillwise.plans.common import clean_input, landed_lines, write_table


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_spend(clean_input(spark, data_dir))


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_frequency(clean_input(spark, data_dir))


def customer_avg_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_avg_quantity(clean_input(spark, data_dir))


def median_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = feat.customer_spend(clean_input(spark, data_dir)).transform(materialize)
    return feat.median_spend(spend)


def label_high_spender(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = feat.customer_spend(clean_input(spark, data_dir)).transform(materialize)
    return feat.label_high_spender(spend)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features, published as a table."""
    features = feat.customer_features(clean_input(spark, data_dir))
    return write_table(features, "customer_features", "customer_features")


def customer_features_no_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with repeated lines counted as often as they occur."""
    return feat.customer_features(clean_lines(landed_lines(spark, data_dir), dedupe=False))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.class_counts(feat.customer_features(clean_input(spark, data_dir)))


def approx_median_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_median_spend(feat.customer_spend(clean_input(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat customers and their sales, by month of first purchase."""
    return cohorts.cohort_retention(clean_input(spark, data_dir))


def high_spender_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """On which weekdays high spenders and other customers buy."""
    lines = clean_input(spark, data_dir).transform(materialize)
    return orders.weekday_sales(lines, feat.customer_features(lines))


def order_values_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often customers of each country order, and for how much."""
    return orders.order_values_by_country(clean_input(spark, data_dir).transform(materialize))
