"""The computed facts of the business report, as one long table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.classification import best_model
from tillwise.operators.explore import top_countries, top_products


def business_insights(clean: DataFrame, segments: DataFrame, scores: DataFrame,
                      home: str = "United Kingdom") -> DataFrame:
    """``topic, rank, subject, value``: the top three export markets, the
    top product, the number of segments and the best model."""
    markets = top_countries(clean, 3, home).select(
        F.lit("top_market").alias("topic"), "rank", F.col("country").alias("subject"),
        F.col("line_count").cast("double").alias("value"))
    product = top_products(clean, 1).select(
        F.lit("top_product").alias("topic"), "rank", F.col("description").alias("subject"),
        F.col("total_quantity").cast("double").alias("value"))
    n_segments = segments.agg(F.count_distinct("cluster").cast("double").alias("value")).select(
        F.lit("segments").alias("topic"), F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("subject"), "value")
    best = best_model(scores).select(
        F.lit("best_model").alias("topic"), F.lit(1).alias("rank"),
        F.col("model").alias("subject"), F.col("accuracy").cast("double").alias("value"))
    return markets.unionByName(product).unionByName(n_segments).unionByName(best)
