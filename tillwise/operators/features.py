"""Per-customer features: spend, distinct invoices, mean quantity per line,
and the high-spender label against the median spend.

All three measures come from one aggregation on ``customer_id``. Sums and
counts combine map-side, and the distinct-invoice count first groups on
(customer, invoice), so one customer holding a large share of the lines
spreads over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tillwise.config import materialize

from tillwise.functions import line_value
from tillwise.operators.stats import exact_median

FEATURE_COLUMNS = ["total_spend", "frequency", "avg_quantity"]


def _value(lines: DataFrame):
    return F.col("line_value") if "line_value" in lines.columns else line_value()


def customer_aggregates(lines: DataFrame) -> DataFrame:
    """customer_id, total_spend (exact sum as double), frequency, avg_quantity."""
    return (lines.groupBy("customer_id")
            .agg(F.sum(_value(lines)).cast("double").alias("total_spend"),
                 F.count_distinct("invoice_no").alias("frequency"),
                 (F.sum("quantity").cast("double") / F.count("*")).alias("avg_quantity")))


def customer_spend(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("customer_id")
            .agg(F.sum(_value(lines)).cast("double").alias("total_spend")))


def customer_frequency(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(F.count_distinct("invoice_no").alias("frequency"))


def customer_avg_quantity(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("customer_id")
            .agg((F.sum("quantity").cast("double") / F.count("*")).alias("avg_quantity")))


def median_spend(spend: DataFrame) -> DataFrame:
    """One row: the exact median of total_spend and the customer count."""
    n, median = exact_median(spend, "total_spend")
    spark = spend.sparkSession
    return spark.createDataFrame([(median, n)], "median_spend double, n_customers bigint")


def label_high_spender(spend: DataFrame, median: float | None = None) -> DataFrame:
    """Add high_spender = 1 when total_spend is strictly above the median.

    The median is a scalar computed once and inlined as a literal, so the
    label is a projection with no join.
    """
    if median is None:
        _, median = exact_median(spend, "total_spend")
    label = F.coalesce((F.col("total_spend") > F.lit(median)).cast("int"), F.lit(0))
    return spend.withColumn("high_spender", label)


def customer_features(lines: DataFrame, checkpoint: bool = True) -> DataFrame:
    """One row per customer: total_spend, frequency, avg_quantity, high_spender.

    The aggregate is checkpointed to the shared folder before the median is
    taken, so the lines are read and shuffled once and later steps do not
    recompute them.
    """
    agg = customer_aggregates(lines)
    if checkpoint:
        agg = agg.transform(materialize)
    return label_high_spender(agg).select("customer_id", *FEATURE_COLUMNS, "high_spender")


def class_counts(features: DataFrame, label: str = "high_spender") -> DataFrame:
    """Customers per label class."""
    return features.groupBy(label).agg(F.count("*").alias("n"))


def require_trainable(features: DataFrame, label: str = "high_spender") -> dict[int, int]:
    """Refuse training with fewer than two customers or one class; return
    the customers per class."""
    counts = {r[label]: r["n"] for r in class_counts(features, label).collect()}
    n = sum(counts.values())
    if n < 2 or len(counts) < 2:
        raise ValueError(
            f"cannot train: {n} customer(s) in {len(counts)} class(es); "
            "need at least two customers and both classes")
    return counts


def select_features(features: DataFrame, columns: list[str] = FEATURE_COLUMNS,
                    label: str | None = "high_spender") -> DataFrame:
    """The model inputs (and label) beside the customer key."""
    return features.select("customer_id", *columns, *([label] if label else []))


def load_summary(clean: DataFrame) -> DataFrame:
    """Rows, columns and distinct customers of a clean-lines frame."""
    shown = [c for c in clean.columns if c != "line_value"]
    return clean.agg(F.count("*").alias("n_rows"), F.lit(len(shown)).alias("n_columns"),
                     F.count_distinct("customer_id").alias("n_customers"))
