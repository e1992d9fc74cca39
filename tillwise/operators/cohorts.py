"""Customers followed by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_retention(lines: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy in later months.

    Lines are summed per customer and month first, so the windows see one row
    for each month in which a customer bought, however many lines they have.
    """
    monthly = lines.groupBy("customer_id", "invoice_month").agg(F.sum("line_value").alias("sales"))
    first = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    since = F.months_between("invoice_month", "cohort").cast("int")
    active = (monthly.withColumn("cohort", first).groupBy("cohort", since.alias("months_since"))
              .agg(F.count("*").alias("n_active"), F.sum("sales").cast("double").alias("sales")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention"), "sales")
