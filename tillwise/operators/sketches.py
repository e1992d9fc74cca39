"""Approximate answers with bounded memory for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_median_spend(spend: DataFrame, accuracy: int = 10000) -> DataFrame:
    """A median of total_spend within rank error n/accuracy, and exact n."""
    return spend.agg(F.percentile_approx("total_spend", 0.5, accuracy).alias("approx_median"),
                     F.count("*").alias("n_customers"))


def approx_quantiles(values: DataFrame, column: str = "total_price",
                     probs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Input values at the given quantiles within rank error 1/accuracy."""
    probs = list(probs)
    row = values.agg(F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("a"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("a").alias("value"))
    return row.select(F.explode(pairs).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_distinct_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog++ estimate of distinct customers, exact lines."""
    return (clean.groupBy(F.col("invoice_month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("n_customers_est"),
                 F.count("*").alias("line_count")))


def heavy_hitter_products(clean: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Products on at least ``share`` of the lines, with their line counts.

    ``freqItems`` finds every value above ``share - slack`` with one counter
    table of at most 1/(share - slack) entries per task. That candidate list
    has a proven size bound, so it is shipped to the tasks, which then count
    the candidates exactly in one more pass.
    """
    products = clean.where(F.col("description").isNotNull()).select("description")
    n = clean.count()
    if n == 0:
        return clean.sparkSession.createDataFrame([], "description string, line_count_est bigint")
    support = share - slack
    cands = products.stat.freqItems(["description"], support).first()[0]
    bound = int(1.0 / support) + 1
    if len(cands) > bound:
        raise AssertionError("frequent-item candidates exceed their bound")
    counted = (products.where(F.col("description").isin(list(cands)))
               .groupBy("description").agg(F.count("*").alias("line_count_est")))
    return counted.where(F.col("line_count_est") >= F.lit(share * n))
