"""Exploration: profiles, top lists, monthly sales and the value
distribution behind the report's charts, each as the table a chart
would draw.

Top lists use ``orderBy(...).limit(n)``, which Spark runs as a partial
top-n per task followed by one merge of n rows per task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tillwise.config import materialize

from tillwise.functions import line_value
from tillwise.operators.stats import exact_quantiles, exact_quantiles_by_column


def _ranked(top: DataFrame, order: list) -> DataFrame:
    """Number the rows of an already limited top-n frame 1..n."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_countries(clean: DataFrame, n: int = 10, home: str = "United Kingdom") -> DataFrame:
    """Countries with the most lines, home market (exact text) and null excluded."""
    counts = (clean.where(F.col("country").isNotNull() & (F.col("country") != F.lit(home)))
              .groupBy("country").agg(F.count("*").alias("line_count")))
    order = [F.desc("line_count"), F.asc("country")]
    return _ranked(counts.orderBy(*order).limit(n), order).select("rank", "country", "line_count")


def top_products(clean: DataFrame, n: int = 10) -> DataFrame:
    """Descriptions with the largest summed quantity, null excluded."""
    sums = (clean.where(F.col("description").isNotNull())
            .groupBy("description").agg(F.sum("quantity").alias("total_quantity")))
    order = [F.desc("total_quantity"), F.asc("description")]
    return _ranked(sums.orderBy(*order).limit(n), order).select(
        "rank", "description", "total_quantity")


def _value(lines: DataFrame):
    return F.col("line_value") if "line_value" in lines.columns else line_value()


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Exact sales and line count per month with sales; empty months absent."""
    return (clean.groupBy(F.col("invoice_month").alias("month"))
            .agg(F.sum(_value(clean)).cast("double").alias("sales"),
                 F.count("*").alias("line_count")))


def monthly_sales_by_country(clean: DataFrame) -> DataFrame:
    """Sales, lines and distinct buying customers per month and country."""
    return (clean.groupBy(F.col("invoice_month").alias("month"), "country")
            .agg(F.sum(_value(clean)).cast("double").alias("sales"),
                 F.count("*").alias("line_count"),
                 F.count_distinct("customer_id").alias("n_customers")))


def rolling_sales(monthly: DataFrame, window: int = 3) -> DataFrame:
    """Trailing mean over ``window`` rows (not calendar months); null until
    the frame is full. One row per month, so the unpartitioned window sees
    at most a few hundred rows."""
    w = Window.orderBy("month").rowsBetween(-(window - 1), 0)
    full = F.count("sales").over(w) == window
    return monthly.select("month", "sales",
                          F.when(full, F.avg("sales").over(w)).alias(f"rolling_{window}"))


def trim_upper_tail(clean: DataFrame, column: str = "total_price", q: float = 0.99) -> DataFrame:
    """Rows strictly below the linearly interpolated q-quantile of ``column``."""
    _, cut = exact_quantiles(clean, column, [q])
    if cut[q] is None:
        return clean.limit(0)
    return clean.where(F.col(column) < F.lit(cut[q]))


def _range(values: DataFrame, column: str):
    row = values.agg(F.count(column).alias("n"), F.min(column).alias("lo"),
                     F.max(column).alias("hi"), F.stddev_samp(column).alias("s")).first()
    return row["n"], row["lo"], row["hi"], row["s"]


def _bins(lo: float, hi: float, bins: int) -> tuple[float, float, float]:
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def value_histogram(values: DataFrame, column: str = "total_price", bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max; the last bin holds the maximum.

    Bin b covers [lo + (b-1)w, lo + bw). Values are compared with the edges as
    decimals of six places, which holds amounts of money exactly, so rounding
    never puts a value in a neighbouring bin. Empty bins come from a left join
    of the ``bins`` bin numbers.
    """
    spark = values.sparkSession
    n, lo, hi, _ = _range(values, column)
    if not n:
        return spark.createDataFrame([], "bin int, lower double, upper double, line_count bigint")
    lo, hi, w = _bins(float(lo), float(hi), bins)
    v, first, last = (c.cast("decimal(26,6)") for c in (F.col(column), F.lit(lo), F.lit(hi)))
    b = F.least(F.call_function("div", (v - first) * F.lit(bins), last - first) + 1, F.lit(bins)).cast("int")
    counts = values.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count("*").alias("line_count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
    return out


def value_density(values: DataFrame, column: str = "total_price", grid: int = 200,
                  bins: int = 50) -> DataFrame:
    """Gaussian kernel density over the histogram's range, scaled to it.

    Bandwidth h = s n^(-1/5). Each task sums the kernel over its values for
    all grid points at once with NumPy and emits one partial row per grid
    point; one small aggregation adds the partials. Repeated values are
    merged first, so ties cost nothing.
    """
    spark = values.sparkSession
    schema = "point int, x double, density double, scaled double"
    n, lo, hi, s = _range(values, column)
    if not n or n < 2 or not s or s <= 0:
        return spark.createDataFrame([], schema)
    lo, hi, w = _bins(float(lo), float(hi), bins)
    h = float(s) * n ** (-0.2)
    xs = np.linspace(lo, hi, grid)

    def partial_sums(batches):
        acc = np.zeros(grid)
        for pdf in batches:
            v = pdf["v"].to_numpy(dtype="float64")
            c = pdf["c"].to_numpy(dtype="float64")
            for start in range(0, len(v), 2048):
                d = (xs[None, :] - v[start:start + 2048, None]) / h
                acc += (c[start:start + 2048, None] * np.exp(-0.5 * d * d)).sum(axis=0)
        yield pd.DataFrame({"point": np.arange(1, grid + 1, dtype="int32"), "k": acc})

    distinct = (values.where(F.col(column).isNotNull())
                .groupBy(F.col(column).cast("double").alias("v")).agg(F.count("*").cast("double").alias("c")))
    sums = (distinct.mapInPandas(partial_sums, "point int, k double")
            .groupBy("point").agg(F.sum("k").alias("k")))
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    x = F.when(F.col("point") == grid, F.lit(hi)).otherwise(
        F.lit(lo) + (F.col("point") - 1) * F.lit((hi - lo) / (grid - 1)))
    density = F.col("k") * F.lit(norm)
    return sums.select("point", x.alias("x"), density.alias("density"),
                       (density * F.lit(n * w)).alias("scaled"))


def preview_lines(clean: DataFrame, n: int = 5) -> DataFrame:
    """The first n clean lines in a fixed order, numbered 1..n."""
    keys = ["invoice_date", "invoice_no", "stock_code", "description", "quantity",
            "unit_price", "customer_id", "country"]
    order = [F.col(k).asc_nulls_first() for k in keys]
    top = clean.orderBy(*order).limit(n)
    cols = [c for c in clean.columns if c != "line_value"]
    return _ranked(top, order).withColumnRenamed("rank", "position").select("position", *cols)


def column_info(df: DataFrame) -> DataFrame:
    """Name, 1-based position, Spark type name and non-null count per column."""
    spark = df.sparkSession
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    meta = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "column_name string, position int, data_type string")
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(f"c{i}").alias("non_null"))
        for i in range(len(fields))])).alias("c")).select("c.*")
    return meta.join(long, "position").select("column_name", "position", "data_type", "non_null")


def null_counts(df: DataFrame) -> DataFrame:
    """Null values per column; empty text is not null."""
    cols = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("null_count"))
        for i, c in enumerate(cols)])).alias("c")).select("c.*")


DESCRIBED = ["quantity", "unit_price", "customer_id", "total_price", "invoice_date"]


def describe_columns(clean: DataFrame, columns: list[str] = DESCRIBED) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column, as double.

    Times are seconds since 1970-01-01 of the zone-less value. Quartiles are
    exact and interpolated (see ``exact_quantiles``).
    """
    spark = clean.sparkSession
    epoch = "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})"
    num = {}
    for c in columns:
        dtype = dict(clean.dtypes)[c]
        num[c] = (F.expr(epoch.format(c=c)) if dtype.startswith("timestamp") else F.col(c)).cast("double")
    values = clean.select(*[num[c].alias(c) for c in columns]).transform(materialize)
    moments = values.agg(*[x for c in columns for x in (
        F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
        F.stddev_samp(c).alias(f"{c}__std"), F.min(c).alias(f"{c}__min"),
        F.max(c).alias(f"{c}__max"))]).first()
    quartiles = exact_quantiles_by_column(values, columns, [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        q = quartiles[c][1]
        rows.append((c, moments[f"{c}__n"], moments[f"{c}__mean"], moments[f"{c}__std"],
                     moments[f"{c}__min"], q[0.25], q[0.5], q[0.75], moments[f"{c}__max"]))
    return spark.createDataFrame(
        rows, "column_name string, count bigint, mean double, std double, min double, "
              "q25 double, q50 double, q75 double, max double")


def late_line_report(tx: DataFrame) -> DataFrame:
    """Per sale month: dated rows, rows loaded over 24 hours after the sale,
    and the longest delay in hours. Repeats count."""
    from tillwise.functions import parse_sale_time
    sale = parse_sale_time("invoice_date")
    delay_s = F.expr("timestampdiff(MICROSECOND, _sale, loaded_at)") / 1e6
    dated = tx.select(sale.alias("_sale"), "loaded_at").where(F.col("_sale").isNotNull())
    return (dated.select(F.trunc(F.to_date("_sale"), "month").alias("month"), delay_s.alias("d"))
            .groupBy("month")
            .agg(F.count("*").alias("n_lines"),
                 F.count_if(F.col("d") > 24 * 3600).alias("n_late"),
                 (F.max("d") / 3600.0).alias("max_delay_hours")))
