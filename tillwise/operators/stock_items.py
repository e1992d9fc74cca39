"""Sales lines tied to the product master, and forecasts for its items.

A stock code alone names most products. Only where several products share a code
does the description decide, compared without case and repeated spaces. Listings
of one code with alike descriptions are one item, known by its oldest listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def alike(description: Column) -> Column:
    """What equal products have in common: lower case, single spaces, none at the ends."""
    return F.lower(F.trim(F.regexp_replace(description, " +", " ")))


def stock_items(listings: DataFrame) -> DataFrame:
    """One row per item, and whether it has its stock code to itself."""
    first = F.min_by(F.col("description"), F.col("item_id")).alias("description")
    items = (listings.groupBy("stock_code", alike(F.col("description")).alias("name"))
             .agg(F.min("item_id").alias("item_id"), first))
    return items.select("*", (F.count("*").over(Window.partitionBy("stock_code")) == 1).alias("alone"))


def tie_to_items(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """``lines`` with item_id and item_description; both null where no item matches.

    The product range is small beside the sales, so Spark sends it to the lines
    while it stays under its broadcast limit and shuffles both sides beyond.
    """
    items = stock_items(listings)
    by_code = items.where("alone").select("stock_code", F.struct("item_id", "description").alias("_only"))
    by_name = items.where("not alone").select("stock_code", F.col("name").alias("_name"), F.struct("item_id", "description").alias("_named"))
    tied = (lines.withColumn("_name", alike(F.col("description")))
            .join(by_code, "stock_code", "left").join(by_name, ["stock_code", "_name"], "left"))
    item = F.coalesce("_only", "_named")
    return tied.select(*[tied[c] for c in lines.columns], item["item_id"].alias("item_id"), item["description"].alias("item_description"))


def item_sales(tied: DataFrame) -> DataFrame:
    """Quantity, sales and lines of every item that sold."""
    return (tied.where(F.col("item_id").isNotNull()).groupBy("item_id", "stock_code", F.col("item_description").alias("description"))
            .agg(F.sum("quantity").alias("total_quantity"), F.sum("line_value").cast("double").alias("sales"), F.count("*").alias("line_count")))


def demand_forecast(tied: DataFrame, horizon: int = 3) -> DataFrame:
    """Each recently sold item's demand in the ``horizon`` months after the last one.

    The forecast is the same month of the year before times the growth of all
    items together from the year before to the last twelve months. Items without
    a sale in the last twelve months have no forecast.
    """
    def months_back(month: str, n: int) -> Column:
        return F.add_months(F.col(month), -n)

    monthly = (tied.where(F.col("item_id").isNotNull())
               .groupBy("item_id", F.col("item_description").alias("description"), "invoice_month")
               .agg(F.sum("quantity").alias("quantity")))
    last = monthly.agg(F.max("invoice_month").alias("last"))
    recent = F.col("invoice_month") > months_back("last", 12)
    earlier = ~recent & (F.col("invoice_month") > months_back("last", 24))
    total = monthly.crossJoin(F.broadcast(last)).agg(
        F.max("last").alias("last"),
        F.coalesce(F.sum(F.when(recent, F.col("quantity"))) / F.sum(F.when(earlier, F.col("quantity"))), F.lit(1.0)).alias("growth"))
    ahead = [F.struct(F.add_months("last", k).alias("month"), F.coalesce(
        F.sum(F.when(F.col("invoice_month") == F.add_months("last", k - 12), F.col("quantity"))), F.lit(0)).alias("last_year_quantity"))
        for k in range(1, horizon + 1)]
    return (monthly.crossJoin(F.broadcast(total)).where(recent)
            .groupBy("item_id", "description", "last", "growth").agg(F.array(*ahead).alias("ahead"))
            .select("item_id", "description", "growth", F.explode("ahead").alias("x"))
            .select("item_id", "description", "x.month", "x.last_year_quantity",
                    (F.col("growth") * F.col("x.last_year_quantity")).alias("forecast_quantity")))
