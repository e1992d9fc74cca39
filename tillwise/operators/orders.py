"""When customers buy, what an order is worth, and what follows a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekday_sales(lines: DataFrame, labels: DataFrame, label: str = "high_spender") -> DataFrame:
    """Invoices and sales per weekday (1 = Monday) for each customer label.

    Lines are summed per customer, invoice and weekday before the labels are
    joined, so a large customer brings few rows.
    """
    summed = (lines.groupBy("customer_id", "invoice_no", (F.weekday("invoice_date") + 1).alias("weekday"))
              .agg(F.sum("line_value").alias("sales")))
    days = (summed.join(labels.select("customer_id", label), "customer_id").groupBy(label, "weekday")
            .agg(F.count_distinct("invoice_no").alias("n_invoices"), F.sum("sales").cast("double").alias("sales")))
    share = F.col("n_invoices") / F.sum("n_invoices").over(Window.partitionBy(label))
    return days.select(label, "weekday", "n_invoices", "sales", share.alias("invoice_share"))


def order_values_by_country(lines: DataFrame) -> DataFrame:
    """Orders per customer, and mean and quartiles of order value, by country.

    An order belongs to the country on most of its lines, so one misspelt line
    does not split it. The exact quartiles hold the distinct order values of a
    country, which are far fewer than its orders.
    """
    parts = lines.groupBy("invoice_no", "country").agg(F.count("*").alias("n"), F.sum("line_value").alias("value"))
    most = F.min(F.when(F.col("country").isNotNull(), F.struct((-F.col("n")).alias("n"), "country")))
    orders = parts.groupBy("invoice_no").agg(most["country"].alias("country"), F.sum("value").alias("value"))
    buyers = (lines.select("invoice_no", "customer_id").distinct().join(orders.select("invoice_no", "country"), "invoice_no")
              .groupBy("country").agg(F.count_distinct("customer_id").alias("n_customers")))
    values = orders.groupBy("country").agg(
        F.count("*").alias("n_orders"), F.sum("value").cast("double").alias("total"),
        F.percentile(F.col("value").cast("double"), [0.25, 0.5, 0.75]).alias("q"))
    return (values.alias("v").join(buyers.alias("b"), F.col("v.country").eqNullSafe(F.col("b.country")))
            .select("v.country", "n_customers", "n_orders", (F.col("n_orders") / F.col("n_customers")).alias("orders_per_customer"),
                    (F.col("total") / F.col("n_orders")).alias("mean_value"), F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("median_value"), F.col("q")[2].alias("q75")))


def next_purchases(tied: DataFrame, min_support: str = "0.05") -> DataFrame:
    """Items that customers buy on a later day than another item, and how much later.

    ``tied`` are lines with their stock item. Only items that enough customers
    buy can be in a frequent pair, so the others leave before customers' items
    are paired. A customer's days with an item are one row, whatever they buy.
    """
    bought = tied.where(F.col("item_id").isNotNull())
    n = F.lit(bought.select("customer_id").distinct().count())

    def frequent(count: str):
        return F.col(count) >= n * F.lit(min_support).cast("decimal(9,6)")

    days = (bought.groupBy("customer_id", "item_id", F.col("item_description").alias("description"))
            .agg(F.array_sort(F.collect_set(F.to_date("invoice_date"))).alias("days")))
    items = days.groupBy("item_id").agg(F.count("*").alias("n_buyers")).where(frequent("n_buyers"))
    days = days.join(items, "item_id")
    first = days.select("customer_id", "item_id", "description", "n_buyers", F.col("days")[0].alias("first"))
    later = days.select("customer_id", F.col("item_id").alias("next_item_id"), F.col("description").alias("next_description"), "days")
    follows = first.join(later, "customer_id").withColumn("then", F.expr("get(filter(days, d -> d > first), 0)")).where("then is not null")
    return (follows.groupBy("item_id", "description", "next_item_id", "next_description", "n_buyers")
            .agg(F.count("*").alias("n_customers"), F.percentile(F.datediff("then", "first"), 0.5).alias("median_days"))
            .where(frequent("n_customers"))
            .select("item_id", "description", "next_item_id", "next_description", "n_customers", (F.col("n_customers") / n).alias("support"),
                    (F.col("n_customers") / F.col("n_buyers")).alias("confidence"), "median_days"))
