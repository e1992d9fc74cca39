"""Market-basket mining: top items, baskets, frequent itemsets and rules.

Itemsets come from MLlib's parallel FP-growth, which shards the
conditional trees by item. Rules are built by splitting each frequent
itemset with subset bitmasks and looking the parts' counts up with equi-joins.
Lift is judged on counts (N f(A+C) >= f(A) f(C)), so float rounding
never decides whether a rule passes.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RULE_SCHEMA = ("antecedent array<string>, consequent array<string>, "
               "support double, confidence double, lift double")


def top_items(clean: DataFrame, n: int = 50) -> DataFrame:
    """The n descriptions on most lines, ties by description; rank 1..n."""
    counts = (clean.where(F.col("description").isNotNull())
              .groupBy("description").agg(F.count("*").alias("line_count")))
    order = [F.desc("line_count"), F.asc("description")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "description", "line_count")


def top_items_per_group(clean: DataFrame, group: str, n: int = 50) -> DataFrame:
    """Top n descriptions by line count within each value of ``group``."""
    counts = (clean.where(F.col("description").isNotNull() & F.col(group).isNotNull())
              .groupBy(group, "description").agg(F.count("*").alias("line_count")))
    w = Window.partitionBy(group).orderBy(F.desc("line_count"), F.asc("description"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def keep_items(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Lines whose description is one of ``items`` (a top-n list, so its
    size is bounded by n and it is broadcast)."""
    keys = F.broadcast(items.select("description").distinct())
    return lines.join(keys, "description", "left_semi").select(*lines.columns)


def basket_matrix(kept: DataFrame, items: list[str]) -> DataFrame:
    """Long form of the invoice x item quantity table, 0 where absent.

    Quantities are summed per (invoice, item), gathered per invoice into a
    map of at most ``len(items)`` entries, and expanded over the item list.
    """
    sums = (kept.groupBy("invoice_no", "description")
            .agg(F.sum("quantity").alias("quantity")))
    per_invoice = sums.groupBy("invoice_no").agg(
        F.map_from_entries(F.collect_list(F.struct("description", "quantity"))).alias("m"))
    item_array = F.array(*[F.lit(i) for i in items]) if items else F.array().cast("array<string>")
    return per_invoice.select(
        "invoice_no", F.explode(item_array).alias("description"), "m").select(
        "invoice_no", "description",
        F.coalesce(F.element_at("m", F.col("description")), F.lit(0)).cast("bigint").alias("quantity"))


def baskets(lines: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Per basket key (default the invoice), the sorted set of items whose
    summed quantity is positive."""
    key = key or ["invoice_no"]
    sums = (lines.where(F.col("description").isNotNull())
            .groupBy(*key, "description").agg(F.sum("quantity").alias("q"))
            .where(F.col("q") > 0))
    return sums.groupBy(*key).agg(F.array_sort(F.collect_list("description")).alias("items"))


def min_count(min_support: float, n_baskets: int) -> int:
    """Smallest basket count f with f >= min_support x N, judged exactly."""
    return max(1, math.ceil(Decimal(str(min_support)) * n_baskets))


def frequent_itemsets(basket_df: DataFrame, min_support: float = 0.05,
                      n_baskets: int | None = None) -> DataFrame:
    """All item sets with freq >= min_support x N; items sorted.

    FP-growth is given a support just under the exact count threshold so
    its own float rounding cannot drop a set, and the result is filtered on
    the exact count.
    """
    spark = basket_df.sparkSession
    n = basket_df.count() if n_baskets is None else n_baskets
    if n == 0:
        return spark.createDataFrame([], "items array<string>, freq bigint, support double")
    threshold = min_count(min_support, n)
    fp = FPGrowth(itemsCol="items", minSupport=min(1.0, (threshold - 0.5) / n),
                  minConfidence=1.0)
    model = fp.fit(basket_df.select("items"))
    return (model.freqItemsets
            .where(F.col("freq") >= threshold)
            .select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"),
                    (F.col("freq") / F.lit(float(n))).alias("support")))


def rule_counts(itemsets: DataFrame, n_baskets: Column, min_lift: float = 1.0, by: list[str] | None = None) -> DataFrame:
    """Every split of a frequent itemset (2+ items) into antecedent A and
    consequent C with lift >= min_lift, the basket counts of A with C (f_ac),
    of A (f_a) and of C (f_c), and n_baskets.

    A set of m items has 2^m - 2 splits. Counts of A and C are joined from the
    itemsets, which hold every subset of a frequent set. With ``by``, itemsets of
    different groups are kept apart; n_baskets may then be a column of theirs.
    """
    by = by or []
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 2)
    split = itemsets.where(F.size("items") >= 2).select(
        *by, "items", "freq", n_baskets.cast("bigint").alias("n_baskets"), F.explode(masks).alias("mask"))

    def pick(bit: int):
        return F.expr(f"filter(items, (x, i) -> ((mask >> i) & 1) = {bit})")

    split = split.select(*by, pick(1).alias("antecedent"), pick(0).alias("consequent"),
                         F.col("freq").alias("f_ac"), "n_baskets")
    a = itemsets.select(*by, F.col("items").alias("antecedent"), F.col("freq").alias("f_a"))
    c = itemsets.select(*by, F.col("items").alias("consequent"), F.col("freq").alias("f_c"))
    rules = split.join(a, [*by, "antecedent"]).join(c, [*by, "consequent"])
    lhs = F.col("n_baskets").cast("decimal(38,0)") * F.col("f_ac").cast("decimal(38,0)")
    rhs = F.col("f_a").cast("decimal(38,0)") * F.col("f_c").cast("decimal(38,0)")
    lift_ok = lhs >= rhs if min_lift == 1.0 else lhs >= rhs * F.lit(Decimal(str(min_lift)))
    return rules.where(lift_ok).select(*by, "antecedent", "consequent", "f_ac", "f_a", "f_c", "n_baskets")


def association_rules(itemsets: DataFrame, n_baskets: int, min_lift: float = 1.0) -> DataFrame:
    """Support, confidence and lift of every rule with lift >= min_lift."""
    return rule_counts(itemsets, F.lit(n_baskets), min_lift).select("antecedent", "consequent", *rule_metrics())


def rule_metrics() -> list[Column]:
    n = F.col("n_baskets").cast("double")
    return [(F.col("f_ac") / n).alias("support"), (F.col("f_ac") / F.col("f_a")).alias("confidence"),
            (n * F.col("f_ac") / (F.col("f_a") * F.col("f_c").cast("double"))).alias("lift")]


def _joined(c: str):
    return F.array_join(c, ", ")


def top_rules(rules: DataFrame, n: int = 5) -> DataFrame:
    """The n rules with the highest lift, ties by antecedent then consequent
    text."""
    return (rules.orderBy(F.desc("lift"), _joined("antecedent"), _joined("consequent"))
            .limit(n))


def rule_labels(rules: DataFrame) -> DataFrame:
    """``a, b → c`` labels with the rule metrics."""
    label = F.concat(_joined("antecedent"), F.lit(" → "), _joined("consequent"))
    return rules.select(label.alias("label"), "support", "confidence", "lift")


def lift_matrix(rules: DataFrame) -> DataFrame:
    """Lift of one-item to one-item rules, long form; pivot for the matrix."""
    single = rules.where((F.size("antecedent") == 1) & (F.size("consequent") == 1))
    return single.select(F.col("antecedent")[0].alias("antecedent_item"),
                         F.col("consequent")[0].alias("consequent_item"), "lift")


def lift_matrix_wide(long: DataFrame, items: list[str]) -> DataFrame:
    """The item x item matrix, null where no rule exists."""
    return long.groupBy("antecedent_item").pivot("consequent_item", items).agg(F.first("lift"))
