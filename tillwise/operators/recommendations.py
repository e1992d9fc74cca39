"""Products that a basket calls for under the association rules.

A rule applies when the basket holds its whole antecedent and lacks its
consequent. Testing every basket against every rule would be quadratic, so each
rule waits at the rarest item of its antecedent: a basket meets only rules with
one of its own items there, and common items gather few rules. Items that no
rule mentions leave the baskets first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """A struct that orders like numerator / denominator, without rounding.

    It holds the whole part and then 15 decimal places at a time. Ratios with
    denominators up to 10^20 that differ at all differ within 45 places.
    """
    parts, rest = [], numerator.cast(WIDE)
    for k in range(4):
        parts.append(F.call_function("div", rest, denominator).alias(f"p{k}"))
        rest = ((rest % denominator).cast("decimal(21,0)") * F.lit(10**15).cast("decimal(16,0)")).cast(WIDE)
    return F.struct(*parts)


def rules_by_rarest_item(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Rules with one consequent item, each with the rarest item of its antecedent.

    ``rules`` has the counts f_ac, f_a and f_c; ``itemsets`` hold every item's count.
    """
    single = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("at"), F.col("freq").alias("at_freq"))
    one = rules.where(F.size("consequent") == 1).select("antecedent", F.col("consequent")[0].alias("item"), "f_ac", "f_a", "f_c")
    spread = one.select("*", F.explode("antecedent").alias("at")).join(single, "at")
    return (spread.groupBy("antecedent", "item", "f_ac", "f_a", "f_c")
            .agg(F.min(F.struct("at_freq", "at")).alias("rarest"))
            .select("antecedent", "item", "f_ac", "f_a", "f_c", F.col("rarest.at").alias("at")))


def recommend(baskets: DataFrame, rules: DataFrame, n_baskets: int) -> DataFrame:
    """All items that each basket calls for, ranked by lift.

    ``baskets`` is invoice_no and items, ``rules`` come from
    ``rules_by_rarest_item``. Lift and confidence are the highest among the
    item's applying rules. Ranks compare the exact ratios of basket counts, ties
    go to the lower item text.
    """
    mentioned = rules.select(F.explode(F.array_append("antecedent", F.col("item"))).alias("entry")).distinct()
    held = (baskets.select("invoice_no", F.explode("items").alias("entry")).join(mentioned, "entry", "left_semi")
            .groupBy("invoice_no").agg(F.collect_list("entry").alias("held")))
    met = held.select("invoice_no", "held", F.explode("held").alias("at")).join(rules, "at")
    applying = met.where((F.size(F.array_except("antecedent", "held")) == 0) & ~F.array_contains("held", F.col("item")))
    exact = exact_ratio(F.col("f_ac"), (F.col("f_a").cast("decimal(18,0)") * F.col("f_c").cast("decimal(18,0)")).cast(WIDE))
    lift = F.lit(float(n_baskets)) * F.col("f_ac") / (F.col("f_a") * F.col("f_c").cast("double"))
    found = applying.groupBy("invoice_no", "item").agg(
        F.max(F.struct(exact.alias("exact"), lift.alias("lift"))).alias("best"),
        F.max(F.col("f_ac") / F.col("f_a")).alias("confidence"), F.count("*").alias("n_rules"))
    order = Window.partitionBy("invoice_no").orderBy(F.desc("best.exact"), "item")
    return found.select("invoice_no", "item", F.row_number().over(order).cast("int").alias("rank"),
                        F.col("best.lift").alias("lift"), "confidence", "n_rules")
