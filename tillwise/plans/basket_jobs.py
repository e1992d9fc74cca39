"""Basket-analysis jobs: one country's top items, baskets, itemsets and
rules, the same for every country, and over all lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillwise.config import materialize

from tillwise.operators import baskets as bk
from tillwise.operators import itemset_bitmaps, recommendations
from tillwise.operators.cleaning import CLEAN_COLUMNS, filter_country
from tillwise.plans.common import clean_input

COUNTRY = "Germany"
TOP_N = 50
MIN_SUPPORT = 0.05


def _country_lines(spark, data_dir, country=COUNTRY) -> DataFrame:
    return filter_country(clean_input(spark, data_dir), country).transform(materialize)


def _top(lines: DataFrame, n=TOP_N) -> DataFrame:
    return bk.top_items(lines, n)


def top_basket_items(spark: SparkSession, data_dir: str, country: str = COUNTRY,
                     n: int = TOP_N) -> DataFrame:
    return _top(_country_lines(spark, data_dir, country), n)


def keep_top_items(spark: SparkSession, data_dir: str, country: str = COUNTRY,
                   n: int = TOP_N) -> DataFrame:
    lines = _country_lines(spark, data_dir, country)
    return bk.keep_items(lines, _top(lines, n)).select(*CLEAN_COLUMNS)


def _kept(spark, data_dir, country=COUNTRY, n=TOP_N):
    lines = _country_lines(spark, data_dir, country)
    top = _top(lines, n).transform(materialize)
    return bk.keep_items(lines, top), top


def basket_matrix(spark: SparkSession, data_dir: str, country: str = COUNTRY,
                  n: int = TOP_N) -> DataFrame:
    kept, top = _kept(spark, data_dir, country, n)
    items = [r["description"] for r in top.select("description").collect()]
    return bk.basket_matrix(kept, items)


def _baskets(spark, data_dir, country=COUNTRY, n=TOP_N) -> DataFrame:
    kept, _ = _kept(spark, data_dir, country, n)
    return bk.baskets(kept).transform(materialize)


def invoice_baskets(spark: SparkSession, data_dir: str, country: str = COUNTRY,
                    n: int = TOP_N) -> DataFrame:
    return _baskets(spark, data_dir, country, n)


def _itemsets(spark, data_dir, country=COUNTRY, n=TOP_N, min_support=MIN_SUPPORT):
    b = _baskets(spark, data_dir, country, n)
    n_baskets = b.count()
    sets = bk.frequent_itemsets(b, min_support, n_baskets).transform(materialize)
    return sets, n_baskets


def frequent_itemsets(spark: SparkSession, data_dir: str, country: str = COUNTRY,
                      n: int = TOP_N, min_support: float = MIN_SUPPORT) -> DataFrame:
    return _itemsets(spark, data_dir, country, n, min_support)[0]


def _rules(spark, data_dir, country=COUNTRY, n=TOP_N, min_support=MIN_SUPPORT):
    sets, n_baskets = _itemsets(spark, data_dir, country, n, min_support)
    return bk.association_rules(sets, n_baskets)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rules(spark, data_dir)


def association_rules_for(spark: SparkSession, data_dir: str, country: str,
                          n: int = TOP_N, min_support: float = MIN_SUPPORT) -> DataFrame:
    """All rules with lift >= 1 among one country's top products."""
    return _rules(spark, data_dir, country, n, min_support)


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.rule_labels(_rules(spark, data_dir))


def lift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.lift_matrix(_rules(spark, data_dir))


def basket_analysis(spark: SparkSession, data_dir: str, country: str = COUNTRY,
                    n_rules: int = 5) -> DataFrame:
    """One country's five highest-lift rules among its top 50 products."""
    return bk.top_rules(_rules(spark, data_dir, country), n_rules)


def basket_rules_all_countries(spark: SparkSession, data_dir: str, n: int = TOP_N,
                               min_support: float = MIN_SUPPORT) -> DataFrame:
    """The basket analysis for every country, all passing rules.

    Top items, baskets, itemsets and rules are computed for all countries in the
    same jobs, however many countries or spellings there are.
    """
    clean = clean_input(spark, data_dir).where(F.col("country").isNotNull()).transform(materialize)
    top = bk.top_items_per_group(clean, "country", n).select("country", "description")
    kept = clean.join(top, ["country", "description"], "left_semi")
    baskets = bk.baskets(kept, ["country", "invoice_no"]).transform(materialize)
    sets = itemset_bitmaps.frequent_itemsets(baskets, "country", "invoice_no", min_support).transform(materialize)
    return bk.rule_counts(sets, F.col("n_baskets"), by=["country"]).select(
        "country", "antecedent", "consequent", "n_baskets", *bk.rule_metrics())


def _all_lines(spark: SparkSession, data_dir: str, min_support: float):
    """Baskets of every clean invoice with all products, their number and itemsets."""
    b = bk.baskets(clean_input(spark, data_dir)).transform(materialize)
    n_baskets = b.count()
    return b, n_baskets, bk.frequent_itemsets(b, min_support, n_baskets).transform(materialize)


def basket_rules_all_lines(spark: SparkSession, data_dir: str,
                           min_support: float = MIN_SUPPORT) -> DataFrame:
    """Itemsets and rules over every clean invoice, all products."""
    _, n_baskets, sets = _all_lines(spark, data_dir, min_support)
    return bk.association_rules(sets, n_baskets)


def basket_recommendations(spark: SparkSession, data_dir: str,
                           min_support: float = MIN_SUPPORT) -> DataFrame:
    """What each basket lacks that its contents call for, for bundles and checkout offers."""
    b, n_baskets, sets = _all_lines(spark, data_dir, min_support)
    rules = recommendations.rules_by_rarest_item(bk.rule_counts(sets, F.lit(n_baskets)), sets).transform(materialize)
    return recommendations.recommend(b, rules, n_baskets)
