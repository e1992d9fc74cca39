"""Which customers will be high spenders, learned from how earlier ones went on.

Training looks at customers as they were before the outcome months and labels
them by what they spent in those months, so the label never leaks into the
features. The customers to score are then described in the same way, up to the
latest month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.config import materialize
from tillwise.operators import classification as clf
from tillwise.operators import preprocessing as prep
from tillwise.operators.features import FEATURE_COLUMNS, customer_aggregates, label_high_spender, require_trainable

LABEL = "high_spender"


def _log_features(lines: DataFrame) -> DataFrame:
    return customer_aggregates(lines).select("customer_id", *[F.ln(F.col(c).cast("double")).alias(c) for c in FEATURE_COLUMNS])


def high_spender_forecast(lines: DataFrame, outcome_months: int = 3, feature_months: int = 12) -> DataFrame:
    """Probability that each recent customer spends above the median next.

    ``lines`` are clean lines. The last ``outcome_months`` label the customers of
    the ``feature_months`` before; customers of the last ``feature_months`` are
    scored. Refuses to train on fewer than two customers or on one class.
    """
    lines = materialize(lines.select("customer_id", "invoice_no", "quantity", "line_value", "invoice_month"), "lines")
    last = F.lit(lines.agg(F.max("invoice_month")).first()[0])

    def within(first: int, until: int) -> Column:
        """Months from ``first`` back to ``until`` back from the latest."""
        return F.col("invoice_month").between(F.add_months(last, -first), F.add_months(last, -until))

    past = _log_features(lines.where(within(outcome_months + feature_months - 1, outcome_months)))
    spend = (lines.where(within(outcome_months - 1, 0)).groupBy("customer_id")
             .agg(F.sum("line_value").cast("double").alias("next_spend")))
    train = materialize(past.join(spend, "customer_id", "left").fillna(0.0, ["next_spend"]), "training")
    label = label_high_spender(train.select("customer_id", F.col("next_spend").alias("total_spend"))).select("customer_id", LABEL)
    train = train.drop("next_spend").join(label, "customer_id")
    require_trainable(train, LABEL)
    stats = prep.fit_scaler(train, FEATURE_COLUMNS)
    z = [f"{c}_z" for c in FEATURE_COLUMNS]
    model = clf.naive_bayes_fit(prep.apply_scaler(train, stats), z, LABEL)
    recent = prep.apply_scaler(_log_features(lines.where(within(feature_months - 1, 0))), stats)
    return clf.naive_bayes_probability(recent, model).select(
        "customer_id", "probability", (F.col("probability") > 0.5).cast("int").alias("predicted"))
