"""High-spender classifiers and their scores.

* Decision tree: MLlib's CART with Gini impurity, as deep as MLlib allows.
* Gaussian naive Bayes: class counts, means and variances from one small
  aggregation; prediction is an inlined log-likelihood expression.
* k nearest neighbours: exact search with a grid join (see ``neighbours``).
"""

from __future__ import annotations

import math

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.neighbours import knn_predict

MODEL_ORDER = ["Decision Tree", "Naive Bayes", "KNN"]


def decision_tree(train: DataFrame, test: DataFrame, features: list[str], label: str,
                  seed: int = 42, max_bins: int = 1024) -> DataFrame:
    """Fit a Gini tree on ``train``; return test ``customer_id, predicted``.

    MLlib caps depth at 30, which stands in for "no depth limit"; with at
    most ``max_bins`` distinct values every value is a candidate threshold.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="_x")
    tree = DecisionTreeClassifier(featuresCol="_x", labelCol="_y", impurity="gini",
                                  maxDepth=30, maxBins=max_bins, minInstancesPerNode=1,
                                  seed=seed)
    fit_rows = assembler.transform(train).withColumn("_y", F.col(label).cast("double"))
    model = tree.fit(fit_rows)
    scored = model.transform(assembler.transform(test))
    return scored.select("customer_id", F.col("prediction").cast("int").alias("predicted"))


def naive_bayes_fit(train: DataFrame, features: list[str], label: str) -> list[dict]:
    """Gaussian naive Bayes parameters: per class and feature the prior,
    mean and population variance plus 1e-9 x the largest feature variance.
    One aggregation; the result has classes x features rows."""
    overall = train.agg(*[F.var_pop(f).alias(f) for f in features]).first()
    eps = 1e-9 * max([overall[f] or 0.0 for f in features] + [0.0])
    n = train.count()
    rows = train.groupBy(label).agg(
        F.count("*").alias("_n"),
        *[F.avg(f).alias(f"{f}__m") for f in features],
        *[F.var_pop(f).alias(f"{f}__v") for f in features]).collect()
    params = []
    for r in sorted(rows, key=lambda r: r[label]):
        for f in features:
            params.append({"class": int(r[label]), "feature": f, "prior": r["_n"] / n,
                           "mean": r[f"{f}__m"], "variance": r[f"{f}__v"] + eps})
    return params


def naive_bayes_model(train: DataFrame, features: list[str], label: str) -> DataFrame:
    params = naive_bayes_fit(train, features, label)
    return train.sparkSession.createDataFrame(
        [(p["class"], p["feature"], p["prior"], p["mean"], p["variance"]) for p in params],
        f"{label} int, feature string, prior double, mean double, variance double")


def _class_scores(params: list[dict]) -> dict[int, Column]:
    """Log prior plus the sum of Gaussian log densities, for each class. The
    parameters are a handful of literals."""
    scores = {}
    for p in params:
        var = p["variance"] if p["variance"] > 0 else 1e-300
        term = (F.lit(-0.5 * math.log(2 * math.pi * var))
                - (F.col(p["feature"]) - F.lit(p["mean"])) ** 2 / F.lit(2.0 * var))
        scores[p["class"]] = scores.get(p["class"], F.lit(math.log(p["prior"]))) + term
    return scores


def naive_bayes_predict(test: DataFrame, params: list[dict]) -> DataFrame:
    """The class with the highest score; an exact tie goes to class 0."""
    scores = _class_scores(params)
    classes = sorted(scores)
    best = F.lit(classes[0])
    best_score = scores[classes[0]]
    for c in classes[1:]:
        best = F.when(scores[c] > best_score, F.lit(c)).otherwise(best)
        best_score = F.greatest(best_score, scores[c])
    return test.select("customer_id", best.cast("int").alias("predicted"))


def naive_bayes_probability(rows: DataFrame, params: list[dict]) -> DataFrame:
    """Probability of class 1. Only the difference of the two scores enters the
    exponential, so very unlikely rows still get a number from 0 to 1."""
    scores = _class_scores(params)
    return rows.select("customer_id", (1.0 / (1.0 + F.exp(scores[0] - scores[1]))).alias("probability"))


def knn(train: DataFrame, test: DataFrame, features: list[str], label: str, k: int = 5) -> DataFrame:
    return knn_predict(train, test, features, label, k)


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Per model the four (actual, predicted) cells, zero when empty."""
    counts = pred.groupBy("model", "actual", "predicted").agg(F.count("*").alias("n"))
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in (0, 1) for p in (0, 1)])
    grid = (pred.select("model").distinct()
            .select("model", F.explode(cells).alias("c")).select("model", "c.actual", "c.predicted"))
    return (grid.join(counts, ["model", "actual", "predicted"], "left")
            .select("model", F.col("actual").cast("int"), F.col("predicted").cast("int"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 for class 1; 0 on a zero
    denominator."""
    def cell(a, p):
        return F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))
                     .otherwise(0))
    c = confusion.groupBy("model").agg(cell(1, 1).alias("tp"), cell(0, 1).alias("fp"),
                                       cell(1, 0).alias("fn"), cell(0, 0).alias("tn"))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select("model", (tp + fp + fn + tn).alias("n_test"),
                    _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                    _ratio(tp, tp + fp).alias("precision"),
                    _ratio(tp, tp + fn).alias("recall"),
                    _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def metrics_long(scores: DataFrame) -> DataFrame:
    """One row per model and metric."""
    names = [("accuracy", "Accuracy"), ("precision", "Precision"), ("recall", "Recall"),
             ("f1", "F1 Score")]
    pairs = F.array(*[F.struct(F.lit(label).alias("metric"), F.col(c).alias("score"))
                      for c, label in names])
    return scores.select("model", F.explode(pairs).alias("m")).select("model", "m.metric", "m.score")


def best_model(scores: DataFrame, by: str = "accuracy") -> DataFrame:
    """The model with the highest score; ties to the first of MODEL_ORDER."""
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    return scores.orderBy(F.desc(by), order).limit(1).select("model", by)
