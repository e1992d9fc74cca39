"""Classifier jobs: split, scale, fit three models and score them.

Every job of one data folder reproduces the same run: the split is a
seeded hash and the models are deterministic, so the confusion matrix,
metrics and best model agree with the predictions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillwise.config import materialize

from tillwise.operators import classification as clf
from tillwise.operators import forecast
from tillwise.operators import preprocessing as prep
from tillwise.operators.features import FEATURE_COLUMNS, require_trainable
from tillwise.plans.common import clean_input, features_input

LABEL = "high_spender"
SEED = 1
TEST_SIZE = 0.3


def _prepared(spark: SparkSession, data_dir: str, features: list[str], stratify: bool = True,
              customers: DataFrame | None = None):
    """Features split (stratified unless ``stratify`` is off) and scaled with
    training statistics. ``customers`` may be passed when already computed."""
    cf = features_input(spark, data_dir) if customers is None else customers
    counts = require_trainable(cf, LABEL)
    if stratify:
        split = prep.stratified_split(cf, LABEL, TEST_SIZE, SEED, counts=counts)
    else:
        split = prep.random_split(cf, TEST_SIZE, SEED)
    split = split.transform(materialize)
    stats = prep.fit_scaler(split.where(F.col("split") == "train"), features)
    scaled = prep.apply_scaler(split, stats).transform(materialize)
    z = [f"{f}_z" for f in features]
    return scaled, z


def _train_test(scaled: DataFrame):
    return scaled.where(F.col("split") == "train"), scaled.where(F.col("split") == "test")


def _with_split(scaled: DataFrame, pred: DataFrame) -> DataFrame:
    """One row per customer: split, actual, predicted (null for training)."""
    return (scaled.select("customer_id", "split", F.col(LABEL).cast("int").alias("actual"))
            .join(pred, "customer_id", "left")
            .select("customer_id", "split", "actual", "predicted"))


def _tree(scaled, z):
    train, test = _train_test(scaled)
    return clf.decision_tree(train, test, z, LABEL)


def _bayes(scaled, z):
    train, test = _train_test(scaled)
    return clf.naive_bayes_predict(test, clf.naive_bayes_fit(train, z, LABEL))


def _knn(scaled, z):
    train, test = _train_test(scaled)
    return clf.knn(train, test, z, LABEL, k=5)


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled, z = _prepared(spark, data_dir, FEATURE_COLUMNS)
    return _with_split(scaled, _tree(scaled, z))


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled, z = _prepared(spark, data_dir, FEATURE_COLUMNS)
    return _with_split(scaled, _bayes(scaled, z))


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled, z = _prepared(spark, data_dir, FEATURE_COLUMNS)
    return _with_split(scaled, _knn(scaled, z))


def _test_predictions(spark: SparkSession, data_dir: str, features: list[str],
                      stratify: bool = True, customers: DataFrame | None = None) -> DataFrame:
    """Test rows of all three models: model, customer_id, actual, predicted."""
    scaled, z = _prepared(spark, data_dir, features, stratify, customers)
    actual = scaled.where(F.col("split") == "test").select(
        "customer_id", F.col(LABEL).cast("int").alias("actual"))
    models = (("Decision Tree", _tree), ("Naive Bayes", _bayes), ("KNN", _knn))

    def fit_and_store(fit):
        return fit(scaled, z).transform(materialize)

    # The three fits are independent; submitting them from three threads
    # lets Spark run their jobs side by side.
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        preds = list(pool.map(fit_and_store, [fit for _, fit in models]))
    parts = [actual.join(pred, "customer_id").select(
        F.lit(name).alias("model"), "customer_id", "actual", "predicted")
        for (name, _), pred in zip(models, preds)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.transform(materialize)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.confusion_matrix(_test_predictions(spark, data_dir, FEATURE_COLUMNS))


def _scores(spark, data_dir, features, stratify=True, customers=None):
    pred = _test_predictions(spark, data_dir, features, stratify, customers)
    return clf.classification_metrics(clf.confusion_matrix(pred))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, FEATURE_COLUMNS).drop("n_test")


def classifier_comparison(spark: SparkSession, data_dir: str, stratify: bool = True,
                          customers: DataFrame | None = None) -> DataFrame:
    """Split, scale, fit the three models and score each on the test set.

    ``stratify=False`` uses the plain seeded split instead. ``customers`` are
    the customer features of ``data_dir``, when already computed."""
    return _scores(spark, data_dir, FEATURE_COLUMNS, stratify, customers).select(
        "model", F.col("n_test").cast("bigint"), "accuracy", "precision", "recall", "f1")


def classifier_comparison_plain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison on a seeded split that ignores the label."""
    return classifier_comparison(spark, data_dir, stratify=False)


def classifier_comparison_without_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison without total_spend, from which the label is derived."""
    features = [f for f in FEATURE_COLUMNS if f != "total_spend"]
    return _scores(spark, data_dir, features).select(
        "model", F.col("n_test").cast("bigint"), "accuracy", "precision", "recall", "f1")


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.metrics_long(_scores(spark, data_dir, FEATURE_COLUMNS))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.best_model(_scores(spark, data_dir, FEATURE_COLUMNS))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.random_split(features_input(spark, data_dir), TEST_SIZE, SEED).select(
        "customer_id", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.stratified_split(features_input(spark, data_dir), LABEL, TEST_SIZE, SEED).select(
        "customer_id", LABEL, "split")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = prep.scale_features(features_input(spark, data_dir), FEATURE_COLUMNS)
    return scaled.select("customer_id", *[f"{f}_z" for f in FEATURE_COLUMNS])


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes parameters on all customers' scaled features."""
    scaled = prep.scale_features(features_input(spark, data_dir), FEATURE_COLUMNS).transform(materialize)
    return clf.naive_bayes_model(scaled, [f"{f}_z" for f in FEATURE_COLUMNS], LABEL)


def high_spender_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent customers with the probability of high spending in the next three months."""
    return forecast.high_spender_forecast(clean_input(spark, data_dir))
