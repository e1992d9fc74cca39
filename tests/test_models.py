"""Splits, scaling and classifiers on inputs built here, checked against
the definitions and brute force."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillwise.operators import classification as clf
from tillwise.operators import preprocessing as prep
from tillwise.operators.neighbours import _nearest_in_cells, knn_predict


def test_scaler_fixture(spark):
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate([1, 2, 3, 10])], "customer_id long, x double")
    stats = prep.fit_scaler(df, ["x"])
    assert stats["x"][0] == 4.0 and abs(stats["x"][1] - 3.5355339) < 1e-6
    z = [r["x_z"] for r in prep.apply_scaler(df, stats).orderBy("customer_id").collect()]
    assert np.allclose(z, [-0.8485, -0.5657, -0.2828, 1.6971], atol=1e-4)


def test_constant_column_is_divided_by_one(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "customer_id long, x double")
    assert prep.fit_scaler(df, ["x"])["x"] == (5.0, 1.0)


def test_splits_have_exact_sizes_and_are_stable(spark):
    df = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1001)], "customer_id long, y int")
    s1 = prep.random_split(df, 0.3, 1)
    assert s1.where("split = 'test'").count() == math.ceil(0.3 * 1001)
    s2 = prep.random_split(df.repartition(7), 0.3, 1)
    a = {r[0] for r in s1.where("split = 'test'").select("customer_id").collect()}
    b = {r[0] for r in s2.where("split = 'test'").select("customer_id").collect()}
    assert a == b
    st = prep.stratified_split(df, "y", 0.3, 1)
    counts = {(r["y"], r["split"]): r["count"] for r in st.groupBy("y", "split").count().collect()}
    assert counts[(0, "test")] + counts[(1, "test")] == math.ceil(0.3 * 1001)
    assert prep.stratified_quotas({0: 667, 1: 334}, 0.3) == {0: counts[(0, "test")], 1: counts[(1, "test")]}


def test_quotas_largest_remainder_ties_to_class_zero():
    assert prep.stratified_quotas({0: 5, 1: 5}, 0.3) == {0: 2, 1: 1}
    assert prep.stratified_quotas({0: 750, 1: 750}, 0.3) == {0: 225, 1: 225}


def test_naive_bayes_fixture(spark):
    df = spark.createDataFrame([(i, float(x), y) for i, (x, y) in
                                enumerate([(0, 0), (1, 0), (2, 0), (4, 1), (8, 1)])],
                               "customer_id long, x double, y int")
    params = {(p["class"], p["feature"]): p for p in clf.naive_bayes_fit(df, ["x"], "y")}
    eps = 1e-9 * np.var([0, 1, 2, 4, 8])
    assert params[(0, "x")]["prior"] == 0.6 and params[(1, "x")]["prior"] == 0.4
    assert params[(0, "x")]["mean"] == 1.0 and params[(1, "x")]["mean"] == 6.0
    assert abs(params[(0, "x")]["variance"] - (2 / 3 + eps)) < 1e-12
    assert abs(params[(1, "x")]["variance"] - (4 + eps)) < 1e-12
    test = spark.createDataFrame([(10, 1.0), (11, 7.0)], "customer_id long, x double")
    pred = {r["customer_id"]: r["predicted"] for r in
            clf.naive_bayes_predict(test, list(params.values())).collect()}
    assert pred == {10: 0, 11: 1}


def _brute_knn(train, test, k):
    out = {}
    for tid, q in test:
        d = sorted((math.dist(q, x), i, y) for i, x, y in train)[:k]
        ones = sum(y for _, _, y in d)
        out[tid] = int(ones * 2 > len(d))
    return out


def test_knn_fixture(spark):
    train = spark.createDataFrame([(i, float(x), y) for i, (x, y) in
                                   enumerate([(0, 0), (1, 0), (2, 0), (4, 1), (8, 1), (9, 1)])],
                                  "customer_id long, x double, y int")
    test = spark.createDataFrame([(10, 1.5), (11, 7.0)], "customer_id long, x double")
    pred = {r["customer_id"]: r["predicted"] for r in knn_predict(train, test, ["x"], "y", 5).collect()}
    assert pred == {10: 0, 11: 1}


@pytest.mark.parametrize("seed, crowd", [(3, 100_000), (4, 100_000), (5, 20)])
def test_knn_matches_brute_force_with_ties_and_outliers(spark, seed, crowd):
    rng = random.Random(seed)
    pts = []
    for i in range(400):
        if i % 50 == 0:
            p = (rng.uniform(-40, 40), rng.uniform(-40, 40), rng.uniform(-40, 40))
        elif i % 7 == 0:
            p = (0.5, 0.5, 0.5)
        else:
            p = (rng.gauss(0, 1), rng.gauss(0, 0.01), round(rng.gauss(0, 1), 1))
        pts.append((i, p, rng.randint(0, 1)))
    train = [(i, p, y) for i, p, y in pts if i % 4]
    test = [(i, p) for i, p, _ in pts if not i % 4]
    tdf = spark.createDataFrame([(i, *p, y) for i, p, y in train], "customer_id long, a double, b double, c double, y int")
    qdf = spark.createDataFrame([(i, *p) for i, p in test], "customer_id long, a double, b double, c double")
    got = {r["customer_id"]: r["predicted"] for r in knn_predict(tdf, qdf, ["a", "b", "c"], "y", 5, crowd=crowd).collect()}
    assert got == _brute_knn(train, test, 5)


def test_a_crowded_cell_gives_only_the_nearest_points():
    rng = np.random.default_rng(1)
    points = pd.DataFrame({"customer_id": range(3000), "_label": 1, "t0": rng.random(3000), "_level": 0, "c0": 0})
    probes = pd.DataFrame({"q0": rng.random(700), "_level": 0, "c0": 0})
    found = _nearest_in_cells(points, probes, ["_level", "c0"], ["t0"], ["q0"], 5)
    assert len(found) == 5 * 700
    one = found[found["q0"] == probes["q0"][0]]
    assert set(one["customer_id"]) == set((points["t0"] - probes["q0"][0]).abs().nsmallest(5).index)


def test_metrics_fixture(spark):
    pred = spark.createDataFrame([("M", a, p) for a, p in [(1, 1), (1, 0), (0, 0), (0, 0), (0, 0)]],
                                 "model string, actual int, predicted int")
    cm = {(r["actual"], r["predicted"]): r["n"] for r in clf.confusion_matrix(pred).collect()}
    assert cm == {(1, 1): 1, (1, 0): 1, (0, 1): 0, (0, 0): 3}
    m = clf.classification_metrics(clf.confusion_matrix(pred)).first()
    assert (m["accuracy"], m["precision"], m["recall"]) == (0.8, 1.0, 0.5)
    assert abs(m["f1"] - 2 / 3) < 1e-12
    zero = spark.createDataFrame([("M", a, 0) for a in [1, 1, 0, 0, 0]], "model string, actual int, predicted int")
    z = clf.classification_metrics(clf.confusion_matrix(zero)).first()
    assert (z["accuracy"], z["precision"], z["recall"], z["f1"]) == (0.6, 0.0, 0.0, 0.0)


def test_best_model_ties_follow_model_order(spark):
    scores = spark.createDataFrame([("KNN", 0.9), ("Naive Bayes", 0.9), ("Decision Tree", 0.8)],
                                   "model string, accuracy double")
    assert clf.best_model(scores).first()["model"] == "Naive Bayes"


def test_tree_separates_a_threshold_label(spark):
    rows = [(i, float(i), float(i % 5), int(i > 50)) for i in range(101)]
    df = spark.createDataFrame(rows, "customer_id long, x double, noise double, y int")
    pred = clf.decision_tree(df, df, ["x", "noise"], "y")
    joined = pred.join(df, "customer_id")
    assert joined.where(F.col("predicted") != F.col("y")).count() == 0
