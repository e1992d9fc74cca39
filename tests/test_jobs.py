"""Jobs over the small tables, checked against their laws and against
brute force in NumPy."""

import math
import os

import numpy as np
import pytest

from tillwise.operators import preprocessing as prep
from tillwise.operators.features import FEATURE_COLUMNS
from tillwise.plans import exploration, landing, model_jobs, segment_jobs
from tillwise.plans.common import features_input

Z = [f"{f}_z" for f in FEATURE_COLUMNS]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def scaled(spark, small):
    cf = features_input(spark, small)
    split = prep.stratified_split(cf, "high_spender", 0.3, 1)
    stats = prep.fit_scaler(split.where("split = 'train'"), FEATURE_COLUMNS)
    return prep.apply_scaler(split, stats).toPandas()


def test_knn_job_is_exact(spark, small, scaled):
    got = {r["customer_id"]: r["predicted"] for r in
           model_jobs.knn_predictions(spark, small).where("split = 'test'").collect()}
    train = scaled[scaled.split == "train"]
    test = scaled[scaled.split == "test"]
    tx = train[Z].to_numpy()
    ids = train["customer_id"].to_numpy()
    labels = train["high_spender"].to_numpy()
    for _, row in test.iterrows():
        dist = np.sqrt(((tx - row[Z].to_numpy(dtype=float)) ** 2).sum(axis=1))
        order = np.lexsort((ids, dist))[:5]
        assert got[row["customer_id"]] == int(labels[order].sum() * 2 > len(order))


def test_naive_bayes_job_follows_the_formula(spark, small, scaled):
    got = {r["customer_id"]: r["predicted"] for r in
           model_jobs.naive_bayes_predictions(spark, small).where("split = 'test'").collect()}
    train = scaled[scaled.split == "train"]
    eps = 1e-9 * max(train[c].var(ddof=0) for c in Z)
    params = {c: (len(g) / len(train), g[Z].mean().to_numpy(), g[Z].var(ddof=0).to_numpy() + eps)
              for c, g in train.groupby("high_spender")}
    for _, row in scaled[scaled.split == "test"].iterrows():
        x = row[Z].to_numpy(dtype=float)
        score = {c: math.log(p) + float(np.sum(-0.5 * np.log(2 * np.pi * v) - (x - m) ** 2 / (2 * v)))
                 for c, (p, m, v) in params.items()}
        want = 1 if score.get(1, -np.inf) > score.get(0, -np.inf) else 0
        assert got[row["customer_id"]] == want


def test_classifier_laws(spark, small):
    scores = model_jobs.classifier_comparison(spark, small).collect()
    n = features_input(spark, small).count()
    assert {r["model"] for r in scores} == {"Decision Tree", "Naive Bayes", "KNN"}
    for r in scores:
        assert r["n_test"] == math.ceil(0.3 * n)
        for m in ("accuracy", "precision", "recall", "f1"):
            assert 0.0 <= r[m] <= 1.0
        if r["precision"] + r["recall"] > 0:
            assert abs(r["f1"] - 2 * r["precision"] * r["recall"] / (r["precision"] + r["recall"])) < 1e-12
    tree = [r for r in scores if r["model"] == "Decision Tree"][0]
    assert (1 - tree["accuracy"]) * tree["n_test"] <= 2 + 0.05 * tree["n_test"] + 1e-9


def test_segmentation_laws(spark, small):
    seg = segment_jobs.customer_segmentation(spark, small).toPandas()
    assert sorted(seg["cluster"].unique()) == [0, 1, 2]
    assert abs(seg["pca1"].mean()) < 1e-9 and abs(seg["pca2"].mean()) < 1e-9
    assert abs(np.corrcoef(seg["pca1"], seg["pca2"])[0, 1]) < 1e-6
    spend = seg.groupby("cluster")["total_spend"].mean().to_numpy()
    assert (np.diff(spend) >= 0).all()
    prof = segment_jobs.cluster_profile(spark, small).toPandas()
    assert prof["n_customers"].sum() == len(seg)


def test_exact_and_sampled_silhouette_agree(spark, small):
    exact = segment_jobs.silhouette_score(spark, small).toPandas()
    sampled = segment_jobs.approx_silhouette(spark, small).toPandas()
    assert ((exact["s"] >= -1) & (exact["s"] <= 1)).all()
    assert abs(exact["s"].mean() - sampled["s"].dropna().mean()) < 0.02
    merged = exact.merge(sampled.dropna(), on="customer_id")
    assert np.allclose(merged["s_x"], merged["s_y"], atol=1e-9)


def test_elbow_and_explained_variance(spark, small):
    elbow = {r["k"]: r["inertia"] for r in segment_jobs.elbow_curve(spark, small).collect()}
    assert all(0 <= v <= elbow[1] + 1e-9 for v in elbow.values())
    ratios = [r["variance_ratio"] for r in segment_jobs.pca_explained_variance(spark, small).collect()]
    assert abs(sum(ratios) - 1) < 1e-12 and ratios == sorted(ratios, reverse=True)


def test_rules_per_country_match_the_single_country_job(spark, small):
    from tillwise.plans import basket_jobs
    every = basket_jobs.basket_rules_all_countries(spark, small).toPandas()
    for country in sorted(every["country"].unique())[:3]:
        mine = every[every["country"] == country]
        one = basket_jobs.association_rules_for(spark, small, country).toPandas()
        assert _rule_keys(mine) == _rule_keys(one)


def _rule_keys(df):
    return sorted(zip(df["antecedent"].map(tuple), df["consequent"].map(tuple), df["lift"].round(12)))


def test_full_range_histogram_and_plain_split(spark, small):
    from tillwise.plans import exploration
    from tillwise.plans.common import clean_input
    full = exploration.value_histogram(spark, small, bins=100, trim=False).collect()
    assert len(full) == 100
    assert sum(r["line_count"] for r in full) == clean_input(spark, small).count()
    plain = model_jobs.classifier_comparison(spark, small, stratify=False).collect()
    n = features_input(spark, small).count()
    assert all(r["n_test"] == math.ceil(0.3 * n) for r in plain)


def test_full_range_histogram_matches_numpy(spark, small):
    values = [r.total_price for r in landing.clean_invoice_lines(spark, small).select("total_price").collect()]
    bins = exploration.value_histogram_full_range(spark, small).orderBy("bin").collect()
    low, high = min(values), max(values)
    expected = [0] * 100
    for v in values:
        expected[min(int((v - low) * 100 / (high - low)), 99)] += 1
    assert [b.line_count for b in bins] == expected
    assert math.isclose(bins[0].lower, low) and math.isclose(bins[-1].upper, high)


def test_plain_split_scores_every_model_on_its_share(spark, small):
    customers = features_input(spark, small).count()
    scores = model_jobs.classifier_comparison_plain_split(spark, small).collect()
    assert sorted(r.model for r in scores) == ["Decision Tree", "KNN", "Naive Bayes"]
    assert all(r.n_test == -(-3 * customers // 10) for r in scores)
    assert all(0 <= r[m] <= 1 for r in scores for m in ("accuracy", "precision", "recall", "f1"))
