"""Segments for every k: full, settled and numbered by spend."""

import os
import random

import numpy as np
import pandas as pd
from tillwise.operators.features import FEATURE_COLUMNS
from tillwise.operators.preprocessing import scale_features
from tillwise.plans import segment_jobs
from tillwise.plans.common import clean_input, features_input


def assert_settled(x, cluster, spend, k):
    assert sorted(set(cluster)) == list(range(k))
    centres = np.array([x[cluster == j].mean(axis=0) for j in range(k)])
    away = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert (away[np.arange(len(x)), cluster] <= away.min(axis=1) + 1e-9).all()
    assert (np.diff([spend[cluster == j].mean() for j in range(k)]) >= 0).all()


def test_every_k_covers_all_customers(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = segment_jobs.kmeans_segments_by_k(spark, folder).toPandas()
    rows = scale_features(features_input(spark, folder), FEATURE_COLUMNS).toPandas().set_index("customer_id")
    for k, part in got.groupby("k"):
        x = rows.loc[part["customer_id"]]
        assert len(part) == len(rows) and part["customer_id"].is_unique
        assert_settled(x[[f"{f}_z" for f in FEATURE_COLUMNS]].to_numpy(), part["cluster"].to_numpy(), x["total_spend"].to_numpy(), k)
    assert sorted(got["k"].unique()) == list(range(2, 11))


def test_quarters_share_one_scale_and_know_their_neighbours(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = segment_jobs.segment_history(spark, folder).toPandas()
    x = got[FEATURE_COLUMNS].astype(float)
    z = ((x - x.mean()) / x.std(ddof=0)).to_numpy()
    assert_settled(z, got["cluster"].to_numpy(), x["total_spend"].to_numpy(), 3)
    quarters = {(r.customer_id, r.quarter.year * 4 + r.quarter.month // 3): r.cluster for r in got.itertuples()}
    assert len(quarters) == len(got)
    for r in got.astype({"previous_cluster": "Int64", "next_cluster": "Int64"}).itertuples():
        q = r.quarter.year * 4 + r.quarter.month // 3
        for value, at in ((r.previous_cluster, q - 1), (r.next_cluster, q + 1)):
            assert (None if value is pd.NA else value) == quarters.get((r.customer_id, at))
    spend = clean_input(spark, folder).selectExpr("sum(total_price)").first()[0]
    assert abs(got["total_spend"].sum() - spend) < 1e-3
