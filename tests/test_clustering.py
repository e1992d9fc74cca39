"""k-means, silhouettes and principal components on inputs built here."""

import math
import random

import numpy as np

from pyspark.sql import functions as F

from tillwise.plans import segment_jobs


def _points(spark, rows, cols=("x",)):
    schema = "customer_id long, cluster int, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema)


def _numpy_silhouette(x, labels):
    x = np.asarray(x, dtype=float)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return np.array(out)


def test_reported_silhouette_counts_every_customer(spark, monkeypatch):
    places = {(0, 0.0): 3000, (0, 1.0): 4000, (1, 4.0): 2500, (1, 6.0): 2501}
    spots = [spot for spot, n in places.items() for _ in range(n)]
    columns = [*segment_jobs.FEATURE_COLUMNS, *segment_jobs.Z, "pca1", "pca2"]
    customers = spark.createDataFrame([(i, c, x) for i, (c, x) in enumerate(spots)], "customer_id long, cluster int, x double").select(
        "customer_id", "cluster", *[F.col("x").alias(c) if c == segment_jobs.Z[0] else F.lit(0.0).alias(c) for c in columns])
    written = {}
    monkeypatch.setattr(segment_jobs, "_segmentation", lambda *_: customers)
    monkeypatch.setattr(segment_jobs, "write_table", lambda table, _, name: written.setdefault(name, table))
    segment_jobs.customer_segmentation(spark, "")

    def score(cluster, x):
        far = {c: sum(n * abs(x - y) for (d, y), n in places.items() if d == c) for c in (0, 1)}
        size = {c: sum(n for (d, _), n in places.items() if d == c) for c in (0, 1)}
        a, b = far[cluster] / (size[cluster] - 1), far[1 - cluster] / size[1 - cluster]
        return (b - a) / max(a, b)

    want = sum(n * score(*spot) for spot, n in places.items()) / len(spots)
    assert abs(written["silhouette"].first().mean_silhouette - want) < 1e-9
