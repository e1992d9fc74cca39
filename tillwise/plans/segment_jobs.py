"""Segmentation jobs: scaled features, k-means, inertia and silhouette
curves, principal components, cluster profiles and the report's facts.

The jobs of one data folder reproduce the same run: features, scaling and
k-means are deterministic for the same input, so profiles, members and
silhouettes agree with the segmentation.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import materialize
from tillwise.operators import clustering as cl
from tillwise.operators import silhouette as sil
from tillwise.operators.features import FEATURE_COLUMNS, customer_aggregates, customer_features
from tillwise.operators.preprocessing import scale_features as _scale
from tillwise.plans.common import clean_input, features_input, write_table

Z = [f"{f}_z" for f in FEATURE_COLUMNS]
K = 3
SEED = 42
# Independent k-means fits submitted at once by the curve jobs.
FITS_AT_ONCE = 3


def _scaled(spark: SparkSession, data_dir: str, customers: DataFrame | None = None) -> DataFrame:
    """Scaled features. ``customers`` may be passed when already computed."""
    features = features_input(spark, data_dir) if customers is None else customers
    return _scale(features, FEATURE_COLUMNS).transform(materialize)


def _segments(spark: SparkSession, data_dir: str, k: int = K, customers: DataFrame | None = None):
    scaled = _scaled(spark, data_dir, customers)
    labelled, centres = cl.segment(scaled, Z, k, SEED)
    return scaled, labelled, centres


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    if not 2 <= k <= 10:
        raise ValueError("k must be between 2 and 10")
    _, labelled, _ = _segments(spark, data_dir, k)
    return labelled.select("customer_id", "cluster")


def kmeans_segments_by_k(spark: SparkSession, data_dir: str, ks=range(2, 11)) -> DataFrame:
    """The segments for every k a user may pick. A k above the number of
    distinct customers has no rows."""
    scaled = _scaled(spark, data_dir)
    distinct = scaled.select(*Z).distinct().count()

    def segments(k):
        return cl.segment(scaled, Z, k, SEED)[0].select(F.lit(k).alias("k"), "customer_id", "cluster")

    parts = _each_k([k for k in ks if k <= distinct], segments)
    none = spark.createDataFrame([], "k int, customer_id bigint, cluster int")
    return reduce(DataFrame.unionByName, parts, none)


def segment_history(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Each customer's segment in every quarter with a purchase.

    All quarters are scaled and clustered together, so a segment means the same
    throughout. The clusters are null when fewer than ``k`` points differ.
    """
    quarter = F.trunc(F.to_date("invoice_date"), "quarter")
    lines = clean_input(spark, data_dir).withColumn("customer_id", F.struct("customer_id", quarter.alias("quarter")))
    points = _scale(customer_aggregates(lines).transform(materialize), FEATURE_COLUMNS).withColumnRenamed("customer_id", "point")
    if points.select(*Z).distinct().count() < k:
        labelled = points.withColumn("cluster", F.lit(None).cast("int"))
    else:
        labelled, _ = cl.segment(points, Z, k, SEED, key="point")
    return cl.neighbouring_quarters(labelled.select("point.customer_id", "point.quarter", *FEATURE_COLUMNS, "cluster"))


def elbow_curve(spark: SparkSession, data_dir: str, ks=range(1, 11)) -> DataFrame:
    """Inertia for each k with at least k customers; k = 1 is the total sum
    of squares (MLlib rejects k = 1)."""
    scaled = _scaled(spark, data_dir)
    n = scaled.count()

    def inertia_at(k):
        if k == 1:
            return 1, float(cl.total_sum_of_squares(scaled, Z))
        labelled, centres = cl.segment(scaled, Z, k, SEED)
        return k, float(cl.inertia(labelled, Z, centres))

    rows = _each_k([k for k in ks if k <= n], inertia_at)
    return spark.createDataFrame(rows, "k int, inertia double")


def _each_k(ks, fit):
    """Run independent per-k fits from a few threads, so Spark can run
    their jobs side by side; results come back in k order."""
    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        return list(pool.map(fit, ks))


def silhouette_score(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    _, labelled, _ = _segments(spark, data_dir, k)
    return sil.silhouette_exact(labelled, Z).select("customer_id", "cluster", "a", "b", "s")


def silhouette_curve(spark: SparkSession, data_dir: str, ks=range(2, 11)) -> DataFrame:
    scaled = _scaled(spark, data_dir)
    n = scaled.count()

    def segments(k):
        return cl.segment(scaled, Z, k, SEED)[0].select(F.lit(k).alias("k"), "customer_id", "cluster")

    ks = [k for k in ks if k < n]
    if not ks:
        return spark.createDataFrame([], "k int, silhouette double")
    # All clusterings side by side, so that each distance is computed once.
    labels = [f"k{k}" for k in ks]
    by_k = reduce(DataFrame.unionByName, _each_k(ks, segments)).groupBy("customer_id").agg(
        *[F.max(F.when(F.col("k") == k, F.col("cluster"))).alias(label) for k, label in zip(ks, labels)])
    scores = sil.mean_silhouettes(scaled.join(by_k, "customer_id").transform(materialize), Z, labels)
    return spark.createDataFrame([(k, float(s)) for k, s in zip(ks, scores)], "k int, silhouette double")


def approx_silhouette(spark: SparkSession, data_dir: str, k: int = K,
                      sample_size: int = 10000) -> DataFrame:
    _, labelled, _ = _segments(spark, data_dir, k)
    return sil.silhouette_sample(labelled, Z, sample_size=sample_size).select(
        "customer_id", "cluster", "s")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = _scaled(spark, data_dir)
    _, vectors = cl.pca_components(scaled, Z)
    return cl.project(scaled, Z, vectors, 2).select("customer_id", "pca1", "pca2")


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = _scaled(spark, data_dir)
    values, vectors = cl.pca_components(scaled, Z)
    total = float(np.sum(values)) or 1.0
    rows = [(i + 1, float(values[i]) / total, *[float(v) for v in vectors[i]])
            for i in range(len(values))]
    return spark.createDataFrame(
        rows, "component int, variance_ratio double, loading_total_spend double, "
              "loading_frequency double, loading_avg_quantity double")


def _segmentation(spark: SparkSession, data_dir: str, k: int = K, customers: DataFrame | None = None) -> DataFrame:
    _, labelled, _ = _segments(spark, data_dir, k, customers)
    _, vectors = cl.pca_components(labelled, Z)
    return (cl.project(labelled, Z, vectors, 2)
            .select("customer_id", *FEATURE_COLUMNS, "cluster", "pca1", "pca2", *Z)
            .transform(materialize))


def customer_segmentation(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Segments with their display projection.

    Besides the returned table, the job writes the cluster profile and a
    one-row report with the mean silhouette over all customers.
    """
    segments = _segmentation(spark, data_dir, k)
    profile = write_table(cl.cluster_profile(segments), "customer_segmentation", "cluster_profile")
    score = sil.mean_silhouette(sil.silhouette_exact(segments, Z))
    report = spark.createDataFrame([(k, score, profile.count())],
                                   "k int, mean_silhouette double, n_clusters bigint")
    write_table(report, "customer_segmentation", "silhouette")
    return segments.select("customer_id", *FEATURE_COLUMNS, "cluster", "pca1", "pca2")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cluster_profile(_segmentation(spark, data_dir))


def normalized_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.normalized_profile(cl.cluster_profile(_segmentation(spark, data_dir)))


def cluster_members(spark: SparkSession, data_dir: str, cluster: int = 0) -> DataFrame:
    return cl.cluster_members(_segmentation(spark, data_dir), cluster)


def business_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three export markets, top product, number of segments and the
    most accurate classifier, from one run of each analysis.

    The lines are cleaned once, and all analyses read the stored result."""
    from tillwise.operators.insights import business_insights as facts
    from tillwise.plans.model_jobs import classifier_comparison
    clean = clean_input(spark, data_dir).select(
        "customer_id", "invoice_no", "country", "description", "quantity", "line_value").transform(materialize)
    customers = customer_features(clean)
    segments = _segmentation(spark, data_dir, customers=customers)
    scores = classifier_comparison(spark, data_dir, customers=customers)
    return facts(clean, segments, scores)
