"""Report tables against counts taken in plain Python."""

import os
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tillwise.operators.explore import value_histogram
from tillwise.plans import common, landing, model_jobs, segment_jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_column_info(spark, small):
    table = pq.read_table(os.path.join(small, "invoice_lines.parquet"))
    got = {r["position"]: (r["column_name"], r["non_null"]) for r in landing.column_info(spark, small).collect()}
    assert got == {i + 1: (name, len(table) - table[name].null_count) for i, name in enumerate(table.column_names)}


def test_melted_scores_and_best_model_follow_the_comparison(spark, small):
    scores = {r["model"]: r for r in model_jobs.classifier_comparison(spark, small).collect()}
    names = {"Accuracy": "accuracy", "Precision": "precision", "Recall": "recall", "F1 Score": "f1"}
    melted = {(r["model"], r["metric"]): r["score"] for r in model_jobs.metrics_long(spark, small).collect()}
    assert melted == {(model, metric): row[column] for model, row in scores.items() for metric, column in names.items()}
    facts = {(r["topic"], r["rank"]): (r["subject"], r["value"]) for r in segment_jobs.business_insights(spark, small).collect()}
    best = max(["Decision Tree", "Naive Bayes", "KNN"], key=lambda model: scores[model]["accuracy"])
    clean = landing.clean_invoice_lines(spark, small).collect()
    markets = Counter(r["country"] for r in clean if r["country"] not in (None, "United Kingdom"))
    products = Counter()
    for r in clean:
        if r["description"] is not None:
            products[r["description"]] += r["quantity"]

    def top(counts, n):
        return sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:n]

    assert facts == {("best_model", 1): (best, scores[best]["accuracy"]), ("segments", 1): (None, 3.0),
                     **{("top_market", i + 1): x for i, x in enumerate(top(markets, 3))}, ("top_product", 1): top(products, 1)[0]}


def test_insights_clean_the_lines_once(spark, tmp_path, monkeypatch):
    rows = [(f"{c}{i}", "A", f"item {i}", c + i, "1/2/2023 7:02", Decimal(c * c), c, "France") for c in range(1, 41) for i in range(3)]
    spark.createDataFrame(rows, "invoice_no string, stock_code string, description string, quantity long, invoice_date string, "
                                "unit_price decimal(10,2), customer_id long, country string").write.parquet(f"{tmp_path}/invoice_lines.parquet")
    cleaned, clean_lines = [], common.clean_lines
    monkeypatch.setattr(common, "clean_lines", lambda lines: cleaned.append(1) or clean_lines(lines))
    facts = {r["topic"]: (r["subject"], r["value"]) for r in segment_jobs.business_insights(spark, str(tmp_path)).collect()}
    assert facts["top_market"] == ("France", 120.0) and facts["top_product"] == ("item 2", 900.0)
    assert len(cleaned) == 1


def test_members_of_a_segment(spark, small):
    everyone = segment_jobs.customer_segmentation(spark, small).collect()
    got = segment_jobs.cluster_members(spark, small, 1).collect()
    assert {r["customer_id"]: r["total_spend"] for r in got} == {r["customer_id"]: r["total_spend"] for r in everyone if r["cluster"] == 1}


def test_values_on_a_bin_edge_go_to_the_upper_bin(spark):
    pence = [1, 6, 6, 11, 101, 101]
    frame = spark.createDataFrame([(p / 100,) for p in pence], "total_price double")
    want = Counter(min(int((Decimal(p) - 1) * 20 / 100), 19) + 1 for p in pence)
    assert {r["bin"]: r["line_count"] for r in value_histogram(frame, bins=20).collect() if r["line_count"]} == want
