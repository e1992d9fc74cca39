"""Each job against its reference SQL in DuckDB, on the small scale and on
the dirty copy of the tables (nulls, repeats, broken values)."""

import os

import duckdb
import pytest

from compare import assert_same_rows
from tillwise.plans import (basket_jobs, customers, exploration, ingest_jobs, landing, model_jobs,
                            stock_jobs, stream_jobs)
from tillwise.plans.reference_sql import BY_JOB

JOBS = {
    "drop_missing_customer": landing.drop_missing_customer,
    "keep_positive_lines": landing.keep_positive_lines,
    "parse_invoice_date": landing.parse_invoice_date,
    "add_total_price": landing.add_total_price,
    "add_invoice_month": landing.add_invoice_month,
    "drop_duplicate_lines": landing.drop_duplicate_lines,
    "validate_invoice_dates": landing.validate_invoice_dates,
    "filter_country": landing.filter_country,
    "clean_invoice_lines": landing.clean_invoice_lines,
    "encode_country": landing.encode_country,
    "null_counts": landing.null_counts,
    "late_line_report": landing.late_line_report,
    "duplicate_line_report": landing.duplicate_line_report,
    "dashboard_load": landing.dashboard_load,
    "customer_spend": customers.customer_spend,
    "customer_frequency": customers.customer_frequency,
    "customer_avg_quantity": customers.customer_avg_quantity,
    "median_spend": customers.median_spend,
    "label_high_spender": customers.label_high_spender,
    "customer_features": customers.customer_features,
    "customer_features_no_dedupe": customers.customer_features_no_dedupe,
    "class_counts": customers.class_counts,
    "preview_lines": exploration.preview_lines,
    "describe_columns": exploration.describe_columns,
    "top_countries": exploration.top_countries,
    "top_products": exploration.top_products,
    "monthly_sales": exploration.monthly_sales,
    "monthly_sales_by_country": exploration.monthly_sales_by_country,
    "rolling_sales": exploration.rolling_sales,
    "trim_upper_tail": exploration.trim_upper_tail,
    "value_histogram": exploration.value_histogram,
    "value_density": exploration.value_density,
    "top_basket_items": basket_jobs.top_basket_items,
    "keep_top_items": basket_jobs.keep_top_items,
    "basket_matrix": basket_jobs.basket_matrix,
    "invoice_baskets": basket_jobs.invoice_baskets,
    "scale_features": model_jobs.scale_features,
    "naive_bayes_model": model_jobs.naive_bayes_model,
    "feed_quarantine_report": ingest_jobs.feed_quarantine_report,
    "ingest_line_feed": stream_jobs.ingest_line_feed,
    "stream_monthly_sales": stream_jobs.stream_monthly_sales,
    "stream_customer_totals": stream_jobs.stream_customer_totals,
    "stream_top_products": stream_jobs.stream_top_products,
    "high_spender_weekdays": customers.high_spender_weekdays,
    "order_values_by_country": customers.order_values_by_country,
    "next_purchases": stock_jobs.next_purchases,
    "stock_item_sales": stock_jobs.stock_item_sales,
    "demand_forecast": stock_jobs.demand_forecast,
    "strict_load": landing.strict_load,
    "cohort_retention": customers.cohort_retention,
    "high_spender_forecast": model_jobs.high_spender_forecast,
}

TABLES = ["invoice_lines", "line_feed", "csv_drops", "stock_items"]


def _duckdb(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, folder, name):
    got = JOBS[name](spark, folder)
    want = _duckdb(folder).execute(BY_JOB[name])
    names = [d[0] for d in want.description]
    assert got.columns == names
    assert_same_rows(got.collect(), want.fetchall())


def test_every_statement_has_a_job():
    assert set(BY_JOB) == set(JOBS)
