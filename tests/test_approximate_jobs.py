"""The approximate jobs keep their stated bounds on the real tables,
checked against exact answers from DuckDB."""

import bisect
import os

import duckdb
import pytest

from tillwise.plans import customers, exploration
from tillwise.plans.reference_sql import CLEAN_INVOICE_LINES, CUSTOMER_SPEND


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _con(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW invoice_lines AS SELECT * FROM read_parquet('{folder}/invoice_lines.parquet')")
    return con


def test_distinct_customers_within_five_percent(spark, folder):
    exact = dict(_con(folder).execute(
        f"SELECT invoice_month, count(DISTINCT customer_id) FROM ({CLEAN_INVOICE_LINES}) GROUP BY 1").fetchall())
    for r in exploration.approx_distinct_customers(spark, folder).collect():
        assert abs(r["n_customers_est"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]


def test_quantiles_and_median_within_rank_error(spark, folder):
    con = _con(folder)
    vals = sorted(v for (v,) in con.execute(
        f"SELECT total_price FROM ({CLEAN_INVOICE_LINES})").fetchall())
    n = len(vals)
    for r in exploration.approx_line_value_quantiles(spark, folder).collect():
        below = bisect.bisect_left(vals, r["value"])
        above = n - bisect.bisect_right(vals, r["value"])
        assert below <= (r["q"] + 0.001) * n and above <= (1 - r["q"] + 0.001) * n
    spend = sorted(v for (_, v) in con.execute(CUSTOMER_SPEND).fetchall())
    m = len(spend)
    a = customers.approx_median_spend(spark, folder).first()
    assert a["n_customers"] == m
    assert bisect.bisect_left(spend, a["approx_median"]) <= 0.51 * m
    assert m - bisect.bisect_right(spend, a["approx_median"]) <= 0.51 * m


def test_heavy_hitters_are_complete_and_counted(spark, folder):
    con = _con(folder)
    counts = dict(con.execute(
        f"SELECT description, count(*) FROM ({CLEAN_INVOICE_LINES}) WHERE description IS NOT NULL GROUP BY 1").fetchall())
    n = con.execute(f"SELECT count(*) FROM ({CLEAN_INVOICE_LINES})").fetchall()[0][0]
    got = {r["description"]: r["line_count_est"] for r in exploration.heavy_hitter_products(spark, folder).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    for k, v in got.items():
        assert counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n
