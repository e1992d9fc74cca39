"""Returns set off against sales, against a plain reading of the rule."""

import os
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from tillwise.operators.returns import returned_lines
from tillwise.plans import landing
from tillwise.plans.common import landed_lines
from tillwise.sources.landed import SOURCE_COLUMNS


def brute_force(sales, returns):
    """Cancelled units by sale, and units left over."""
    def order(row):
        ties = [row[c] for c in ("invoice_no", "unit_price", "quantity", "description", "country")]
        return row["invoice_date"], [(v is not None, v if v is not None else 0) for v in ties]

    bought = defaultdict(list)
    for row in sorted(sales, key=order, reverse=True):
        bought[row["customer_id"], row["stock_code"]].append([row, 0])
    unmatched = 0
    for back in sorted(returns, key=lambda r: r["invoice_date"]):
        left = -back["quantity"]
        for entry in bought[back["customer_id"], back["stock_code"]]:
            if entry[0]["invoice_date"] <= back["invoice_date"]:
                units = min(left, entry[0]["quantity"] - entry[1])
                entry[1] += units
                left -= units
        unmatched += left
    return {tuple(row[c] for c in SOURCE_COLUMNS): n for entries in bought.values() for row, n in entries}, unmatched


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_net_lines_match_the_rule(spark, data_root, tmp_path, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    net = landing.net_invoice_lines(spark, folder, str(tmp_path)).collect()
    returns = returned_lines(landed_lines(spark, folder)).collect()
    want, unmatched = brute_force(net, returns)
    assert {tuple(r[c] for c in SOURCE_COLUMNS): r["returned_quantity"] for r in net} == want and any(want.values())
    assert spark.read.parquet(str(tmp_path / "unmatched_returns")).first()["units"] == unmatched
    assert sum(want.values()) + unmatched == -sum(r["quantity"] for r in returns)
    assert all(abs(r["net_total"] - float((r["quantity"] - r["returned_quantity"]) * r["unit_price"])) < 1e-9 for r in net)


def test_the_latest_sale_is_returned_first(spark, tmp_path):
    # Made up for the test: a return between two sales and one larger than all that is left.
    rows = [("1", "A", 5, "1/1/2024 9:00"), ("2", "A", 3, "1/2/2024 9:00"), ("C3", "A", -4, "1/2/2024 9:00"), ("4", "A", 1, "1/3/2024 9:00"),
            ("C5", "A", -9, "1/4/2024 9:00"), ("C6", "B", -2, "1/1/2024 9:00"), ("7", "B", 2, "1/1/2024 9:01")]
    lines = [(i, code, None, n, when, Decimal("2.50"), 9, None, datetime(2024, 2, 1), "f") for i, code, n, when in rows]
    spark.createDataFrame(lines, "invoice_no string, stock_code string, description string, quantity bigint, invoice_date string, unit_price decimal(10,2), "
                          "customer_id bigint, country string, loaded_at timestamp_ntz, source_file string").write.parquet(
        str(tmp_path / "invoice_lines.parquet"))
    net = landing.net_invoice_lines(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {r["invoice_no"]: r["returned_quantity"] for r in net} == {"1": 5, "2": 3, "4": 1, "7": 0}
    assert spark.read.parquet(str(tmp_path / "out/unmatched_returns")).first()["units"] == 6
