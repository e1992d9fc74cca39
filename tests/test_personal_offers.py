"""Personal offers against plain loops over all customers and items."""

import random

import numpy as np
import pytest

from tillwise.operators import personal_offers as offers
from tillwise.plans import stock_jobs


def _expected(sales, top=10):
    items, buyers = {}, {}
    for customer, item in sales:
        if customer is not None and item is not None:
            items.setdefault(customer, set()).add(item)
            buyers.setdefault(item, set()).add(customer)
    alike = {(a, b): 1_000_000 * len(buyers[a] & buyers[b]) // len(buyers[a] | buyers[b]) for a in buyers for b in buyers if a != b}
    out = set()
    for customer, own in items.items():
        scores = sorted((-sum(alike[a, b] for a in own), b) for b in buyers if b not in own)
        out |= {(customer, k, b, -score) for k, (score, b) in enumerate(scores[:top], 1) if score < 0}
    return out


@pytest.mark.parametrize("customers,rows", [(20_000, 1_000), (15, 4)])
def test_offers_match_plain_loops(spark, monkeypatch, customers, rows):
    monkeypatch.setattr(offers, "CUSTOMERS", customers)
    monkeypatch.setattr(offers, "ROWS", rows)
    rng = random.Random(2)
    sales = [(rng.randint(1, 40), int(rng.paretovariate(0.7)) % 60) for _ in range(400)]
    sales += [(99, i) for i in range(60)] + [(None, 1), (5, None), (100, 777)]
    tied = spark.createDataFrame([(c, i, f"item {i}") for c, i in sales], "customer_id long, item_id long, item_description string")
    assert {(r.customer_id, r.rank, r.item_id, r.score) for r in offers.personal_offers(tied).collect()} == _expected(sales)


def test_rows_with_few_and_many_ones_add_up_alike():
    rng = np.random.default_rng(3)
    ones = (rng.random((40, 50)) < np.linspace(0, 1, 40)[:, None]).astype(float)
    values = rng.integers(0, 1_000_000, (50, 7)).astype(float)
    assert (offers._times(ones, values) == ones @ values).all()


def test_no_sales(spark):
    assert offers.personal_offers(spark.createDataFrame([], "customer_id long, item_id long, item_description string")).collect() == []


def test_job_offers_nothing_bought(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sales = [tuple(r) for r in stock_jobs._tied_lines(spark, folder).select("customer_id", "item_id").distinct().collect()]
    got = stock_jobs.customer_recommendations(spark, folder).collect()
    assert {(r.customer_id, r.rank, r.item_id, r.score) for r in got} == _expected(sales)
