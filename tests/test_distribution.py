"""Exact quantiles, histogram, density and the approximate answers."""

import math
import random

import numpy as np
import pytest

from tillwise.operators import explore, sketches
from tillwise.operators.stats import exact_quantiles

# Line values of the small fixture of clean lines (made up for the test).
VALUES = [5.0, 10.0, 10.0, 4.0, 15.0, 30.0, 55.0]


def _values(spark, values, name="total_price"):
    return spark.createDataFrame([(float(v),) for v in values], f"{name} double")


@pytest.fixture(params=["one buffer", "brackets"])
def buffer_limit(request, monkeypatch):
    """Run a test with the single-pass path and with the bracketing path."""
    from tillwise.operators import stats
    if request.param == "brackets":
        monkeypatch.setattr(stats, "SINGLE_BUFFER_LIMIT", 0)
    return request.param


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_numpy_with_heavy_ties(spark, seed, buffer_limit):
    rng = random.Random(seed)
    vals = [rng.choice([1.0, 2.0, 2.0, 7.5]) if rng.random() < 0.4 else rng.gauss(0, 100)
            for _ in range(5000)]
    df = _values(spark, vals, "v").repartition(5)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    n, got = exact_quantiles(df, "v", probs, accuracy=100)
    assert n == 5000
    for p in probs:
        assert math.isclose(got[p], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-9)


def test_trim_histogram_and_density_fixture(spark):
    df = _values(spark, VALUES)
    kept = sorted(r[0] for r in explore.trim_upper_tail(df).collect())
    assert kept == [4.0, 5.0, 10.0, 10.0, 15.0, 30.0]
    hist = explore.value_histogram(explore.trim_upper_tail(df), bins=2).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["line_count"]) for r in hist] == [(4.0, 17.0, 5), (17.0, 30.0, 1)]
    dens = explore.value_density(explore.trim_upper_tail(df), grid=200, bins=2).orderBy("point").collect()
    s = np.std(kept, ddof=1)
    h = s * len(kept) ** -0.2
    assert abs(h - 6.654165) < 1e-6
    x = dens[0]["x"]
    want = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in kept) / (len(kept) * h * math.sqrt(2 * math.pi))
    assert abs(dens[0]["density"] - want) < 1e-12
    assert len(dens) == 200 and dens[-1]["x"] == 30.0


def test_histogram_of_one_value_widens_the_range(spark):
    hist = explore.value_histogram(_values(spark, [3.0, 3.0]), bins=2).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["line_count"]) for r in hist] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_rolling_mean_is_over_rows(spark):
    import datetime as dt
    monthly = spark.createDataFrame(
        [(dt.date(2010, 12, 1), 15.0), (dt.date(2011, 1, 1), 65.0), (dt.date(2011, 3, 1), 4.0),
         (dt.date(2011, 4, 1), 30.0)], "month date, sales double")
    got = [r["rolling_3"] for r in explore.rolling_sales(monthly).orderBy("month").collect()]
    assert got[:2] == [None, None] and abs(got[2] - 28.0) < 1e-12 and abs(got[3] - 33.0) < 1e-12


def test_approximate_answers_keep_their_bounds(spark):
    rng = random.Random(9)
    vals = [rng.expovariate(0.1) for _ in range(20000)]
    df = _values(spark, vals).repartition(4)
    srt = sorted(vals)
    n = len(vals)
    for r in sketches.approx_quantiles(df, "total_price").collect():
        below = sum(1 for v in srt if v < r["value"])
        above = sum(1 for v in srt if v > r["value"])
        assert below <= (r["q"] + 0.001) * n and above <= (1 - r["q"] + 0.001) * n


def test_heavy_hitters_find_every_frequent_product(spark):
    rng = random.Random(4)
    names = [f"P{i}" for i in range(400)]
    lines = [rng.choice(names[:5]) if rng.random() < 0.2 else rng.choice(names) for _ in range(20000)]
    df = spark.createDataFrame([(d,) for d in lines], "description string").repartition(6)
    got = {r["description"]: r["line_count_est"] for r in sketches.heavy_hitter_products(df).collect()}
    counts = {d: lines.count(d) for d in set(lines)}
    for d, c in counts.items():
        if c >= 0.01 * len(lines):
            assert d in got and abs(got[d] - c) <= 0.001 * len(lines)
    assert all(counts[d] >= 0.009 * len(lines) for d in got)


def test_quantiles_of_several_columns_share_passes(spark, buffer_limit):
    from tillwise.operators.stats import exact_quantiles_by_column
    rng = random.Random(12)
    rows = [(rng.gauss(0, 1), float(rng.randint(0, 3)), None if i % 5 == 0 else rng.random())
            for i in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    got = exact_quantiles_by_column(df, ["a", "b", "c"], [0.25, 0.5, 0.75], accuracy=50)
    for j, c in enumerate("abc"):
        vals = [r[j] for r in rows if r[j] is not None]
        assert got[c][0] == len(vals)
        for p in (0.25, 0.5, 0.75):
            assert math.isclose(got[c][1][p], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)
