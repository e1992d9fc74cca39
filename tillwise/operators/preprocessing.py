"""Seeded exact-size splits and z-score scaling of customer features.

Splits rank customers by a seeded hash, so the same input and seed give
the same split however the rows are partitioned. A global row number would
run in one task; instead the hash range is cut into buckets, each bucket is
ranked on its own, and a bucket's running offset (one row per bucket) turns
local ranks into global ones.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT = float(2 ** 53)


def seeded_uniform(seed: int, key: str = "customer_id") -> Column:
    """A value in [0, 1) from a seeded hash of ``key``, the same on every run."""
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def hash_rank(df: DataFrame, seed: int, by: list[str] | None = None, key: str = "customer_id",
              buckets: int = 1024) -> DataFrame:
    """Add ``_rank`` (1-based) ordering rows by seeded hash within ``by``."""
    by = by or []
    u = seeded_uniform(seed, key)
    tagged = df.withColumn("_u", u).withColumn(
        "_bucket", F.least(F.floor(F.col("_u") * buckets).cast("int"), F.lit(buckets - 1)))
    sizes = tagged.groupBy(*by, "_bucket").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(*by).orderBy("_bucket")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("_offset", F.coalesce(before, F.lit(0))).drop("_size")
    local = F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy("_u", key))
    # One row per (group, bucket): at most buckets x groups rows.
    return (tagged.join(F.broadcast(offsets), by + ["_bucket"])
            .withColumn("_rank", F.col("_offset") + local)
            .drop("_u", "_bucket", "_offset"))


def test_count(n: int, test_size: float) -> int:
    return int(math.ceil(Decimal(str(test_size)) * n))


def random_split(df: DataFrame, test_size: float = 0.3, seed: int = 1,
                 key: str = "customer_id") -> DataFrame:
    """Add ``split``: exactly ceil(test_size n) rows are 'test'."""
    n = df.count()
    t = test_count(n, test_size)
    ranked = hash_rank(df, seed, key=key)
    return ranked.withColumn("split", F.when(F.col("_rank") <= t, "test").otherwise("train")).drop("_rank")


def stratified_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: floor shares, then largest remainders, ties to
    the lower class."""
    n = sum(counts.values())
    t = test_count(n, test_size)
    quota = {c: (t * m) // n for c, m in counts.items()}
    rest = t - sum(quota.values())
    order = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    for c in order[:rest]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, label: str = "high_spender", test_size: float = 0.3,
                     seed: int = 1, key: str = "customer_id",
                     counts: dict[int, int] | None = None) -> DataFrame:
    """Add ``split`` keeping the label's class shares in the test set.

    ``counts`` (rows per class) may be passed when already known."""
    if counts is None:
        counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return df.withColumn("split", F.lit(None).cast("string"))
    quota = stratified_quotas(counts, test_size)
    limit = F.lit(0)
    for c, q in quota.items():
        limit = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(limit)
    ranked = hash_rank(df, seed, by=[label], key=key)
    return ranked.withColumn("split", F.when(F.col("_rank") <= limit, "test").otherwise("train")).drop("_rank")


def fit_scaler(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column; a zero deviation counts as 1."""
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"{c}__m"),
                                             F.stddev_pop(c).alias(f"{c}__s"))]).first()
    stats = {}
    for c in cols:
        m, s = row[f"{c}__m"], row[f"{c}__s"]
        stats[c] = (m if m is not None else 0.0, s if s else 1.0)
    return stats


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]], suffix: str = "_z") -> DataFrame:
    """Add ``<col><suffix>`` = (x - mean) / deviation for each fitted column."""
    out = df
    for c, (m, s) in stats.items():
        out = out.withColumn(f"{c}{suffix}", (F.col(c).cast("double") - F.lit(m)) / F.lit(s))
    return out


def scale_features(features: DataFrame, cols: list[str]) -> DataFrame:
    """z-scores over all rows."""
    return apply_scaler(features, fit_scaler(features, cols))
