"""Exact order statistics without holding every value in one task.

Spark's exact ``percentile`` keeps all distinct values of a group in one
aggregation buffer. Here a first pass brackets each wanted rank with
``percentile_approx``; a second pass counts the values below each bracket
and keeps only the distinct values inside it, which is a small fraction of
the input whatever its size. The ranks are then read off a running count
over those few rows. Only the answers reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Up to this many values, Spark's exact ``percentile`` (which keeps every
# distinct value in one buffer, a few MB here) is used directly.
SINGLE_BUFFER_LIMIT = 200_000


def _ranks_in_bands(values, wanted, lo, hi) -> dict[int, float]:
    def in_band(i):
        cond = F.lit(True)
        if lo[i] is not None:
            cond = cond & (F.col("v") >= F.lit(lo[i]))
        if hi[i] is not None:
            cond = cond & (F.col("v") <= F.lit(hi[i]))
        return cond

    below_exprs = [
        (F.count_if(F.col("v") < F.lit(lo[i])) if lo[i] is not None else F.lit(0)).alias(f"b{i}")
        for i in range(len(wanted))]
    below = values.agg(*below_exprs).first()
    member = F.array(*[F.when(in_band(i), F.lit(i)) for i in range(len(wanted))])
    band = (values.select("v", F.explode(F.array_compact(member)).alias("i"))
            .groupBy("i", "v").count())
    w = Window.partitionBy("i").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    start = F.element_at(F.array(*[F.lit(int(below[f"b{i}"])) for i in range(len(wanted))]),
                         F.col("i") + 1)
    target = F.element_at(F.array(*[F.lit(r) for r in wanted]), F.col("i") + 1)
    ranked = (band.withColumn("end", start + F.sum("count").over(w))
              .withColumn("begin", F.col("end") - F.col("count"))
              .where((F.col("begin") <= target) & (target < F.col("end")))
              .select("i", "v"))
    return {wanted[row["i"]]: row["v"] for row in ranked.collect()}


def exact_quantiles(values: DataFrame, column: str, probs: list[float],
                    accuracy: int = 10000) -> tuple[int, dict[float, float | None]]:
    """Linearly interpolated quantiles of a numeric column, exact.

    Sort the n non-null values v(0)..v(n-1); the quantile at p is
    v(i) + (pos - i)(v(i+1) - v(i)) with pos = p(n - 1) and i = floor(pos).
    Returns n and a dict from p to the value (None when n is 0).
    """
    vals = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return 0, {p: None for p in probs}
    if n <= SINGLE_BUFFER_LIMIT:
        # Few enough values for one aggregation buffer: one exact pass.
        row = vals.agg(F.percentile("v", [float(p) for p in probs]).alias("q")).first()
        return n, dict(zip(probs, row["q"]))
    spots = {}
    ranks = []
    for p in probs:
        pos = p * (n - 1)
        i = min(int(math.floor(pos)), n - 1)
        j = min(i + 1, n - 1)
        spots[p] = (i, j, pos - i)
        ranks += [i, j]
    got = _select_ranks_known(vals, ranks, n, accuracy)
    out = {}
    for p, (i, j, frac) in spots.items():
        a, b = got[i], got[j]
        if frac == 0.0 or a == b:
            out[p] = a
        elif frac == 0.5:
            out[p] = (a + b) / 2.0
        else:
            out[p] = a + frac * (b - a)
    return n, out


def _select_ranks_known(vals: DataFrame, ranks: list[int], n: int, accuracy: int) -> dict[int, float]:
    wanted = sorted(set(ranks))
    margin = 4.0 / accuracy + 2.0 / n
    fractions = [r / max(n - 1, 1) for r in wanted]
    while True:
        if margin >= 1.0:
            lo = [None] * len(wanted)
            hi = [None] * len(wanted)
        else:
            lows = [max(0.0, f - margin) for f in fractions]
            highs = [min(1.0, f + margin) for f in fractions]
            approx = vals.agg(
                F.percentile_approx("v", lows + highs, accuracy).alias("a")).first()["a"]
            lo = approx[:len(wanted)]
            hi = approx[len(wanted):]
        found = _ranks_in_bands(vals, wanted, lo, hi)
        if len(found) == len(wanted):
            return found
        margin = min(1.0, margin * 8.0)


def exact_median(values: DataFrame, column: str) -> tuple[int, float | None]:
    n, q = exact_quantiles(values, column, [0.5])
    return n, q[0.5]


def exact_quantiles_by_column(values: DataFrame, columns: list[str], probs: list[float],
                              accuracy: int = 10000) -> dict[str, tuple[int, dict[float, float | None]]]:
    """``exact_quantiles`` for several columns, sharing the passes: one
    pass for the counts and brackets of every column, one for the values
    below and inside the brackets."""
    counts = values.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    out = {}
    if all(counts[f"n{i}"] <= SINGLE_BUFFER_LIMIT for i in range(len(columns))):
        row = values.agg(*[F.percentile(F.col(c).cast("double"), [float(p) for p in probs]).alias(f"q{i}")
                           for i, c in enumerate(columns)]).first()
        return {c: (counts[f"n{i}"], dict(zip(probs, row[f"q{i}"])) if counts[f"n{i}"] else
                    {p: None for p in probs}) for i, c in enumerate(columns)}
    wanted = []
    for i, c in enumerate(columns):
        n = counts[f"n{i}"]
        if n == 0:
            out[c] = (0, {p: None for p in probs})
            continue
        spots = {}
        for p in probs:
            pos = p * (n - 1)
            a = min(int(math.floor(pos)), n - 1)
            spots[p] = (a, min(a + 1, n - 1), pos - a)
        wanted.append((i, c, n, spots))
    margin = 4.0 / accuracy
    while wanted:
        aggs = []
        for i, c, n, spots in wanted:
            ranks = sorted({r for a, b, _ in spots.values() for r in (a, b)})
            m = margin + 2.0 / n
            fr = [r / max(n - 1, 1) for r in ranks]
            if m < 1.0:
                aggs.append(F.percentile_approx(F.col(c).cast("double"),
                                                [max(0.0, f - m) for f in fr] + [min(1.0, f + m) for f in fr],
                                                accuracy).alias(f"a{i}"))
        approx = values.agg(*aggs).first() if aggs else None
        bands = []
        for i, c, n, spots in wanted:
            ranks = sorted({r for a, b, _ in spots.values() for r in (a, b)})
            if approx is not None and f"a{i}" in approx.asDict():
                a = approx[f"a{i}"]
                bands.append((i, c, ranks, a[:len(ranks)], a[len(ranks):]))
            else:
                bands.append((i, c, ranks, [None] * len(ranks), [None] * len(ranks)))
        found = _ranks_in_bands_multi(values, bands)
        still = []
        for (i, c, n, spots), (_, _, ranks, _, _) in zip(wanted, bands):
            got = found.get(i, {})
            if len(got) < len(ranks):
                still.append((i, c, n, spots))
                continue
            q = {}
            for p, (a, b, frac) in spots.items():
                va, vb = got[a], got[b]
                q[p] = va if frac == 0.0 or va == vb else (
                    (va + vb) / 2.0 if frac == 0.5 else va + frac * (vb - va))
            out[c] = (n, q)
        wanted = still
        margin = min(1.0, margin * 8.0) if margin < 1.0 else 1.0
    return out


def _ranks_in_bands_multi(values: DataFrame, bands) -> dict[int, dict[int, float]]:
    """One pass for the values below each bracket, one for the distinct
    values inside them, ranked by a running count per (column, rank)."""
    below = []
    members = []
    meta = []
    for i, c, ranks, lo, hi in bands:
        v = F.col(c).cast("double")
        for j, r in enumerate(ranks):
            slot = len(meta)
            meta.append((i, r))
            below.append((F.count_if(v < F.lit(lo[j])) if lo[j] is not None else F.lit(0)).alias(f"b{slot}"))
            cond = v.isNotNull()
            if lo[j] is not None:
                cond = cond & (v >= F.lit(lo[j]))
            if hi[j] is not None:
                cond = cond & (v <= F.lit(hi[j]))
            members.append(F.when(cond, F.struct(F.lit(slot).alias("slot"), v.alias("v"))))
    counts = values.agg(*below).first()
    band = (values.select(F.explode(F.array_compact(F.array(*members))).alias("m"))
            .groupBy("m.slot", "m.v").count())
    w = Window.partitionBy("slot").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    start = F.element_at(F.array(*[F.lit(int(counts[f"b{s}"])) for s in range(len(meta))]), F.col("slot") + 1)
    target = F.element_at(F.array(*[F.lit(r) for _, r in meta]), F.col("slot") + 1)
    hits = (band.withColumn("end", start + F.sum("count").over(w))
            .withColumn("begin", F.col("end") - F.col("count"))
            .where((F.col("begin") <= target) & (target < F.col("end")))
            .select("slot", "v").collect())
    found: dict[int, dict[int, float]] = {}
    for row in hits:
        i, r = meta[row["slot"]]
        found.setdefault(i, {})[r] = row["v"]
    return found
