"""Exact k-nearest-neighbour search as a grid join.

Comparing every test point with every training point is quadratic, and
shipping the whole training set to every task grows with the data. Here
both sides get grid-cell coordinates at a cell size s, and each query is
joined (an equi-join on cell keys) with the training points of its own and
the adjacent cells, 3^d cells in all. Every training point within distance
s of the query is among those candidates, so a query whose k-th candidate
lies within s is answered exactly.

Cell sizes form levels s_L = s_0 * 2^L. All queries start at level 0,
sized for a few points per cell in the dense middle of the data. A query
that is not answered yet either has k candidates, whose k-th distance
bounds its true k-th distance, and moves straight to the first level whose
cells are at least that wide, or it doubles its level. Each round joins
every pending query at its own level; the training side is repeated only
for the few levels in use. The top level's cells span the whole data, so
the rounds end.

Cells are dealt over tasks by their number of points and queries. A task
compares them cell by cell with NumPy and returns the k nearest of each query,
so the pairs never become rows. A cell with very many training points is split
by training id, and each part is compared with the queries on its own.

Two reductions keep dense spots cheap and change no answer: training
points at one location keep only their k lowest ids (ties in distance go
to the lower id, so the others can never be chosen), and test points at
one location are answered once.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.config import materialize

#: Points and queries that a task gets, and distances that it holds at a time.
TASK_ROWS, DISTANCES = 200_000, 1_000_000


def _start_cell_size(quartiles: list, n: int, per_cell: int) -> float:
    """A cell size giving about ``per_cell`` points per cell in the box
    between the quartiles of each column."""
    volume = 1.0
    for q in quartiles:
        iqr = (q[1] - q[0]) if q else 0.0
        volume *= iqr if iqr > 0 else 1.0
    central = max(1.0, n * 0.5 ** len(quartiles))
    return (volume * per_cell / central) ** (1.0 / len(quartiles))


def _split_crowded(points: DataFrame, probes: DataFrame, cell: list[str], key: str, limit: int) -> tuple[DataFrame, DataFrame]:
    """Add ``_part``: the training points of a cell are dealt over parts of about
    ``limit``, and the cell's probes go to all of them. There is at most one
    crowded cell for each ``limit`` points, so their list is broadcast."""
    crowded = (points.groupBy(*cell).agg(F.ceil(F.count("*") / F.lit(limit)).cast("int").alias("_parts"))
               .where(F.col("_parts") > 1).transform(materialize))
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    points = points.join(F.broadcast(crowded), cell, "left").withColumn("_part", F.pmod(F.xxhash64(key), parts).cast("int"))
    probes = probes.join(F.broadcast(crowded), cell, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return points.drop("_parts"), probes.drop("_parts")


def _nearest_in_cells(points: pd.DataFrame, probes: pd.DataFrame, cell: list[str], t_cols: list[str], q_cols: list[str],
                      k: int) -> pd.DataFrame:
    """Each probe with the ``k`` nearest points of its cell, and those as near as the last of them."""
    places = points.groupby(cell).indices
    t, q = points[t_cols].to_numpy("float64"), probes[q_cols].to_numpy("float64")
    found = [(np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0))]
    for at, rows in probes.groupby(cell).indices.items():
        own = places.get(at)
        if own is None:
            continue
        step = max(1, DISTANCES // len(own))
        for part in (rows[first:first + step] for first in range(0, len(rows), step)):
            d2 = sum((q[part, i, None] - t[None, own, i]) ** 2 for i in range(len(t_cols)))
            last = min(k, len(own)) - 1
            a, b = np.nonzero(~(d2 > np.partition(d2, last, axis=1)[:, last, None]))
            found.append((part[a], own[b], d2[a, b]))
    probe, point, d2 = (np.concatenate(x) for x in zip(*found))
    return pd.concat([probes[q_cols].iloc[probe].reset_index(drop=True),
                      points.drop(columns=[*cell, *t_cols]).iloc[point].reset_index(drop=True)], axis=1).assign(_d2=d2)


def knn_predict(train: DataFrame, test: DataFrame, features: list[str], label: str,
                k: int = 5, key: str = "customer_id", per_cell: int = 8, crowd: int = 100_000) -> DataFrame:
    """Majority label of the k nearest training rows for each test row.

    Returns ``key, predicted``: 1 when more than half of the neighbours are
    labelled 1, else 0 (so with k = 5, when at least 3 are). ``crowd`` is the
    number of training points in a cell beyond which it is split.
    """
    d = len(features)
    t_cols = [f"t{i}" for i in range(d)]
    q_cols = [f"q{i}" for i in range(d)]
    near_first = Window.partitionBy(*t_cols).orderBy(key)
    tr = (train.select(key, F.col(label).alias("_label"),
                       *[F.col(f).alias(t) for f, t in zip(features, t_cols)])
          .withColumn("_r", F.row_number().over(near_first))
          .where(F.col("_r") <= k).drop("_r")
          .transform(materialize))
    t_stats = tr.agg(F.count("*").alias("n"),
                     *[F.percentile_approx(t, [0.25, 0.75], 1000).alias(f"iqr{i}") for i, t in enumerate(t_cols)],
                     *[F.min(t).alias(f"lo{i}") for i, t in enumerate(t_cols)],
                     *[F.max(t).alias(f"hi{i}") for i, t in enumerate(t_cols)]).first()
    n_tr = t_stats["n"]
    if n_tr == 0:
        return test.select(key, F.lit(None).cast("int").alias("predicted"))
    locations = (test.select(*[F.col(f).alias(q) for f, q in zip(features, q_cols)]).distinct()
                 .transform(materialize))
    q_stats = locations.agg(*[F.min(q).alias(f"lo{i}") for i, q in enumerate(q_cols)],
                            *[F.max(q).alias(f"hi{i}") for i, q in enumerate(q_cols)]).first()
    spans = []
    for i in range(d):
        lows = [v for v in (t_stats[f"lo{i}"], q_stats[f"lo{i}"]) if v is not None]
        highs = [v for v in (t_stats[f"hi{i}"], q_stats[f"hi{i}"]) if v is not None]
        spans.append(max(highs) - min(lows) if lows else 0.0)
    widest = max(spans + [1e-300])
    size = _start_cell_size([t_stats[f"iqr{i}"] for i in range(d)], n_tr, per_cell)
    if not math.isfinite(size) or size <= 0:
        size = widest
    top = max(0, math.ceil(math.log2(widest / size)) + 1) if widest > size else 0
    widths = [size * 2 ** level for level in range(top + 1)]
    offsets = F.array(*[F.struct(*[F.lit(o[i]).alias(f"o{i}") for i in range(d)])
                        for o in itertools.product((-1, 0, 1), repeat=d)])
    width_of = F.element_at(F.array(*[F.lit(w) for w in widths]), F.col("_level") + 1)
    found_type = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*locations.schema, tr.schema[key], tr.schema["_label"]]) + ", _d2 double"
    by_query = Window.partitionBy(*q_cols).orderBy("_d2", key)

    pending = locations.withColumn("_level", F.lit(0))
    answered = []
    while True:
        waiting = {r["_level"]: r["count"] for r in pending.groupBy("_level").count().collect()}
        levels = sorted(waiting)
        if not levels:
            break
        cells_t = tr.select("*", F.explode(F.array(*[F.lit(v) for v in levels])).alias("_level"))
        cells_t = cells_t.select("*", *[F.floor(F.col(t) / width_of).cast("long").alias(f"c{i}")
                                        for i, t in enumerate(t_cols)])
        probes = pending.select(*q_cols, "_level", F.explode(offsets).alias("_o")).select(
            *q_cols, "_level",
            *[(F.floor(F.col(q) / width_of).cast("long") + F.col(f"_o.o{i}")).alias(f"c{i}")
              for i, q in enumerate(q_cols)])
        cell = ["_level"] + [f"c{i}" for i in range(d)]
        if n_tr > crowd:  # below that, no cell can be crowded
            cells_t, probes = _split_crowded(cells_t, probes, cell, key, crowd)
            cell = [*cell, "_part"]
        tasks = math.ceil((n_tr * len(levels) + 3 ** d * sum(waiting.values())) / TASK_ROWS)
        task = F.pmod(F.xxhash64(*cell), F.lit(tasks)).alias("_task")
        sides = [x.dropna(subset=cell).select(*columns, *cell, task).repartition(tasks, "_task").groupBy("_task")
                 for x, columns in ((cells_t, [key, "_label", *t_cols]), (probes, q_cols))]
        cand = sides[0].cogroup(sides[1]).applyInPandas(
            lambda x, y: _nearest_in_cells(x.drop(columns="_task"), y, cell, t_cols, q_cols, k), found_type)
        nearest = cand.withColumn("_r", F.row_number().over(by_query)).where(F.col("_r") <= k)
        summary = (pending.join(
            nearest.groupBy(*q_cols).agg(F.count("*").alias("_n"), F.max("_d2").alias("_far"),
                                         F.sum("_label").alias("_ones")), q_cols, "left")
                   .transform(materialize))
        width = width_of
        found_all = F.coalesce(F.col("_n"), F.lit(0)) >= min(k, n_tr)
        done = (F.col("_level") >= top) | (
            found_all & F.coalesce(F.col("_far") <= (width * F.lit(1 - 1e-9)) ** 2, F.lit(False)))
        answered.append(summary.where(done).select(
            *q_cols, F.when(F.col("_ones") * 2 > F.col("_n"), 1).otherwise(0).cast("int").alias("predicted")))
        # A query with k candidates needs cells at least as wide as its k-th
        # candidate distance. One with c < k candidates grows its cells by
        # about (k / c)^(1/d), and by a factor 4 when it found none.
        need = F.ceil(F.log2(F.sqrt("_far") / F.lit(size) / F.lit(1 - 1e-9))).cast("int")
        found = F.coalesce(F.col("_n"), F.lit(0))
        grow = F.when(found == 0, F.lit(2)).otherwise(
            F.greatest(F.lit(1), F.ceil(F.log2(F.lit(float(min(k, n_tr))) / found) / F.lit(d)).cast("int") + 1))
        jump = F.when(found_all, F.greatest(F.col("_level") + 1, need)).otherwise(F.col("_level") + grow)
        pending = summary.where(~done).select(*q_cols, F.least(jump, F.lit(top)).alias("_level"))
    result = answered[0]
    for a in answered[1:]:
        result = result.unionByName(a)
    queries = test.select(key, *[F.col(f).alias(q) for f, q in zip(features, q_cols)])
    return queries.join(result, q_cols, "left").select(key, "predicted")
