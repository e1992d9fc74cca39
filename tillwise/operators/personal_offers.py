"""Products to offer each customer, by what customers with similar purchases buy.

Two items are alike when the same customers buy both. Purchases are dealt into
blocks of customers and items, and each task multiplies two small matrices, so
neither a customer who buys everything nor a product that everyone buys makes a
list of pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.config import materialize

#: Customers of a block, and of one matrix inside a task.
CUSTOMERS, ROWS = 50_000, 1_000
#: Cells of the largest matrix that a task holds.
CELLS = 8_000_000
#: A row with fewer ones than a share of 1 in ``SPARSE`` is added up, not multiplied.
SPARSE = 10


def _matrices(customers: np.ndarray, items: np.ndarray, known: np.ndarray):
    """(customers, who x item matrix of zeros and ones) for ``ROWS`` customers at a time."""
    who, row = np.unique(customers, return_inverse=True)
    column = np.searchsorted(known, items)
    order = np.argsort(row, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, len(who), ROWS):
        part = slice(*np.searchsorted(row, [first, first + ROWS]))
        bought = np.zeros((len(who[first:first + ROWS]), len(known)))
        bought[row[part] - first, column[part]] = 1
        yield who[first:first + ROWS], bought


def _times(ones: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``ones @ values`` for a matrix of zeros and ones.

    Most customers buy few of the items, and most items have few buyers, so such
    rows only add up the values that they pick.
    """
    product = np.empty((len(ones), values.shape[1]))
    full = np.count_nonzero(ones, axis=1) * SPARSE > ones.shape[1]
    product[full] = ones[full] @ values
    for row in np.flatnonzero(~full):
        product[row] = values[np.flatnonzero(ones[row])].sum(axis=0)
    return product


def _bought_together(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Customers who bought both, for each item of one block with each of another."""
    known = np.unique(rows["item_id"])
    block = rows.drop_duplicates("item_id").set_index("item_id")["block"].loc[known].to_numpy()
    left, right = (np.flatnonzero(block == k) for k in key[:2])
    both = np.zeros((len(left), len(right)))
    for _, bought in _matrices(rows["customer_id"].to_numpy(), rows["item_id"].to_numpy(), known):
        both += _times(np.ascontiguousarray(bought[:, left].T), bought[:, right])
    a, b = np.nonzero(both)
    found = pd.DataFrame({"a": known[left[a]], "b": known[right[b]], "n": both[a, b].astype(np.int64)})
    return found[found["a"] < found["b"]] if key[0] == key[1] else found


def item_likeness(purchases: DataFrame, blocks: int) -> DataFrame:
    """(a, b, likeness) both ways for items that share customers: millionths of their buyers who bought both."""
    dealt = (purchases.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select(F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "group", "customer_id", "item_id", "block"))
    both = (dealt.groupBy("x", "y", "group").applyInPandas(_bought_together, "a long, b long, n long")
            .groupBy("a", "b").agg(F.sum("n").alias("n")))
    buyers = purchases.groupBy("item_id").agg(F.count("*").alias("buyers"))
    alike = (both.join(buyers.toDF("a", "of_a"), "a").join(buyers.toDF("b", "of_b"), "b")
             .selectExpr("a", "b", "1000000 * n div (of_a + of_b - n) as likeness").where("likeness > 0"))
    return alike.union(alike.select("b", "a", "likeness"))


def _best(bought: pd.DataFrame, alike: pd.DataFrame, top: int) -> pd.DataFrame:
    """The best items of one block for the customers of another."""
    found = {"customer_id": [np.zeros(0, np.int64)], "item_id": [np.zeros(0, np.int64)], "score": [np.zeros(0, np.int64)]}
    known, offered = np.unique(np.concatenate([bought["item_id"], alike["a"]])).astype(np.int64), np.unique(alike["b"])
    likeness = np.zeros((len(known), len(offered)))
    likeness[np.searchsorted(known, alike["a"]), np.searchsorted(offered, alike["b"])] = alike["likeness"]
    has, at = np.isin(offered, known), np.searchsorted(known, offered)
    if not len(offered):
        bought = bought[:0]
    for who, matrix in _matrices(bought["customer_id"].to_numpy(), bought["item_id"].to_numpy(), known):
        scores = _times(matrix, likeness)  # whole numbers far below 2 ** 53, so exact
        scores[:, has] *= 1 - matrix[:, at[has]]
        # Equal scores go to the lower item. The best need no order among themselves here.
        places = np.arange(len(offered)) - scores * len(offered)
        best = np.argpartition(places, min(top, len(offered)) - 1, axis=1)[:, :top]
        values = np.take_along_axis(scores, best, axis=1)
        row, rank = np.nonzero(values > 0)
        for name, part in zip(found, (who[row], offered[best[row, rank]], values[row, rank].astype(np.int64))):
            found[name].append(part)
    return pd.DataFrame({name: np.concatenate(parts) for name, parts in found.items()})


def personal_offers(tied: DataFrame, top: int = 10, min_blocks: int = 4) -> DataFrame:
    """(customer_id, rank, item_id, description, score): the ``top`` items that a customer never bought.

    ``tied`` has customer_id, item_id and item_description, a row per sale. An
    item's score is its likeness to all items that the customer bought. Equal
    scores go by item_id. Sales without a customer or an item don't count.
    """
    sales = tied.where("customer_id is not null and item_id is not null")
    bought = materialize(sales.groupBy(F.col("customer_id").cast("long").alias("customer_id"), F.col("item_id").cast("long").alias("item_id"))
                         .agg(F.min("item_description").alias("description")), "purchases")
    items = materialize(bought.groupBy("item_id").agg(F.min("description").alias("description")), "items")
    n_items, n_customers = items.count(), bought.select("customer_id").distinct().count()
    blocks, groups = max(min_blocks, -(-n_items ** 2 // CELLS)), -(-n_customers // CUSTOMERS) or 1
    purchases = bought.select("customer_id", "item_id", F.expr(f"int(pmod(xxhash64(item_id), {blocks}))").alias("block"),
                              F.expr(f"int(pmod(xxhash64(customer_id), {groups}))").alias("group"))
    alike = materialize(item_likeness(purchases, blocks), "likeness")
    wanted = purchases.drop("block").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    offers = (alike.withColumn("block", F.expr(f"int(pmod(xxhash64(b), {blocks}))"))
              .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    best = (wanted.groupBy("group", "block").cogroup(offers.groupBy("group", "block"))
            .applyInPandas(lambda x, y: _best(x, y, top), "customer_id long, item_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "item_id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= top).join(items, "item_id")
            .select("customer_id", "rank", "item_id", "description", "score"))
