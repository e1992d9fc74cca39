"""Returns set off against the sales they cancel.

A return cancels units that the same customer bought of the same product before,
the latest sale first. That depends on all earlier events of the customer and
product, so only those with a return are put in order, and each is read once
from a sorted partition. A task remembers the sales that can still be returned,
never a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.cleaning import drop_missing_customer, parse_invoice_date
from tillwise.sources.landed import SOURCE_COLUMNS

PRODUCT = ["customer_id", "stock_code"]
#: Among sales of one time, the one that sorts last is cancelled first.
TIES = ["invoice_no", "unit_price", "quantity", "description", "country"]


def returned_lines(tx: DataFrame) -> DataFrame:
    """Dated returns of named customers, each distinct line once."""
    lines = drop_missing_customer(tx.select(*SOURCE_COLUMNS)).where("quantity < 0 and unit_price > 0")
    return parse_invoice_date(lines).dropDuplicates(SOURCE_COLUMNS)


def _canceller():
    """The function for ``mapInArrow``, built as a closure so it ships to the
    Python workers by value."""

    def cancel(events: Iterator[tuple]) -> Iterator[tuple]:
        """(sale, units) for every cancellation; units that nothing covers have no sale.

        ``events`` are (customer, product, sale, quantity) in order; returns have
        negative quantities and no sale.
        """
        key, open_sales = None, []
        for customer, product, sale, quantity in events:
            if (customer, product) != key:
                key, open_sales = (customer, product), []
            if quantity > 0:
                open_sales.append([sale, quantity])
                continue
            left = -quantity
            while left and open_sales:
                units = min(left, open_sales[-1][1])
                yield open_sales[-1][0], units
                left -= units
                open_sales[-1][1] -= units
                if not open_sales[-1][1]:
                    open_sales.pop()
            if left:
                yield None, left

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        events = (event for batch in batches for event in zip(*(column.to_pylist() for column in batch.columns)))
        rows = []
        for row in cancel(events):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["line_id", "units"])
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["line_id", "units"])

    return run


def cancelled_units(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """(line_id, returned_quantity) of the ``sales`` that returns cancel; the row
    without a line_id holds the returned units that no sale covers."""
    columns = [*PRODUCT, "invoice_date", *TIES]
    affected = sales.join(returns.select(*PRODUCT).distinct(), PRODUCT, "left_semi").select(*columns, "line_id")
    events = affected.unionByName(returns.select(*columns, F.lit(None).cast("bigint").alias("line_id")))
    # A return comes after the sales of its own minute.
    ordered = events.repartition(*PRODUCT).sortWithinPartitions(*PRODUCT, "invoice_date", F.col("line_id").isNull(), *TIES)
    return (ordered.select(*PRODUCT, "line_id", "quantity").mapInArrow(_canceller(), "line_id bigint, units bigint")
            .groupBy("line_id").agg(F.sum("units").alias("returned_quantity")))
