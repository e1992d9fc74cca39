"""Exact money arithmetic: line values are decimals until they are output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_value(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity x unit_price as an exact decimal.

    A distributed float sum depends on how rows fall into partitions, which
    can move a customer across the median; decimal sums cannot.
    """
    return F.col(quantity).cast("decimal(20,0)") * F.col(unit_price)


def to_double(c: Column) -> Column:
    return c.cast("double")
