"""Typed invoice lines from CSV field arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.csv_record import plain_decimal, plain_integer


# Customer ids in export files may carry a trailing ".0"; the feed writes
# plain integers.
EXPORT_CUSTOMER = r"^[0-9]+(\.0)?\z"
PLAIN_INTEGER = r"^-?[0-9]+\z"


def typed_line(field, customer_pattern: str = EXPORT_CUSTOMER) -> list[Column]:
    """The eight business columns from ``field(name)``, which returns the
    text of one export column (null when empty)."""
    customer = field("CustomerID")
    return [
        field("InvoiceNo").alias("invoice_no"),
        field("StockCode").alias("stock_code"),
        field("Description").alias("description"),
        plain_integer(field("Quantity")).alias("quantity"),
        field("InvoiceDate").alias("invoice_date"),
        plain_decimal(field("UnitPrice")).alias("unit_price"),
        F.when(customer.rlike(customer_pattern),
               F.substring_index(customer, ".", 1).try_cast("bigint")).alias("customer_id"),
        field("Country").alias("country"),
    ]
