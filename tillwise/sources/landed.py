"""The landed invoice-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight business columns of an invoice line, in export order.
SOURCE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity",
                  "invoice_date", "unit_price", "customer_id", "country"]
# The landed table adds two loader columns.
LANDED_COLUMNS = SOURCE_COLUMNS + ["loaded_at", "source_file"]

# Export header names of the eight business columns, in the same order.
CSV_HEADER_NAMES = ["InvoiceNo", "StockCode", "Description", "Quantity",
                    "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


class MissingColumnError(ValueError):
    """The input lacks a column the job needs."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__("missing column(s): " + ", ".join(self.missing))


def require_columns(df: DataFrame, columns: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """Fail with a named error when a required column is absent."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(missing)
    return df


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landed invoice lines and check the source columns by name."""
    return require_columns(spark.read.parquet(path))
