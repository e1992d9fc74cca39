"""Readers for the three raw forms of invoice lines: the landed table, CSV
export files stored as binary rows, and the message feed."""

from tillwise.sources.landed import (
    SOURCE_COLUMNS, LANDED_COLUMNS, MissingColumnError, read_invoice_lines,
    require_columns)

__all__ = ["SOURCE_COLUMNS", "LANDED_COLUMNS", "MissingColumnError",
           "read_invoice_lines", "require_columns"]
