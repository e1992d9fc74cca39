"""Column expressions shared by the operators: sale-time parsing, CSV
records and exact line values. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from tillwise.functions.dates import parse_sale_time, SALE_TIME_PATTERN
from tillwise.functions.money import line_value, to_double
from tillwise.functions.csv_record import (
    record_is_well_formed, split_record, plain_integer, plain_decimal)

__all__ = ["parse_sale_time", "SALE_TIME_PATTERN", "line_value", "to_double",
           "record_is_well_formed", "split_record", "plain_integer", "plain_decimal"]
