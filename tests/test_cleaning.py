"""How invoice lines are merged."""

import contextlib
import io
from decimal import Decimal

from pyspark.sql import functions as F

from tillwise.operators.cleaning import clean_lines

LINE = ("536365", "85123A", "HOLDER", 6, "12/1/2010 8:26", 2.55, 17850, "France")


def test_lines_are_shuffled_before_they_are_merged(spark):
    lines = spark.createDataFrame(
        [LINE, LINE, (*LINE[:3], 7, *LINE[4:])],
        "invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
        "unit_price double, customer_id bigint, country string")
    clean = clean_lines(lines)
    assert sorted(r.quantity for r in clean.collect()) == [6, 7]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        clean_lines(lines).explain()
    # The plan lists the last step first, so what stands below the shuffle runs in the reading task.
    assert "Aggregate" in plan.getvalue() and "Aggregate" not in plan.getvalue().split("Exchange")[-1]


def test_small_shuffled_parts_are_not_joined_before_lines_are_merged(spark):
    lines = spark.createDataFrame(
        [(str(i), *LINE[1:5], Decimal("2.55"), i, "France") for i in range(2000)],
        "invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
        "unit_price decimal(10,2), customer_id bigint, country string")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert clean_lines(lines).select(F.spark_partition_id()).distinct().count() == tasks > 1
