"""Jobs on a landed table where no line survives cleaning (made-up rows)."""

import datetime as dt
import tempfile

import pytest

from tillwise.plans import customers, exploration, landing


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("1", "A", "MUG", 2, "not a date", 2.5, 1, "France", dt.datetime(2024, 1, 1), "f.csv"),
            ("2", "A", "MUG", -1, "1/2/2024 9:00", 2.5, 2, "France", dt.datetime(2024, 1, 1), "f.csv")]
    df = spark.createDataFrame(rows, "invoice_no string, stock_code string, description string, "
                                     "quantity bigint, invoice_date string, unit_price double, "
                                     "customer_id bigint, country string, loaded_at timestamp_ntz, "
                                     "source_file string")
    df.selectExpr("*", "cast(unit_price as decimal(10,2)) as p").drop("unit_price") \
      .withColumnRenamed("p", "unit_price") \
      .select("invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
              "customer_id", "country", "loaded_at", "source_file") \
      .coalesce(1).write.parquet(f"{path}/invoice_lines.parquet")
    return path


def test_load_reports_zero(spark, folder):
    row = landing.dashboard_load(spark, folder).first()
    assert (row["n_rows"], row["n_columns"], row["n_customers"]) == (0, 9, 0)


@pytest.mark.parametrize("job", [customers.customer_features, exploration.monthly_sales,
                                 exploration.top_countries, exploration.value_histogram,
                                 exploration.value_density, exploration.trim_upper_tail])
def test_jobs_return_no_rows(spark, folder, job):
    assert job(spark, folder).count() == 0


def test_median_of_nobody_is_null(spark, folder):
    row = customers.median_spend(spark, folder).first()
    assert row["median_spend"] is None and row["n_customers"] == 0


def test_summary_of_nothing(spark, folder):
    rows = {r["column_name"]: r for r in exploration.describe_columns(spark, folder).collect()}
    assert rows["quantity"]["count"] == 0 and rows["quantity"]["q50"] is None


def test_load_names_a_missing_column(spark, folder):
    from tillwise.sources.landed import MissingColumnError
    lacking = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{folder}/invoice_lines.parquet").drop("stock_code") \
        .write.parquet(f"{lacking}/invoice_lines.parquet")
    with pytest.raises(MissingColumnError, match="stock_code"):
        landing.dashboard_load(spark, lacking)
