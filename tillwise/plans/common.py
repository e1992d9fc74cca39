"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import new_run_dir, table_path
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.features import customer_features
from tillwise.sources.landed import read_invoice_lines


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))


def clean_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines, with the exact decimal line value kept for sums."""
    return clean_lines(landed_lines(spark, data_dir))


def features_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_features(clean_input(spark, data_dir))


def write_table(df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` as parquet into a fresh folder of this run; read it back."""
    path = f"{new_run_dir(df.sparkSession, job)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
