"""Jobs: each reads the tables of a data folder and runs one analysis.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the
parquet tables (``invoice_lines``, ``csv_drops``, ``line_feed``) and
returns a DataFrame. Jobs that publish a table write it under the shared
folder of ``spark.checkpoint.dir`` and return what they wrote.
"""
