"""Cleaning of invoice lines.

The load drops guest lines, drops returns and free lines, merges repeated
lines, parses the sale time, and adds line value and month. Each step is a
plain filter or projection except the merge, which is one shuffle on the
eight business columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import line_value, parse_sale_time
from tillwise.sources.landed import SOURCE_COLUMNS

CLEAN_COLUMNS = SOURCE_COLUMNS + ["total_price", "invoice_month"]


def drop_missing_customer(tx: DataFrame) -> DataFrame:
    """Keep lines that name a customer."""
    return tx.where(F.col("customer_id").isNotNull())


def cast_customer_id(tx: DataFrame) -> DataFrame:
    """Whole-number customer ids, also from text such as ``17850.0``."""
    return tx.withColumn("customer_id", F.col("customer_id").cast("double").cast("bigint"))


def keep_positive_lines(tx: DataFrame) -> DataFrame:
    """Keep quantity > 0 and unit_price > 0; a null in either drops the line."""
    return tx.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))


def parse_invoice_date(tx: DataFrame, on_error: str = "drop") -> DataFrame:
    """Replace the sale-time text by its zone-less time.

    ``on_error="drop"`` drops lines whose text does not parse;
    ``"raise"`` fails when any line does not parse; ``"keep"`` keeps them
    with a null time.
    """
    parsed = tx.withColumn("invoice_date", parse_sale_time("invoice_date"))
    if on_error == "keep":
        return parsed
    if on_error == "raise":
        bad = tx.where(parse_sale_time("invoice_date").isNull()).limit(1).count()
        if bad:
            raise ValueError("invoice_date does not parse as M/d/yyyy H:mm on some lines")
        return parsed
    if on_error != "drop":
        raise ValueError(f"unknown on_error: {on_error!r}")
    return parsed.where(F.col("invoice_date").isNotNull())


def sale_time(tx: DataFrame) -> Column:
    """The sale time of a frame whose invoice_date is text or already a time."""
    if dict(tx.dtypes)["invoice_date"] == "string":
        return parse_sale_time("invoice_date")
    return F.col("invoice_date")


def add_total_price(tx: DataFrame) -> DataFrame:
    """Line value = quantity x unit_price, computed exactly, as double."""
    return tx.withColumn("total_price", line_value().cast("double"))


def add_invoice_month(tx: DataFrame) -> DataFrame:
    """First day of the calendar month of the sale; null when undated."""
    return tx.withColumn("invoice_month", F.trunc(F.to_date(sale_time(tx)), "month"))


def drop_duplicate_lines(tx: DataFrame, columns: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """One row per set of lines equal in ``columns`` (nulls equal).

    The landed table's loader columns keep the earliest load, ties by file
    name; partial aggregation collapses copies before the shuffle.
    """
    if "loaded_at" not in tx.columns or "source_file" not in tx.columns:
        return tx.dropDuplicates(columns)
    first = F.min(F.struct("loaded_at", "source_file")).alias("_first")
    return (tx.groupBy(*columns).agg(first)
            .select(*columns, "_first.loaded_at", "_first.source_file"))


def validate_invoice_dates(tx: DataFrame) -> DataFrame:
    """Lines that would survive cleaning but for an unparseable sale time."""
    candidates = keep_positive_lines(drop_missing_customer(tx))
    bad = candidates.where(parse_sale_time("invoice_date").isNull())
    return drop_duplicate_lines(bad)


def require_valid_dates(tx: DataFrame) -> None:
    """The strict load: fail when any line has an unparseable sale time."""
    bad = validate_invoice_dates(tx).limit(1).collect()
    if bad:
        raise ValueError(
            f"invoice_date does not parse as M/d/yyyy H:mm: {bad[0]['invoice_date']!r}")


def undated_lines(tx: DataFrame) -> DataFrame:
    """Every line that would survive cleaning but for its sale time, with its file."""
    return keep_positive_lines(drop_missing_customer(tx)).where(parse_sale_time("invoice_date").isNull())


def drop_files(tx: DataFrame, refused: DataFrame) -> DataFrame:
    """Lines whose source_file has no row in ``refused``."""
    names = refused.select(F.col("source_file").alias("_file")).distinct()
    return tx.join(names, F.col("source_file").eqNullSafe(F.col("_file")), "left_anti")


def clean_lines(tx: DataFrame, dedupe: bool = True) -> DataFrame:
    """Clean lines with the exact decimal ``line_value`` kept for sums.

    Filters run first so the merge shuffles only surviving lines; merging
    runs on the parsed time, so each output key is unique.
    """
    lines = tx.select(*SOURCE_COLUMNS)
    lines = keep_positive_lines(drop_missing_customer(lines))
    lines = parse_invoice_date(lines, "drop")
    if dedupe:
        # Shuffled first: a task that reads a large file would otherwise hold all its different lines.
        # The number is given because Spark joins partitions that are small when compressed, and merging
        # takes about ten times their compressed size in memory.
        tasks = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        lines = lines.repartition(tasks, *SOURCE_COLUMNS).dropDuplicates(SOURCE_COLUMNS)
    return (lines
            .withColumn("line_value", line_value())
            .withColumn("total_price", F.col("line_value").cast("double"))
            .withColumn("invoice_month", F.trunc(F.to_date("invoice_date"), "month")))


def clean_invoice_lines(tx: DataFrame, dedupe: bool = True, on_bad_date: str = "drop") -> DataFrame:
    """The clean lines other jobs use: ``CLEAN_COLUMNS``.

    ``dedupe=False`` keeps repeated lines;
    ``on_bad_date="raise"`` is the strict load.
    """
    if on_bad_date == "raise":
        require_valid_dates(tx)
    return clean_lines(tx, dedupe).select(*CLEAN_COLUMNS)


def filter_country(tx: DataFrame, country: str = "Germany", exclude: bool = False) -> DataFrame:
    """Lines of one country (exact text), or with ``exclude`` all others,
    null country included."""
    same = F.col("country").eqNullSafe(F.lit(country))
    return tx.where(~same if exclude else same)


def encode_country(clean: DataFrame) -> DataFrame:
    """Dense codes 0..m-1 for the distinct non-null country texts, in code
    point order. The distinct set is small (one row per spelling), so the
    unpartitioned ranking window sees m rows."""
    from pyspark.sql import Window
    countries = clean.where(F.col("country").isNotNull()).select("country").distinct()
    code = F.row_number().over(Window.orderBy("country")) - 1
    return countries.select("country", code.cast("int").alias("country_code"))
