"""CSV export files stored as rows of (path, content).

Each file's bytes are decoded as ISO-8859-1 and cut into lines at CR LF. The
header is taken in the file's own row, so its lines need no join to find it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.export_records import judge_header, parse_records

LINE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                "unit_price", "customer_id", "country", "path", "line_no"]


def parse_files(drops: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed lines, quarantined lines, per-file report) of the files."""
    cut = drops.select("path", F.split(F.decode(F.col("content"), "ISO-8859-1"), "\r\n").alias("lines"))
    first = F.array_position(F.transform("lines", lambda line: line != ""), True).cast("int")
    cut = cut.select("path", "lines", first.alias("header_no"))
    header = F.when(F.col("header_no") > 0, F.try_element_at("lines", F.col("header_no")))
    files = cut.select("path", "lines", "header_no", *judge_header(header))
    records = (files.where(F.col("status") == "accepted")
               .select("path", "header_no", "names", F.posexplode("lines").alias("i", "line"))
               .select("path", (F.col("i") + 1).cast("int").alias("line_no"), "line", "names", "header_no")
               .where((F.col("line") != "") & (F.col("line_no") > F.col("header_no"))))
    parsed = parse_records(files.select("path", "status", "missing"), records)
    return parsed.lines, parsed.broken, parsed.files
