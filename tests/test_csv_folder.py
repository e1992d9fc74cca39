"""Folders of CSV exports. The invoice lines are made up for the test."""

import os
import random

import pytest

from tillwise.operators.cleaning import clean_invoice_lines
from tillwise.plans import ingest_jobs
from tillwise.sources.csv_drops import parse_files
from tillwise.sources.csv_files import MalformedFileError, read_exports, read_transactions

NAMES = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def export(order, rows, end="\r\n"):
    """One file with its columns in the given order."""
    return end.join([",".join(NAMES[i] for i in order)] + [",".join(row[i] for i in order) for row in rows]) + end


def made_up_lines(n, seed=1):
    draw = random.Random(seed)
    return [[str(1000 + k // 3), f"{10000 + k % 7}", draw.choice(['"7"" FRAME, OAK"', "CAFÉ SIGN", ""]), str(draw.randrange(-1, 9)),
             draw.choice(["1/6/2023 10:15", "2/30/2023 9:00"]), "2.50", draw.choice(["5.0", "6", ""]), "France"] for k in range(n)]


def write(folder, files):
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(text.encode("latin-1"))
    return str(folder)


def test_two_column_orders_in_one_folder(spark, tmp_path):
    rows = made_up_lines(60)
    swapped = [1, 0, 2, 3, 4, 5, 6, 7]
    mixed = write(tmp_path / "mixed", {"a.csv": export(range(8), rows[:30]), "2023/b +%20é.csv": export(swapped, rows[30:])})
    plain = write(tmp_path / "plain", {"z.csv": export(range(8), rows)})
    got, want = (sorted(map(str, read_transactions(spark, folder).collect())) for folder in (mixed, plain))
    assert got == want and len(got) == 60
    extra_copy = write(tmp_path / "mixed", {"copy.csv": export(reversed(range(8)), rows[:30])})
    clean = [sorted(map(str, ingest_jobs.load_csv_folder(spark, folder).collect())) for folder in (extra_copy, plain)]
    assert clean[0] == clean[1] and clean[0]


def test_refused_files_and_broken_lines_are_reported(spark, tmp_path):
    rows = made_up_lines(9)
    folder = write(tmp_path / "in", {
        "good.csv": "\r\n\r\n" + export(range(8), rows) + '\r\n1,2,"open,3\r\n1,2', "empty.csv": "", "blank.csv": "\r\n\r\n",
        "short.csv": export(range(7), rows)})
    clean = ingest_jobs.load_csv_folder(spark, folder, str(tmp_path / "out"))
    files = {os.path.basename(r["path"]): tuple(r)[1:] for r in spark.read.parquet(str(tmp_path / "out/files")).collect()}
    assert files == {"good.csv": ("accepted", None, 9, 2), "empty.csv": ("empty", None, 0, 0), "blank.csv": ("empty", None, 0, 0),
                     "short.csv": ("missing_column", "Country", 0, 0)}
    broken = spark.read.parquet(str(tmp_path / "out/broken_lines"))
    assert sorted((r["line_no"], r["text"]) for r in broken.collect()) == [(14, '1,2,"open,3'), (15, "1,2")]
    assert clean.count() == len({tuple(r) for r in rows if r[6] and int(r[3]) > 0 and r[4].startswith("1/")})
    with pytest.raises(MalformedFileError, match="line 14"):
        read_transactions(spark, os.path.join(folder, "good.csv"))


def test_a_file_split_over_tasks_keeps_its_header_and_line_numbers(spark, tmp_path):
    rows = made_up_lines(3000)
    text = export([7, 6, 5, 4, 3, 2, 1, 0], rows)
    folder = write(tmp_path / "in", {"big.csv": text, "other.csv": export(range(8), rows[:50])})
    drops = spark.createDataFrame([("big.csv", bytearray(text.encode("latin-1")))], "path string, content binary")
    want = sorted(map(str, parse_files(drops)[0].drop("path").collect()))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        lines = read_exports(spark, folder, line_end="\r\n").lines
        assert lines.rdd.getNumPartitions() > 5
        got = sorted(map(str, lines.where("path like '%big.csv'").drop("path").collect()))
    finally:
        spark.conf.set(key, before)
    assert got == want and len(got) == 3000


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_exports_written_to_a_folder_give_the_same_lines(spark, data_root, scale, tmp_path):
    table = os.path.join(data_root, scale, "csv_drops.parquet")
    if not os.path.exists(table):
        pytest.skip(f"no {scale} tables")
    drops = spark.read.parquet(table)
    write(tmp_path, {r["path"]: bytes(r["content"]).decode("latin-1") for r in drops.collect()})
    want = clean_invoice_lines(parse_files(drops)[0])
    assert sorted(map(str, ingest_jobs.load_csv_folder(spark, str(tmp_path)).collect())) == sorted(map(str, want.collect()))
