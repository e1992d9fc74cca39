"""Cleaning, CSV export files and the message feed on inputs built here.
The invoice lines, file contents and messages below are made up for the
tests."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillwise.functions import parse_sale_time
from tillwise.functions.csv_record import plain_integer, record_is_well_formed
from tillwise.operators import cleaning
from tillwise.operators.features import customer_features
from tillwise.plans.stream_jobs import stream_monthly_sales
from tillwise.sources.csv_drops import parse_files
from tillwise.sources.landed import MissingColumnError, require_columns

# A small dirty export with one line for each cleaning rule.
DIRTY_CSV = "\r\n".join([
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
    "1001,A1,MUG,2,12/1/2010 8:26,2.50,1,United Kingdom",
    "1001,A1,MUG,2,12/1/2010 8:26,2.50,1,United Kingdom",
    '1001,B2,"7"" FRAME, OAK",1,12/1/2010 8:26,10.00,1,United Kingdom',
    "1002,A1,MUG,4,1/5/2011 9:00,2.50,1,United Kingdom",
    "1003,C3,CAFÉ SIGN,10,1/6/2011 10:15,4.00,2.0,Germany",
    "1003,A1,MUG,6,1/6/2011 10:15,2.50,2.0,Germany",
    "1004,C3,CAFÉ SIGN,1,3/2/2011 12:00,4.00,3,France",
    "1005,D4,,3,4/7/2011 14:30,10.00,4,",
    "C1006,A1,MUG,-2,4/8/2011 9:00,2.50,1,United Kingdom",
    "1007,A1,MUG,5,4/8/2011 9:30,0,3,France",
    "1008,A1,MUG,5,4/8/2011 9:45,2.50,,France",
    "1009,A1,MUG,8,not a date,2.50,3,France",
]) + "\r\n"


def _drops(spark, files):
    rows = [(path, dt.datetime(2024, 1, i + 1), len(body), body)
            for i, (path, body) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def test_sale_time_parsing(spark):
    texts = ["1/2/2023 9:39", "01/02/2023 09:05", "2/29/2024 0:00", "2/30/2024 10:00", "13/1/2023 1:00",
             "12/1/2023 24:00", "12/1/2023 23:60", "12/1/2023 9:5", "1/2/02023 9:39", " 1/2/2023 9:39",
             "1/2/2023 9:39 ", "2024-02-01 10:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_sale_time("t")).collect()]
    assert got[0] == dt.datetime(2023, 1, 2, 9, 39)
    assert got[1] == dt.datetime(2023, 1, 2, 9, 5)
    assert got[2] == dt.datetime(2024, 2, 29, 0, 0)
    assert all(v is None for v in got[3:])


def test_dirty_export_cleans_to_seven_lines(spark):
    typed, quarantine, report = parse_files(_drops(spark, [("a.csv", DIRTY_CSV.encode("latin-1"))]))
    assert typed.count() == 12 and quarantine.count() == 0
    tx = typed.drop("path", "line_no")
    clean = cleaning.clean_invoice_lines(tx)
    assert clean.count() == 7
    assert cleaning.clean_invoice_lines(tx, dedupe=False).count() == 8
    with pytest.raises(ValueError):
        cleaning.clean_invoice_lines(tx, on_bad_date="raise")
    feats = {r["customer_id"]: r for r in customer_features(cleaning.clean_lines(tx), checkpoint=False).collect()}
    assert {c: (r["total_spend"], r["frequency"], r["high_spender"]) for c, r in feats.items()} == {
        1: (25.0, 2, 0), 2: (55.0, 1, 1), 3: (4.0, 1, 0), 4: (30.0, 1, 1)}
    assert abs(feats[1]["avg_quantity"] - 7 / 3) < 1e-12
    frame = [r for r in typed.collect() if r["stock_code"] == "B2"][0]
    assert frame["description"] == '7" FRAME, OAK'
    assert [r for r in typed.collect() if r["invoice_no"] == "1003"][0]["customer_id"] == 2


def test_rejected_files_and_broken_lines(spark):
    header = "Country,InvoiceNo,CustomerID,StockCode,InvoiceDate,Description,UnitPrice,Quantity"
    reordered = "\r\n".join([header, 'France,1,7.0,S1,1/2/2023 9:00,"A ""B""",1.5,NA',
                             'France,2,,S2,1/2/2023 9:00,"broken,1.5,3', "France,3,8,S3,1/2/2023 9:00,X,1.5",
                             "", "France,4,9,S4,1/2/2023 9:00,Y,2,4"])
    no_customer = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,Country\r\n1,S,X,1,1/2/2023 9:00,1,UK"
    files = [("r.csv", reordered.encode("latin-1")), ("e.csv", b""), ("m.csv", no_customer.encode("latin-1"))]
    typed, quarantine, report = parse_files(_drops(spark, files))
    rep = {r["path"]: (r["status"], r["missing"], r["n_records"], r["n_broken"]) for r in report.collect()}
    assert rep == {"r.csv": ("accepted", None, 2, 2), "e.csv": ("empty", None, 0, 0),
                   "m.csv": ("missing_column", "CustomerID", 0, 0)}
    rows = {r["line_no"]: r for r in typed.collect()}
    assert set(rows) == {2, 6}
    assert rows[2]["description"] == 'A "B"' and rows[2]["quantity"] is None
    assert rows[2]["customer_id"] == 7 and rows[6]["unit_price"] == 2
    assert {r["line_no"] for r in quarantine.collect()} == {3, 4}


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("1",)], "invoice_no string")
    with pytest.raises(MissingColumnError, match="stock_code"):
        require_columns(df)


def _feed_folder(src_dir, parts):
    """Copy the feed into a fresh folder as ``parts`` files in offset order."""
    table = pq.read_table(os.path.join(src_dir, "line_feed.parquet")).sort_by("msg_offset")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"line_feed-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def test_feed_stream_survives_restart(spark, data_root):
    from tillwise.plans import stream_jobs
    src = os.path.join(data_root, "sf0.001")
    whole, _ = _feed_folder(src, 1)
    want = sorted(stream_jobs.ingest_line_feed(spark, whole).collect())
    want_monthly = sorted(stream_jobs.stream_monthly_sales(spark, whole).collect())
    split, paths = _feed_folder(src, 4)
    held = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in paths[2:]:
        shutil.move(p, held)
    first = stream_jobs.ingest_line_feed(spark, split, files_per_trigger=1).count()
    stream_jobs.stream_monthly_sales(spark, split, files_per_trigger=1).count()
    for name in sorted(os.listdir(held)):
        shutil.move(os.path.join(held, name), split)
    got = sorted(stream_jobs.ingest_line_feed(spark, split, files_per_trigger=1).collect())
    again = sorted(stream_jobs.ingest_line_feed(spark, split, files_per_trigger=1).collect())
    assert 0 < first < len(want)
    assert got == want and again == want
    got_monthly = sorted(stream_jobs.stream_monthly_sales(spark, split, files_per_trigger=1).collect())
    assert got_monthly == want_monthly


def test_csv_ingest_loads_each_file_once(spark, data_root):
    from tillwise.plans import ingest_jobs
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(os.path.join(data_root, "sf0.001", "csv_drops.parquet"))
    pq.write_table(table.slice(0, 2), os.path.join(folder, "csv_drops.parquet"))
    first = ingest_jobs.ingest_csv_drops(spark, folder).count()
    assert ingest_jobs.ingest_csv_drops(spark, folder).count() == first
    pq.write_table(table, os.path.join(folder, "csv_drops.parquet"))
    full = ingest_jobs.ingest_csv_drops(spark, folder)
    once = parse_files(spark.createDataFrame(table.to_pandas()))[0]
    assert full.count() == once.count() > first
    assert full.select("path", "line_no").distinct().count() == full.count()


def test_upsert_equals_full_recomputation(spark, data_root):
    from tillwise.plans import customers, ingest_jobs
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(os.path.join(data_root, "sf0.001", "invoice_lines.parquet"))
    cut = pa.compute.less(table["loaded_at"], pa.scalar(dt.datetime(2024, 1, 1), pa.timestamp("us")))
    pq.write_table(table.filter(cut), os.path.join(folder, "invoice_lines.parquet"))
    part = sorted(ingest_jobs.upsert_customer_features(spark, folder).collect())
    assert part == sorted(customers.customer_features(spark, folder).collect())
    pq.write_table(table, os.path.join(folder, "invoice_lines.parquet"))
    got = sorted(ingest_jobs.upsert_customer_features(spark, folder).collect())
    assert sorted(ingest_jobs.upsert_customer_features(spark, folder).collect()) == got
    want = sorted(customers.customer_features(spark, folder).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g["customer_id"] == w["customer_id"] and g["frequency"] == w["frequency"]
        assert abs(g["total_spend"] - w["total_spend"]) < 1e-6 and g["high_spender"] == w["high_spender"]
        assert abs(g["avg_quantity"] - w["avg_quantity"]) < 1e-9


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(text.encode("latin-1"))
    return path


def test_csv_files_on_a_path(spark):
    from tillwise.sources.csv_files import EmptyFileError, MalformedFileError, read_transactions
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = read_transactions(spark, _write(folder, "good.csv", DIRTY_CSV))
    rows = good.collect()
    assert len(rows) == 12
    assert [r for r in rows if r["stock_code"] == "B2"][0]["description"] == '7" FRAME, OAK'
    assert [r for r in rows if r["stock_code"] == "C3"][0]["description"] == "CAFÉ SIGN"
    with pytest.raises(FileNotFoundError):
        read_transactions(spark, os.path.join(folder, "absent.csv"))
    with pytest.raises(EmptyFileError):
        read_transactions(spark, _write(folder, "empty.csv", ""))
    with pytest.raises(MissingColumnError, match="CustomerID"):
        read_transactions(spark, _write(folder, "nocust.csv",
                                        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,Country\r\n1,A,B,1,1/1/2020 1:00,1,UK\r\n"))
    with pytest.raises(MalformedFileError):
        read_transactions(spark, _write(folder, "bad.csv", DIRTY_CSV.split("\r\n")[0] + "\r\n1,A,B,1,x,1,2,UK,EXTRA,MORE\r\n"))


def _python_parse(path, content):
    """A plain-Python reading of one export file by the same rules."""
    import re
    field = r'"(?:[^"]|"")*"|[^",]*'
    record = re.compile(rf"(?:{field})(?:,(?:{field}))*")
    names = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
             "CustomerID", "Country"]

    def fields(line):
        out, i = [], 0
        while True:
            m = re.compile(field).match(line, i)
            text = m.group(0)
            out.append(text)
            i = m.end()
            if i >= len(line):
                break
            i += 1
            if i == len(line):
                out.append("")
                break
        vals = []
        for t in out:
            v = t[1:-1].replace('""', '"') if t.startswith('"') else t
            vals.append(v if v != "" else None)
        return vals

    lines = [(n + 1, text) for n, text in enumerate(content.decode("latin-1").split("\r\n")) if text != ""]
    if not lines:
        return "empty", []
    header = fields(lines[0][1])
    if any(n not in header for n in names):
        return "missing_column", []
    rows = []
    for no, text in lines[1:]:
        if not record.fullmatch(text):
            continue
        vals = fields(text)
        if len(vals) != len(header):
            continue
        get = dict(zip(header, vals))

        def num(v, pattern):
            return v if v is not None and re.fullmatch(pattern, v) else None
        q = num(get["Quantity"], r"-?[0-9]+")
        p = num(get["UnitPrice"], r"-?[0-9]+(\.[0-9]+)?")
        c = num(get["CustomerID"], r"[0-9]+(\.0)?")
        rows.append((get["InvoiceNo"], get["StockCode"], get["Description"],
                     int(q) if q is not None else None, get["InvoiceDate"],
                     round(float(p), 2) if p is not None else None,
                     int(c.split(".")[0]) if c is not None else None, get["Country"], path, no))
    return "accepted", rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_ingest_matches_a_plain_python_reading(spark, data_root, folder):
    src = os.path.join(data_root, folder, "csv_drops.parquet")
    if not os.path.exists(src):
        pytest.skip("no csv_drops table")
    table = pq.read_table(src).to_pylist()
    want, statuses = [], {}
    for f in table:
        status, rows = _python_parse(f["path"], f["content"])
        statuses[f["path"]] = status
        want += rows
    typed, _, report = parse_files(spark.read.parquet(src))
    got = [(r["invoice_no"], r["stock_code"], r["description"], r["quantity"], r["invoice_date"],
            float(r["unit_price"]) if r["unit_price"] is not None else None, r["customer_id"],
            r["country"], r["path"], r["line_no"]) for r in typed.collect()]
    assert sorted(got, key=lambda r: (r[8], r[9])) == sorted(want, key=lambda r: (r[8], r[9]))
    assert {r["path"]: r["status"] for r in report.collect()} == statuses


def test_upsert_steps_through_days(spark, data_root):
    from tillwise.plans import customers, ingest_jobs
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(os.path.join(data_root, "sf0.001", "invoice_lines.parquet"))
    pq.write_table(table, os.path.join(folder, "invoice_lines.parquet"))
    cut = pa.compute.less(table["loaded_at"], pa.scalar(dt.datetime(2023, 7, 1), pa.timestamp("us")))
    early = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(table.filter(cut), os.path.join(early, "invoice_lines.parquet"))
    mid = sorted(ingest_jobs.upsert_customer_features(spark, folder, through_day="2023-06-30").collect())
    assert mid == sorted(customers.customer_features(spark, early).collect())
    final = sorted(ingest_jobs.upsert_customer_features(spark, folder).collect())
    want = sorted(customers.customer_features(spark, folder).collect())
    assert [(r["customer_id"], r["frequency"], r["high_spender"]) for r in final] == \
        [(r["customer_id"], r["frequency"], r["high_spender"]) for r in want]


def test_text_before_a_line_break_is_not_valid(spark):
    row = spark.createDataFrame([("12/1/2010 8:26\n", "5\n", 'a,"b"\n')], "day string, number string, record string").select(
        parse_sale_time("day").alias("day"), plain_integer(F.col("number")).alias("number"),
        record_is_well_formed(F.col("record")).alias("good")).first()
    assert row.day is None and row.number is None and not row.good


def test_feed_stored_as_a_folder_of_part_files_gives_the_same_rows(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    feed = spark.read.parquet(os.path.join(folder, "line_feed.parquet"))
    feed.repartition(3).write.parquet(str(tmp_path / "line_feed.parquet"))
    one, parts = (sorted(stream_monthly_sales(spark, f).collect()) for f in (folder, str(tmp_path)))
    assert one and one == parts


def test_header_with_an_empty_name_and_a_missing_column_is_rejected(spark):
    content = b"InvoiceNo,,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n1,2,3,4,5,6,7,8\r\n"
    drops = spark.createDataFrame([("a.csv", bytearray(content))], "path string, content binary")
    typed, _, report = parse_files(drops)
    assert typed.count() == 0
    assert report.select("status", "missing").first() == ("missing_column", "StockCode")
