"""CSV exports: the dialect, per-file headers, validation and the load, against Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from roomledger import jobs
from roomledger.plans import feed_load
from roomledger.sources import csv_exports

# Made-up exports for the test: quoted commas, line breaks, doubled quotes, empty, short and long
# records, a byte-order mark with CRLF line ends, and a second file with another column order.
DIALECT = '\ufeffid,name,price\r\n1,"two\r\nlines, ""quoted""","$1,250.00"\r\n2,"",\r\n3,short\r\n4,long,5,extra\r\n5, pad ,C:\\x\r\n'
REORDERED = "price,id\n$9.00,7\n"


def _feed(spark, contents):
    rows = [
        (i + 1, f"file_{i + 1}.csv", "M", dt.datetime(2020, 1, 1 + i), c) for i, c in enumerate(contents)
    ]
    return spark.createDataFrame(rows, "file_id long, file_name string, market string, exported_at timestamp, content string")


def test_dialect_and_per_file_headers(spark):
    feed = _feed(spark, [DIALECT, REORDERED])
    landing = csv_exports.land_feed_files(feed, os.path.join(tempfile.mkdtemp(), "landing"))
    names = ["id", "name", "price"]
    scanned = feed_load.scan_landed(spark, landing, names)
    got = sorted(csv_exports.select_by_name(scanned.records, names, names, keep=["file_id"]).collect())
    assert [tuple(r) for r in got] == [
        (1, "1", "two\r\nlines, \"quoted\"", "$1,250.00"),
        (1, "2", None, None),
        (1, "3", "short", None),
        (1, "4", "long", "5"),
        (1, "5", " pad ", "C:\\x"),
        (2, "7", None, "$9.00"),
    ]
    counts = {r["_id"]: r["n_fields"] for r in scanned.records.select(
        scanned.field("id").alias("_id"), "n_fields").collect()}
    assert counts == {"1": 3, "2": 3, "3": 2, "4": 4, "5": 3, "7": 2}
    headers = {r["file_id"]: r["header"] for r in scanned.headers.collect()}
    assert headers == {1: ["id", "name", "price"], 2: ["price", "id"]}


def test_header_wider_than_first_guess_is_read_whole(spark):
    # A made-up export whose header has far more columns than the names asked for.
    wide = [f"c{i}" for i in range(40)] + ["id"]
    content = ",".join(wide) + "\n" + ",".join(str(i) for i in range(41)) + "\n"
    feed = _feed(spark, [content])
    landing = csv_exports.land_feed_files(feed, os.path.join(tempfile.mkdtemp(), "landing"))
    scanned = feed_load.scan_landed(spark, landing, ["id"])
    assert [r["id"] for r in csv_exports.select_by_name(scanned.records, ["id"], ["id"]).collect()] == ["40"]


def test_one_broken_record_does_not_widen_the_scan(spark):
    # A made-up export: a wide header, and a record with far more commas than it has columns.
    header = ",".join(["id", *[f"c{i}" for i in range(40)]])
    feed = _feed(spark, [f"{header}\n1,a\n2{',' * 30000}\n3,b\n"])
    landing = csv_exports.land_feed_files(feed, os.path.join(tempfile.mkdtemp(), "landing"))
    scanned = feed_load.scan_landed(spark, landing, ["id"])
    got = scanned.records.select(scanned.field("id"), "n_fields", F.size("values").alias("width")).collect()
    assert sorted(tuple(r) for r in got) == [("1", 2, 41), ("2", 30001, 41), ("3", 2, 41)]


def _python_parse(content):
    rows = [r for r in csv.reader(io.StringIO(content.lstrip("\ufeff"), newline="")) if r != []]
    return (rows[0], rows[1:]) if rows else ([], [])


def test_validation_matches_python_csv(spark, mid_dir):
    got = {r["file_id"]: r for r in jobs.feed_file_validation(spark, mid_dir).collect()}
    con = duckdb.connect()
    rules = dict(con.sql(f"SELECT raw_name, rule FROM '{mid_dir}/column_rules.parquet'").fetchall())
    files = con.sql(
        f"SELECT file_id, file_name, exported_at, content FROM '{mid_dir}/feed_files.parquet'"
    ).fetchall()
    first = {}
    for fid, name, at, _ in sorted(files, key=lambda f: (f[2], f[0])):
        first.setdefault(name, fid)
    assert set(got) == {f[0] for f in files}
    for fid, name, _, content in files:
        header, records = _python_parse(content)
        row = got[fid]
        assert row["records"] == len(records)
        assert row["missing_columns"] == sorted(set(rules) - set(header))
        assert row["extra_columns"] == sorted(set(header) - set(rules))
        assert row["short_records"] == sum(len(r) < len(header) for r in records)
        assert row["long_records"] == sum(len(r) > len(header) for r in records)
        assert row["duplicate_of"] == (None if first[name] == fid else first[name])
        assert row["accepted"] == (not row["missing_columns"] and row["malformed_values"] == 0
                                   and row["duplicate_of"] is None)


def _text_key(row):
    return tuple("" if x is None else str(x) for x in row)


def test_scan_matches_python_csv(spark, mid_dir):
    got = jobs.csv_multiline_scan(spark, mid_dir).collect()
    con = duckdb.connect()
    expected = []
    for fid, content in con.sql(f"SELECT file_id, content FROM '{mid_dir}/feed_files.parquet'").fetchall():
        header, records = _python_parse(content)
        for rec in records:
            vals = {h: (rec[i] if i < len(rec) and rec[i] != "" else None)
                    for i, h in reversed(list(enumerate(header)))}
            expected.append((fid, *[vals.get(c) for c in jobs.SCAN_COLUMNS]))
    assert sorted([tuple(r) for r in got], key=_text_key) == sorted(expected, key=_text_key)


def test_feed_load_keeps_only_accepted_first_arrivals(spark, mid_dir):
    listings = jobs.feed_csv_load(spark, mid_dir)
    validation = jobs.feed_file_validation(spark, mid_dir)
    accepted = {r["file_id"]: r["records"] for r in validation.where("accepted").collect()}
    got = {r["file_id"]: r["count"] for r in listings.groupBy("file_id").count().collect()}
    assert got == {k: v for k, v in accepted.items() if v > 0}
    assert listings.where(F.col("id_formatted").isNull()).count() == 0


_INT = re.compile(r"[+-]?[0-9]+")
_DOUBLE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _readable(value, rule):
    if value is None or value == "":
        return True
    trimmed = value.strip("".join(chr(i) for i in range(0x21)))
    if trimmed == "":
        return True
    digits = "".join(ch for ch in trimmed if ch not in " $,{%")
    if rule == "int":
        return bool(_INT.fullmatch(digits)) and -2**31 <= int(digits) < 2**31
    return bool(_DOUBLE.fullmatch(digits))


def test_malformed_values_match_python(spark, mid_dir):
    got = {r["file_id"]: r["malformed_values"] for r in jobs.feed_file_validation(spark, mid_dir).collect()}
    con = duckdb.connect()
    rules = dict(con.sql(f"SELECT raw_name, rule FROM '{mid_dir}/column_rules.parquet'").fetchall())
    numbers = {n: r for n, r in rules.items() if r in ("int", "decimal")}
    for fid, content in con.sql(f"SELECT file_id, content FROM '{mid_dir}/feed_files.parquet'").fetchall():
        header, records = _python_parse(content)
        position = {h: i for i, h in reversed(list(enumerate(header)))}
        bad = 0
        for rec in records:
            for name, rule in numbers.items():
                i = position.get(name)
                value = rec[i] if i is not None and i < len(rec) else None
                bad += not _readable(value, rule)
        assert got[fid] == bad, fid
    assert any(v > 0 for v in got.values())
