"""Cleaning of made-up raw rows: dates, tickers, rejection and deduplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barflow.functions.timeparse import parse_bar_time
from barflow.operators import clean

ROWS = "source_file string, line_no int, date_text string, open double, high double, low double, " \
       "close double, volume bigint, ticker string, name string"
FILES = "file_path string, received_at timestamp, size_bytes bigint, header string, etag string"


def test_parse_bar_time_cases(spark):
    cases = {
        "2020-01-31T23:30:00-05:00": dt.datetime(2020, 2, 1, 4, 30),
        "2020-02-01 00:00:00+03:00": dt.datetime(2020, 1, 31, 21, 0),
        " 2021-03-04 ": dt.datetime(2021, 3, 4),
        "2021-03-04 10:11:12": dt.datetime(2021, 3, 4, 10, 11, 12),
        "junk": None, "2020-02-30": None, "": None, "03/04/2021": None, "n/a": None, "#N/A": None,
        "2021-3-4": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", parse_bar_time(F.col("t")).alias("d")).collect()}
    assert got == cases


def _files(spark, rows):
    now = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(p, now, 10, h, "e") for p, h in rows], FILES)


def test_tickers_from_column_name_or_rejected(spark):
    files = _files(spark, [
        ("d/2020-01/batch1.csv", "Date,Close,Ticker"),
        ("d/2020-01/AAA_2020-01.csv", "date,close"),
        ("d/2020-01/2020-01.csv", "date,close"),
        ("d/2020-01/_x.csv", "date,close"),
    ])
    rows = spark.createDataFrame([
        ("d/2020-01/batch1.csv", 2, "2020-01-02", None, None, None, 1.0, 5, "abc ", None),
        ("d/2020-01/batch1.csv", 3, "2020-01-03", None, None, None, 1.0, 5, None, None),
        ("d/2020-01/AAA_2020-01.csv", 2, "2020-01-02", None, None, None, 2.0, 5, "ignored", None),
        ("d/2020-01/2020-01.csv", 2, "2020-01-02", None, None, None, 3.0, 5, None, None),
        ("d/2020-01/_x.csv", 2, "2020-01-02", None, None, None, 3.0, 5, None, None),
    ], ROWS)
    bars = {(r.source_file, r.ticker) for r in clean.clean_bars(rows, files).collect()}
    assert bars == {("d/2020-01/batch1.csv", "abc "), ("d/2020-01/AAA_2020-01.csv", "AAA")}
    rejected = {r.source_file: r.n_rows for r in clean.rejected_files(rows, files).collect()}
    assert rejected == {"d/2020-01/2020-01.csv": 1, "d/2020-01/_x.csv": 1}


def test_dedupe_keeps_greatest_with_nulls_lowest(spark):
    files = _files(spark, [("f.csv", "date,close,volume,ticker,name")])
    rows = spark.createDataFrame([
        ("f.csv", 2, "2020-01-02", 1.0, 1.0, 1.0, 10.0, None, "T", "a"),
        ("f.csv", 3, "2020-01-02", 1.0, 1.0, 1.0, 9.0, 7, "T", "a"),
        ("f.csv", 4, "2020-01-02", 1.0, 1.0, 1.0, float("nan"), 7, "T", "a"),
        ("f.csv", 5, "2020-01-02", 1.0, 1.0, 1.0, 9.0, 7, "T", "b"),
    ], ROWS)
    out = clean.dedupe(clean.keyed_rows(clean.parsed_rows(rows, files)), with_copies=True).collect()
    assert len(out) == 1
    assert (out[0].close, out[0].volume, out[0].name, out[0].n_copies) == (9.0, 7, "b", 4)


def test_nan_close_becomes_null(spark):
    files = _files(spark, [("f.csv", "date,close,ticker")])
    rows = spark.createDataFrame([("f.csv", 2, "2020-01-02", None, None, None, float("nan"), 1, "T", None)], ROWS)
    assert clean.clean_bars(rows, files).collect()[0].close is None
