"""Reading raw CSV files whose headers, paths and quoting differ."""

from __future__ import annotations

from barflow.plans import jobs
from barflow.session import new_work_dir


ODD_ROWS = [
    (" 2024-01-02 ", " AB ", "x"), ("2024-01-03", "", ""), ("2024-01-04", None, None), ("2024-01-05", "A\nB", 'q"u,o"te'),
    ("2024-01-08", "C\r\nD", "\\"), ("2024-01-09", '"', " "), ("2024-01-10", "#E", "\\\""), ("2024-01-11", "é ", ",\n,"),
]


def odd_source(spark):
    """Made-up rows with outer spaces, line breaks, quotes and empty text."""
    rows = [(date, 1.5, None, 0.1, 1e-7, 5, ticker, name) for date, ticker, name in ODD_ROWS]
    return spark.createDataFrame(rows, "date_text string, open double, high double, low double, close double, "
                                       "volume bigint, ticker string, name string")


def exported_zone(root):
    """Made-up files as spreadsheets and vendors export them."""
    root.mkdir()
    (root / "marked.csv").write_text('﻿"Date","Close","ticker"\r\n"2024-01-02","1.5","AA"\r\n"2024-01-03",,""\r\n', newline="")
    (root / "broken.csv").write_text('﻿"name","ticker","Close","date"\n"two\nlines","BB","2","2024-01-02"\n')
    (root / "CC_2024.csv").write_text("close,DATE\n3,2024-01-02\n\n4,2024-01-03\n")
    (root / "dateless.csv").write_text("Day,close,ticker\n2024-01-02,3,DD\n")
    (root / "nobody.csv").write_text("date,close\n2024-01-02,3\n")
    (root / "empty.csv").write_text("")
    return str(root)


def test_exported_files_load_and_others_are_quarantined(spark, tmp_path):
    zone, root = exported_zone(tmp_path / "zone"), new_work_dir(spark, "t-exported")
    run = lambda: jobs.transform_raw_zone(spark, zone, f"{root}/features", f"{root}/ledger", "2024-02-01", f"{root}/quarantine")
    expected = [("CC_2024.csv", "CC", 3.0, None), ("CC_2024.csv", "CC", 4.0, None), ("broken.csv", "BB", 2.0, "two\nlines"),
                ("marked.csv", "", None, None), ("marked.csv", "AA", 1.5, None)]
    for _ in range(2):
        assert sorted(((r.source_file, r.ticker, r.close, r.name) for r in run().collect()), key=str) == sorted(expected, key=str)
    rejected = {(r.source_file, r.reason, r.n_rows) for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert rejected == {("dateless.csv", "no_date", 1), ("nobody.csv", "no_ticker", 1)}
    loaded = {r.file_name for r in spark.read.parquet(f"{root}/ledger").collect()}
    assert loaded == {"CC_2024.csv", "broken.csv", "marked.csv", "empty.csv"}


def test_corrected_and_withdrawn_bars(spark, tmp_path):
    zone, root = exported_zone(tmp_path / "zone"), new_work_dir(spark, "t-loaded")
    run = lambda: {(r.source_file, r.date.day, r.close) for r in jobs.load_raw_files(
        spark, zone, f"{root}/bars", f"{root}/ledger", "2024-02-01", f"{root}/quarantine").collect()}
    others = {("broken.csv", 2, 2.0), ("marked.csv", 2, 1.5), ("marked.csv", 3, None)}
    assert run() == others | {("CC_2024.csv", 2, 3.0), ("CC_2024.csv", 3, 4.0)}
    (tmp_path / "zone" / "CC_2024.csv").write_text("close,date\n7,2024-01-03\n")
    assert run() == run() == others | {("CC_2024.csv", 3, 7.0)}
