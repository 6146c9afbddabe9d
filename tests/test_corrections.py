"""Corrected, rejected and split raw files leave the feature table as a full recompute would."""

from __future__ import annotations

from pyspark.sql import functions as F

from barflow.plans import jobs
from barflow.schemas import STOCK_DATA, TABLES
from barflow.session import new_work_dir
from barflow.sources import store

ROWS = ("source_file string, line_no int, date_text string, open double, high double, low double, close double, "
        "volume long, ticker string, name string")
HEADER = "Date,Close,ticker"


def raw(spark, *rows):
    """Made-up bars from (file, line, date, close)."""
    return spark.createDataFrame([(f, n, d, None, None, None, c, 1, "AAA", None) for f, n, d, c in rows], ROWS)


def listing(spark, **files):
    return spark.createDataFrame([(f"{k}.csv", *v) for k, v in files.items()], "file_path string, etag string, header string")


def stored(frame):
    return sorted((str(r.date.date()), r.close, r.source_file) for r in frame.collect())


def test_changed_moved_and_rejected_files(spark):
    features, ledger = new_work_dir(spark, "t-features"), new_work_dir(spark, "t-ledger")
    run = lambda rows, files, day: jobs.transform_pending(spark, rows, files, features, ledger, f"2026-01-{day} 00:00:00")
    first = raw(spark, ("a.csv", 2, "2021-01-05", 1.0), ("b.csv", 2, "2021-03-05", 2.0))
    assert len(stored(run(first, listing(spark, a=("1", HEADER), b=("1", HEADER)), "01"))) == 2
    # The only bar of January moves to February, and the other file loses its ticker column.
    second = raw(spark, ("a.csv", 2, "2021-02-05", 5.0), ("b.csv", 2, "2021-03-05", 2.0))
    out = run(second, listing(spark, a=("2", HEADER), b=("2", "Date,Close")), "02")
    assert stored(out) == [("2021-02-05", 5.0, "a.csv")]


def test_new_warehouse_reads_empty(spark):
    root = new_work_dir(spark, "t-warehouse")
    jobs.ensure_tables(spark, root)
    for name, schema in TABLES.items():
        assert store.read_table(spark, f"{root}/{name}", schema).count() == 0


def test_landing_recovers_from_a_stopped_write(spark, tmp_path):
    (tmp_path / "landing" / "_temporary").mkdir(parents=True)
    source = spark.createDataFrame([("2021-01-05", 1.0, 1.0, 1.0, 1.0, 5, "AAA", None)],
                                   "date_text string, open double, high double, low double, close double, volume long, ticker string, name string")
    for _ in range(2):
        assert jobs.land_snapshot(spark, source, str(tmp_path / "landing")).count() == 1


def test_a_large_month_is_written_by_several_tasks(spark):
    path = new_work_dir(spark, "t-month")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        n = 60_000
        rows = spark.range(n).select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in STOCK_DATA.fields if f.name not in ("date", "ticker", "source_file", "year", "month")),
            F.timestamp_seconds(F.col("id")).alias("date"), F.sha2(F.col("id").cast("string"), 256).alias("ticker"),
            F.lit("a.csv").alias("source_file"), F.lit(1970).alias("year"), F.lit(1).alias("month"))
        store.replace_months(rows, path)
        files = spark.read.parquet(path).select(F.col("_metadata.file_name")).distinct().count()
        assert files > 1 and store.read_table(spark, path, STOCK_DATA).count() == n
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
