"""Named Parquet tables of the pipeline, read from one folder.

``feed_rows``      one row per data line of a raw file (values mapped by header name)
``feed_files``     listing of the raw zone, one row per object
``file_log``       append-only file ledger
``month_log``      append-only month ledger
``snapshot_rows``  full-history source, one row per CSV line
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.session import ensure_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_rows")


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_files")


def file_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_log")


def month_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "month_log")


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_rows")
