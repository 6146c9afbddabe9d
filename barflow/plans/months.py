"""Named queries of the monthly release of the full-history source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.periods import object_key, period_month, period_text, period_year
from barflow.operators import clean, ledger
from barflow.operators.snapshot import MONTH_ROW_COLUMNS
from barflow.plans.common import parsed_snapshot
from barflow.sources import tables

# Run time of the ledger upserts in these named queries (UTC).
RUN_TIME = "2026-11-25 00:00:00"


def run_time_literal(text: str = RUN_TIME):
    """A UTC timestamp literal that does not depend on the session zone."""
    return F.to_utc_timestamp(F.lit(text).cast("timestamp_ntz").cast("timestamp"), F.current_timezone())


def ledger_scan_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current entry of each month in the append-only month ledger."""
    return ledger.current_entries(tables.month_log(spark, tables_dir), ["year", "month"])


def high_water_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest (year, month) recorded in the month ledger."""
    return ledger.high_water(tables.month_log(spark, tables_dir))


def months_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of source months strictly after the high-water month."""
    return ledger.months_after(parsed_snapshot(spark, tables_dir), tables.month_log(spark, tables_dir))


def next_month(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The next ``k`` months with data after the high-water month."""
    return ledger.next_months(parsed_snapshot(spark, tables_dir), tables.month_log(spark, tables_dir), k)


def month_slice(spark: SparkSession, tables_dir: str, year: int = 2026, month: int = 7) -> DataFrame:
    """All parsed source rows of one calendar month."""
    return ledger.month_slice(parsed_snapshot(spark, tables_dir), year, month).select(*MONTH_ROW_COLUMNS)


def month_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-independent fingerprint and row count of every source month."""
    return ledger.month_checksums(parsed_snapshot(spark, tables_dir)).select("year", "month", "n_rows", "checksum")


def pending_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source months new to the ledger or with a different fingerprint."""
    sums = ledger.month_checksums(parsed_snapshot(spark, tables_dir))
    current = ledger.current_entries(tables.month_log(spark, tables_dir), ["year", "month"])
    return ledger.pending_months(sums, current).select("year", "month", "status")


def period_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source month's period text and raw-zone key, and the period parsed back."""
    months = parsed_snapshot(spark, tables_dir).select("year", "month").distinct()
    p = period_text(F.col("year"), F.col("month"))
    return months.select(
        "year",
        "month",
        p.alias("period"),
        object_key(F.col("year"), F.col("month")).alias("object_key"),
        period_year(p).alias("year_back"),
        period_month(p).alias("month_back"),
    )


def next_month_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger entries of the next three months (period text as checksum)."""
    months = next_month(spark, tables_dir, 3)
    return ledger.ledger_entries(
        months, ["year", "month"], period_text(F.col("year"), F.col("month")), run_time_literal()
    )


def upsert_month_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month ledger state after recording the next months."""
    return ledger.upsert(tables.month_log(spark, tables_dir), next_month_entries(spark, tables_dir), ["year", "month"])


def accepted_file_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger entries of the accepted pending files at the run time."""
    log = tables.file_log(spark, tables_dir)
    listing = tables.feed_files(spark, tables_dir)
    current = ledger.current_entries(log, ["file_name"])
    pending = ledger.pending_files(listing, current)
    accepted = pending.join(
        clean.rejected_files(tables.feed_rows(spark, tables_dir), listing).select(
            F.col("source_file").alias("file_path")
        ),
        "file_path",
        "left_anti",
    )
    return ledger.ledger_entries(
        accepted.withColumnRenamed("file_path", "file_name"), ["file_name"], F.col("etag"), run_time_literal()
    )


def upsert_file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File ledger state after recording the accepted pending files."""
    entries = accepted_file_entries(spark, tables_dir)
    return ledger.upsert(tables.file_log(spark, tables_dir), entries, ["file_name"])
