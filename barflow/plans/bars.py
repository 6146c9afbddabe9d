"""Named queries over raw rows, the raw-zone listing and clean bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.timeparse import parse_bar_time as parse_date
from barflow.operators import clean, ledger, quality, reports
from barflow.plans.common import clean_bars as _clean_bars
from barflow.session import checkpoint_root
from barflow.sources import tables


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, deduplicated bars of every accepted raw file."""
    return _clean_bars(spark, tables_dir)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.parsed_rows(tables.feed_rows(spark, tables_dir), tables.feed_files(spark, tables_dir))


def dedupe_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (date, ticker, source_file) with the number of copies it had."""
    out = clean.dedupe(clean.keyed_rows(_parsed(spark, tables_dir)), with_copies=True)
    return out.select(
        "date", "ticker", "source_file", "open", "high", "low", "close", "volume", "name", "n_copies"
    )


def sort_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars with their 1-based position in (ticker, date, source_file) order.

    ``orderBy`` range-partitions by sampled bounds, so a large ticker spreads over
    several partitions. The sorted keys are checkpointed so that partition
    contents are fixed; a position is then the row's index inside its partition
    plus the row counts of all earlier partitions (the scheme of ``zipWithIndex``),
    with no single global window.
    """
    checkpoint_root(spark)
    bars = _clean_bars(spark, tables_dir).select("ticker", "date", "source_file")
    ordered = bars.orderBy("ticker", "date", "source_file").checkpoint(eager=True)
    ordered = ordered.withColumn("_p", F.spark_partition_id()).withColumn("_i", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition index in the bits above 33.
    local = F.col("_i") - F.shiftleft(F.col("_p").cast("long"), 33)
    counts = ordered.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted data: small by construction.
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = ordered.join(F.broadcast(offsets), "_p")
    return out.select("ticker", "date", "source_file", (local + F.col("_off") + 1).cast("bigint").alias("position"))


def parse_bar_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's date text with its parsed UTC timestamp."""
    rows = tables.feed_rows(spark, tables_dir)
    return rows.select("source_file", "line_no", "date_text", parse_date(F.col("date_text")).alias("date"))


def drop_invalid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows kept (date parses) and dropped."""
    return quality.date_parse_counts(parse_bar_time(spark, tables_dir))


def infer_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed object with a header: where its tickers come from."""
    files = tables.feed_files(spark, tables_dir).where(F.col("header").isNotNull())
    return clean.ticker_sources(files).select("file_path", "has_column", "name_ticker", "ticker_source")


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw header name with the canonical column name it binds to."""
    return clean.normalized_header(tables.feed_files(spark, tables_dir))


def tag_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean bar with its raw file (path relative to the raw root)."""
    return _clean_bars(spark, tables_dir).select(
        "ticker", "date", "source_file", F.lit(False).alias("is_history")
    )


def year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC calendar year and month of every clean bar."""
    return _clean_bars(spark, tables_dir).select("ticker", "date", "source_file", "year", "month")


def check_bar_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file and rule, rows that break the feature table's constraints."""
    rows = tables.feed_rows(spark, tables_dir)
    files = tables.feed_files(spark, tables_dir)
    return clean.constraint_violations(rows, files)


def quarantine_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files rejected whole, with the reason."""
    rows = tables.feed_rows(spark, tables_dir)
    files = tables.feed_files(spark, tables_dir)
    return clean.rejected_files(rows, files)


def duplicate_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated within a raw file, with copies and distinct versions."""
    return quality.duplicate_bar_report(clean.keyed_rows(_parsed(spark, tables_dir)))


def cross_file_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of one ticker and time delivered by several files with different closes."""
    return quality.cross_file_conflicts(_clean_bars(spark, tables_dir))


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header layouts of the raw zone and what each lacks."""
    return quality.header_layouts(tables.feed_files(spark, tables_dir))


def bad_date_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date texts that do not parse, with their frequency."""
    return quality.bad_date_values(parse_bar_time(spark, tables_dir))


def ticker_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers spelled several ways that differ only in case or outer white space."""
    return quality.ticker_variants(_clean_bars(spark, tables_dir))


def ticker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: span, size and completeness of its clean series."""
    return reports.ticker_coverage(_clean_bars(spark, tables_dir))


def approx_distinct_tickers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tickers per month, from mergeable sketches."""
    return reports.approx_distinct_tickers(_clean_bars(spark, tables_dir))


def ticker_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days inside each ticker's span on which it has no clean bar."""
    return quality.ticker_gaps(_clean_bars(spark, tables_dir))


def oversized_series(spark: SparkSession, tables_dir: str, block_rows: int = 200) -> DataFrame:
    """Tickers with more bars than a window block may hold, and the blocks they need."""
    return quality.oversized_series(_clean_bars(spark, tables_dir), block_rows)


def recover_dropped_bars(spark: SparkSession, tables_dir: str, date_formats: tuple[str, ...] = ("MM/dd/yyyy",)) -> DataFrame:
    """Bars that load only once further date formats are accepted."""
    return clean.recovered_bars(tables.feed_rows(spark, tables_dir), tables.feed_files(spark, tables_dir), date_formats)


def raw_zone_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw file with its ledger state and what became of its lines."""
    current = ledger.current_entries(tables.file_log(spark, tables_dir), ["file_name"])
    return quality.raw_zone_audit(tables.feed_rows(spark, tables_dir), tables.feed_files(spark, tables_dir), current)
