"""Shared inputs of the named queries: clean bars, features, pending files.

Every named query takes ``(spark, tables_dir)``: the folder holding the
pipeline's Parquet tables (see :mod:`barflow.sources.tables`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import clean, ledger
from barflow.operators.features import add_features
from barflow.operators.snapshot import parse_snapshot
from barflow.operators.windows import oversized_keys
from barflow.plans.jobs import utc_literal
from barflow.schemas import FEATURE_COLUMNS
from barflow.sources import tables


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tables.feed_rows(spark, tables_dir)
    files = tables.feed_files(spark, tables_dir)
    return clean.clean_bars(rows, files)


def features(spark: SparkSession, tables_dir: str, until: str | None = None) -> DataFrame:
    """The feature table over all accepted files (full recompute), or its rows before
    the UTC time ``until``: features look back only, so later bars are not read into
    the window."""
    rows = tables.feed_rows(spark, tables_dir)
    files = tables.feed_files(spark, tables_dir)
    hot_keys = oversized_keys(clean.bar_sizing(rows, files), "ticker")
    bars = clean.clean_bars(rows, files, by_ticker=not hot_keys)
    if until is not None:
        bars = bars.where(F.col("date") < utc_literal(until))
    return add_features(bars, hot_keys=hot_keys).select(*FEATURE_COLUMNS)


def parsed_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-history source rows with UTC dates, bad dates dropped, NaN prices NULL."""
    return parse_snapshot(tables.snapshot_rows(spark, tables_dir))


@dataclass
class Run:
    """The bars of one incremental run: new ones from pending files, and history."""

    bars: DataFrame
    new: DataFrame
    history: DataFrame
    listing: DataFrame
    sizing: DataFrame
    new_sizing: DataFrame


def incremental_run(spark: SparkSession, tables_dir: str) -> Run:
    rows = tables.feed_rows(spark, tables_dir)
    listing = tables.feed_files(spark, tables_dir)
    current = ledger.current_entries(tables.file_log(spark, tables_dir), ["file_name"])
    flagged = ledger.with_pending_flag(listing, current)
    bars = clean.clean_bars(rows, flagged, carry=["pending"])
    new = bars.where(F.col("pending")).drop("pending")
    history = bars.where(~F.col("pending")).drop("pending")
    raw = clean.parsed_rows(rows, flagged, carry=["pending"])
    accepted = raw.where(F.col("ticker").isNotNull() & ~F.col("_rejected"))
    return Run(
        bars=bars.drop("pending"),
        new=new,
        history=history,
        listing=flagged,
        sizing=accepted.select("ticker"),
        new_sizing=accepted.where(F.col("pending")).select("ticker"),
    )
