"""Named queries of an incremental run: pending files, history, warm-up, replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import incremental as inc
from barflow.operators import ledger, quality
from barflow.operators.features import add_features, lookback_rows
from barflow.plans.common import incremental_run
from barflow.schemas import FEATURE_COLUMNS
from barflow.sources import tables

FEATURE_KEYS = ["ticker", "date", "source_file"]


def ledger_scan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current entry of each file in the append-only file ledger."""
    return ledger.current_entries(tables.file_log(spark, tables_dir), ["file_name"])


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed raw files that are new or changed since the ledger recorded them."""
    current = ledger.current_entries(tables.file_log(spark, tables_dir), ["file_name"])
    return ledger.pending_files(tables.feed_files(spark, tables_dir), current).select("file_path", "etag", "status")


def stale_ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ledger entries whose file is no longer in the raw zone."""
    current = ledger.current_entries(tables.file_log(spark, tables_dir), ["file_name"])
    return ledger.stale_entries(current, tables.feed_files(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending files for a month older than months already loaded."""
    listing = tables.feed_files(spark, tables_dir)
    current = ledger.current_entries(tables.file_log(spark, tables_dir), ["file_name"])
    pending = ledger.pending_files(listing, current)
    return quality.late_arrivals(pending, listing, current)


def distinct_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tickers in the new data of a run, with their bar counts."""
    return inc.distinct_tickers(incremental_run(spark, tables_dir).new)


def history_for_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history restricted to the tickers of the new data."""
    run = incremental_run(spark, tables_dir)
    return inc.history_for_tickers(run.history, run.new)


def lookback_tail(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per new ticker, its latest ``n`` history bars strictly before its first new bar."""
    run = incremental_run(spark, tables_dir)
    return inc.lookback_tail(run.history, run.new, n)


def history_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per new ticker: warm or cold start, and how much history it gets."""
    run = incremental_run(spark, tables_dir)
    return inc.history_depth(run.new, inc.lookback_tail(run.history, run.new, 20))


def union_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History tail rows stacked with the new bars, matched by name and flagged."""
    run = incremental_run(spark, tables_dir)
    u = inc.union_history(inc.lookback_tail(run.history, run.new, 20), run.new)
    return u.select("ticker", "date", "source_file", "open", "close", "volume", "is_history")


def drop_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features over history plus new rows, with the history rows removed."""
    run = incremental_run(spark, tables_dir)
    tail = inc.lookback_tail(run.history, run.new, lookback_rows())
    featured = inc.features_over_union(inc.union_history(tail, run.new), sizing=run.new_sizing)
    return inc.drop_history(featured).select(
        *FEATURE_KEYS, "prev_close", "daily_return", "trend_label", "ma10", "ma20", "volatility_10d"
    )


def incremental_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the bars of pending files, warmed with stored history."""
    run = incremental_run(spark, tables_dir)
    return inc.incremental_features(run.history, run.new, sizing=run.new_sizing)


def verify_incremental_equals_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where the incremental path and a full recompute disagree."""
    run = incremental_run(spark, tables_dir)
    incr = inc.incremental_features(run.history, run.new, sizing=run.new_sizing)
    keys = run.new.select(*FEATURE_KEYS)
    full = add_features(run.bars, sizing=run.sizing).join(keys, FEATURE_KEYS, "left_semi")
    return inc.compare_features(incr, full)


def replay_changed_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows that can change after corrected or late files: each affected
    ticker from its earliest changed bar onward."""
    run = incremental_run(spark, tables_dir)
    return inc.replay_features(run.bars, run.new, sizing=run.sizing).select(*FEATURE_COLUMNS)
