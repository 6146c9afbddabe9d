"""Writing jobs: results equal the plain queries, reruns change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barflow.operators import ledger
from barflow.plans import jobs
from barflow.plans import expected_sql as R
from barflow.schemas import FEATURE_COLUMNS, PROCESSED_FILES
from barflow.session import new_work_dir
from barflow.sources import store, tables
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir

RUN_TIME = "2026-11-25 00:00:00"


def test_transform_from_empty_then_rerun_is_noop(spark):
    d = tables_dir("sf0.001")
    rows, listing = tables.feed_rows(spark, d), tables.feed_files(spark, d)
    features, led = new_work_dir(spark, "t-features"), new_work_dir(spark, "t-ledger")
    first = jobs.transform_pending(spark, rows, listing, features, led, RUN_TIME).select(*FEATURE_COLUMNS)
    expected = duck(d).execute(R.TREND_FEATURES_SQL).df()
    assert_same_rows(first.toPandas(), expected)
    entries = store.read_table(spark, led, PROCESSED_FILES).count()
    second = jobs.transform_pending(spark, rows, listing, features, led, RUN_TIME).select(*FEATURE_COLUMNS)
    assert_same_rows(second.toPandas(), expected)
    assert store.read_table(spark, led, PROCESSED_FILES).count() == entries


def test_late_files_in_two_runs_converge(spark):
    """Loading old files first and late ones later equals loading everything once."""
    d = tables_dir("sf0.001")
    rows, listing = tables.feed_rows(spark, d), tables.feed_files(spark, d)
    features, led = new_work_dir(spark, "t-features"), new_work_dir(spark, "t-ledger")
    # Every third file arrives late.
    early = listing.where(F.abs(F.hash("file_path")) % 3 != 0)
    jobs.transform_pending(spark, rows, early, features, led, RUN_TIME)
    out = jobs.transform_pending(spark, rows, listing, features, led, "2026-11-26 00:00:00")
    assert_same_rows(out.select(*FEATURE_COLUMNS).toPandas(), duck(d).execute(R.TREND_FEATURES_SQL).df())
    current = ledger.current_entries(store.read_table(spark, led, PROCESSED_FILES), ["file_name"])
    assert ledger.pending_files(listing, current).count() == 0


def test_month_release_twice_releases_nothing(spark):
    d = tables_dir("sf0.001")
    log = new_work_dir(spark, "t-month-log")
    tables.month_log(spark, d).write.parquet(log)
    raw = new_work_dir(spark, "t-raw")
    snap = tables.snapshot_rows(spark, d)
    first = jobs.ingest_months(spark, snap, log, raw, RUN_TIME, k=None)
    assert first.count() > 0
    assert jobs.ingest_months(spark, snap, log, raw, RUN_TIME, k=None).count() == 0


def test_incremental_differs_only_where_history_follows_new_rows(spark):
    """The incremental path disagrees with a full recompute only for tickers
    that have stored history after their first new bar (late or corrected files)."""
    from barflow.plans import incremental
    from barflow.plans.common import incremental_run

    d = tables_dir("sf0.01")
    diff = incremental.verify_incremental_equals_full(spark, d)
    run = incremental_run(spark, d)
    firsts = run.new.groupBy("ticker").agg(F.min(F.struct("date", "source_file")).alias("_f"))
    late = (
        run.history.join(firsts, "ticker")
        .where(F.struct("date", "source_file") > F.col("_f"))
        .select("ticker")
        .distinct()
    )
    assert diff.count() > 0
    assert diff.select("ticker").distinct().join(late, "ticker", "left_anti").count() == 0
    assert set(r.which for r in diff.select("which").distinct().collect()) <= {"differs", "incremental_only", "full_only"}
