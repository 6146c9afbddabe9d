"""The full-history source: backfill, corrections after release, and the warehouse merge."""

from __future__ import annotations

import pytest
from barflow.plans import jobs
from barflow.session import new_work_dir

SNAPSHOT = ("date_text string, open double, high double, low double, close double, "
            "volume bigint, ticker string, name string")
DAYS = ["2024-01-30", "2024-01-31", "2024-02-01", "2024-04-02", "2024-04-03", "n/a"]


def source(spark, closes: dict[str, float] | None = None):
    """Made-up bars of two tickers over three months, one row repeated and one without a ticker."""
    rows = [(d, 1.0, 2.0, 0.5, (closes or {}).get(d, 10.0 + i), i, t, None)
            for i, d in enumerate(DAYS) for t in ("AA", "BB, Inc")]
    return spark.createDataFrame([*rows, rows[0], ("2024-02-02", *rows[0][1:6], None, None)], SNAPSHOT)


def test_backfill_of_an_empty_source(spark):
    root = new_work_dir(spark, "t-backfill")
    assert jobs.backfill_history(spark, spark.createDataFrame([], SNAPSHOT), root, f"{root}/zone", "2026-01-01").count() == 0
