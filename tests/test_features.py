"""Feature values on hand-built series: golden rows, thresholds, skewed series."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barflow.operators.features import add_features, trend_features_custom
from barflow.operators.windows import blocked_series
from barflow.schemas import FEATURE_COLUMNS

SCHEMA = "ticker string, date timestamp, source_file string, close double"


def _bars(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    for c in ["open", "high", "low"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    return (
        df.withColumn("volume", F.lit(None).cast("bigint"))
        .withColumn("name", F.lit(None).cast("string"))
        .withColumn("year", F.year("date"))
        .withColumn("month", F.month("date"))
    )


def _day(i):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=i)


def test_golden_rows(spark):
    closes = [100.0, 102.0, 102.0, 51.0, None, 0.0, 10.0, 11.0]
    rows = [("AAA", _day(i), "f.csv", c) for i, c in enumerate(closes)]
    out = add_features(_bars(spark, rows)).orderBy("date").collect()
    expected = [
        (None, None, "Neutral", 100.0, None),
        (100.0, 2.0, "Uptrend", 101.0, None),
        (102.0, 0.0, "Neutral", 101.333333, 1.414214),
        (102.0, -50.0, "Downtrend", 88.75, 29.461840),
        (51.0, None, "Neutral", 88.75, 29.461840),
        (None, None, "Neutral", 71.0, 29.461840),
        (0.0, None, "Neutral", 60.833333, 29.461840),
        (10.0, 10.0, "Uptrend", 53.714286, 27.343494),
    ]
    for r, (prev, ret, label, ma10, vol) in zip(out, expected):
        assert r.prev_close == prev
        assert (r.daily_return is None and ret is None) or r.daily_return == pytest.approx(ret, abs=1e-6)
        assert r.trend_label == label
        assert r.ma10 == pytest.approx(ma10, abs=1e-6)
        assert r.ma20 == pytest.approx(ma10, abs=1e-6)
        assert (r.volatility_10d is None and vol is None) or r.volatility_10d == pytest.approx(vol, abs=1e-6)


def test_threshold_is_strict(spark):
    rows = [("U", _day(0), "f", 1000.0), ("U", _day(1), "f", 1001.0),
            ("D", _day(0), "f", 1000.0), ("D", _day(1), "f", 999.0)]
    out = {(r.ticker, r.daily_return, r.trend_label) for r in add_features(_bars(spark, rows)).collect()
           if r.daily_return is not None}
    assert out == {("U", 0.1, "Neutral"), ("D", -0.1, "Neutral")}


def test_same_date_rows_ordered_by_file(spark):
    rows = [("Q", _day(0), "b.csv", 2.0), ("Q", _day(0), "a.csv", 1.0), ("Q", _day(1), "a.csv", 3.0)]
    out = add_features(_bars(spark, rows)).orderBy("date", "source_file").collect()
    assert [r.prev_close for r in out] == [None, 1.0, 2.0]


def _series(n_hot=700, n_cold=60):
    """A hot ticker delivered by several files per day, and a small one."""
    rows = []
    for i in range(n_hot):
        day = _day(i // 3)
        close = None if i % 97 == 5 else 100.0 + math.sin(i) * 5
        rows.append(("HOT", day, f"f{i % 3}.csv", close))
    for i in range(n_cold):
        rows.append(("cold", _day(i * 2), "c.csv", 50.0 + (i % 7)))
    return rows


@pytest.mark.parametrize("block_rows", [7, 25, 100])
def test_blocked_windows_equal_plain(spark, block_rows):
    bars = _bars(spark, _series())
    plain = add_features(bars, block_rows=10**9).select(*FEATURE_COLUMNS)
    blocked = add_features(bars, block_rows=block_rows).select(*FEATURE_COLUMNS)
    assert blocked.count() == plain.count()
    assert blocked.exceptAll(plain).count() == 0
    assert plain.exceptAll(blocked).count() == 0


def test_blocks_are_even_where_dates_are_crowded(spark):
    """One bar a year for a century, then one a minute: no block exceeds twice its limit."""
    old = spark.range(100).selectExpr("timestamp_seconds(-3000000000 + id * 31536000) AS date")
    new = spark.range(2000).selectExpr("timestamp_seconds(1700000000 + id * 60) AS date")
    bars = old.union(new).selectExpr("'HOT' AS ticker", "date", "'a.csv' AS source_file").union(
        spark.sql("SELECT 'COLD', timestamp_seconds(0), 'a.csv'"))
    blocks = blocked_series(bars, "ticker", ["date", "source_file"], 5, block_rows=100).where("NOT _halo")
    sizes = {(r.ticker, r._block): r["count"] for r in blocks.groupBy("ticker", "_block").count().collect()}
    assert sum(sizes.values()) == 2101 and max(sizes.values()) <= 200 and len(sizes) <= 23
    assert sizes["COLD", 0] == 1


def test_custom_parameters_default_equal_flagship(spark):
    bars = _bars(spark, _series(200, 40))
    flagship = add_features(bars).select(
        "ticker", "date", "source_file", "close", "daily_return", "trend_label",
        F.col("ma10").alias("ma_short"), F.col("ma20").alias("ma_long"), F.col("volatility_10d").alias("volatility"))
    custom = trend_features_custom(bars, 10, 20, 10, 0.1)
    assert custom.exceptAll(flagship).count() == 0 and flagship.exceptAll(custom).count() == 0


def test_single_window_exchange(spark):
    bars = _bars(spark, _series(50, 10))
    plan = add_features(bars, block_rows=10**9)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_approx_distinct_is_exact_for_small_months(spark):
    from barflow.operators.reports import approx_distinct_tickers

    rows = []
    for month, n in enumerate([1, 7, 50, 100, 250], start=1):
        for i in range(n):
            rows.append((f"T{i:04d}x{month}", 2020, month))
    bars = spark.createDataFrame(rows, "ticker string, year int, month int")
    got = {r.month: r.n_tickers_est for r in approx_distinct_tickers(bars).collect()}
    assert got == {1: 1.0, 2: 7.0, 3: 50.0, 4: 100.0, 5: 250.0}


@pytest.mark.parametrize("query", ["trend_features", "ma_crossover_signals", "label_transition_counts"])
def test_blocked_queries_equal_plain_on_tables(spark, query):
    """With a small block size the largest tickers of the test tables are split."""
    from barflow.operators.windows import BLOCK_ROWS_CONF
    from barflow.plans import features as plans
    from tests.conftest import tables_dir

    d = tables_dir("sf0.01")
    fn = getattr(plans, query)
    plain_rows = fn(spark, d).collect()
    spark.conf.set(BLOCK_ROWS_CONF, "500")
    try:
        blocked_rows = fn(spark, d).collect()
    finally:
        spark.conf.unset(BLOCK_ROWS_CONF)
    assert len(blocked_rows) == len(plain_rows)
    assert set(map(tuple, blocked_rows)) == set(map(tuple, plain_rows))


def test_no_block_of_a_long_series_is_large_by_default(spark):
    series = spark.range(1_200_000).select(F.lit("A").alias("ticker"), F.timestamp_seconds("id").alias("date"))
    sizes = blocked_series(series, "ticker", ["date"], 20).groupBy("_block").count().collect()
    assert len(sizes) == 3 and max(r["count"] for r in sizes) <= 500_020
