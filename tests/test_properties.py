"""Properties over generated series: replay and incremental runs equal a full recompute."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barflow.operators.features import add_features
from barflow.operators.incremental import incremental_features, replay_features
from barflow.schemas import FEATURE_COLUMNS

SCHEMA = ("date timestamp, open double, high double, low double, close double, volume bigint, "
          "ticker string, name string, year int, month int, source_file string")

closes = st.one_of(st.none(), st.just(0.0), st.floats(min_value=1, max_value=200, allow_nan=False))
bar = st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 60), st.sampled_from(["f1", "f2", "f3"]), closes)


def _frame(spark, bars):
    rows, seen = [], set()
    for ticker, day, f, close in bars:
        if (ticker, day, f) in seen:
            continue
        seen.add((ticker, day, f))
        d = dt.datetime(2020, 1, 1) + dt.timedelta(days=day)
        rows.append((d, None, None, None, close, 1, ticker, None, d.year, d.month, f))
    return spark.createDataFrame(rows, SCHEMA)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# Each example runs Spark jobs, so examples are few and failures are not shrunk.
@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(bars=st.lists(bar, min_size=5, max_size=60), changed_file=st.sampled_from(["f1", "f2", "f3"]))
def test_replay_equals_full_from_earliest_change(spark, bars, changed_file):
    df = _frame(spark, bars)
    full = add_features(df).select(*FEATURE_COLUMNS)
    changed = df.where(F.col("source_file") == changed_file)
    replay = replay_features(df, changed, block_rows=7).select(*FEATURE_COLUMNS)
    firsts = changed.groupBy("ticker").agg(F.min(F.struct("date", "source_file")).alias("_f"))
    expected = full.join(firsts, "ticker").where(F.struct("date", "source_file") >= F.col("_f")).drop("_f")
    assert _same(replay, expected.select(*FEATURE_COLUMNS))


# Each example runs Spark jobs, so examples are few and failures are not shrunk.
@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(bars=st.lists(bar, min_size=5, max_size=60), cut=st.integers(0, 60))
def test_incremental_equals_full_when_new_rows_follow_history(spark, bars, cut):
    df = _frame(spark, bars)
    full = add_features(df).select(*FEATURE_COLUMNS)
    boundary = F.lit(dt.datetime(2020, 1, 1) + dt.timedelta(days=cut))
    history, new = df.where(F.col("date") < boundary), df.where(F.col("date") >= boundary)
    incr = incremental_features(history, new, block_rows=5).select(*FEATURE_COLUMNS)
    keys = ["ticker", "date", "source_file"]
    expected = full.join(new.select(*keys), keys, "left_semi").select(*FEATURE_COLUMNS)
    assert _same(incr, expected)
