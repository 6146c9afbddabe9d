"""Physical plans: partial top-k, partition pruning, no Python evaluation."""

from __future__ import annotations

import pytest
from barflow.plans import bars, features, incremental, months
from tests.conftest import tables_dir

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_tail_is_a_partial_top_k(spark):
    plan = plan_text(incremental.lookback_tail(spark, tables_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2  # partial before the shuffle, final after


@pytest.mark.parametrize("fn", [incremental.incremental_features, incremental.replay_changed_months])
def test_history_is_cut_to_a_tail_before_the_shuffle(spark, fn):
    plan = plan_text(fn(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("fn", [
    bars.clean_bars, bars.dedupe_bars, bars.check_bar_constraints, features.trend_features,
    features.trend_features_custom, features.ma_crossover_signals, features.top_movers_by_day,
    incremental.incremental_features, incremental.verify_incremental_equals_full,
    incremental.replay_changed_months, months.month_checksum, months.upsert_file_ledger,
])
def test_no_python_in_plans(spark, fn):
    plan = plan_text(fn(spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_deduplication_and_windows_share_one_exchange(spark):
    """The file attributes are broadcast, so the exchange by ticker is the only shuffle."""
    found = features.trend_features(spark, tables_dir("sf0.001"))
    assert plan_text(found).count("Exchange hashpartitioning(ticker") == plan_text(found).count("Exchange hashpartitioning") == 1


def test_rows_are_dealt_out_before_they_are_sorted(spark):
    """A task that reads raw rows never sorts them, however many it reads."""
    found = plan_text(bars.clean_bars(spark, tables_dir("sf0.001")))
    below = found[found.index("Exchange hashpartitioning(date"):]
    assert "SortAggregate" in found and "SortAggregate" not in below and "Sort [" not in below
