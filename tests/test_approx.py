"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from barflow.plans import bars, features
from barflow.plans import expected_sql as R
from tests.conftest import duck, tables_dir


def test_return_quantiles_rank_within_one_percent(spark):
    d = tables_dir("sf0.01")
    got = features.approx_return_quantiles(spark, d).toPandas().set_index("ticker")
    con = duck(d)
    returns = con.execute(
        f"WITH {R.FEATURES_CTES} SELECT ticker, daily_return FROM features WHERE daily_return IS NOT NULL"
    ).df()
    for ticker, grp in returns.groupby("ticker"):
        values = sorted(grp["daily_return"])
        n = len(values)
        row = got.loc[ticker]
        assert row.n_returns == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            target = math.ceil(q * n)
            v = row[col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - tol <= target <= hi + tol, (ticker, col, target, lo, hi)
        assert row.p05 <= row.p50 <= row.p95


def test_distinct_tickers_within_five_percent(spark):
    d = tables_dir("sf0.01")
    got = bars.approx_distinct_tickers_by_month(spark, d).toPandas().set_index(["year", "month"])
    exact = duck(d).execute(R.APPROX_DISTINCT_TICKERS_BY_MONTH_SQL).df().set_index(["year", "month"])
    for key, row in exact.iterrows():
        est = got.loc[key, "n_tickers_est"]
        if row.n_tickers_est <= 100:
            assert est == row.n_tickers_est
        else:
            assert abs(est - row.n_tickers_est) <= 0.05 * row.n_tickers_est
