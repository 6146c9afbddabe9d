"""Per-ticker trend features over clean bars.

For each ticker, rows ordered by (date, source_file):

* ``prev_close``     close of the previous row (a NULL close is not skipped)
* ``daily_return``   percent change against ``prev_close``
* ``trend_label``    Uptrend / Downtrend / Neutral around a threshold
* ``ma_short``, ``ma_long``  mean of the non-NULL closes of the last N rows
* ``volatility``     sample standard deviation of the last N returns

Frames count rows, not days, include the current row and are partial at the
start of a series. All functions share one window specification, so Spark plans
one shuffle and one sort for the whole feature set.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from barflow.functions.returns import DEFAULT_THRESHOLD, percent_return, trend_label
from barflow.operators.windows import BLOCK, HALO, blocked_series, series_window
from barflow.schemas import FEATURE_COLUMNS

ORDER = ("date", "source_file")
DEFAULT_MA = (10, 20)
DEFAULT_VOL = 10


def lookback_rows(ma: Sequence[int] = DEFAULT_MA, vol: int = DEFAULT_VOL) -> int:
    """Preceding rows that can affect a row's features: ``max(longest_ma - 1, vol)``."""
    return max(max(ma) - 1, vol, 1)


def add_features(
    df: DataFrame,
    ma: Sequence[int] = DEFAULT_MA,
    vol: int = DEFAULT_VOL,
    threshold: float = DEFAULT_THRESHOLD,
    names: Sequence[str] = ("ma10", "ma20", "volatility_10d"),
    key: str = "ticker",
    order: Sequence[str] = ORDER,
    block_rows: int | None = None,
    sizing: DataFrame | None = None,
    then: Callable[[DataFrame, WindowSpec], DataFrame] | None = None,
    then_lookback: int = 0,
    hot_keys: list | None = None,
) -> DataFrame:
    """``df`` with prev_close, daily_return, trend_label and the rolling columns.

    ``names`` gives the output names of the two averages and the volatility.
    ``df`` must have ``key``, the ``order`` columns and ``close``; rows must be
    unique on (key, *order). Large series are split into blocks with a halo of
    preceding rows (see :mod:`barflow.operators.windows`).

    ``then(frame, w)`` may add columns over the same window spec ``w`` (such as
    the previous row's label); it runs before halo rows are dropped, so it reuses
    the feature pass's exchange and sort. ``then_lookback`` is how many rows back
    it reaches: the halo grows by that much so those rows' features are whole.
    """
    lookback = lookback_rows(ma, vol) + int(then_lookback)
    frame = blocked_series(df, key, list(order), lookback, block_rows, sizing, hot_keys)
    w = series_window(key, list(order))
    frame = over_series(frame, w, ma, vol, threshold, names)
    if then is not None:
        frame = then(frame, w)
    return frame.where(~F.col(HALO)).drop(HALO, BLOCK)


def over_series(
    frame: DataFrame,
    w: WindowSpec,
    ma: Sequence[int] = DEFAULT_MA,
    vol: int = DEFAULT_VOL,
    threshold: float = DEFAULT_THRESHOLD,
    names: Sequence[str] = ("ma10", "ma20", "volatility_10d"),
) -> DataFrame:
    """``frame`` with the feature columns computed over the window ``w``."""
    a1, a2 = (int(x) for x in ma)
    v = int(vol)
    frame = frame.withColumn("prev_close", F.lag("close").over(w))
    ret = percent_return(F.col("close"), F.col("prev_close"))
    frame = frame.withColumns({
        "daily_return": ret,
        "trend_label": trend_label(ret, threshold),
        names[0]: F.avg("close").over(w.rowsBetween(-(a1 - 1), 0)),
        names[1]: F.avg("close").over(w.rowsBetween(-(a2 - 1), 0)),
    })
    return frame.withColumn(names[2], F.stddev_samp("daily_return").over(w.rowsBetween(-(v - 1), 0)))


def trend_features(bars: DataFrame, block_rows: int | None = None) -> DataFrame:
    """The feature table: clean bars plus the six derived columns, default parameters."""
    return add_features(bars, block_rows=block_rows).select(*FEATURE_COLUMNS)


def trend_features_custom(
    bars: DataFrame,
    a1: int,
    a2: int,
    v: int,
    threshold: float,
    block_rows: int | None = None,
) -> DataFrame:
    """Features with chosen average lengths, volatility length and label threshold."""
    out = add_features(
        bars, ma=(a1, a2), vol=v, threshold=threshold, names=("ma_short", "ma_long", "volatility"),
        block_rows=block_rows,
    )
    return out.select(
        "ticker", "date", "source_file", "close", "daily_return", "trend_label", "ma_short", "ma_long", "volatility"
    )
