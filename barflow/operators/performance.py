"""What holding tickers would have meant: falls from the highest close, and a portfolio that follows the trend.

Both read the official daily series (see :mod:`barflow.operators.official`), which has
one row per ticker and trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.official import BENCHMARK, by_day, short_above_long

DEPTH_PCT = -20.0


def price_drawdowns(daily: DataFrame, depth_pct: float = DEPTH_PCT) -> DataFrame:
    """Each fall of ``depth_pct`` percent or deeper below a ticker's highest close so far.

    A fall starts after the row with that close, its peak, and lasts until a row closes at
    or above the peak. Rows without a positive close are left out.
    """
    so_far = by_day().rowsBetween(Window.unboundedPreceding, 0)
    highest = F.max("close").over(by_day().rowsBetween(Window.unboundedPreceding, -1))
    rows = daily.where("close > 0").select("ticker", "trade_date", "close")
    rows = rows.withColumn("below", F.coalesce(F.col("close") < highest, F.lit(False)))
    # Every row that is not below starts a span: itself, as the peak, and the fall after it, if any.
    rows = rows.withColumn("span", F.count_if(~F.col("below")).over(so_far))
    bar = F.struct("close", "trade_date")
    spans = rows.groupBy("ticker", "span").agg(
        F.min(F.when(~F.col("below"), bar)).alias("peak"),
        F.min(F.when(F.col("below"), bar)).alias("trough"),
        F.count_if("below").alias("n_days"),
    )
    next_peak = F.lead("peak").over(Window.partitionBy("ticker").orderBy("span"))
    depth = (F.col("trough.close") - F.col("peak.close")) / F.col("peak.close") * 100
    return spans.select(
        "ticker",
        F.col("peak.trade_date").alias("peak_date"),
        F.col("peak.close").alias("peak_close"),
        F.col("trough.trade_date").alias("trough_date"),
        F.col("trough.close").alias("trough_close"),
        F.round(depth, 6).alias("depth_pct"),
        "n_days",
        next_peak["trade_date"].alias("recovered_date"),
    ).where(F.col("depth_pct") <= depth_pct)


def trend_portfolio(daily: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Daily value of holding only tickers in an uptrend, and of holding them all, from 100 each.

    A ticker is held on a day if the short average was above the long one on its row
    before. Each day's portfolio is spread evenly; there are no costs.
    """
    held = F.coalesce(F.lag(short_above_long()).over(by_day()), F.lit(False))
    rows = daily.where(F.col("ticker") != benchmark).withColumn("held", held)
    days = rows.where("daily_return IS NOT NULL AND close > 0 AND prev_close > 0").groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.avg("daily_return").alias("market_return"),
        F.count_if("held").alias("n_held"),
        F.coalesce(F.avg(F.when(F.col("held"), F.col("daily_return"))), F.lit(0.0)).alias("held_return"),
    )
    # One row per calendar day, so this window over all of them stays small.
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)

    def value(daily_return: str):
        return 100 * F.product(1 + F.col(daily_return) / 100).over(so_far)

    return days.withColumns({"market_value": value("market_return"), "held_value": value("held_return")})
