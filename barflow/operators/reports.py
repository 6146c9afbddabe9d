"""Reads over the feature table: filters, dashboards and per-ticker profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.returns import DOWNTREND, NEUTRAL, UPTREND
from barflow.functions.timeparse import utc_month, utc_year
from barflow.operators.features import ORDER, lookback_rows, over_series


def by_date_range(features: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with ``start <= date < end`` (UTC text bounds). Year/month bounds are
    added so a table partitioned by (year, month) prunes partitions."""
    lo = F.to_utc_timestamp(F.lit(start).cast("timestamp_ntz").cast("timestamp"), F.current_timezone())
    hi = F.to_utc_timestamp(F.lit(end).cast("timestamp_ntz").cast("timestamp"), F.current_timezone())
    lo_ix = utc_year(lo) * 12 + utc_month(lo)
    hi_ix = utc_year(hi) * 12 + utc_month(hi)
    ix = F.col("year") * 12 + F.col("month")
    return features.where((ix >= lo_ix) & (ix <= hi_ix) & (F.col("date") >= lo) & (F.col("date") < hi))


def by_month(features: DataFrame, year: int, month: int) -> DataFrame:
    return features.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))


def by_trend(features: DataFrame, label: str) -> DataFrame:
    return features.where(F.col("trend_label") == F.lit(label))


def trend_summary(features: DataFrame) -> DataFrame:
    """Row count and mean return per (ticker, year, month, trend_label)."""
    return features.groupBy("ticker", "year", "month", "trend_label").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("daily_return").alias("avg_return")
    )


def _label_counts():
    return [
        F.count_if(F.col("trend_label") == F.lit(UPTREND)).alias("n_up"),
        F.count_if(F.col("trend_label") == F.lit(DOWNTREND)).alias("n_down"),
        F.count_if(F.col("trend_label") == F.lit(NEUTRAL)).alias("n_neutral"),
    ]


def monthly_trend_mix(features: DataFrame) -> DataFrame:
    out = features.groupBy("year", "month").agg(*_label_counts())
    total = F.col("n_up") + F.col("n_down") + F.col("n_neutral")
    return out.withColumn("up_share", F.col("n_up") / total)


def ticker_coverage(bars: DataFrame) -> DataFrame:
    """Span, size and completeness of each ticker's clean series."""
    return bars.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
        F.count_distinct("date").alias("n_dates"),
        F.count_distinct("source_file").alias("n_files"),
        F.count_if(F.col("close").isNull() | F.isnan(F.col("close"))).alias("n_null_close"),
    )


def ticker_return_profile(features: DataFrame) -> DataFrame:
    return features.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.avg("daily_return").alias("mean_return"),
        F.stddev_samp("daily_return").alias("std_return"),
        *_label_counts(),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )


def latest_features(bars: DataFrame) -> DataFrame:
    """The last feature row of every ticker.

    Only the bars it depends on enter the feature window: a ranked filter, which
    Spark applies in part before the shuffle, keeps each ticker's latest few.
    """
    newest = Window.partitionBy("ticker").orderBy(*[F.col(c).desc() for c in ORDER])
    recent = bars.withColumn("_age", F.row_number().over(newest)).where(F.col("_age") <= lookback_rows() + 1)
    return over_series(recent, Window.partitionBy("ticker").orderBy(*ORDER)).where(F.col("_age") == 1).drop("_age")


def label_transitions(labels: DataFrame) -> DataFrame:
    """Counts of (previous label, label) pairs per ticker, from rows that carry
    ``prev_label`` (the previous row's label, NULL on a ticker's first row)."""
    return (
        labels.where(F.col("prev_label").isNotNull())
        .groupBy("ticker", F.col("prev_label").alias("from_label"), F.col("trend_label").alias("to_label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_movers(features: DataFrame, k: int = 5) -> DataFrame:
    """Per date, the ``k`` tickers with the largest return (ties by ticker)."""
    per = (
        features.where(F.col("daily_return").isNotNull())
        .groupBy("date", "ticker")
        .agg(F.max("daily_return").alias("daily_return"))
    )
    w = Window.partitionBy("date").orderBy(F.col("daily_return").desc(), F.col("ticker").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("date", "rank", "ticker", "daily_return")


def volatility_leaders(features: DataFrame, k: int = 3) -> DataFrame:
    per = (
        features.where(F.col("volatility_10d").isNotNull())
        .groupBy("year", "month", "ticker")
        .agg(F.avg("volatility_10d").alias("mean_vol"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("mean_vol").desc(), F.col("ticker").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("year", "month", "rank", "ticker", "mean_vol")


def approx_distinct_tickers(bars: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct tickers per month from mergeable HLL sketches.

    The DataSketches HLL keeps exact hash coupons while a set is small, so months
    with a few hundred tickers are counted exactly; larger months are estimated
    within about 1.04 / sqrt(2**lg_config_k) (0.4 % at 16). Sketches are merged
    map-side, never gathering a month's tickers in one place.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg("ticker", lg_config_k))
    return bars.groupBy("year", "month").agg(est.cast("double").alias("n_tickers_est"))


def approx_return_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each ticker's returns.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so no ticker's returns are ever gathered in one place.
    """
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    out = (
        features.where(F.col("daily_return").isNotNull())
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
    )
    return out.select(
        "ticker", "n_returns", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")
    )
