"""Named queries over the trend features of all clean bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import clean, reports
from barflow.operators.features import add_features
from barflow.plans.common import clean_bars, features
from barflow.sources import tables

KEY = ["ticker", "date", "source_file"]


def trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: previous close, percent return, trend label, 10- and 20-row moving
    averages and 10-row volatility per ticker over all clean bars."""
    return features(spark, tables_dir)


def trend_features_custom(
    spark: SparkSession,
    tables_dir: str,
    a1: int = 5,
    a2: int = 50,
    v: int = 20,
    threshold: float = 0.5,
) -> DataFrame:
    """The flagship features with chosen average lengths, volatility length and threshold."""
    rows = tables.feed_rows(spark, tables_dir)
    files = tables.feed_files(spark, tables_dir)
    out = add_features(
        clean.clean_bars(rows, files),
        ma=(a1, a2),
        vol=v,
        threshold=threshold,
        names=("ma_short", "ma_long", "volatility"),
        sizing=clean.bar_sizing(rows, files),
    )
    return out.select(*KEY, "close", "daily_return", "trend_label", "ma_short", "ma_long", "volatility")


def prev_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features(spark, tables_dir).select(*KEY, "close", "prev_close")


def daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features(spark, tables_dir).select(*KEY, "daily_return")


def trend_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features(spark, tables_dir).select(*KEY, "daily_return", "trend_label")


def moving_average_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features(spark, tables_dir).select(*KEY, "ma10")


def moving_average_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features(spark, tables_dir).select(*KEY, "ma20")


def volatility_10d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features(spark, tables_dir).select(*KEY, "volatility_10d")


FEATURE_VIEW = [*KEY, "close", "prev_close", "daily_return", "trend_label", "ma10", "ma20", "volatility_10d"]


def latest_features_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last feature row of every ticker, for a current-state view."""
    return reports.latest_features(clean_bars(spark, tables_dir)).select(*FEATURE_VIEW)


def _features_with(spark: SparkSession, tables_dir: str, then) -> DataFrame:
    """All feature rows plus the columns ``then`` adds over the feature window."""
    rows = tables.feed_rows(spark, tables_dir)
    files = tables.feed_files(spark, tables_dir)
    # `then` looks one row back, so the window halo carries one more row.
    return add_features(
        clean.clean_bars(rows, files), sizing=clean.bar_sizing(rows, files), then=then, then_lookback=1
    )


def ma_crossover_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars where the 10-row average crosses the 20-row average."""

    def previous_gap(frame: DataFrame, w) -> DataFrame:
        gap = F.col("ma10") - F.col("ma20")
        # Averages of equal closes can differ in their last digits.
        gap = F.when(F.abs(gap) > 1e-12 * F.abs("ma20"), gap).when(gap.isNotNull(), 0.0)
        return frame.withColumn("d", gap).withColumn("prev_d", F.lag(gap).over(w))

    f = _features_with(spark, tables_dir, previous_gap)
    both = F.col("d").isNotNull() & F.col("prev_d").isNotNull()
    signal = (
        F.when(both & (F.col("prev_d") <= 0) & (F.col("d") > 0), F.lit("bullish"))
        .when(both & (F.col("prev_d") >= 0) & (F.col("d") < 0), F.lit("bearish"))
    )
    return f.select(*KEY, "ma10", "ma20", signal.alias("signal")).where(F.col("signal").isNotNull())


def label_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each label follows each other label on consecutive bars."""

    def previous_label(frame: DataFrame, w) -> DataFrame:
        return frame.withColumn("prev_label", F.lag("trend_label").over(w))

    return reports.label_transitions(_features_with(spark, tables_dir, previous_label))


def features_by_date_range(
    spark: SparkSession, tables_dir: str, start: str = "2020-01-01 00:00:00", end: str = "2020-04-01 00:00:00"
) -> DataFrame:
    out = reports.by_date_range(features(spark, tables_dir, until=end), start, end)
    return out.select(*KEY, "close", "daily_return", "trend_label", "ma10", "ma20", "volatility_10d")


def features_by_month(spark: SparkSession, tables_dir: str, year: int = 2021, month: int = 3) -> DataFrame:
    next_month = f"{year + month // 12:04d}-{month % 12 + 1:02d}-01 00:00:00"
    out = reports.by_month(features(spark, tables_dir, until=next_month), year, month)
    return out.select(*KEY, "close", "daily_return", "trend_label", "ma10", "ma20", "volatility_10d")


def features_by_trend(spark: SparkSession, tables_dir: str, label: str = "Downtrend") -> DataFrame:
    return reports.by_trend(features(spark, tables_dir), label).select(*KEY, "close", "daily_return", "trend_label")


def trend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard view: rows and mean return per ticker, month and label."""
    return reports.trend_summary(features(spark, tables_dir))


def monthly_trend_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market breadth per month: bars labelled up, down and neutral."""
    return reports.monthly_trend_mix(features(spark, tables_dir))


def top_movers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five tickers with the largest percent gain on each trading day."""
    return reports.top_movers(features(spark, tables_dir), 5)


def volatility_leaders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the three tickers with the highest mean 10-row volatility."""
    return reports.volatility_leaders(features(spark, tables_dir), 3)


def ticker_return_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: return distribution summary and label counts."""
    return reports.ticker_return_profile(features(spark, tables_dir))


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each ticker's returns."""
    return reports.approx_return_quantiles(features(spark, tables_dir))
