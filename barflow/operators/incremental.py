"""Incremental feature runs that give the same values as a full recompute.

New bars (from pending files) are warmed with each ticker's stored history that
sorts strictly before its first new bar. Only the last ``lookback`` history rows
can affect a value (19 with the default windows), so history is cut to a
per-ticker tail with a ranked filter, which Spark executes as a partial top-k
before the shuffle.

When every new bar follows its ticker's history, the incremental result equals
the full recompute on the new bars. Late or corrected files break that law;
:func:`replay_features` then recomputes each affected ticker from its earliest
changed bar onward, which is what a feature table needs to converge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.features import ORDER, add_features, lookback_rows
from barflow.operators.joins import join_summary
from barflow.schemas import FEATURE_COLUMNS

HISTORY_COLUMNS = ["ticker", "date", "source_file", "close"]


def _key_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in ORDER])


def distinct_tickers(new_bars: DataFrame) -> DataFrame:
    """Distinct tickers of the new bars with their row counts (exact spelling)."""
    return new_bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"))


def first_new_rows(new_bars: DataFrame) -> DataFrame:
    """Per ticker, the (date, source_file) of its earliest new bar."""
    return new_bars.groupBy("ticker").agg(F.min(_key_struct()).alias("_first"))


def history_for_tickers(history: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Stored history (narrow form) of the tickers that occur in the new bars."""
    tickers = distinct_tickers(new_bars).select("ticker")
    return join_summary(history, tickers, "ticker", "left_semi").select(*HISTORY_COLUMNS)


def lookback_tail(history: DataFrame, new_bars: DataFrame, n: int = 20) -> DataFrame:
    """Per ticker of the new bars, its ``n`` latest history bars strictly before its
    first new bar, ranked 1 (latest) to ``n``. No calendar bound."""
    firsts = first_new_rows(new_bars)
    before = join_summary(history.select(*HISTORY_COLUMNS), firsts, "ticker").where(
        _key_struct() < F.col("_first")
    )
    latest = Window.partitionBy("ticker").orderBy(F.col("date").desc(), F.col("source_file").desc())
    ranked = before.withColumn("rank", F.row_number().over(latest).cast("int"))
    return ranked.where(F.col("rank") <= n).select(*HISTORY_COLUMNS, "rank")


def history_depth(new_bars: DataFrame, tail: DataFrame) -> DataFrame:
    """Per ticker of the new bars: how many history rows warm it, warm or cold."""
    depth = tail.groupBy("ticker").agg(F.count(F.lit(1)).cast("int").alias("n_history"))
    out = distinct_tickers(new_bars).select("ticker").join(depth, "ticker", "left")
    n = F.coalesce(F.col("n_history"), F.lit(0)).cast("int")
    return out.select(
        "ticker", n.alias("n_history"), F.when(n > 0, F.lit("warm")).otherwise(F.lit("cold")).alias("start")
    )


def union_history(tail: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Bag union of narrow history rows and wide new rows, matched by column name.

    History rows carry ``is_history`` true and NULL for the columns they lack;
    their original ``source_file`` is kept in ``_history_file`` so that the
    series order stays total.
    """
    hist = tail.select(
        "ticker", "date", "close", F.col("source_file").alias("_history_file"), F.lit(True).alias("is_history")
    )
    new = new_bars.withColumn("is_history", F.lit(False)).withColumn("_history_file", F.lit(None).cast("string"))
    return hist.unionByName(new, allowMissingColumns=True)


def series_order_file() -> Column:
    """The file used to order a unioned series: the history file or the own file."""
    return F.coalesce(F.col("source_file"), F.col("_history_file"))


def features_over_union(
    unioned: DataFrame, block_rows: int | None = None, sizing: DataFrame | None = None
) -> DataFrame:
    """Features per ticker over a union of history and new rows, all rows kept.

    ``sizing`` may give per-ticker counts of the new rows (the history part adds
    at most ``lookback`` rows per ticker, which does not matter for balance).
    """
    framed = unioned.withColumn("_order_file", series_order_file())
    out = add_features(framed, order=("date", "_order_file"), block_rows=block_rows, sizing=sizing)
    return out.drop("_order_file")


def drop_history(featured: DataFrame) -> DataFrame:
    return featured.where(~F.col("is_history"))


def incremental_features(
    history: DataFrame, new_bars: DataFrame, block_rows: int | None = None, sizing: DataFrame | None = None
) -> DataFrame:
    """Features of the new bars only, warmed with their tickers' stored history."""
    tail = lookback_tail(history, new_bars, lookback_rows())
    featured = features_over_union(union_history(tail, new_bars), block_rows, sizing)
    return drop_history(featured).select(*FEATURE_COLUMNS)


def replay_features(
    bars: DataFrame, changed: DataFrame, block_rows: int | None = None, sizing: DataFrame | None = None
) -> DataFrame:
    """Feature rows that can change after ``changed`` bars arrived: for each ticker
    with changed bars, every bar at or after its earliest changed one, computed
    over all ``bars`` (which include the changed ones).

    Only those rows plus a tail of ``lookback`` earlier rows per ticker enter the
    windows; rows of unaffected tickers are filtered out by the join.
    """
    firsts = first_new_rows(changed)
    own = join_summary(bars, firsts, "ticker")
    after = own.where(_key_struct() >= F.col("_first")).drop("_first").withColumn("_context", F.lit(False))
    n = lookback_rows()
    latest = Window.partitionBy("ticker").orderBy(F.col("date").desc(), F.col("source_file").desc())
    before = (
        own.where(_key_struct() < F.col("_first"))
        .drop("_first")
        .withColumn("_r", F.row_number().over(latest))
        .where(F.col("_r") <= n)
        .drop("_r")
        .withColumn("_context", F.lit(True))
    )
    featured = add_features(after.unionByName(before), block_rows=block_rows, sizing=sizing)
    return featured.where(~F.col("_context")).select(*FEATURE_COLUMNS)


FEATURE_VALUE_COLUMNS = ["prev_close", "daily_return", "trend_label", "ma10", "ma20", "volatility_10d"]


def _differs(a: Column, b: Column, numeric: bool, rel: float) -> Column:
    if not numeric:
        return ~a.eqNullSafe(b)
    both = a.isNotNull() & b.isNotNull()
    far = F.abs(a - b) > F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return F.when(both, far).otherwise(a.isNull() != b.isNull())


def compare_features(
    left: DataFrame,
    right: DataFrame,
    names: Sequence[str] = ("incremental_only", "full_only", "differs"),
    rel: float = 1e-9,
) -> DataFrame:
    """Rows of two feature frames that disagree, keyed by (ticker, date, source_file).

    ``which`` names the side of a one-sided row or ``differs``; ``column`` is the
    first differing feature column, NULL for one-sided rows.
    """
    keys = ["ticker", "date", "source_file"]
    lcols = [F.col(c).alias(f"l_{c}") for c in FEATURE_VALUE_COLUMNS]
    rcols = [F.col(c).alias(f"r_{c}") for c in FEATURE_VALUE_COLUMNS]
    l = left.select(*keys, *lcols, F.lit(True).alias("_l"))
    r = right.select(*keys, *rcols, F.lit(True).alias("_r"))
    j = l.join(r, keys, "full")
    first_diff = F.lit(None).cast("string")
    for c in reversed(FEATURE_VALUE_COLUMNS):
        d = _differs(F.col(f"l_{c}"), F.col(f"r_{c}"), c != "trend_label", rel)
        first_diff = F.when(d, F.lit(c)).otherwise(first_diff)
    which = (
        F.when(F.col("_r").isNull(), F.lit(names[0]))
        .when(F.col("_l").isNull(), F.lit(names[1]))
        .when(first_diff.isNotNull(), F.lit(names[2]))
    )
    column = F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), first_diff)
    return j.select(*keys, which.alias("which"), column.alias("column")).where(F.col("which").isNotNull())
