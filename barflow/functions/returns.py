"""Scalar price functions: percent return and trend label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trend label texts, exactly as stored in the feature table.
UPTREND, DOWNTREND, NEUTRAL = "Uptrend", "Downtrend", "Neutral"
# Default label threshold, in percent.
DEFAULT_THRESHOLD = 0.1


def clean_price(c: Column) -> Column:
    """NaN becomes NULL; NaN would otherwise sort above every number."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def percent_return(close: Column, prev_close: Column) -> Column:
    """``(close - prev_close) / prev_close * 100``; NULL on NULL input or a zero divisor.

    The operation order is fixed so labels at the threshold are reproducible.
    """
    return F.try_divide(close - prev_close, prev_close) * F.lit(100.0)


def trend_label(ret: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Uptrend above ``threshold``, Downtrend below ``-threshold``, Neutral otherwise (NULL too)."""
    t = float(threshold)
    return (
        F.when(ret > F.lit(t), F.lit(UPTREND))
        .when(ret < F.lit(-t), F.lit(DOWNTREND))
        .otherwise(F.lit(NEUTRAL))
    )
