"""Row-count windows per series that stay balanced when one series is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` puts a whole series into one
task. That is right for ordinary tickers (a few thousand bars each), but a
benchmark index delivered by every batch file can hold a large share of all
rows. :func:`blocked_series` therefore splits every series that is larger than
``block_rows`` into time blocks and gives each block a *halo*: the ``lookback``
rows of the same series that immediately precede the block. A frame of at most
``lookback`` preceding rows then sees exactly the rows it would see over the
whole series, so values computed per (key, block) equal those of the plain
window. A block holds at most ``block_rows`` rows, those of one more point in time and the halo.

How the pieces scale:

* blocks are cut by row counts per series and point in time, combined map-side;
* the list of oversized series has at most ``rows / block_rows`` entries; it is
  collected (that is its size bound) and broadcast, and when it is empty the
  plan is a plain window with no extra branch;
* block tails keep ``lookback`` rows per block through a ranked filter that
  Spark runs as a partial per-partition limit before the shuffle;
* halo membership comes from one window over the tails of each oversized
  series (``lookback`` rows per block), without a join.

Series below the threshold get block 0 and no halo, so the common case is a
single window exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows per task above which a single series is split into blocks.
DEFAULT_BLOCK_ROWS = 500_000
BLOCK_ROWS_CONF = "barflow.window.blockRows"

# Oversized series listed as literals (pushed to the scan) up to this many keys;
# beyond it they are matched through a broadcast semi-join.
MAX_LITERAL_KEYS = 1000

BLOCK = "_block"
HALO = "_halo"


def block_rows_setting(spark: SparkSession, block_rows: int | None = None) -> int:
    if block_rows is not None:
        return int(block_rows)
    return int(spark.conf.get(BLOCK_ROWS_CONF, str(DEFAULT_BLOCK_ROWS)))


def _micros(time_col: str) -> Column:
    return F.unix_micros(F.col(time_col).cast("timestamp"))


def oversized_keys(series: DataFrame, key: str, block_rows: int | None = None) -> list:
    """The keys with more rows than a block may hold: at most rows / limit, so safe to bring to the driver."""
    limit = block_rows_setting(series.sparkSession, block_rows)
    counts = series.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[key] for r in counts.where(F.col("_n") > F.lit(limit)).select(key).collect()]


def blocked_series(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    lookback: int,
    block_rows: int | None = None,
    sizing: DataFrame | None = None,
    hot_keys: list | None = None,
) -> DataFrame:
    """``df`` plus ``_block`` and ``_halo`` columns, with halo rows appended.

    ``order`` must totally order the rows of a series and its first column must
    be a timestamp. Compute windows with ``partitionBy(key, "_block")`` and the
    same ``order``, then drop the rows where ``_halo`` is true.

    ``sizing`` (column ``key``) may be a cheaper frame whose per-series counts
    bound those of ``df`` from above, such as the rows before deduplication;
    block sizes only affect balance, never values. ``hot_keys`` are the keys that
    :func:`oversized_keys` found, if the caller has asked already.
    """
    spark = df.sparkSession
    limit = block_rows_setting(spark, block_rows)
    time_col = order[0]
    lookback = max(int(lookback), 1)

    # Knowing them up front keeps the common case (no oversized series) a plain
    # window with no extra branches.
    if hot_keys is None:
        hot_keys = oversized_keys(sizing if sizing is not None else df, key, block_rows)
    if not hot_keys:
        return df.withColumn(BLOCK, F.lit(0).cast("long")).withColumn(HALO, F.lit(False))

    def only_hot(frame: DataFrame) -> DataFrame:
        # A filter on the key is pushed below any aggregate grouped by the key
        # that produced `frame` (such as deduplication); a short literal list
        # reaches the Parquet scan as a pushed filter.
        if len(hot_keys) <= MAX_LITERAL_KEYS:
            return frame.where(F.col(key).isin(hot_keys))
        keys = spark.createDataFrame([(k,) for k in hot_keys], df.select(key).schema)
        return spark.sql(
            f"SELECT * FROM {{df}} WHERE `{key}` IN (SELECT `{key}` FROM {{keys}})", df=frame, keys=F.broadcast(keys)
        )

    # Blocks start where the rows before reach the next multiple of the limit, so they
    # are even however the dates of a series are spread.
    per_time = only_hot(df).groupBy(key, _micros(time_col).alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_t").rowsBetween(Window.unboundedPreceding, -1)
    number = F.floor(F.coalesce(F.sum("_n").over(earlier), F.lit(0)) / F.lit(limit))
    starts = per_time.withColumn("_b", number).groupBy(key, "_b").agg(F.min("_t").alias("_t"))
    sized = starts.groupBy(key).agg(F.collect_list("_t").alias("_starts"))
    hot = spark.createDataFrame(sized.collect(), sized.schema)

    started = F.size(F.filter("_starts", lambda t: t <= _micros(time_col)))
    block_of = F.when(F.col("_starts").isNotNull(), started - 1).otherwise(0).cast("long")

    tagged = df.join(F.broadcast(hot), key, "left")
    body = tagged.withColumn(BLOCK, block_of).drop("_starts").withColumn(HALO, F.lit(False))

    hot_rows = only_hot(df).join(F.broadcast(hot), key)
    hot_rows = hot_rows.withColumn(BLOCK, block_of).drop("_starts")

    # The last `lookback` rows of every block (a partial top-k before the shuffle).
    last_first = Window.partitionBy(key, BLOCK).orderBy(*[F.col(c).desc() for c in order])
    tails = hot_rows.withColumn("_r", F.row_number().over(last_first)).where(F.col("_r") <= lookback)
    tails = tails.drop("_r")

    # A tail row belongs to the halo of every block whose first tail row lies
    # within the next `lookback` tail rows of its series.
    w = Window.partitionBy(key).orderBy(*order)
    starts = F.coalesce(F.lag(BLOCK).over(w) != F.col(BLOCK), F.lit(True))
    tails = tails.withColumn("_start", starts)
    needers = F.collect_list(F.when(F.col("_start"), F.col(BLOCK))).over(w.rowsBetween(1, lookback))
    halo = (
        tails.withColumn("_needers", needers)
        .withColumn(BLOCK, F.explode("_needers"))
        .drop("_needers", "_start")
        .withColumn(HALO, F.lit(True))
    )
    out_cols = [*df.columns, BLOCK, HALO]
    return body.select(*out_cols).unionByName(halo.select(*out_cols))


def series_window(key: str, order: Sequence[str]) -> Window:
    """The window spec to use over the output of :func:`blocked_series`."""
    return Window.partitionBy(key, BLOCK).orderBy(*order)
