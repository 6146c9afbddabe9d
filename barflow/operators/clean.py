"""From raw file rows to typed, deduplicated bars.

The raw zone delivers one row per data line (``feed_rows``) whose values are
already mapped by header name, and a listing of the files (``feed_files``)
with each file's header line. Cleaning decides per file where tickers come
from, parses dates to UTC, turns NaN prices into NULL, drops rows without a
date or ticker, rejects files that carry no ticker at all, and keeps one row
per (date, ticker, source_file).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.returns import clean_price
from barflow.functions.timeparse import parse_bar_time, utc_month, utc_year

# Canonical lower-case names of the raw CSV columns.
CANONICAL_COLUMNS = ["date", "open", "high", "low", "close", "volume", "ticker", "name"]

# Quarantine reason for a file with no ticker column and no ticker in its name.
NO_TICKER = "no_ticker"
# And for one whose header has no date column.
NO_DATE = "no_date"

PRICE_COLUMNS = ["open", "high", "low", "close"]

# One bar per file has these values.
BAR_KEY = ("date", "ticker", "source_file")


def header_fields(header: Column) -> Column:
    """The comma-separated field names of a header line, as written."""
    return F.split(header, ",")


def base_name(path: Column) -> Column:
    """Last segment of a path."""
    return F.element_at(F.split(path, "/"), -1)


def name_ticker(path: Column) -> Column:
    """Ticker taken from a file named ``TICKER_...``: the base name up to its first
    ``_``, exactly as written; NULL when there is no ``_`` or the prefix is empty."""
    return F.nullif(F.regexp_extract(base_name(path), r"^([^_]*)_", 1), F.lit(""))


def has_field(header: Column, field: str) -> Column:
    """Whether a header has a field equal to ``field`` ignoring case (NULL header: false)."""
    return F.coalesce(
        F.exists(header_fields(header), lambda x: F.lower(x) == F.lit(field)), F.lit(False)
    )


def ticker_sources(files: DataFrame) -> DataFrame:
    """Per listed object: whether its header has a ticker column, the ticker its
    name carries, and where its tickers come from ('column', 'file_name' or
    'rejected')."""
    has_col = has_field(F.col("header"), "ticker")
    from_name = name_ticker(F.col("file_path"))
    return files.select(
        *files.columns,
        has_col.alias("has_column"),
        from_name.alias("name_ticker"),
        F.when(has_col, F.lit("column"))
        .when(from_name.isNotNull(), F.lit("file_name"))
        .otherwise(F.lit("rejected"))
        .alias("ticker_source"),
    )


def normalized_header(files: DataFrame) -> DataFrame:
    """One row per (file, header position): the raw name and the canonical name it
    maps to. A canonical name claimed twice in one file goes to the spelling that is
    already lower case (else to the first), the other keeps its raw name."""
    exploded = files.where(F.col("header").isNotNull()).select(
        "file_path", F.posexplode(header_fields(F.col("header"))).alias("pos", "raw_name")
    )
    lowered = F.lower(F.col("raw_name"))
    canonical = F.when(lowered.isin(*CANONICAL_COLUMNS), lowered)
    # Claims per (file, canonical name): lower-case spelling first, then position.
    claims = Window.partitionBy("file_path", "_canon").orderBy(
        (F.col("raw_name") != F.col("_canon")).asc(), F.col("pos").asc()
    )
    ranked = exploded.withColumn("_canon", canonical).withColumn(
        "_claim", F.when(F.col("_canon").isNotNull(), F.row_number().over(claims))
    )
    return ranked.select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        F.when(F.col("_claim") == 1, F.col("_canon")).otherwise(F.col("raw_name")).alias("column_name"),
    )


def parsed_rows(
    rows: DataFrame, files: DataFrame, carry: Sequence[str] = (), date_formats: Sequence[str] = ()
) -> DataFrame:
    """Every feed row with its parsed UTC date, cleaned prices and resolved ticker.

    ``ticker`` is the row's own value for files whose header has a ticker column,
    and the ticker in the file name otherwise. ``_rejected`` marks rows of files
    with neither or without a date column, ``_reason`` says which. Nothing is dropped here. ``carry`` names further columns of
    ``files`` (such as a pending flag) to attach to each row in the same join.
    ``date_formats`` are date patterns accepted besides ISO text.
    """
    dateless = F.col("header").isNotNull() & ~has_field(F.col("header"), "date")
    info = ticker_sources(files).select(
        F.col("file_path").alias("_file_path"), "has_column", "name_ticker", dateless.alias("_dateless"), *carry
    )
    joined = rows.join(info, rows["source_file"] == info["_file_path"], "left")
    has_col = F.coalesce(F.col("has_column"), F.lit(False))
    reason = F.when(F.col("_dateless"), NO_DATE).when(~has_col & F.col("name_ticker").isNull(), NO_TICKER)
    return joined.select(
        "source_file",
        "line_no",
        "date_text",
        parse_bar_time(F.col("date_text"), date_formats).alias("date"),
        *[clean_price(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("bigint").alias("volume"),
        F.when(has_col, F.col("ticker").cast("string")).otherwise(F.col("name_ticker")).alias("ticker"),
        F.col("name").cast("string").alias("name"),
        has_col.alias("_has_ticker_column"),
        reason.alias("_reason"),
        reason.isNotNull().alias("_rejected"),
        *carry,
    )


def keyed_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows that can become bars: a date, a ticker, and an accepted file."""
    return parsed.where(
        F.col("date").isNotNull() & F.col("ticker").isNotNull() & ~F.col("_rejected")
    )


def dedupe(
    keyed: DataFrame,
    with_copies: bool = False,
    carry: Sequence[str] = (),
    also: Mapping[str, Column] | None = None,
    last: Sequence[str] = (),
    together: Sequence[str] = BAR_KEY,
) -> DataFrame:
    """One row per (date, ticker, source_file).

    The survivor has the greatest (volume, close, open, high, low, name), NULL
    lowest; rows equal in all of these are interchangeable. ``also`` names further
    aggregates over the copies; ``last`` names further columns of the survivor, which
    decide among copies equal in all else.

    Choosing the survivor sorts the rows of a task. So the rows are dealt out first, by the
    key columns ``together``: tasks that read raw rows may hold many more than those after a shuffle.
    """
    best = F.max(F.struct("volume", "close", "open", "high", "low", "name", *last)).alias("_best")
    also = ({"n_copies": F.count(F.lit(1))} if with_copies else {}) | dict(also or {})
    aggs = [best, *[agg.alias(name) for name, agg in also.items()]]
    # Carried file attributes depend on source_file only, so grouping by them is free.
    out = keyed.repartition(*together).groupBy(*BAR_KEY, *carry).agg(*aggs)
    cols = [
        "date",
        "ticker",
        "source_file",
        *carry,
        *[F.col(f"_best.{c}").alias(c) for c in ["open", "high", "low", "close", "volume", "name", *last]],
        *also,
    ]
    return out.select(*cols)


def with_periods(bars: DataFrame) -> DataFrame:
    return bars.withColumn("year", utc_year(F.col("date"))).withColumn("month", utc_month(F.col("date")))


def clean_bars(rows: DataFrame, files: DataFrame, carry: Sequence[str] = (), by_ticker: bool = False) -> DataFrame:
    """Typed, deduplicated bars with UTC dates, tickers, periods and lineage.

    ``by_ticker`` brings each ticker's rows together before deduplication, so that windows
    per ticker need no second shuffle. Use it when no ticker is too large for one task.
    """
    keyed = keyed_rows(parsed_rows(rows, files, carry))
    bars = with_periods(dedupe(keyed, carry=carry, together=["ticker"] if by_ticker else BAR_KEY))
    return bars.select(
        "date", "open", "high", "low", "close", "volume", "ticker", "name", "year", "month", "source_file",
        *carry,
    )


def recovered_bars(rows: DataFrame, files: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """The clean bars that exist only because ``date_formats`` are accepted: those
    whose (date, ticker, source_file) has no row with an ISO date."""
    keyed = keyed_rows(parsed_rows(rows, files, date_formats=date_formats))
    iso = parse_bar_time(F.col("date_text")).isNotNull()
    bars = with_periods(dedupe(keyed, also={"_has_iso": F.bool_or(iso)}).where(~F.col("_has_iso")))
    return bars.select("date", "open", "high", "low", "close", "volume", "ticker", "name", "year", "month", "source_file")


def bar_sizing(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The ticker of every raw row of an accepted file: per-ticker counts that bound
    the clean bars' from above, without parsing dates or deduplicating."""
    parsed = parsed_rows(rows, files)
    return parsed.where(F.col("ticker").isNotNull() & ~F.col("_rejected")).select("ticker")


def rejected_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Files rejected whole: rows but no date column, or no ticker column and no ticker in the name."""
    return (
        parsed_rows(rows, files)
        .where(F.col("_rejected"))
        .groupBy("source_file", F.col("_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def constraint_violations(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per (source_file, rule), the rows that break the feature table's constraints.

    Rules: ``null_date``; ``null_ticker`` (a ticker column with a NULL value);
    ``no_ticker`` (every row of a rejected file); ``duplicate_key`` (rows beyond
    the first of a repeated (date, ticker, source_file)). A row may count under
    several rules.
    """
    # One count per key, then one per file: a single pass over the rows.
    keys = parsed_rows(rows, files).groupBy("source_file", "date", "ticker", "_has_ticker_column", "_reason").agg(
        F.count(F.lit(1)).alias("_n")
    )
    no_date, no_ticker = F.col("date").isNull(), F.col("ticker").isNull()
    counted = {
        "null_date": F.when(no_date, F.col("_n")),
        "null_ticker": F.when(F.col("_has_ticker_column") & no_ticker, F.col("_n")),
        "no_ticker": F.when(F.col("_reason") == NO_TICKER, F.col("_n")),
        "duplicate_key": F.when(~no_date & ~no_ticker, F.col("_n") - 1),
    }
    rules = list(counted)
    wide = keys.groupBy("source_file").agg(*[F.sum(n).alias(rule) for rule, n in counted.items()])
    stacked = wide.select(
        "source_file",
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_rows")) for r in rules])
        ).alias("v"),
    )
    return stacked.select("source_file", "v.rule", "v.n_rows").where(F.col("n_rows") > 0)
