"""Append-only ledgers, change detection and month selection.

Both ledgers are append-only logs: a key's *current* entry is the one with the
greatest ``processed_date`` (ties: greatest checksum in text order, NULL lowest).
Upserts append entries and never rewrite old ones; the current state is always
derived. Month selection and fingerprints work on parsed source rows with UTC
``year`` and ``month`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.periods import month_index

NEW, CHANGED = "new", "changed"

# Source columns covered by the month fingerprint, besides the date.
FINGERPRINT_COLUMNS = ["ticker", "open", "high", "low", "close", "volume", "name"]


def current_entries(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current entry per key: latest processed_date, then greatest checksum.

    A grouped ``max`` over a struct, so a key with many entries is combined
    map-side rather than collected into one task.
    """
    best = F.max(F.struct("processed_date", "checksum")).alias("_e")
    return log.groupBy(*keys).agg(best).select(
        *keys, F.col("_e.checksum").alias("checksum"), F.col("_e.processed_date").alias("processed_date")
    )


def pending_files(listing: DataFrame, current: DataFrame) -> DataFrame:
    """Listed files that are new to the file ledger or whose etag differs from the
    current checksum; names and checksums compare exactly."""
    led = current.select(F.col("file_name"), F.col("checksum").alias("_led_checksum"))
    joined = listing.join(led, listing["file_path"] == led["file_name"], "left")
    status = F.when(F.col("file_name").isNull(), F.lit(NEW)).when(
        ~F.col("_led_checksum").eqNullSafe(F.col("etag")), F.lit(CHANGED)
    )
    return joined.select("file_path", "etag", status.alias("status"), *[
        c for c in listing.columns if c not in ("file_path", "etag")
    ]).where(F.col("status").isNotNull())


def with_pending_flag(listing: DataFrame, current: DataFrame) -> DataFrame:
    """The listing with a boolean ``pending`` column (new or changed)."""
    flags = pending_files(listing.select("file_path", "etag"), current).select(
        F.col("file_path").alias("_p"), F.lit(True).alias("pending")
    )
    out = listing.join(flags, listing["file_path"] == flags["_p"], "left").drop("_p")
    return out.withColumn("pending", F.coalesce(F.col("pending"), F.lit(False)))


def stale_entries(current: DataFrame, listing: DataFrame) -> DataFrame:
    """Current ledger entries whose file is no longer listed."""
    return current.join(
        listing.select(F.col("file_path").alias("file_name")), "file_name", "left_anti"
    ).select("file_name", "checksum", "processed_date")


def high_water(month_log: DataFrame) -> DataFrame:
    """One row with the greatest (year, month) of the ledger; none when it is empty."""
    top = month_log.agg(F.max(F.struct("year", "month")).alias("_m"))
    return top.where(F.col("_m").isNotNull()).select(
        F.col("_m.year").cast("int").alias("year"), F.col("_m.month").cast("int").alias("month")
    )


def high_water_index(month_log: DataFrame) -> Column:
    """The ledger's high-water month as a scalar month index (NULL when empty)."""
    return month_log.select(F.max(month_index(F.col("year"), F.col("month")))).scalar()


def month_counts(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))


def months_after(parsed: DataFrame, month_log: DataFrame) -> DataFrame:
    """Row counts of source months strictly after the ledger's high-water month;
    every month when the ledger is empty."""
    mark = F.coalesce(high_water_index(month_log), F.lit(-1))
    counts = month_counts(parsed)
    return counts.where(month_index(F.col("year"), F.col("month")) > mark).select("year", "month", "n_rows")


def next_months(parsed: DataFrame, month_log: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` earliest months with data after the high-water mark, ranked from 1.

    The window runs over one row per calendar month, a set bounded by the
    calendar rather than by the data.
    """
    after = months_after(parsed, month_log)
    ranked = after.withColumn("rank", F.row_number().over(Window.orderBy("year", "month")).cast("int"))
    return ranked.where(F.col("rank") <= k).select("year", "month", "rank")


def month_slice(parsed: DataFrame, year: int, month: int) -> DataFrame:
    return parsed.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))


def row_fingerprint(cols: Sequence[str]) -> Column:
    """A 60-bit hash of a row, as a decimal. JSON keeps NULLs and text unambiguous."""
    text = F.to_json(F.struct(*[F.col(c) for c in cols]))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("decimal(38,0)")


def month_checksums(parsed: DataFrame, cols: Sequence[str] = ("date", *FINGERPRINT_COLUMNS)) -> DataFrame:
    """Order-independent fingerprint and row count per (year, month).

    The fingerprint is the sum of per-row hashes, so it depends only on the
    multiset of rows: order and partitioning do not matter, and adding or
    removing a repeat changes it.
    """
    return parsed.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(row_fingerprint(list(cols))).cast("string").alias("checksum"),
    )


def pending_months(checksums: DataFrame, current: DataFrame) -> DataFrame:
    """Months new to the ledger, or whose current checksum is NULL or differs."""
    led = current.select("year", "month", F.col("checksum").alias("_led"), F.lit(True).alias("_known"))
    joined = checksums.join(led, ["year", "month"], "left")
    status = F.when(F.col("_known").isNull(), F.lit(NEW)).when(
        F.col("_led").isNull() | (F.col("_led") != F.col("checksum")), F.lit(CHANGED)
    )
    return joined.select("year", "month", status.alias("status"), "checksum", "n_rows").where(
        F.col("status").isNotNull()
    )


def upsert(log: DataFrame, entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current state after appending ``entries`` to ``log``."""
    cols = [*keys, "checksum", "processed_date"]
    return current_entries(log.select(*cols).unionByName(entries.select(*cols)), keys)


def ledger_entries(items: DataFrame, keys: Sequence[str], checksum: Column, run_time: Column) -> DataFrame:
    """New ledger entries: the keys, a checksum and the run time."""
    return items.select(
        *keys, checksum.cast("string").alias("checksum"), run_time.cast("timestamp").alias("processed_date")
    )
