"""Fixed schemas of the stored tables and helpers to conform frames to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Feature table: one row per (date, ticker, source_file).
STOCK_DATA = StructType(
    [
        StructField("date", TimestampType(), False),
        StructField("open", DoubleType(), True),
        StructField("high", DoubleType(), True),
        StructField("low", DoubleType(), True),
        StructField("close", DoubleType(), True),
        StructField("volume", LongType(), True),
        StructField("ticker", StringType(), False),
        StructField("name", StringType(), True),
        StructField("prev_close", DoubleType(), True),
        StructField("daily_return", DoubleType(), True),
        StructField("trend_label", StringType(), True),
        StructField("ma10", DoubleType(), True),
        StructField("ma20", DoubleType(), True),
        StructField("volatility_10d", DoubleType(), True),
        StructField("year", IntegerType(), True),
        StructField("month", IntegerType(), True),
        StructField("source_file", StringType(), False),
    ]
)

# Month ledger: current entry per (year, month) is the latest processed_date.
MONTHLY_INGESTIONS = StructType(
    [
        StructField("year", IntegerType(), False),
        StructField("month", IntegerType(), False),
        StructField("checksum", StringType(), True),
        StructField("processed_date", TimestampType(), False),
    ]
)

# File ledger: current entry per file_name is the latest processed_date.
PROCESSED_FILES = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("checksum", StringType(), False),
        StructField("processed_date", TimestampType(), False),
    ]
)

TABLES = {
    "stock_data": STOCK_DATA,
    "monthly_ingestions": MONTHLY_INGESTIONS,
    "processed_files": PROCESSED_FILES,
}

# Clean bars: the input of every feature job.
CLEAN_BARS_COLUMNS = [
    "date", "open", "high", "low", "close", "volume", "ticker", "name",
    "year", "month", "source_file",
]

FEATURE_COLUMNS = [f.name for f in STOCK_DATA.fields]

# Quarantine table of rejected raw files, appended by each run.
QUARANTINE = StructType(
    [
        StructField("source_file", StringType(), False),
        StructField("reason", StringType(), False),
        StructField("n_rows", LongType(), False),
        StructField("recorded_at", TimestampType(), False),
    ]
)

def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, casting each; missing columns become NULL."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        c = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)

# The table of clean bars without features.
CLEAN_BARS = StructType([STOCK_DATA[name] for name in CLEAN_BARS_COLUMNS])
