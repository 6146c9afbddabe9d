"""Parquet tables of the pipeline: the feature table, ledgers and quarantine.

The feature table is partitioned by (year, month) and rewritten a month at a
time with dynamic partition overwrite, so a job replaces exactly the months it
recomputed and keeps every other month as stored. Ledgers and the quarantine
table are append-only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow.schemas import conform


def holds_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished file. What a stopped write left in hidden folders does not count."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and any(s.isFile() and s.getPath().getName()[0] not in "_." for s in fs.listStatus(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a written table (a commit marker or any Parquet file)."""
    if not path_exists(spark, path):
        return False
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")):
        return True
    it = fs.listFiles(p, True)
    while it.hasNext():
        if it.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` read with ``schema`` (missing columns NULL); an empty
    frame of that schema when nothing was written yet.

    Rows without the first required column are no data: see :func:`emptied_months`.
    """
    if not has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    required = next(f.name for f in schema.fields if not f.nullable)
    return conform(spark.read.schema(schema).parquet(path), schema).where(F.col(required).isNotNull())


def emptied_months(months: DataFrame, schema: StructType) -> DataFrame:
    """One row per (year, month) with all else NULL. Written with a month's rows, it
    makes the overwrite replace the month's partition even when no row is left."""
    return conform(months.select("year", "month").distinct(), schema)


def ensure_table(spark: SparkSession, path: str, schema: StructType,
                 partition_by: Sequence[str] = ()) -> bool:
    """Create an empty table with ``schema`` when ``path`` holds none; never drops
    or truncates. Returns whether it was created."""
    if has_data_files(spark, path):
        return False
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def replace_months(df: DataFrame, path: str, order: Sequence[str] = ("ticker", "date", "source_file")) -> None:
    """Replace the (year, month) partitions present in ``df``; others stay as stored.

    Rows are clustered by month, a large month over several tasks, and sorted by ticker and date inside each file so
    Parquet statistics let readers skip row groups by ticker.
    """
    (
        df.hint("rebalance", F.col("year"), F.col("month"))
        .sortWithinPartitions("year", "month", *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )


def overwrite_table(df: DataFrame, path: str, order: Sequence[str] = ("ticker", "date", "source_file")) -> None:
    """Rewrite the whole partitioned table (a full rebuild)."""
    (
        df.hint("rebalance", F.col("year"), F.col("month"))
        .sortWithinPartitions("year", "month", *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year", "month")
        .parquet(path)
    )
