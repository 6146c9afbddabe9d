"""Connected components of an undirected graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import new_work_dir


def _least(pairs: DataFrame) -> DataFrame:
    """Per node ``u`` the smallest of itself and its neighbours ``v``."""
    return pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge; the component is its smallest node.

    Neighbours are never gathered: each step needs only a node's smallest one, and
    joins it to the edges. Each round is stored, which cuts the lineage. Nulls and
    loops are no edges.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    pairs = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    state, number = None, 0
    while True:
        pairs.write.parquet(f"{folder}/{number}")
        pairs = spark.read.parquet(f"{folder}/{number}")
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        state, number = now, number + 1
        both = pairs.union(pairs.select("v", "u"))
        large = (both.where("v > u").join(_least(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = _least(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.union(least).where("u != v").distinct()
