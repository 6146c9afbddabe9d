"""Merkle manifest of a dataset: proves that a row, a source or the whole table is unchanged.

Every row is a leaf. Per source, leaves ascend by ``doc_id``; every :data:`FANOUT`
consecutive nodes become one node, until a single one, the subroot, is left.
Subroots, ordered by source, become the root in the same way.

Digests travel by time-forward processing. Nodes are labelled by (level, number),
children before parents, and a priority queue ordered by label hands each child's
digest to its parent; a sweep in reverse order then hands each parent's proof to
its children, until it reaches the leaves. The queue is external: Spark's sort
delivers messages between blocks of :data:`BLOCK` nodes, a heap those inside a
block. A block is all that a task holds at once, so a source of any size is
spread over the cluster, and three passes serve 10^11 rows.

Nulls are written ``-``; a null source and a null ``doc_id`` come first. Rows that share a
``doc_id`` are leaves of their own, in order of their digests. An empty table has
no rows and no root. Columns that are not part of a leaf do no harm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from barflow.session import new_work_dir

FANOUT = 3
HEIGHT = 8
BLOCK = FANOUT**HEIGHT
LEAF = ("doc_id", "source", "lang", "n_chars", "text")

Digest = str
Step = tuple[str, str]  # digests of the siblings before and after a node, each joined
Label = tuple[int, int]
STEPS = "array<struct<before:string,after:string>>"


def row_digest(columns: Iterable[str | Column]) -> Column:
    """SHA-256 of the values in order, each as its size in bytes, a colon and its text."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def folded(leaf: str, proof: str) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def levels_above(n: int) -> int:
    """How often ``n`` nodes are combined until one is left."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


def combine(leaves: list[Digest], levels: int) -> tuple[Digest, dict[Label, list[Digest]]]:
    """The digest ``levels`` above the leaves, and the children's digests of every node on the way."""
    queue = [((1, i // FANOUT), i, digest) for i, digest in enumerate(leaves)] if levels else []
    heapify(queue)
    children: dict[Label, list[Digest]] = {}
    digest = leaves[0]
    while queue:
        label = level, number = queue[0][0]
        run = children[label] = []
        while queue and queue[0][0] == label:
            run.append(heappop(queue)[2])
        digest = sha256("".join(run).encode()).hexdigest()
        if level < levels:
            heappush(queue, ((level + 1, number // FANOUT), number, digest))
    return digest, children


def leaf_proofs(children: dict[Label, list[Digest]], levels: int, above: list[Step]) -> Iterator[list[Step]]:
    """The proof of each leaf, from the last to the first; ``above`` is that of the topmost node."""
    queue = [((-levels, 0), above)]
    while queue:
        (level, number), proof = heappop(queue)
        if not level:
            yield proof
            continue
        run = children[-level, -number]
        for i in range(len(run)):
            step = ("".join(run[:i]), "".join(run[i + 1:]))
            heappush(queue, ((level + 1, number * FANOUT - i), [step, *proof]))


def numbered(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """``nodes`` with ``place`` (from 0, by ``order`` inside each ``tree``) and ``size`` of the tree.

    Sorted once over all tasks and stored; then only one count per task and tree is needed to number them.
    """
    (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(path))
    stored = nodes.sparkSession.read.parquet(path).withColumn("part", F.shiftright("at", 33))
    parts = stored.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    by_tree = Window.partitionBy("tree")
    earlier = by_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("tree").alias("of"), F.col("part").alias("in"), F.sum("n").over(by_tree).alias("size"),
                         (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    found = stored.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return found.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "of", "in", "shift")


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches, one table per (tree, block)."""
    held, key = [], None
    for batch in batches:
        at = 0
        for own, run in groupby(zip(batch["tree"].to_pylist(), batch["block"].to_pylist())):
            if held and own != key:
                yield pa.Table.from_batches(held)
                held = []
            key, n = own, sum(1 for _ in run)
            held.append(batch.slice(at, n))
            at += n
    if held:
        yield pa.Table.from_batches(held)


def by_block(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def block_of_place() -> Column:
    return F.expr(f"place div {BLOCK}").alias("block")


def combined(nodes: DataFrame) -> DataFrame:
    """(tree, place, size, digest) one block higher: a node for each block of ``nodes``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches):
            size = rows["size"][0].as_py()
            digest, _ = combine(rows["digest"].to_pylist(), min(HEIGHT, levels_above(size)))
            yield pa.RecordBatch.from_arrays([rows["tree"].chunk(0)[:1], rows["block"].chunk(0)[:1], pa.array([-(-size // BLOCK)]),
                                              pa.array([digest])], ["tree", "place", "size", "digest"])

    return by_block(nodes.select("tree", block_of_place(), "place", "size", "digest")).mapInArrow(
        run, "tree string, place long, size long, digest string")


def with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, place, digest, row, tops, proof) of ``nodes``; ``above`` has the tops and proofs of what their blocks became."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows, message = block.slice(1), block.slice(0, 1)
            levels = min(HEIGHT, levels_above(rows["size"][0].as_py()))
            _, children = combine(rows["digest"].to_pylist(), levels)
            above_block = [(s["before"], s["after"]) for s in message["proof"][0].as_py()]
            proofs = list(leaf_proofs(children, levels, above_block))[::-1]
            steps = pa.StructArray.from_arrays([pa.array([step[side] for proof in proofs for step in proof], pa.string())
                                                for side in (0, 1)], ["before", "after"])
            ends = pa.array([i * len(proofs[0]) for i in range(len(proofs) + 1)], pa.int32())
            found = rows.select(["tree", "place", "digest", "row"])
            found = found.append_column("tops", pa.array([message["tops"][0].as_py()] * len(rows), pa.list_(pa.string())))
            yield from found.append_column("proof", pa.ListArray.from_arrays(ends, steps)).combine_chunks().to_batches()

    none = lambda column, kind: F.lit(None).cast(kind).alias(column)
    row = nodes.schema["row"].dataType
    own = nodes.select("tree", block_of_place(), "place", "size", "digest", "row", none("tops", "array<string>"), none("proof", STEPS))
    sent = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), none("size", "long"),
                        none("digest", "string"), none("row", row), "tops", "proof")
    return by_block(own.union(sent)).mapInArrow(run, StructType([
        StructField("tree", StringType()), StructField("place", LongType()), StructField("digest", StringType()), StructField("row", row),
        StructField("tops", ArrayType(StringType())), StructField("proof", above.schema["proof"].dataType)]))


def climbed(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """``nodes`` and what they become, one block higher each time, up to a single node per tree."""
    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 1
    while largest > 1 or len(levels) == 1:
        path = f"{folder}-{len(levels)}"
        combined(levels[-1]).write.parquet(path)
        levels.append(nodes.sparkSession.read.parquet(path))
        largest = -(-largest // BLOCK)
    return levels


def descended(levels: list[DataFrame], found: DataFrame) -> DataFrame:
    """Tops and proofs of the first of ``levels``, given those of the last."""
    for nodes in reversed(levels[:-1]):
        found = with_proofs(nodes if "row" in nodes.columns else nodes.withColumn("row", F.lit(None).cast("int")), found)
    return found


def manifest(docs: DataFrame, keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row with its ``leaf``, ``subroot`` and ``root`` digests and its ``proof``.

    A proof lists, from leaf to root, the joined digests of the siblings ``before`` and ``after`` the node.
    """
    folder = new_work_dir(docs.sparkSession, "manifest")
    leaves = docs.select(F.col("source").alias("tree"), "doc_id", row_digest(LEAF).alias("digest"), F.struct(*keep).alias("row"))
    leaves = climbed(numbered(leaves, ["doc_id", "digest"], f"{folder}/leaves"), f"{folder}/leaves")
    subroots = leaves[-1].select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row"))
    sources = climbed(numbered(subroots, ["row"], f"{folder}/sources"), f"{folder}/sources")
    root = sources[-1].select("tree", "place", F.array("digest").alias("tops"), F.array().cast(STEPS).alias("proof"))
    of_source = descended(sources, root).select("row.tree", F.lit(0).cast("long").alias("place"),
                                                F.concat(F.array("digest"), "tops").alias("tops"), "proof")
    return descended(leaves, of_source).select("row.*", F.col("digest").alias("leaf"), F.col("tops")[0].alias("subroot"),
                                               F.col("tops")[1].alias("root"), "proof")
