"""Nearest vectors by cosine: neighbour graphs from NN-descent, searched greedily.

Every distinct vector is a node. Nodes are dealt by the hash of their id into blocks of about
``BLOCK``, and one task builds the graph of a block: each node has a list of near nodes,
first from leaves of random projection trees. In each round a node is compared with
the neighbours of its neighbours, and the best stay on its list. Rounds repeat until few
entries are new.

A search starts from the query's own node and the best of some others. It opens the most similar nodes found so far,
looks at their neighbours, and ends when all of the best ``BEAM`` are opened. Every query
searches every block, and the best of all blocks are its answer. So blocks keep their
size and the share of true neighbours found does not fall as the table grows.

Equal vectors are one node, so a vector repeated a million times costs what a
single one does. Vectors that are null, zero, or hold a null or non-finite number
take no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import new_work_dir

BLOCK = 25_000
LIST = 32  # near nodes kept per node
REVERSE = 16  # nodes listing a node that count as its neighbours, too
SETTLED = 0.15  # share of list entries that may be new in the last round
TREES = 4
LEAF = 256
OPENED = 16  # nodes opened at once
BEAM = 400
ENTRIES = 1000  # nodes of a block that a query is compared with at first
QUERY_PART = 20_000  # queries that one task holds
FLOATS = 1 << 23  # vector components gathered at once


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps very long and very short vectors finite.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def packed(alike: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Similarity and place of a node in one number each, so that sorting numbers ranks nodes. The last bit is a free mark."""
    return ((np.clip(alike, -1, 1) + 1) * (1 << 24)).astype(np.int64) << 33 | places.astype(np.int64) << 1


def places(keys: np.ndarray) -> np.ndarray:
    return keys >> 1 & 0xFFFFFFFF


def best(keys: np.ndarray, n: int) -> np.ndarray:
    """Per row the ``n`` greatest distinct keys, marked ones before their unmarked copies; -1 fills up."""
    keys = -np.sort(-keys, axis=1)
    keys[:, 1:][keys[:, 1:] >> 1 == keys[:, :-1] >> 1] = -1
    return -np.sort(-keys, axis=1)[:, :n]


def compared(own: np.ndarray, vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Packed similarity of each row of ``own`` with the vectors at its row of ``others``."""
    return packed(np.matmul(vectors[others], own[:, :, None])[:, :, 0], others)


def first_lists(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Lists to start from: the best among nodes that share a leaf of some random projection tree."""
    n = len(vectors)
    lists = np.full((n, LIST), -1)
    depth = max(0, int(np.ceil(np.log2(n / LEAF))))
    for _ in range(TREES):
        order = np.arange(n)
        for level in range(depth):
            along = vectors @ rng.normal(size=vectors.shape[1]).astype(np.float32)
            order = order[np.lexsort((along[order], (np.arange(n) << level) // n))]
        for leaf in np.array_split(order, 1 << depth):
            keys = packed(vectors[leaf] @ vectors[leaf].T, np.broadcast_to(leaf, (len(leaf), len(leaf))))
            np.fill_diagonal(keys, -1)
            lists[leaf] = best(np.concatenate([lists[leaf], -np.sort(-keys, axis=1)[:, :LIST]], axis=1), LIST)
    return lists


def neighbours(near: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Per node those on its list and up to ``REVERSE`` of those that list it; the node itself fills up.

    ``near`` holds places of nodes, or -1.
    """
    n = len(near)
    own = np.arange(n)[:, None]
    at, column = np.nonzero(near >= 0)
    mixed = rng.permutation(len(at))
    at, listed = at[mixed], near[at, column][mixed]
    order = np.argsort(listed, kind="stable")
    at, listed = at[order], listed[order]
    rank = np.arange(len(at)) - np.searchsorted(listed, listed)
    kept = rank < REVERSE
    listing = np.repeat(own, REVERSE, axis=1)
    listing[listed[kept], rank[kept]] = at[kept]
    return np.concatenate([np.where(near >= 0, near, own), listing], axis=1).astype(np.int32)


def descend(vectors: np.ndarray, lists: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """One round: each node meets neighbours of its neighbours. Also returns the share of new list entries."""
    around = neighbours(np.where(lists >= 0, places(lists), -1), rng)
    step = max(1, FLOATS // (OPENED * around.shape[1] * vectors.shape[1]))
    out = np.empty_like(lists)
    for at in range(0, len(lists), step):
        some = slice(at, at + step)
        met = around[around[some, rng.permutation(around.shape[1])[:OPENED]]].reshape(len(lists[some]), -1)
        keys = compared(vectors[some], vectors, met)
        keys[met == np.arange(len(lists))[some, None]] = -1
        known = np.where(lists[some] >= 0, lists[some] | 1, -1)
        out[some] = best(np.concatenate([known, keys], axis=1), LIST)
    return out, float(np.mean(out & 1 == 0))


def near_lists(vectors: np.ndarray) -> np.ndarray:
    """The places of each vector's near ones, or -1."""
    rng = np.random.default_rng(7)
    lists, new = first_lists(vectors, rng), 1.0
    while new > SETTLED:
        lists, new = descend(vectors, lists, rng)
    return np.where(lists >= 0, places(lists), -1)


def found_nodes(wanted: np.ndarray, start: np.ndarray, vectors: np.ndarray, around: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Packed best nodes of each wanted vector; ``start`` is the place of its own node, or -1."""
    entries = rng.permutation(len(vectors))[:ENTRIES]
    keys = packed(wanted @ vectors[entries].T, np.broadcast_to(entries, (len(wanted), len(entries))))
    own = np.where(start >= 0, packed(np.ones(len(start)), start), -1)
    beams = np.full((len(wanted), BEAM), -1)
    first = best(np.concatenate([own[:, None], keys], axis=1), LIST)
    beams[:, :first.shape[1]] = first
    active = np.arange(len(wanted))
    while len(active):
        beam = beams[active]
        closed = (beam < 0) | (beam & 1 == 1)
        # Nodes still to open come first, in order of similarity.
        chosen = np.argsort(closed, axis=1, kind="stable")[:, :OPENED]
        going = ~np.take_along_axis(closed, chosen[:, :1], axis=1)[:, 0]
        active, beam, chosen = active[going], beam[going], chosen[going]
        opened = np.take_along_axis(beam, chosen, axis=1)
        # Where fewer are left, the first one stands in for the rest.
        opened = np.where((opened < 0) | (opened & 1 == 1), opened[:, :1], opened)
        met = around[places(opened)].reshape(len(active), around.shape[1] * opened.shape[1])
        beams[active] = best(np.concatenate([beam, opened | 1, compared(wanted[active], vectors, met)], axis=1), BEAM)
    return beams


def block_of(node: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(n_blocks)).cast("int")


def build_graph(nodes: DataFrame, dtype) -> DataFrame:
    """(node, near): the near nodes of every one of (node, vector) among those of its block."""
    n_blocks = -(-nodes.count() // BLOCK) or 1

    def build(group: pa.Table) -> pa.Table:
        ids = group["node"].to_numpy()
        near = near_lists(unit(matrix(group["vector"], dtype).astype(np.float32)))
        return pa.table({"node": group["node"], "near": pa.array([ids[row[row >= 0]] for row in near], pa.list_(pa.int64()))})

    dealt = nodes.select("node", "vector", block_of("node", n_blocks).alias("block")).repartition(4 * n_blocks, "block")
    return dealt.groupBy("block").applyInArrow(build, "node long, near array<long>")


def search(queries: DataFrame, graph: DataFrame, nodes: DataFrame, dtype, k: int, folder: str) -> DataFrame:
    """(query, node, score): the ``k`` best nodes found for each of (query, vector), stored under ``folder``.

    ``query`` is a node of the graph, and its own best node.
    """
    n_blocks = -(-nodes.count() // BLOCK) or 1
    n_parts = -(-queries.count() // QUERY_PART) or 1

    def look(group: pa.Table, asked: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        ids, originals = group["node"].to_numpy(), matrix(group["vector"], dtype) if len(group) else None
        queries, out = asked["query"].to_numpy(), []
        if len(ids) and len(queries):
            rng = np.random.default_rng(7)
            vectors = unit(originals.astype(np.float32))
            lists = [np.array(near or [], np.int64)[:LIST] for near in group["near"].to_pylist()]
            near = np.full((len(ids), LIST), -1)
            for row, listed in zip(near, lists):
                row[:len(listed)] = np.searchsorted(ids, listed)
            around = neighbours(near, rng)
            wanted = unit(matrix(asked["wanted"], dtype).astype(np.float64))
            start = np.minimum(np.searchsorted(ids, queries), len(ids) - 1)
            start = np.where(ids[start] == queries, start, -1)
            step = max(1, FLOATS // (OPENED * around.shape[1] * vectors.shape[1]))
            for at in range(0, len(queries), step):
                some = slice(at, at + step)
                beams = found_nodes(wanted[some].astype(np.float32), start[some], vectors, around, rng)[:, :2 * k]
                row, column = np.nonzero(beams >= 0)
                pairs = np.unique(np.stack([row + at, places(beams[row, column])]), axis=1)
                scores = np.einsum("ij,ij->i", wanted[pairs[0]], unit(originals[pairs[1]].astype(np.float64)))
                out.append((queries[pairs[0]], ids[pairs[1]], scores))
        columns = [np.concatenate(c) for c in zip(*out)] or [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query", "node", "score"])

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(frame: DataFrame) -> DataFrame:
        return frame.repartition(4 * n_blocks * n_parts, "block", "part").groupBy("block", "part")

    blocks = nodes.select("node", "vector").join(graph.select("node", "near"), "node", "left")
    blocks = blocks.select("*", block_of("node", n_blocks).alias("block"), each(n_parts).alias("part"))
    asked = queries.select("query", F.col("vector").alias("wanted"), block_of("query", n_parts).alias("part"), each(n_blocks).alias("block"))
    found = dealt(blocks).cogroup(dealt(asked)).applyInArrow(look, "query long, node long, score double")
    found = found.where("query != node").union(queries.select("query", "query", F.lit(1.0)))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank").write.parquet(f"{folder}/found")
    return queries.sparkSession.read.parquet(f"{folder}/found")


def nearest(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for the rows of (vec_id, embedding) where ``is_query`` holds, their ``k`` nearest others.

    Ties go to the smaller ``vec_id``. Fewer than ``k`` rows come back only if there are fewer others.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "neighbours")
    dtype = np.float32 if "float" in vectors.schema["embedding"].dataType.simpleString() else np.float64

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sound = (~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    rows = vectors.where(F.col("vec_id").isNotNull() & sound).select("vec_id", "embedding")

    def as_binary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(v, dtype).tobytes() for v in batch["embedding"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["vec_id"].cast(pa.int64()), pa.array(found, pa.binary())], ["vec_id", "vector"])

    rows = stored(rows.mapInArrow(as_binary, "vec_id long, vector binary"), "rows")
    same = Window.partitionBy("vector").orderBy("vec_id")
    # The smallest ids of each vector are all that answers can name.
    firsts = stored(rows.withColumn("rank", F.row_number().over(same)).where(F.col("rank") <= k + 1), "firsts")
    nodes = stored(firsts.where("rank = 1").select(F.col("vec_id").alias("node"), "vector"), "nodes")
    graph = stored(build_graph(nodes, dtype), "graph")

    asked = stored(rows.where(is_query).join(nodes, "vector").select("vec_id", "node"), "asked")
    starts = asked.select(F.col("node").alias("query")).distinct().join(nodes.withColumnRenamed("node", "query"), "query")
    found = search(starts, graph, nodes, dtype, k + 1, folder)
    members = firsts.select("vec_id", "vector").join(nodes, "vector").select("node", "vec_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(found, "query")
            .join(members, "node").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))
