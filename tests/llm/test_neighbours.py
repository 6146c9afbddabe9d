"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from barflow.llm import neighbours
from barflow.llm.neighbours import nearest, search
from barflow.session import new_work_dir
from tests.conftest import spark


def test_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    vectors[100:140] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] + [1.0] * 7)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for i in range(0, 400, 20):
        alike = unit @ unit[i]
        alike[i] = -2
        hits += len(set(found[i]) & set(np.lexsort((np.arange(400), -alike.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 5 * 20 and set(found) == set(range(0, 400, 20))


def test_search_goes_on_while_it_finds_better_nodes(spark):
    # The query knows only the far end of a chain of ever nearer nodes.
    angles = [0.0, *np.linspace(1.5, 0.1, 9)]
    rows = [(i, np.array([np.cos(a), np.sin(a)], np.float32).tobytes()) for i, a in enumerate(angles)]
    nodes = spark.createDataFrame(rows, "node long, vector binary")
    graph = spark.createDataFrame([(i, [i + 1]) for i in range(9)], "node long, near array<long>")
    query = nodes.where("node = 0").withColumnRenamed("node", "query")
    found = search(query, graph, nodes, np.float32, 2, new_work_dir(spark, "search"))
    assert {r.node for r in found.collect()} == {0, 9}


def test_queries_find_nodes_of_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 500)
    monkeypatch.setattr(neighbours, "QUERY_PART", 20)
    vectors = np.random.default_rng(2).normal(size=(2000, 16)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(frame, F.col("vec_id") % 40 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    alike = unit[::40] @ unit.T
    alike[np.arange(50), np.arange(0, 2000, 40)] = -2
    hits = sum(len(found[40 * i] & set(row[:5].tolist())) for i, row in enumerate(np.argsort(-alike, axis=1)))
    assert hits >= 0.95 * 5 * 50 and all(len(f) == 5 for f in found.values())
