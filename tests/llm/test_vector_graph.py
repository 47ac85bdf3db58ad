"""Recall against brute force, exact handling of equal vectors, and rows that take no part."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from sociable.llm.vector_graph import embedding_neighbours, nearest_neighbours


def brute_force(rows, query, k):
    """The k nearest other rows as (distance, id), leaving out one row equal to the query."""
    vector = np.array(query[1], float)
    found = sorted((math.dist(vector, v), i) for i, v in rows)
    found.remove((0.0, query[0]))
    return found[:k]


def test_recall_over_several_shards(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 32))
    data = (centres[rng.integers(0, 12, 3000)] + 0.7 * rng.normal(size=(3000, 32))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=10, shard_size=700).collect()
    hits = 0
    for query in rows[::50]:
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query[0])
        want = brute_force(rows, query, 10)
        assert [r[0] for r in own] == list(range(1, 11))
        assert [(s, i) for _, i, s in own] == sorted((s, i) for _, i, s in own)
        hits += len({i for _, i in want} & {i for _, i, _ in own})
    assert hits >= 0.95 * 10 * 60


def test_equal_vectors_ties_and_odd_rows(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(100 + i, [0.0, float(i)]) for i in range(5)]
    rows += [(3, [1.0, 0.0]), (200, [2.0, 0.0]), (300, None), (400, [None, 1.0]), (500, [nan, 1.0]), (600, [inf, 1.0]),
             (700, []), (None, [1.0, 0.0]), (800, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("label", F.lit(1)).withColumn("ids", F.lit(2))
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_neighbours(spark, str(tmp_path)).collect()
    answers = {q: sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q) for q in {r.query_id for r in found}}
    assert set(answers) == {0, 200}  # 100 is all zero, and nothing has the length of 800
    assert [i for _, i, _ in answers[0]] == [1, 2, 3, 3, 4, 5, 6, 7, 8, 9]
    assert answers[200] == [(r + 1, i, 1.0) for r, i in enumerate([0, 1, 2, 3, 3, 4, 5, 6, 7, 8])]
    empty = table.limit(0)
    assert nearest_neighbours(empty, F.col("vec_id") % 100 == 0).count() == 0


def test_fewer_candidates_than_wanted(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") == 0, k=10).collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 2, 0.0), (2, 1, 1.0)]


def test_equally_near_vectors_count_by_id(spark):
    """64 different vectors lie at distance 1 from the query, and ids don't follow the order of rows."""
    rows = [(0, [4.0] * 64)] + [((37 * i) % 64 + 1, [4.0 + (i == k) for k in range(64)]) for i in range(64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") == 0, k=10).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(i, i, 1.0) for i in range(1, 11)]
