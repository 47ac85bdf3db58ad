"""Refined communities: modularity doesn't fall, and hardly any vertex has a better place."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from sociable.sources import friends


def modularity(edges, label):
    m = len(edges)
    inside = sum(label[a] == label[b] for a, b in edges)
    degrees = Counter(label[v] for e in edges for v in e)
    return inside / m - sum((d / (2 * m)) ** 2 for d in degrees.values())


def unsettled(edges, label):
    """How many vertices have a move, to any community or a new one, that raises modularity."""
    around, m = defaultdict(set), len(edges)
    for a, b in edges:
        around[a].add(b)
        around[b].add(a)
    d = Counter()
    for v, found in around.items():
        d[label[v]] += len(found)
    moves = 0
    for v, found in around.items():
        e, k, own = Counter(label[u] for u in found), len(found), label[v]
        moves += any(2 * m * (e[c] - e[own]) > k * (d[c] - d[own] + k) for c in [*d, None] if c != own)
    return moves


def test_lines_are_parsed_once(spark, monkeypatch):
    parsed = []
    monkeypatch.setattr(friends, "cut_lineage", lambda df, real=friends.cut_lineage: parsed.append("regexp_extract" in df._jdf.queryExecution().analyzed().toString()) or real(df))
    lines = spark.createDataFrame([("f", 1, "1 2"), ("f", 2, "2 1"), ("f", 3, "3 3"), ("f", 4, "x")], "source_file string, line_no long, line string")
    graph = friends.held_friend_graph(lines)
    assert sorted(r.id for r in graph.vertices.collect()) == [1, 2, 3] and [tuple(r) for r in graph.edges.collect()] == [(1, 2)]
    assert parsed == [True, False, False]
