"""Distributed building blocks against brute-force Python on small random inputs."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from sociable.operators import community as cd
from sociable.operators import links as lk
from sociable.operators.ordering import global_rank, grouped_running_total


def random_graph(seed: int, n: int = 40, p: float = 0.15):
    rnd = random.Random(seed)
    edges = [(a, b) for a, b in itertools.combinations(range(n), 2) if rnd.random() < p]
    labels = {v: rnd.choice([10, 20, 30]) for v in range(n) if rnd.random() < 0.9}
    return edges, labels


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_pairs_within_groups_is_exactly_all_pairs(spark, block):
    rnd = random.Random(block)
    rows = [(rnd.choice([1, 2, 3]), rnd.randrange(60)) for _ in range(150)]
    df = spark.createDataFrame(rows, "g bigint, id bigint")
    got = sorted(tuple(r) for r in lk.pairs_within_groups(df, ["g"], "id", block).collect())
    members = {}
    for g, i in rows:
        members.setdefault(g, set()).add(i)
    want = sorted((g, a, b) for g, s in members.items() for a, b in itertools.combinations(sorted(s), 2))
    assert got == want


def test_global_rank_is_a_total_numbering(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randrange(5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, k bigint")
    ranked = global_rank(df, [F.desc("k"), F.asc("id")], partitions=7).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 501))
    assert [(r["id"], r["k"]) for r in got] == want


def test_grouped_running_total(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 2]), float(i), rnd.randrange(4)) for i in range(300)]
    df = spark.createDataFrame(rows, "g bigint, s double, v bigint")
    out = grouped_running_total(df, ["g"], [F.desc("s")], {"cum": "v"}, partitions=5).collect()
    for r in out:
        expected = sum(v for g, s, v in rows if g == r["g"] and s >= r["s"])
        assert r["cum"] == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_triangles_against_brute_force(spark, seed):
    edges, _ = random_graph(seed)
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    v = spark.range(40).select(F.col("id").cast("bigint"))
    got = {r["id"]: (r["degree"], r["triangles"]) for r in lk.vertex_features(v, e).collect()}
    adj = {i: set() for i in range(40)}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    es = set(edges)
    for x in range(40):
        t = sum(1 for a, b in itertools.combinations(sorted(adj[x]), 2) if (a, b) in es)
        assert got[x] == (len(adj[x]), t)


@pytest.mark.parametrize("seed", [4, 5])
def test_recommendations_against_brute_force(spark, seed):
    edges, labels = random_graph(seed)
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    lab = spark.createDataFrame(list(labels.items()), "id bigint, community bigint")
    v = spark.range(40).select(F.col("id").cast("bigint"))
    members = lk.labelled_vertices(v, lab)
    inner = lk.internal_edges(e, lab)
    got = {(r["user"], r["rank"]): (r["candidate"], r["score"]) for r in lk.recommend_concat(members, e, inner, 4).collect()}
    # brute force: S over the internal graph, all non-adjacent same-label candidates
    adj = {i: set() for i in range(40)}
    for a, b in edges:
        if labels.get(a) is not None and labels.get(a) == labels.get(b):
            adj[a].add(b)
            adj[b].add(a)
    friends = {i: set() for i in range(40)}
    for a, b in edges:
        friends[a].add(b)
        friends[b].add(a)
    es = set(edges)

    def weight(z):
        k = len(adj[z])
        if k <= 1:
            return 0.0
        t = sum(1 for a, b in itertools.combinations(sorted(adj[z]), 2) if (a, b) in es)
        return (1 + 2 * t / (k * (k - 1))) / k

    s = {x: sum(weight(z) for z in adj[x]) for x in labels}
    want = {}
    for u in labels:
        cands = [(round(s[u] + s[c], 9), c) for c in labels
                 if c != u and labels[c] == labels[u] and c not in friends[u] and s[u] + s[c] > 0]
        cands.sort(key=lambda x: (-x[0], x[1]))
        for i, (score, c) in enumerate(cands[:4], start=1):
            want[(u, i)] = c
    assert {key: c for key, (c, _) in got.items()} == want


def test_label_propagation_against_brute_force(spark):
    edges, _ = random_graph(9, n=30, p=0.1)
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    v = spark.range(32).select(F.col("id").cast("bigint"))
    got = {r["id"]: r["label"] for r in cd.label_propagation(v, e, 3).collect()}
    adj = {i: [] for i in range(32)}
    for a, b in edges:
        adj[a].append(b)
        adj[b].append(a)
    lab = {i: i for i in range(32)}
    for _ in range(3):
        new = {}
        for x in range(32):
            if not adj[x]:
                new[x] = lab[x]
                continue
            counts = {}
            for y in adj[x]:
                counts[lab[y]] = counts.get(lab[y], 0) + 1
            best = max(counts.values())
            new[x] = min(label for label, c in counts.items() if c == best)
        lab = new
    assert got == lab


def _brute_period_ranking(edges, paid, trusted_fraction, leader_fraction):
    out = {}
    for period in {p for p, _, _ in edges}:
        mine = [(s, d) for p, s, d in edges if p == period]
        population = len({v for e in mine for v in e})
        indeg = {}
        for _, d in mine:
            indeg[d] = indeg.get(d, 0) + 1
        order = sorted(indeg, key=lambda v: (-indeg[v], -v))
        n_trusted = int(population * trusted_fraction + 0.5)
        rank = {v: i + 1 for i, v in enumerate(order)}
        trusted = {v for v in order if rank[v] <= n_trusted}
        activity = {}
        for s, _ in mine:
            if s in trusted:
                activity[s] = activity.get(s, 0) + 1
        leaders = sorted(activity, key=lambda v: (-activity[v], -v))[: int(len(activity) * leader_fraction + 0.5)]
        for v in order:
            if rank[v] <= paid or v in trusted:
                out[(period, v)] = (indeg[v], rank[v], rank[v] <= paid, v in trusted,
                                    activity.get(v, 0), v in leaders)
    return out


def test_utc_month_at_midnight_boundary(spark):
    import datetime as dt

    from sociable.functions.columns import utc_month

    utc = dt.timezone.utc
    rows = [(dt.datetime(2025, 1, 31, 23, 59, 59, tzinfo=utc),), (dt.datetime(2025, 2, 1, 0, 0, 0, tzinfo=utc),)]
    df = spark.createDataFrame(rows, "event_time timestamp")
    got = [r[0] for r in df.select(utc_month()).collect()]
    assert got == [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]


def test_label_agreement_against_brute_force(spark):
    from sociable.operators.community import label_agreement

    rnd = random.Random(11)
    # community 1 is large and mixed, community 4 has no reference labels, ties occur
    labels = [(i, rnd.choice([1, 1, 1, 2, 3, 4])) for i in range(200)]
    reference = [(i, rnd.choice([7, 8, 9])) for i, c in labels if c != 4 and rnd.random() < 0.8]
    got = {r["community"]: (r["size"], r["circle"], r["circle_members"], round(r["share"], 9))
           for r in label_agreement(spark.createDataFrame(labels, "id bigint, community bigint"),
                                    spark.createDataFrame(reference, "id bigint, community bigint")).collect()}
    ref = dict(reference)
    want = {}
    for c in {c for _, c in labels}:
        members = [i for i, x in labels if x == c]
        counts = {}
        for i in members:
            if i in ref:
                counts[ref[i]] = counts.get(ref[i], 0) + 1
        if counts:
            top = min(counts, key=lambda r: (-counts[r], r))
            want[c] = (len(members), top, counts[top], round(counts[top] / len(members), 9))
        else:
            want[c] = (len(members), None, 0, 0.0)
    assert got == want


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_recommendations_with_nearly_equal_sums(spark, seed):
    """Sums a fraction of a rounding step apart: many scores tie only once they are rounded."""
    rnd = random.Random(seed)
    s = {i: (rnd.choice([0.0, 0.5, 0.7]) + rnd.randrange(12) * 2.3e-10 if i % 9 else 0.0) for i in range(150)}
    friends = {tuple(sorted(rnd.sample(range(150), 2))) for _ in range(200)}
    degree = {i: sum(i in pair and pair[0] % 2 == pair[1] % 2 for pair in friends) for i in s}
    sums = spark.createDataFrame([(i, i % 2, s[i], degree[i]) for i in s], "id long, community long, s double, degree long")
    found = lk.recommend_by_sums(sums, spark.createDataFrame(sorted(friends), "src long, dst long"), 4).collect()
    want = []
    for u in s:
        others = [v for v in s if v != u and v % 2 == u % 2 and tuple(sorted((u, v))) not in friends and s[u] + s[v] > 0]
        others.sort(key=lambda v: (-round(s[u] + s[v], 9), v))
        want += [(u, v, rank) for rank, v in enumerate(others[:4], 1)]
    assert sorted((r.user, r.candidate, r["rank"]) for r in found) == sorted(want)
