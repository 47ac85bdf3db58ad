"""Small hand-checked graphs: features, NDCC scores, modularity, ties, rounding, split and AUC."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sociable.operators import community as cd
from sociable.operators import evaluation as ev
from sociable.operators import graph as gr
from sociable.operators import links as lk
from sociable.operators.aggregates import adjacency, degrees

# A wheel (hub 10, rim 11 to 15), a bridge to a square with one diagonal (20 to 23), and a tail (24, 25).
RIM = [11, 12, 13, 14, 15]
SMALL_EDGES = [*((10, v) for v in RIM), *zip(RIM, RIM[1:] + RIM[:1]), (20, 15), (20, 21), (21, 22), (23, 22), (23, 20),
               (20, 22), (23, 24), (25, 24)]
SMALL_VERTICES = sorted({v for edge in SMALL_EDGES for v in edge})
NEIGHBOURS = {v: {a + b - v for a, b in SMALL_EDGES if v in (a, b)} for v in SMALL_VERTICES}
TRIANGLES = {v: sum(b in NEIGHBOURS[a] for a, b in itertools.combinations(own, 2)) for v, own in NEIGHBOURS.items()}


def weight(v):
    """One plus the clustering coefficient, by degree; a single neighbour tells nothing."""
    k = len(NEIGHBOURS[v])
    return (1 + 2 * TRIANGLES[v] / (k * (k - 1))) / k if k > 1 else 0.0


def strangers():
    return [(a, b) for a, b in itertools.combinations(SMALL_VERTICES, 2) if b not in NEIGHBOURS[a]]


@pytest.fixture(scope="module")
def small(spark):
    raw = spark.createDataFrame(SMALL_EDGES, "src bigint, dst bigint")
    edges = raw.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    vertices = spark.createDataFrame([(v,) for v in SMALL_VERTICES], "id bigint")
    return vertices, edges, raw


def one_community(vertices):
    return vertices.withColumn("community", F.lit(1).cast("bigint"))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_features_and_weights(small):
    vertices, edges, _ = small
    feats = lk.ndcc_weights(lk.vertex_features(vertices, edges))
    assert as_dict(feats, "id", "degree") == {v: len(own) for v, own in NEIGHBOURS.items()}
    assert as_dict(feats, "id", "triangles") == TRIANGLES
    assert as_dict(feats, "id", "weight") == pytest.approx({v: weight(v) for v in SMALL_VERTICES}, abs=1e-6)


def test_concat_scores(small):
    vertices, edges, _ = small
    members = one_community(vertices)
    inner = lk.internal_edges(edges, members)
    scores = {(r["src"], r["dst"]): r["score"] for r in lk.concat_scores(members, edges, inner, block_size=3).collect()}
    around = {v: sum(map(weight, own)) for v, own in NEIGHBOURS.items()}
    assert scores == pytest.approx({(a, b): around[a] + around[b] for a, b in strangers()}, abs=1e-6)


def test_common_scores(small):
    vertices, edges, _ = small
    members = one_community(vertices)
    inner = lk.internal_edges(edges, members)
    weights = lk.community_weights(members, inner)
    scores = lk.common_neighbour_scores(inner, weights, edges, block_size=2).collect()
    shared = {(a, b): NEIGHBOURS[a] & NEIGHBOURS[b] for a, b in strangers()}
    want = {pair: sum(map(weight, both)) for pair, both in shared.items() if both}
    assert {(r["src"], r["dst"]): r["score"] for r in scores} == pytest.approx(want, abs=1e-6)


@pytest.mark.parametrize("groups", [[[10, *RIM], [20, 21, 22, 23, 24, 25]], [[10, *RIM], [20, 21, 22, 23], [24], [25]],
                                    [[10, 20, 22], [*RIM, 21, 23, 24, 25]]])
def test_modularity(spark, small, groups):
    vertices, edges, _ = small
    labels = spark.createDataFrame([(v, c) for c, own in enumerate(groups, 1) for v in own], "id bigint, community bigint")
    m = len(SMALL_EDGES)
    terms = [sum(a in own and b in own for a, b in SMALL_EDGES) / m - (sum(len(NEIGHBOURS[v]) for v in own) / (2 * m)) ** 2
             for own in groups]
    total = cd.modularity_total(cd.community_modularity(cd.graph_degrees(vertices, edges), edges, labels, m)).first()
    assert total["q_positive"] == pytest.approx(sum(t for t in terms if t > 0), abs=1e-6)
    assert total["q_total"] == pytest.approx(sum(terms), abs=1e-6)


def test_split_is_seeded(spark):
    edges = spark.createDataFrame([(a, b) for a in range(40) for b in range(a + 1, 40)], "src bigint, dst bigint")

    def held_out(df):
        return {(min(r[:2]), max(r[:2])) for r in lk.split_edges(df).where("split = 'test'").select("src", "dst").collect()}

    assert held_out(edges) == held_out(edges.orderBy(F.desc("dst"), "src"))
    assert 0.05 * 780 < len(held_out(edges)) < 0.15 * 780


def test_no_pair_is_missed_on_a_long_path(spark):
    """On a path every vertex can pair or join, so none may end alone."""
    edges = spark.createDataFrame([(i, i + 1) for i in range(399)], "src bigint, dst bigint")
    vertices = spark.range(400).select("id")
    none = spark.createDataFrame([], "id bigint, community bigint")
    placed = cd.assign_by_gain(adjacency(edges), cd.graph_degrees(vertices, edges), none, 399).collect()
    sizes = Counter(r["community"] for r in placed)
    assert len({r["id"] for r in placed}) == len(placed) and min(sizes.values()) >= 2
    assert {r["id"] for r in placed} >= set(range(1, 399))


def test_greedy_rounds_keep_the_planner_informed(spark):
    """Estimates that multiply from round to round end in plans that take longer than the moves."""
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 400)], "src long, dst long")
    vertices = spark.range(1, 401)
    none = vertices.select("id", F.col("id").alias("community")).limit(0)
    placed = cd.assign_by_gain(adjacency(edges), cd.graph_degrees(vertices, edges), none, 399)
    assert placed.count() >= 398
    assert int(str(placed._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1_000_000


def test_vertex_zero_can_found_a_community(spark):
    edges = spark.createDataFrame([(0, i) for i in range(1, 12)], "src bigint, dst bigint")
    found = cd.detect_communities(spark.range(12).select("id"), edges).collect()
    assert {r["community"] for r in found} == {1} and all(r["stage"] != "none" for r in found)


def test_auc_with_ties(spark):
    rows = spark.createDataFrame(
        [(1, 1, 1.0), (1, 1, 0.5), (1, 0, 0.5), (1, 0, 0.25), (1, 1, 0.25), (1, 0, 0.125)],
        "community bigint, label int, score double")
    assert ev.auc(rows).first()["auc"] == pytest.approx(0.777778, abs=1e-6)
    roc = {r["threshold"]: (r["tpr"], r["fpr"]) for r in ev.roc_curve(rows).collect()}
    assert roc[1.0] == pytest.approx((1 / 3, 0.0))
    assert roc[0.125] == pytest.approx((1.0, 1.0))


# three hubs with leaves; hub 3 shares neighbours with hub 2; an isolated edge, a loop and a small cluster
HUB_EDGES = ([(1, x) for x in range(100, 116)] + [(2, x) for x in range(200, 214)]
             + [(3, x) for x in range(200, 207)] + [(3, x) for x in range(300, 306)]
             + [(400, 401), (500, 500), (600, 601), (600, 602), (601, 602), (600, 603), (600, 604)])


def hub_graph(spark, edges):
    raw = spark.createDataFrame(edges, "src bigint, dst bigint")
    vertices = gr.endpoint_ids(raw)
    simple = raw.where("src <> dst").select(F.least("src", "dst").alias("src"),
                                            F.greatest("src", "dst").alias("dst")).distinct()
    return vertices, simple


def test_hub_phase_merges(spark):
    vertices, edges = hub_graph(spark, HUB_EDGES)
    n, m = cd.graph_size(vertices, edges)
    assert (n, m) == (47, 49)
    deg = cd.graph_degrees(vertices, edges)
    cands = cd.hub_candidates(deg, n, m).orderBy("rank").collect()
    assert [(r["id"], r["threshold"]) for r in cands][:3] == [(1, 2), (2, 7), (3, 12)]
    seeded = cd.seed_hubs(adjacency(edges), deg, n, m).collect()
    comm = {r["id"]: r["community"] for r in seeded}
    assert {v for v, c in comm.items() if c == comm[1]} == {1, *range(100, 116)}
    assert comm[3] == comm[2]
    assert {v for v, c in comm.items() if c == comm[2]} == {2, 3, *range(200, 214), *range(300, 306)}


def test_hub_budget(spark):
    vertices, edges = hub_graph(spark, HUB_EDGES[:43])
    n, m = cd.graph_size(vertices, edges)
    assert (n, m) == (39, 43)
    deg = cd.graph_degrees(vertices, edges)
    placed = cd.absorb_neighbors(adjacency(edges), deg, cd.hub_candidates(deg, n, m), n).collect()
    hubs = {r["id"] for r in placed if r["stage"] == "hub"}
    assert hubs == {1, 2}
    assert len(placed) == 32


def test_detection_labels_every_vertex(spark):
    vertices, edges = hub_graph(spark, HUB_EDGES)
    labels = cd.detect_communities(vertices, edges).collect()
    by_id = {r["id"]: r for r in labels}
    assert set(by_id) == {r["id"] for r in vertices.collect()}
    for v in (400, 401, 500):
        assert by_id[v]["community"] == 0 and by_id[v]["stage"] == "none"
    assert by_id[604]["stage"] == "leaf" and by_id[604]["community"] == by_id[600]["community"]
    assert by_id[601]["community"] != 0 and by_id[603]["community"] != 0
    assert by_id[100]["community"] == by_id[1]["community"]


# property multigraph: four members, parallel and reversed edges, a loop and an unknown endpoint
PEOPLE = [(1, "ann", "student", 28), (2, "bo", "postdoc", 31), (3, "cy", "prof", 50), (4, "di", "prof", 30)]
LINKS = [(1, 2, 1), (1, 2, 4), (3, 2, 2), (2, 3, 1), (3, 3, 7), (2, 9, 1)]


@pytest.fixture(scope="module")
def people(spark):
    v = spark.createDataFrame(PEOPLE, "id bigint, name string, role string, age int")
    e = spark.createDataFrame(LINKS, "src bigint, dst bigint, weight int")
    return gr.from_tables(v, e, {"name": "unknown", "role": "missing", "age": 0})


def test_property_graph_operators(people):
    from sociable.operators import aggregates as agg

    assert people.vertices.count() == 5
    assert as_dict(agg.degrees(people.edges), "id", "degree") == {1: 2, 2: 5, 3: 4, 9: 1}
    merged = agg.group_edges(people.edges, weight=F.sum("weight")).collect()
    assert len(merged) == 5
    assert {(r["src"], r["dst"]): r["weight"] for r in merged}[(1, 2)] == 5
    nbrs = {r["id"]: [x["id"] for x in r["neighbors"]] for r in agg.collect_neighbors(people, "in").collect()}
    assert nbrs[2] == [1, 1, 3] and nbrs[1] == [] and nbrs[4] == []
    means = as_dict(agg.neighbor_mean(people, "age"), "id", "mean")
    assert means[2] == pytest.approx((28 + 28 + 50) / 3)
    assert (means[3], means[9], means[1], means[4]) == (40.5, 31.0, 0.0, 0.0)
    ages = as_dict(agg.add_in_degree(people, "age"), "id", "age")
    assert ages == {1: 28, 2: 34, 3: 52, 4: 30, 9: 1}
    older = gr.subgraph(people, F.col("age") > 30)
    assert {r["id"] for r in older.vertices.collect()} == {2, 3}
    assert sorted((r["src"], r["dst"]) for r in older.edges.collect()) == [(2, 3), (3, 2), (3, 3)]
    twice = gr.reverse(gr.reverse(people)).edges
    assert sorted(twice.collect()) == sorted(people.edges.collect())


def sequential_greedy(edges, labels=None):
    """Test model: visit vertices one at a time (degree descending, id ascending)."""
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    m = len(edges)
    k = {v: len(n) for v, n in adj.items()}
    lab = dict(labels or {})
    for v in sorted(adj, key=lambda x: (-k[x], x)):
        if v in lab or k[v] <= 1:
            continue
        best = None
        for u in adj[v]:
            c = lab.get(u)
            e = 1 if c is None else sum(1 for w in adj[v] if lab.get(w) == c)
            gain = 2 * m * e - k[u] * k[v]
            key = (-gain, c is None, c if c is not None else 0, u)
            if best is None or key < best[0]:
                best = (key, u, c)
        _, u, c = best
        if c is None:
            lab[v] = v
            lab[u] = v
        else:
            lab[v] = c
    return lab


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_ordered_schedule_matches_sequential_model(spark, seed):
    import random

    rnd = random.Random(seed)
    edges = [(a, b) for a, b in itertools.combinations(range(30), 2) if rnd.random() < 0.12]
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    v = gr.endpoint_ids(e)
    deg = cd.graph_degrees(v, e)
    empty = spark.createDataFrame([], "id bigint, community bigint")
    got = {r["id"]: r["community"] for r in
           cd.assign_by_gain(adjacency(e), deg, empty, len(edges), schedule="ordered").collect()}
    assert got == sequential_greedy(edges)


def test_small_graph_in_visit_order(spark, small):
    vertices, edges, _ = small
    none = spark.createDataFrame([], "id bigint, community bigint")
    placed = cd.assign_by_gain(adjacency(edges), cd.graph_degrees(vertices, edges), none, len(SMALL_EDGES), schedule="ordered")
    assert as_dict(placed, "id", "community") == sequential_greedy([tuple(sorted(edge)) for edge in SMALL_EDGES])
