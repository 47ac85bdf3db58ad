"""Trust scores, mutual groups, past profiles, circle suggestions and erasure, against plain loops and SQL."""

from __future__ import annotations

import os
import random

import pytest

from sociable.operators import influence
from sociable.operators.influence import pagerank
from sociable.plans import memberships, standing
from sociable.session import output_dir
from sociable.sources.sinks import current_result
from tests.conftest import data_root
from tests.oracle import assert_matches, duck

CASES = [
    (standing.mutual_trust_groups, standing.MUTUAL_TRUST_GROUPS_SQL),
    (standing.trust_event_profiles_job, standing.TRUST_EVENT_PROFILES_SQL),
    (memberships.circle_recommendation_job, memberships.CIRCLE_RECOMMENDATION_SQL),
    (memberships.member_erasure_job, memberships.MEMBER_ERASURE_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", ["odd"])
def test_matches_sql(spark, query, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_matches(query(spark, path), duck(path), sql)


def test_erasing_again_finds_nobody(spark, sf0001):
    memberships.member_erasure_job(spark, sf0001)
    first = current_result(spark, output_dir(spark, "erased_members", sf0001))
    assert memberships.member_erasure_job(spark, first).count() == 0
    again = current_result(spark, output_dir(spark, "erased_members", first))
    for name in ("members", "friend_lines", "trust_events", "circles", "circle_members"):
        assert spark.read.parquet(f"{again}/{name}.parquet").count() == spark.read.parquet(f"{first}/{name}.parquet").count() > 0


@pytest.mark.parametrize("seed", [1, 2])
def test_pagerank_solves_its_equation(spark, seed):
    """Random graphs with vertices that no edge leaves or reaches, one that very many edges reach, and a chain."""
    rng, n = random.Random(seed), 120
    edges = {(rng.randrange(n // 2), rng.choice([0, rng.randrange(n - 10)])) for _ in range(300)} | {(i, i + 1) for i in range(60, 80)}
    edges = {(a, b) for a, b in edges if a != b}
    found = pagerank(spark.range(n), spark.createDataFrame(sorted(edges), "src long, dst long")).collect()
    score = {r.id: r.score for r in found}
    out = {v: [b for a, b in edges if a == v] for v in range(n)}
    assert len(score) == n and sum(score.values()) == pytest.approx(1)
    idle = sum(score[v] for v in range(n) if not out[v])
    for v in range(n):
        received = sum(score[u] / len(out[u]) for u in range(n) if v in out[u])
        assert score[v] == pytest.approx(0.15 / n + 0.85 * (received + idle / n), rel=1e-3)


def test_scores_move_between_rounds_but_edges_stay(spark, monkeypatch):
    rounds, cut = [], influence.cut_lineage

    def watched(df, measured=False):
        if measured:
            rounds.append(df._jdf.queryExecution().optimizedPlan().toString())
        return cut(df, measured)

    monkeypatch.setattr(influence, "cut_lineage", watched)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1)], "src bigint, dst bigint")
    scores = influence.pagerank(spark.range(1, 5), edges, tolerance=0.5)
    assert rounds and all("InMemoryRelation" in plan for plan in rounds)
    assert abs(scores.agg({"score": "sum"}).first()[0] - 1) < 1e-9
