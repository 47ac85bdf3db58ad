"""Plan checks: no Python UDFs, no cartesian products, filters and columns pushed to the scans."""

from __future__ import annotations

import pytest

from sociable.plans import communities, friends, links, trust

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = [
    friends.degree_order, friends.friend_graph_stats, trust.trust_triplets, trust.role_trust_summary,
    trust.member_trust_profile, communities.community_modularity, communities.circle_overlap_with_friends,
    links.vertex_features, links.ndcc_concat_scores, links.ndcc_common_scores, links.recommend_friends,
    links.recommend_friends_common, links.auc,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_cartesian(spark, sf0001, query):
    plan = physical_plan(query(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan


def test_trust_scan_prunes_and_pushes(spark, sf0001):
    plan = physical_plan(trust.trust_in_degrees(spark, sf0001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scan
    assert "IsNotNull(src)" in scan[0] and "IsNotNull(dst)" in scan[0]
    assert "label" not in scan[0].split("ReadSchema")[1]
