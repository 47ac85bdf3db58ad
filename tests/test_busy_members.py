"""Members with very many friends, circles or trusters: results are right, and no join brings all of one together with all of another."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from sociable.operators.aggregates import neighbor_mean
from sociable.operators.graph import Graph
from sociable.plans.communities import circle_overlap
from sociable.plans.memberships import recommend_circles
from sociable.plans.trust import role_summary


def join_rows(df) -> list[int]:
    """The rows that each join of the plan gave, most first, once ``df`` has run."""
    df.collect()
    found, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            if "Join" in name:
                found.append(node.metrics().get("numOutputRows").get().value())
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return sorted(found, reverse=True)


def hub(spark, size: int = 300):
    """Made up: member 0 is in all circles and has all others as friends, who are in one circle each."""
    edges = spark.range(1, size + 1).select(F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst"))
    circles = spark.range(1, size + 1).select(F.col("id").alias("circle_id"))
    inside = circles.select("circle_id", F.col("circle_id").alias("member_id")).unionByName(
        circles.select("circle_id", F.lit(0).cast("bigint").alias("member_id")))
    return edges, circles, inside


def test_overlap_of_a_hub_with_its_circles(spark):
    edges, circles, inside = hub(spark)
    overlap = circle_overlap(edges, circles, inside)
    assert join_rows(overlap)[0] <= 1000
    assert {tuple(row)[1:] for row in overlap.collect()} == {(2, 1, 299, 1.0)}


def test_circles_of_a_hub_for_its_friends(spark):
    edges, circles, inside = hub(spark)
    users = spark.range(1, 301)
    found = recommend_circles(users, edges, circles, inside)
    assert join_rows(found)[0] <= 5000
    lists = {}
    for row in found.collect():
        lists.setdefault(row.user, []).append((row["rank"], row.circle_id, row.friends))
    for user in range(1, 301):
        assert sorted(lists[user]) == [(i + 1, c, 1) for i, c in enumerate([c for c in range(1, 12) if c != user][:10])]


def test_recommended_circles_with_any_number_of_busy_members(spark):
    draw = random.Random(5)
    edges = {tuple(sorted(draw.sample(range(40), 2))) for _ in range(150)}
    inside = {(draw.randrange(30), int(40 * draw.random() ** 2)) for _ in range(200)}
    friends = {}
    for a, b in edges:
        friends.setdefault(a, set()).add(b)
        friends.setdefault(b, set()).add(a)
    expected = set()
    for user, near in friends.items():
        counts = Counter(c for c, member in inside if member in near and (c, user) not in inside)
        best = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:4]
        expected |= {(user, c, n, i + 1) for i, (c, n) in enumerate(best)}
    tables = (spark.range(40), spark.createDataFrame(sorted(edges), "src bigint, dst bigint"), spark.range(30).toDF("circle_id"),
              spark.createDataFrame(sorted(inside), "circle_id bigint, member_id bigint"))
    for many in (0, 6, 100):
        assert {tuple(row) for row in recommend_circles(*tables, k=4, many=many).collect()} == expected


def trusted_by_all(spark, size: int = 1000) -> Graph:
    """Made up: member 0 is trusted three times by each of the others."""
    vertices = spark.range(size + 1).select("id", F.lit("staff").alias("role"), (F.col("id") % 2 * 10 + 20).cast("int").alias("age"))
    edges = spark.range(3 * size).select((F.col("id") % size + 1).alias("src"), F.lit(0).cast("bigint").alias("dst"), F.lit("Trusts").alias("label"))
    return Graph(vertices, edges)


def test_roles_are_counted_before_a_trusted_member_is_looked_up(spark):
    summary = role_summary(trusted_by_all(spark))
    rows = join_rows(summary)
    assert rows[0] <= 1000 and rows[1] <= 10
    assert [tuple(row) for row in summary.collect()] == [("staff", "staff", 3000, 1000, 0)]


def test_mean_age_joins_edges_with_their_sources_only(spark):
    means = neighbor_mean(trusted_by_all(spark), "age")
    assert sum(rows >= 3000 for rows in join_rows(means)) == 1
    assert means.where("id = 0").first()["mean"] == 25.0
