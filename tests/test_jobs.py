"""End-to-end jobs on the odd tables: written files round-trip and results keep their invariants."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from sociable.operators import community as cd
from sociable.operators import evaluation
from sociable.plans import jobs
from sociable.plans import links as link_plans
from sociable.sources.friends import friend_graph
from tests.conftest import data_root


def lines_of(spark):
    return spark.read.parquet(os.path.join(data_root(), "odd", "friend_lines.parquet"))


def read_parts(path: str) -> str:
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    return "".join(open(os.path.join(path, p), encoding="utf-8").read() for p in parts)


def test_community_detection_run_writes_consistent_outputs(spark, tmp_path):
    out = str(tmp_path / "cd")
    run = jobs.community_detection_run(lines_of(spark), out)
    labels = {r["id"]: r["community"] for r in run.labels.collect()}
    fg = friend_graph(lines_of(spark))
    assert set(labels) == {r["id"] for r in fg.vertices.collect()}
    written = spark.read.text(f"{out}/vertex_labels").collect()
    parsed = {int(a): int(b) for a, b in (r["value"].strip("()").split(",") for r in written)}
    assert parsed == labels
    root = ET.fromstring(read_parts(f"{out}/graph.gexf"))
    assert len(list(root.iter("{http://www.gexf.net/1.2draft}node"))) == len(labels)
    total = run.modularity.first()
    assert total["q_positive"] >= total["q_total"]
    assert -0.5 <= total["q_total"] <= 1.0


def test_recommendations_never_suggest_friends(spark):
    recs = jobs.friend_recommendation_run(lines_of(spark), k=5)
    fg = friend_graph(lines_of(spark))
    both = fg.edges.select(F.col("src").alias("user"), F.col("dst").alias("candidate")).unionByName(
        fg.edges.select(F.col("dst").alias("user"), F.col("src").alias("candidate")))
    assert recs.join(both, ["user", "candidate"], "left_semi").count() == 0
    assert recs.where(F.col("user") == F.col("candidate")).count() == 0
    per_user = recs.groupBy("user").agg(F.max("rank").alias("r"), F.count("*").alias("n")).collect()
    assert all(r["r"] == r["n"] <= 5 for r in per_user)


def test_graph_export_keeps_loop_only_vertices(spark, tmp_path):
    out = str(tmp_path / "ge")
    vertices = jobs.graph_export_run(lines_of(spark), out)
    assert vertices.where(F.col("community") != 0).count() == 0
    root = ET.fromstring(read_parts(f"{out}/graph.gexf"))
    edges = list(root.iter("{http://www.gexf.net/1.2draft}edge"))
    assert all(e.get("source") != e.get("target") for e in edges)
    assert len(list(root.iter("{http://www.gexf.net/1.2draft}node"))) == vertices.count()


def test_large_only_recommendations_are_the_large_communities_share(spark):
    fg = friend_graph(lines_of(spark))
    labels = cd.detect_communities(fg.vertices, fg.edges).where(F.col("community") != 0).select("id", "community")
    labels = spark.createDataFrame(labels.collect(), labels.schema)
    large = cd.large_communities(fg.vertices, labels).select("community")
    everything = jobs.friend_recommendation_run(lines_of(spark), k=3, labels=labels)
    restricted = jobs.friend_recommendation_run(lines_of(spark), k=3, labels=labels, large_only=True)
    want = everything.join(large, "community", "left_semi").select(*restricted.columns)

    def rows(df):
        # sums taken in a different order may differ in the last bit
        return sorted(df.withColumn("score", F.round("score", 9)).collect())

    assert rows(restricted) == rows(want)
    assert restricted.join(large, "community", "left_anti").count() == 0


def test_held_out_auc_under_circle_labels_is_the_circle_auc(spark):
    folder = os.path.join(data_root(), "odd")
    c = link_plans.circle_community(spark, folder)
    labels = c.members.select("id", "community")
    got = link_plans.held_out_auc(c.graph, labels)
    want = link_plans.auc(spark, folder)
    assert sorted(got.drop("size").collect()) == sorted(want.collect())
    sizes = {r["community"]: r["size"] for r in labels.groupBy("community").count().withColumnRenamed(
        "count", "size").collect()}
    assert all(r["size"] == sizes[r["community"]] for r in got.collect())


def test_detected_link_prediction_auc_covers_detected_communities(spark):
    folder = os.path.join(data_root(), "odd")
    got = link_plans.detected_link_prediction_auc(spark, folder).collect()
    fg = friend_graph(lines_of(spark))
    detected = {r["community"] for r in cd.detect_communities(fg.vertices, fg.edges).collect() if r["community"]}
    assert {r["community"] for r in got} <= detected
    assert all(r["positives"] > 0 and r["negatives"] > 0 and 0.0 <= r["auc"] <= 1.0 for r in got)


def test_auc_is_the_same_when_pairs_are_counted_in_small_blocks(spark, monkeypatch):
    """Members of several blocks, scores compared in several parts, and members at 0 with and without held-out edges."""
    monkeypatch.setattr(evaluation, "PAIR_BLOCK", 7)
    monkeypatch.setattr(evaluation, "LEVELS_AT_ONCE", 2)
    sums = [(i, i % 2, float(i % 9) / 8) for i in range(60)]
    pairs = [(a, b) for a in range(60) for b in range(a + 1, 60) if a % 2 == b % 2]
    known = {(a, b): (a * b) % 3 == 0 for a, b in pairs if (a + 3 * b) % 5 == 0}
    got = evaluation.auc_of_sums(
        spark.createDataFrame(sums, "id long, community long, s double"),
        spark.createDataFrame([(a % 2, a, b, held) for (a, b), held in known.items()], "community long, src long, dst long, held boolean"),
        spark.createDataFrame([(0, 2.0), (1, 1.75)], "community long, best double"))
    rows = [(a % 2, int((a, b) in known), (sums[a][2] + sums[b][2]) / (2.0, 1.75)[a % 2])
            for a, b in pairs if known.get((a, b), True) and sums[a][2] + sums[b][2] > 0]
    want = evaluation.auc(spark.createDataFrame(rows, "community long, label int, score double"))
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() == 2
