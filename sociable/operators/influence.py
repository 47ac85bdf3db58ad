"""Scores of vertices by whom they are trusted by, where trust from high scorers counts more."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociable.operators.aggregates import out_degrees
from sociable.session import cut_lineage

log = logging.getLogger("sociable.influence")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``(id, score)`` for every vertex; the scores add up to 1.

    ``edges`` are distinct ``(src, dst)`` without loops. A vertex passes ``damping`` of its score on in equal parts along
    its edges, or to all vertices if it has none. Rounds go on until no score changes by more than ``tolerance`` of
    itself; what is left to change is then at most ``damping / (1 - damping)`` times as much. What a vertex receives is
    summed before the shuffle, so that one with very many edges is no single task's work. The edges are dealt by source
    and sorted once; rounds move only scores.
    """
    n = vertices.count()
    degrees = out_degrees(edges, "out")
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    links = cut_lineage(edges.join(degrees.withColumnRenamed("id", "src"), "src").select("src", "dst", "out"))
    links = links.repartition(partitions, "src").sortWithinPartitions("src").persist()
    scores = cut_lineage(vertices.select("id").join(degrees.select("id", F.lit(False).alias("_has")), "id", "left").select(
        "id", F.coalesce("_has", F.lit(True)).alias("ends"), F.lit(1.0 / max(n, 1)).alias("score"), F.lit(0.0).alias("before")))
    rounds = 0
    while True:
        idle, change = scores.agg(F.coalesce(F.sum(F.when(F.col("ends"), F.col("score"))), F.lit(0.0)),
                                  F.coalesce(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")), F.lit(0.0))).first()
        if change <= tolerance:
            log.info("scores settled after %d rounds; vertices without edges hold %.4f", rounds, idle)
            links.unpersist()
            return scores.select("id", "score")
        rounds += 1
        received = links.join(scores.select(F.col("id").alias("src"), "score"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("score") / F.col("out")).alias("received"))
        score = (1 - damping) / n + damping * (F.coalesce("received", F.lit(0.0)) + idle / n)
        scores = cut_lineage(scores.join(received, "id", "left").select(
            "id", "ends", score.alias("score"), F.col("score").alias("before")), measured=True)
