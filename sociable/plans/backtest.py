"""How many held-out friendships the friend recommendations would have suggested."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociable.operators import links as lk
from sociable.plans.common_sql import CIRCLE_LABELS_CTE, FRIEND_GRAPH_CTE, with_ctes
from sociable.plans.links import HELD_OUT_CTE, Community, circle_community, split_community_edges
from sociable.session import cut_lineage

log = logging.getLogger("sociable")


def recommendation_recall(c: Community, k: int = 10, train_pct: int = 90, seed: int = 42) -> DataFrame:
    """``(community, method, held_out, hits, recall)`` of lists of ``k`` made from the training friendships.

    Each held-out friendship counts twice, once in the list of either end. The
    lists come from the recommendation operators, which keep no more than
    ``k`` candidates a member, so they are small beside the community's pairs.
    """
    _, train, test = split_community_edges(c, train_pct, seed)
    expected = cut_lineage(test.select("community", F.col("src").alias("user"), F.col("dst").alias("candidate")).unionByName(
        test.select("community", F.col("dst").alias("user"), F.col("src").alias("candidate"))))
    weights = lk.community_weights(c.members, train)
    lists = {
        "concat": lk.recommend_concat(c.members, train, train, k),
        "common": lk.recommend_common(train, weights, train, k),
    }
    held_out = expected.groupBy("community").agg(F.count("*").alias("held_out"))
    found = None
    for method, suggested in lists.items():
        hits = expected.join(suggested.select("user", "candidate"), ["user", "candidate"]).groupBy("community").agg(
            F.count("*").alias("hits"))
        rows = held_out.join(hits, "community", "left").select(
            "community", F.lit(method).alias("method"), "held_out", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))
        found = rows if found is None else found.unionByName(rows)
    return cut_lineage(found.withColumn("recall", F.col("hits") / F.col("held_out")))


def recommendation_backtest_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recall of the ``k`` recommendations per circle community and scoring method; the totals are logged."""
    rows = recommendation_recall(circle_community(spark, data_dir), k)
    for total in rows.groupBy("method").agg(F.sum("hits").alias("hits"), F.sum("held_out").alias("held_out")).collect():
        log.info("%s recommendations: %d of %d held-out friendships found, recall %.4f",
                 total.method, total.hits, total.held_out, total.hits / total.held_out)
    return rows


RECOMMENDATION_RECALL_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE, HELD_OUT_CTE) + """,
pairs_ AS (
    SELECT 'concat' AS method, src, dst, raw AS score FROM raw_
    UNION ALL
    SELECT 'common', least(x.nbr, y.nbr), greatest(x.nbr, y.nbr), sum(tw_.w)
    FROM tadj_ x JOIN tadj_ y ON x.id = y.id AND x.nbr < y.nbr JOIN tw_ ON tw_.id = x.id
    WHERE NOT EXISTS (SELECT 1 FROM tr_ WHERE tr_.src = x.nbr AND tr_.dst = y.nbr)
    GROUP BY ALL),
lists_ AS (
    SELECT method, member, candidate FROM (
        SELECT method, src AS member, dst AS candidate, score FROM pairs_
        UNION ALL SELECT method, dst, src, score FROM pairs_)
    WHERE score > 0
    QUALIFY row_number() OVER (PARTITION BY method, member ORDER BY round(score, 9) DESC, candidate) <= 10),
expected_ AS (
    SELECT community, src AS member, dst AS candidate FROM ts_ UNION ALL SELECT community, dst, src FROM ts_)
SELECT community, m.method, count(*) AS held_out, count(lists_.member) AS hits, count(lists_.member) / count(*) AS recall
FROM expected_ CROSS JOIN (VALUES ('concat'), ('common')) m(method) LEFT JOIN lists_ USING (method, member, candidate)
GROUP BY community, m.method
"""
