"""A friendship model trained on known friendships and compared with NDCC on held-out ones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociable.operators import evaluation as ev
from sociable.operators import links as lk
from sociable.operators.link_model import link_probability, pair_features, train_link_model
from sociable.plans.common_sql import CIRCLE_LABELS_CTE, FRIEND_GRAPH_CTE, with_ctes
from sociable.plans.links import HELD_OUT_CTE, Community, circle_community
from sociable.session import cut_lineage, output_dir
from sociable.sources import sinks

log = logging.getLogger("sociable")


def link_model_run(c: Community, out: str, train_pct: int = 90, seed: int = 42) -> DataFrame:
    """``(community, src, dst, label, probability)`` for every pair of a community that is not a training friendship.

    Writes the scores, NDCC's beside the model's, to ``out/scores``, the model to ``out/model`` (absent if
    there was nothing to learn from) and to ``out/auc`` the areas under the ROC
    curve of model and NDCC over all pairs together.
    """
    split = cut_lineage(lk.split_edges(c.graph.edges, train_pct, seed).select("src", "dst", "split"))
    train = split.where(F.col("split") == "train").select("src", "dst")
    held = split.where(F.col("split") == "test").select("src", "dst", F.lit(1).alias("_held"))
    sums = lk.concat_sums(c.members, lk.internal_edges(train, c.members)).select("id", "s")
    pairs = cut_lineage(pair_features(c.members.join(sums, "id"), train, "s"))
    model = train_link_model(pairs, seed=seed)
    if model is not None:
        model.save(f"{out}/model")
    scored = link_probability(model, pairs.where(~F.col("friends"))).join(held, ["src", "dst"], "left")
    columns = ["community", "src", "dst", F.coalesce("_held", F.lit(0)).alias("label"), "probability"]
    scored.select(*columns, F.col("score").alias("ndcc")).write.parquet(f"{out}/scores")
    rows = c.members.sparkSession.read.parquet(f"{out}/scores")
    areas = None
    for name, score in {"model": "probability", "ndcc": "ndcc"}.items():
        area = ev.auc(rows.select(F.lit(0).alias("community"), "label", F.col(score).alias("score"))).select(
            F.lit(name).alias("method"), "positives", "negatives", "auc")
        areas = area if areas is None else areas.unionByName(area)
    areas.write.parquet(f"{out}/auc")
    return rows.drop("ndcc")


def link_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each pair of a circle community is to be friends; the model and its AUC beside NDCC's are written."""
    with sinks.replacing(spark, output_dir(spark, "link_model", data_dir)) as out:
        rows = link_model_run(circle_community(spark, data_dir), out)
        for area in spark.read.parquet(f"{out}/auc").collect():
            log.info("AUC of %s over %d held-out friendships: %.4f", area.method, area.positives, area.auc)
    return rows


#: The pairs and labels of the job; probabilities depend on the trained model.
LINK_MODEL_PAIRS_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE, HELD_OUT_CTE) + """
SELECT hc_.community, hc_.src, hc_.dst, CAST(CASE WHEN ts_.src IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
FROM hc_ LEFT JOIN ts_ ON ts_.src = hc_.src AND ts_.dst = hc_.dst
"""
