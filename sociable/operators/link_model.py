"""A trained model of friendships inside communities.

Every pair of one community is described by what the known friendships say
about it. For a pair that is itself a known friendship the features are those
of the graph without it, so known friends can serve as positive examples.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociable.operators.aggregates import adjacency, degrees
from sociable.operators.links import pairs_within_groups
from sociable.session import cut_lineage

FEATURES = ["shared", "shared_rarity", "popularity", "degree_low", "degree_high", "inner_low", "inner_high", "size", "density"]


def shared_friends(members: DataFrame, known: DataFrame) -> DataFrame:
    """``(src, dst, shared, rarity)`` for pairs of one community with common friends, inside it or not.

    ``rarity`` sums ``1 / degree`` over the common friends. Friends of a hub are paired in blocks.
    """
    hubs = degrees(known, "k").select(F.col("id").alias("middle"), (F.lit(1.0) / F.col("k")).alias("part"))
    around = adjacency(known).select(F.col("id").alias("middle"), F.col("nbr").alias("id")).join(members, "id").join(hubs, "middle")
    pairs = pairs_within_groups(around, ["community", "middle", "part"])
    return pairs.groupBy("src", "dst").agg(F.count("*").alias("shared"), F.sum("part").alias("rarity"))


def pair_features(members: DataFrame, known: DataFrame, value: str | None = None) -> DataFrame:
    """``(community, src, dst, friends, usable)`` and :data:`FEATURES` for all pairs of each community.

    ``members`` is ``(id, community)``, ``known`` the friendships ``(src, dst)``
    with ``src < dst``, also those between communities. ``friends`` marks known
    friendships. ``usable`` is false where a member has no known friendship at all.
    With ``value``, a column of ``members`` with one number each, pairs also have ``score``: the sum of both numbers.
    """
    known = known.select("src", "dst")
    deg = degrees(known, "k")
    around = adjacency(known)
    labels = members.select(F.col("id").alias("nbr"), F.col("community").alias("_nc"))
    near = around.join(deg.select(F.col("id").alias("nbr"), "k"), "nbr").join(labels, "nbr", "left").join(members, "id")
    same = F.coalesce((F.col("_nc") == F.col("community")).cast("long"), F.lit(0))
    sums = near.groupBy("id").agg(F.sum(F.lit(1.0) / F.col("k")).alias("pull"), F.sum(same).alias("inner"))
    facts = cut_lineage(members.join(deg, "id", "left").join(sums, "id", "left").na.fill(0, ["k", "pull", "inner"]))
    groups = facts.groupBy("community").agg(F.count_if(F.col("k") > 0).alias("n"), F.sum("inner").alias("ends"))
    # Pairs are many: what is known about members and communities comes with them, and they are joined once only.
    noted = shared_friends(members, known).join(known.withColumn("_known", F.lit(1)), ["src", "dst"], "full")
    pairs = pairs_within_groups(facts.join(groups, "community"), ["community", "n", "ends"], value=value, facts=["k", "pull", "inner"])
    pairs = pairs.join(noted, ["src", "dst"], "left")
    own = F.coalesce("_known", F.lit(0))
    degree = [F.col(f"{end}_k") - own for end in ("src", "dst")]
    inner = [F.col(f"{end}_inner") - own for end in ("src", "dst")]
    # a known friend's share of 1 / degree leaves the sum together with the friendship
    pull = (F.col("src_pull") + F.col("dst_pull")
            - F.when(own == 1, F.lit(1.0) / F.col("src_k") + F.lit(1.0) / F.col("dst_k")).otherwise(0.0))
    possible = F.greatest(F.col("n") * (F.col("n") - 1) / 2, F.lit(1))
    return pairs.select(
        "community", "src", "dst", (own == 1).alias("friends"), ((F.col("src_k") > 0) & (F.col("dst_k") > 0)).alias("usable"),
        F.log1p(F.coalesce("shared", F.lit(0))).alias("shared"), F.log1p(F.coalesce("rarity", F.lit(0.0))).alias("shared_rarity"),
        F.log1p(F.greatest(pull, F.lit(0.0))).alias("popularity"),
        F.log1p(F.least(*degree)).alias("degree_low"), F.log1p(F.greatest(*degree)).alias("degree_high"),
        F.log1p(F.least(*inner)).alias("inner_low"), F.log1p(F.greatest(*inner)).alias("inner_high"),
        F.log1p("n").alias("size"), F.log((F.col("ends") / 2 - own + 1) / possible).alias("density"),
        *(["score"] if value else []))


def train_link_model(pairs: DataFrame, strangers: int = 20, seed: int = 42) -> PipelineModel | None:
    """Logistic regression that tells known friends from other pairs; none without examples of both.

    About ``strangers`` other pairs are drawn for each known friendship and
    weighted up to their full number, so probabilities stay those of all pairs.
    """
    pairs = pairs.where("usable")
    count = pairs.agg(F.count_if("friends").alias("friends"), F.count_if(~F.col("friends")).alias("others")).first()
    if not count.friends or not count.others:
        return None
    share = min(1.0, strangers * count.friends / count.others)
    drawn = F.pmod(F.xxhash64(F.lit(seed), "src", "dst"), F.lit(1 << 30)) < int(share * (1 << 30))
    examples = pairs.where(F.col("friends") | drawn).select(
        *FEATURES, F.col("friends").cast("double").alias("label"), F.when(F.col("friends"), 1.0).otherwise(1 / share).alias("weight"))
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
             LogisticRegression(weightCol="weight", regParam=1e-6, maxIter=50)]
    return Pipeline(stages=steps).fit(cut_lineage(examples))


def link_probability(model: PipelineModel | None, pairs: DataFrame) -> DataFrame:
    """Adds ``probability``, from 0 to 1, that the two are friends; 0 without a model."""
    if model is None:
        return pairs.withColumn("probability", F.lit(0.0))
    scored = model.transform(pairs).withColumn("probability", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "prediction")
