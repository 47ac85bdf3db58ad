"""ROC curves and AUC of labelled link scores, per community.

Scores are first reduced to one row per (community, rounded score) with the
numbers of positive and negative rows; curves and areas come from running
totals over those rows, computed by :func:`grouped_running_total` so that one
large community is still spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociable.operators.ordering import grouped_running_total
from sociable.session import cut_lineage

SCORE_DIGITS = 9
#: Members of a community whose pairs with as many others are counted at once.
PAIR_BLOCK = 4096
#: Scores that the pairs of two blocks are compared with at once.
LEVELS_AT_ONCE = 16384


def score_counts(labeled: DataFrame, zero_bucket: DataFrame | None = None) -> DataFrame:
    """``(community, threshold, pos, neg)`` per distinct rounded score.

    ``zero_bucket`` optionally adds ``(community, pos, neg)`` counts of
    candidates that were never scored, at score 0.
    """
    counts = labeled.groupBy("community", F.round("score", SCORE_DIGITS).alias("threshold")).agg(
        F.sum(F.col("label").cast("bigint")).alias("pos"),
        F.sum((F.lit(1) - F.col("label")).cast("bigint")).alias("neg"),
    )
    if zero_bucket is not None:
        extra = zero_bucket.select("community", F.lit(0.0).alias("threshold"),
                                   F.col("pos").cast("bigint").alias("pos"),
                                   F.col("neg").cast("bigint").alias("neg"))
        counts = counts.unionByName(extra).groupBy("community", "threshold").agg(
            F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return counts.where((F.col("pos") > 0) | (F.col("neg") > 0))


def _cumulative(counts: DataFrame) -> DataFrame:
    counts = cut_lineage(counts)
    totals = counts.groupBy("community").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = grouped_running_total(counts, ["community"], [F.desc("threshold")], {"tp": "pos", "fp": "neg"})
    return cum.join(totals, "community").where((F.col("P") > 0) & (F.col("N") > 0))


def roc_curve(labeled: DataFrame, zero_bucket: DataFrame | None = None) -> DataFrame:
    """``(community, threshold, tpr, fpr)``: rates of rows scoring at least each distinct score."""
    cum = _cumulative(score_counts(labeled, zero_bucket))
    return cum.select(
        "community", "threshold",
        (F.col("tp") / F.col("P")).alias("tpr"),
        (F.col("fp") / F.col("N")).alias("fpr"),
    )


def auc(labeled: DataFrame, zero_bucket: DataFrame | None = None) -> DataFrame:
    """``(community, positives, negatives, auc)``: chance a positive outscores a negative, ties half."""
    cum = _cumulative(score_counts(labeled, zero_bucket))
    below = F.col("N") - F.col("fp")
    wins = F.col("pos").cast("double") * (below.cast("double") + F.col("neg").cast("double") / F.lit(2.0))
    per = cum.groupBy("community", "P", "N").agg(F.sum(wins).alias("_w"))
    return per.select(
        "community",
        F.col("P").cast("bigint").alias("positives"),
        F.col("N").cast("bigint").alias("negatives"),
        (F.col("_w") / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("auc"),
    )


def _count_pairs(block: pd.DataFrame) -> pd.DataFrame:
    """How many sums of one number of ``a`` and one of ``b``, over ``best``, round to less than each of ``levels`` and to just that."""
    row = block.iloc[0]
    a, b, levels = row["a"], row["b"], np.sort(row["levels"])
    half = 0.5 * 10.0 ** -SCORE_DIGITS
    bounds = np.stack([levels - half, levels + half], axis=1).ravel()
    found = np.zeros(len(bounds) + 1, np.int64)
    same = row["bi"] == row["bj"]
    for start in range(0, len(a), 64):
        sums = a[start:start + 64, None] + b[None, :]
        if same:  # each pair once, and no member with itself
            sums = sums[np.arange(len(b))[None, :] > np.arange(start, start + len(sums))[:, None]]
        found += np.bincount(np.searchsorted(bounds, sums.ravel() / row["best"], "right"), minlength=len(found))
    below = np.cumsum(found)
    return pd.DataFrame({"community": row["community"], "threshold": levels, "below": below[0:-1:2], "equal": found[1::2]})


def pairs_at_levels(sums: DataFrame, levels: DataFrame, best: DataFrame) -> DataFrame:
    """``(community, threshold, below, equal)``: pairs of members that score less than each level, and as much.

    A pair's score is the sum of both members' ``s`` over the community's ``best``, rounded. Blocks of members meet in
    tasks of their own, which return counts only, so no pair is ever written or shuffled.
    """
    spark = sums.sparkSession
    sizes = sums.groupBy("community").agg(F.ceil(F.count("*") / PAIR_BLOCK).cast("int").alias("nb")).join(best, "community")
    parts = levels.groupBy("community").agg(F.ceil(F.count("*") / LEVELS_AT_ONCE).cast("int").alias("parts"))
    sizes = cut_lineage(sizes.join(parts, "community"))
    blocks = cut_lineage(sums.join(sizes, "community").groupBy("community", "nb", F.pmod(F.xxhash64("id"), "nb").cast("int").alias("block")).agg(
        F.sort_array(F.collect_list("s")).alias("s")))
    left = blocks.select("community", F.col("block").alias("bi"), F.explode(F.expr("sequence(block, nb - 1)")).alias("bj"), F.col("s").alias("a"))
    right = blocks.select("community", F.explode(F.expr("sequence(0, block)")).alias("bi"), F.col("block").alias("bj"), F.col("s").alias("b"))
    sliced = levels.join(sizes, "community").groupBy("community", "nb", "best", F.pmod(F.xxhash64("threshold"), "parts").alias("part")).agg(
        F.collect_list("threshold").alias("levels"))
    sliced = sliced.withColumn("bi", F.explode(F.expr("sequence(0, nb - 1)"))).withColumn("bj", F.explode(F.expr("sequence(bi, nb - 1)"))).drop("nb")
    keys = ["community", "bi", "bj"]
    # Little data but much work: a fixed number of partitions keeps the planner from joining them into few tasks.
    tasks = 4 * max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    met = left.join(right, keys).join(sliced, keys).repartition(tasks, *keys, "part")
    counts = met.groupBy(*keys, "part").applyInPandas(_count_pairs, "community long, threshold double, below long, equal long")
    return counts.groupBy("community", "threshold").agg(F.sum("below").alias("below"), F.sum("equal").alias("equal"))


def auc_of_sums(sums: DataFrame, known: DataFrame, best: DataFrame) -> DataFrame:
    """:func:`auc` of all pairs of a community that aren't known, by the sum of both members' ``s``, without forming the pairs.

    ``sums`` has ``(id, community, s)``, ``known`` the community's edges ``(community, src, dst, held)``, of which those
    ``held`` out are the positives, and ``best`` each community's highest score. Pairs at 0 are left out.
    """
    end = lambda side: sums.select(F.col("id").alias(side), F.col("s").alias(f"_{side}"))
    scored = known.join(end("src"), "src").join(end("dst"), "dst").withColumn("score", F.col("_src") + F.col("_dst")).where("score > 0")
    scored = scored.join(best, "community").groupBy("community", F.round(F.col("score") / F.col("best"), SCORE_DIGITS).alias("threshold")).agg(
        F.sum(F.col("held").cast("long")).alias("pos"), F.count("*").alias("known"))
    scored = cut_lineage(scored)
    among = lambda members: F.floor(members * (members - 1) / 2)
    pairs = sums.groupBy("community").agg(among(F.count("*")).alias("pairs"), among(F.count_if(F.col("s") == 0)).alias("zeros"))
    totals = scored.groupBy("community").agg(F.sum("pos").alias("P"), F.sum("known").alias("K")).join(pairs, "community").select(
        "community", "P", "zeros", (F.col("pairs") - F.col("zeros") - F.col("K")).alias("N")).where("P > 0 and N > 0")
    levels = grouped_running_total(scored, ["community"], [F.asc("threshold")], {"upto": "known"}).where("pos > 0").join(totals, "community")
    levels = cut_lineage(levels)
    counted = levels.join(pairs_at_levels(sums, levels.select("community", "threshold"), best), ["community", "threshold"])
    below = F.col("below") - F.col("zeros") - (F.col("upto") - F.col("known"))
    wins = F.col("pos") * (below + (F.col("equal") - F.col("known")) / 2.0)
    return counted.groupBy("community", "P", "N").agg(F.sum(wins).alias("_w")).select(
        "community", F.col("P").alias("positives"), F.col("N").alias("negatives"), (F.col("_w") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))
