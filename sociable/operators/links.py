"""Link prediction with node degree and clustering coefficient (NDCC).

Every vertex ``z`` of a community's internal graph gets a weight
``w(z) = (1 + c(z)) / k(z)`` with ``c = 2t / (k (k - 1))`` (0 when ``k <= 1``),
where ``t`` counts the edges among ``z``'s neighbours. Two scores are offered
for a non-adjacent pair ``(u, v)`` of one community:

* ``concat``: ``S(u) + S(v)`` with ``S(x)`` the sum of ``w`` over ``x``'s
  neighbours; it ranks popular vertices first;
* ``common``: the sum of ``w(z)`` over the neighbours ``z`` shared by ``u`` and ``v``.

All pair generation goes through :func:`pairs_within_groups`, which splits a
large group into blocks so that no single task holds a whole big community
or the neighbourhood of a hub.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sociable.functions.columns import md5_bucket
from sociable.operators.aggregates import adjacency, degrees
from sociable.operators.ordering import global_rank
from sociable.session import cut_lineage

DEFAULT_BLOCK = 2048
#: Neighbouring ranks of a community that members are joined with at once.
RANKS_PER_BLOCK = 64
SCORE_DIGITS = 9
#: Sums that agree to this many decimals are equal; they differ by no more than the order of adding.
LEVEL_DIGITS = 13


# ---------------------------------------------------------------- pairs

def pairs_within_groups(items: DataFrame, group: list[str], item: str = "id",
                        block_size: int = DEFAULT_BLOCK, value: str | None = None, facts: Sequence[str] = ()) -> DataFrame:
    """All unordered pairs ``(group..., src, dst)``, ``src < dst``, of distinct items in one group.

    With ``value``, a column with one number per item, pairs also have
    ``score``: the sum of both items' numbers. ``facts`` are columns of the items
    that pairs have as ``src_<name>`` and ``dst_<name>``; they travel with the
    items, so that the large set of pairs needn't be joined with them.

    A group of ``s`` items is hashed into ``b = ceil(s / block_size)`` blocks;
    every item is copied once per block pair it takes part in, and each block
    pair is its own join key. The work per key is bounded by ``block_size``
    squared while the output is exactly all pairs.
    """
    values = [F.col(value).alias("_v")] if value else []
    held = [F.struct(*facts).alias("_f")] if facts else []
    base = items.select(*group, F.col(item).alias("_item"), *values, *held).distinct()
    sizes = base.groupBy(*group).agg(F.count("*").alias("_size"))
    blocks = sizes.select(*group, F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(block_size)))
                          .cast("int").alias("_nb"))
    keyed = base.join(blocks, group).withColumn(
        "_blk", F.pmod(F.xxhash64("_item"), F.col("_nb")).cast("int"))
    left = keyed.select(*group, F.col("_item").alias("_a"), *[F.col("_v").alias("_va") for _ in values], *[F.col("_f").alias("_fa") for _ in held], F.col("_blk").alias("_bi"),
                        F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_bj"))
    right = keyed.select(*group, F.col("_item").alias("_b"), *[F.col("_v").alias("_vb") for _ in values], *[F.col("_f").alias("_fb") for _ in held], F.col("_blk").alias("_bj"),
                         F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_bi"))
    joined = left.join(right, [*group, "_bi", "_bj"])
    joined = joined.where((F.col("_bi") < F.col("_bj")) | (F.col("_a") < F.col("_b")))
    return joined.select(*group, F.least("_a", "_b").alias("src"), F.greatest("_a", "_b").alias("dst"),
                         *[(F.col("_va") + F.col("_vb")).alias("score") for _ in values],
                         *[F.when(F.col("_a") < F.col("_b"), F.col(f"{low}.{name}")).otherwise(F.col(f"{high}.{name}")).alias(f"{end}_{name}")
                           for end, low, high in (("src", "_fa", "_fb"), ("dst", "_fb", "_fa")) for name in facts])


# ---------------------------------------------------------------- features

def vertex_features(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, degree, triangles)`` for every vertex of an undirected simple graph.

    ``edges`` hold each edge once as ``src < dst``. Edges are oriented from the
    endpoint lower in ``(degree, id)`` to the higher one, so every vertex has
    at most ``sqrt(2m)`` out-edges and the wedge join is bounded by
    ``O(m^1.5)`` overall, whatever the degree skew. Each closed wedge is one
    triangle, counted once at each of its three corners.
    """
    deg = degrees(edges, "k")
    e = (edges.join(deg.select(F.col("id").alias("src"), F.col("k").alias("ks")), "src")
         .join(deg.select(F.col("id").alias("dst"), F.col("k").alias("kd")), "dst"))
    src_low = (F.col("ks") < F.col("kd")) | ((F.col("ks") == F.col("kd")) & (F.col("src") < F.col("dst")))
    oriented = e.select(
        F.when(src_low, F.col("src")).otherwise(F.col("dst")).alias("a"),
        F.when(src_low, F.col("dst")).otherwise(F.col("src")).alias("b"),
    )
    x = oriented.select("a", F.col("b").alias("b1"))
    y = oriented.select("a", F.col("b").alias("b2"))
    wedges = x.join(y, "a").where(F.col("b1") < F.col("b2"))
    closed = wedges.join(
        edges.select(F.col("src").alias("b1"), F.col("dst").alias("b2")), ["b1", "b2"], "left_semi")
    corners = closed.select(F.explode(F.array("a", "b1", "b2")).alias("id")).groupBy("id").agg(
        F.count("*").alias("t"))
    return (vertices.select("id").join(deg, "id", "left").join(corners, "id", "left")
            .select("id", F.coalesce("k", F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce("t", F.lit(0)).cast("bigint").alias("triangles")))


def ndcc_weights(features: DataFrame) -> DataFrame:
    """Adds ``clustering = 2t / (k (k - 1))`` and ``weight = (1 + clustering) / k``; 0 when ``k <= 1``."""
    k = F.col("degree").cast("double")
    t = F.col("triangles").cast("double")
    clustering = F.when(F.col("degree") > 1, F.lit(2.0) * t / (k * (k - F.lit(1.0)))).otherwise(F.lit(0.0))
    weight = F.when(F.col("degree") > 1, (F.lit(1.0) + clustering) / k).otherwise(F.lit(0.0))
    return features.withColumn("clustering", clustering).withColumn("weight", weight)


# ---------------------------------------------------------------- communities

def internal_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(community, src, dst)`` for edges whose two ends carry the same label."""
    ls = labels.select(F.col("id").alias("src"), F.col("community").alias("_cs"))
    ld = labels.select(F.col("id").alias("dst"), F.col("community").alias("_cd"))
    both = edges.select("src", "dst").join(ls, "src").join(ld, "dst").where(F.col("_cs") == F.col("_cd"))
    return both.select(F.col("_cs").alias("community"), "src", "dst")


def labelled_vertices(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, community)`` of the graph vertices that carry a label."""
    return vertices.select("id").join(labels.select("id", "community"), "id")


def community_weights(members: DataFrame, inner: DataFrame) -> DataFrame:
    """``(id, community, degree, triangles, clustering, weight)`` inside each member's community, materialised."""
    feats = vertex_features(members.select("id"), inner.select("src", "dst"))
    return cut_lineage(ndcc_weights(feats).join(members, "id"))


def neighbour_weight_sums(members: DataFrame, inner: DataFrame, weights: DataFrame) -> DataFrame:
    """``(id, community, s)``: the sum of internal neighbours' weights, 0 without neighbours."""
    adj = adjacency(inner.select("src", "dst"))
    sums = adj.join(weights.select(F.col("id").alias("nbr"), "weight"), "nbr").groupBy("id").agg(
        F.sum("weight").alias("s"))
    return members.join(sums, "id", "left").select("id", "community", F.coalesce("s", F.lit(0.0)).alias("s"))


def candidate_pairs(members: DataFrame, edges: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``(community, src, dst)``: pairs ``src < dst`` of one community that are not ``edges``."""
    pairs = pairs_within_groups(members, ["community"], "id", block_size)
    return pairs.join(edges.select("src", "dst"), ["src", "dst"], "left_anti")


def concat_sums(members: DataFrame, inner: DataFrame) -> DataFrame:
    """``(id, community, s, degree)``: every member's neighbour-weight sum and internal degree, materialised."""
    weights = community_weights(members, inner)
    sums = neighbour_weight_sums(members, inner, weights)
    return cut_lineage(sums.join(weights.select("id", "degree"), "id"))


def scored_pairs(sums: DataFrame, edges: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``(community, src, dst, score)`` with ``score = S(src) + S(dst) > 0`` over pairs that are not ``edges``.

    The sums travel with the pairs, so the large set of pairs is shuffled once more only, to drop the edges.
    """
    pairs = pairs_within_groups(sums, ["community"], "id", block_size, "s").where(F.col("score") > 0)
    return pairs.join(edges.select("src", "dst"), ["src", "dst"], "left_anti").select("community", "src", "dst", "score")


def concat_scores(members: DataFrame, edges: DataFrame, inner: DataFrame,
                  block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``(community, src, dst, score)`` with ``score = S(src) + S(dst) > 0`` over candidate pairs."""
    return scored_pairs(concat_sums(members, inner), edges, block_size)


def best_concat_scores(sums: DataFrame, edges: DataFrame) -> DataFrame:
    """``(community, best)``: the highest positive concat score of each community, without forming its pairs."""
    return leading_candidates(sums, edges, 2, F.col("s")).groupBy("community").agg(F.max("score").alias("best"))


def common_neighbour_scores(inner: DataFrame, weights: DataFrame, exclude: DataFrame,
                            block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``(community, src, dst, score)``: summed weights of shared internal neighbours.

    Pairs are formed among the internal neighbours of every middle vertex
    (``sum of k^2`` pairs in all, blocked for hubs) and pairs listed in
    ``exclude`` are removed.
    """
    middle = weights.select("id", "community", "weight")
    around = adjacency(inner.select("src", "dst")).join(middle, "id").select(
        "community", "weight", F.col("id").alias("z"), F.col("nbr").alias("id"))
    pairs = pairs_within_groups(around, ["community", "weight", "z"], "id", block_size)
    summed = pairs.groupBy("community", "src", "dst").agg(F.sum("weight").alias("score"))
    return summed.join(exclude.select("src", "dst"), ["src", "dst"], "left_anti")


def normalize_scores(scores: DataFrame, method: str = "max", best: DataFrame | None = None) -> DataFrame:
    """Scale scores per community: ``s / max`` (default) or ``(s - min) / (max - min)``.

    ``minmax`` gives null when a community's range is zero. For ``max``, the
    maxima can be given as ``best`` ``(community, best)``; ``scores`` are then
    computed once instead of twice.
    """
    if best is not None and method == "max":
        return scores.join(best, "community").withColumn("score", F.col("score") / F.col("best")).drop("best")
    stats = scores.groupBy("community").agg(F.max("score").alias("_hi"), F.min("score").alias("_lo"))
    joined = scores.join(stats, "community")
    if method == "max":
        value = F.col("score") / F.col("_hi")
    elif method == "minmax":
        value = F.try_divide(F.col("score") - F.col("_lo"), F.col("_hi") - F.col("_lo"))
        value = F.when(F.col("_hi") > F.col("_lo"), value)
    else:
        raise ValueError(f"unknown method {method!r}")
    return joined.withColumn("score", value).drop("_hi", "_lo")


# ---------------------------------------------------------------- split

def split_edges(edges: DataFrame, train_pct: int = 90, seed: int = 42) -> DataFrame:
    """Adds ``bucket`` (md5 of 'seed:src:dst' mod 100) and ``split`` ('train' below ``train_pct``)."""
    bucket = md5_bucket(seed, "src", "dst")
    return edges.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < F.lit(train_pct), F.lit("train")).otherwise(F.lit("test")))


# ---------------------------------------------------------------- recommendation

def rank_per_user(scores: DataFrame, k: int) -> DataFrame:
    """Keeps each user's ``k`` best candidates: score (rounded) descending, then candidate id.

    A per-user window with a rank filter plans as a window group limit, which
    already trims each map partition to ``k`` rows per user before shuffling.
    """
    order = Window.partitionBy("user").orderBy(F.desc(F.round("score", SCORE_DIGITS)), F.asc("candidate"))
    ranked = scores.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(k)).select(
        "user", "candidate", "community", "score", F.col("rank").cast("int").alias("rank"))


def both_directions(pairs: DataFrame) -> DataFrame:
    """``(user, candidate, community, score)`` from pairs ``(community, src, dst, score)``."""
    return pairs.select(F.col("src").alias("user"), F.col("dst").alias("candidate"), "community", "score") \
        .unionByName(pairs.select(F.col("dst").alias("user"), F.col("src").alias("candidate"),
                                  "community", "score"))


def leading_candidates(sums: DataFrame, edges: DataFrame, extra: int, by: Column) -> DataFrame:
    """``(user, candidate, community, score)``: every member with the first members of its community by ``by`` descending.

    Of the first ``degree + extra`` only the member itself and its friends are
    left out, so at least ``extra - 1`` candidates stay if the community has
    them. Ranks are joined in blocks, so that a member with many friends is a
    few rows more, not a long array. Scores of 0 are left out.
    """
    ranked = _rank_within_community(sums, by)
    return _candidates(_members_between(_first_ranks(sums, extra), ranked), edges)


def _first_ranks(sums: DataFrame, extra: int) -> DataFrame:
    """``(user, community, _su, _from, _to)``: the ranks 1 to ``degree + extra`` for every member."""
    return sums.select(F.col("id").alias("user"), "community", F.col("s").alias("_su"),
                       F.lit(1).cast("bigint").alias("_from"), (F.col("degree") + F.lit(extra)).cast("bigint").alias("_to"))


def _members_between(ranges: DataFrame, ranked: DataFrame) -> DataFrame:
    """Joins each range of ranks ``_from`` to ``_to`` with the members of the community that hold them."""
    first, last = [F.floor((F.col(end) - 1) / RANKS_PER_BLOCK) for end in ("_from", "_to")]
    blocks = ranked.select("community", F.floor((F.col("_pos") - 1) / RANKS_PER_BLOCK).alias("_block"), "_pos",
                           F.col("id").alias("candidate"), F.col("s").alias("_sc"))
    return (ranges.withColumn("_block", F.explode(F.sequence(first, last))).join(blocks, ["community", "_block"])
            .where(F.col("_pos").between(F.col("_from"), F.col("_to"))))


def _candidates(picks: DataFrame, edges: DataFrame) -> DataFrame:
    """``(user, candidate, community, score)`` of the picked pairs that are neither friends nor the same member nor at 0."""
    friends = adjacency(edges.select("src", "dst")).select(F.col("id").alias("user"), F.col("nbr").alias("candidate"))
    return (picks.where(F.col("user") != F.col("candidate")).join(friends, ["user", "candidate"], "left_anti")
            .select("user", "candidate", "community", (F.col("_su") + F.col("_sc")).alias("score"))
            .where(F.col("score") > 0))


def _near_ties(ranges: DataFrame, ranked: DataFrame) -> DataFrame:
    """Ranges of ranks after ``_to`` whose members may tie with an earlier one once scores are rounded.

    A level is a set of members with equal sums, in order of id. Levels less
    than one rounding step apart can round to one score; then the smaller ids of
    the lower level come first. A member needs no more of a level than its first
    ``_to`` members. Few levels are that close, so few ranges are added.
    """
    level = F.round("s", LEVEL_DIGITS)
    levels = cut_lineage(ranked.groupBy("community", level.alias("_level")).agg(
        F.min("_pos").alias("_first"), F.max("_pos").alias("_end")))
    cell = F.floor(F.col("_level") * 10 ** SCORE_DIGITS)
    high = levels.select("community", F.col("_level").alias("_high"), F.col("_first").alias("_high_first"),
                         F.col("_end").alias("_high_end"), F.explode(F.array(cell, cell - 1, cell - 2)).alias("_cell"))
    close = high.join(levels.withColumn("_cell", cell), ["community", "_cell"]).where(
        (F.col("_level") < F.col("_high")) & (F.col("_high") - F.col("_level") < 1.5 * 10 ** -SCORE_DIGITS))
    below = close.select("community", F.col("_high_first").alias("_cut_first"), F.col("_high_end").alias("_cut_end"), "_first", "_end")
    same = close.select("community", F.col("_first").alias("_cut_first"), F.col("_end").alias("_cut_end"), "_first", "_end").distinct()
    last = F.floor((F.col("_to") - 1) / RANKS_PER_BLOCK)
    cuts = below.unionByName(same).withColumn("_block", F.explode(F.sequence(
        F.floor((F.col("_cut_first") - 1) / RANKS_PER_BLOCK), F.floor((F.col("_cut_end") - 1) / RANKS_PER_BLOCK))))
    met = ranges.withColumn("_block", last).join(cuts, ["community", "_block"]).where(
        F.col("_to").between(F.col("_cut_first"), F.col("_cut_end")))
    start = F.greatest(F.col("_first"), F.col("_to") + 1)
    end = F.least(F.col("_end"), F.col("_first") + F.col("_to") - 1)
    return met.select("user", "community", "_su", start.alias("_from"), end.alias("_to")).where(F.col("_from") <= F.col("_to"))


def recommend_concat(members: DataFrame, edges: DataFrame, inner: DataFrame, k: int = 10) -> DataFrame:
    """Each member's ``k`` best non-friends of its community by ``S(user) + S(candidate)``."""
    return recommend_by_sums(concat_sums(members, inner), edges, k)


def recommend_by_sums(sums: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """Each member's ``k`` best non-friends by the sum of both members' ``s``, from ``(id, community, s, degree)``.

    Since ``s`` of the user is fixed, its best candidates are among the first
    ``k + 1 + degree`` members of the community ranked by ``s`` (the user itself
    and its friends are the only ones skipped), or among the members whose ``s``
    is so close that the rounded scores tie.
    """
    ranked = cut_lineage(_rank_within_community(sums, F.round("s", LEVEL_DIGITS)))
    first = _first_ranks(sums, k + 1)
    ranges = first.unionByName(_near_ties(first, ranked))
    return rank_per_user(_candidates(_members_between(ranges, ranked), edges), k)


def _rank_within_community(sums: DataFrame, by: Column) -> DataFrame:
    """``_pos`` = 1, 2, ... per community by ``by`` descending, then id ascending.

    Uses a range-partitioned global numbering and subtracts each community's
    first position, so a very large community is numbered by many tasks.
    """
    ranked = global_rank(sums, [F.asc("community"), by.desc(), F.asc("id")], "_g")
    first = ranked.groupBy("community").agg(F.min("_g").alias("_first"))
    return ranked.join(first, "community").withColumn(
        "_pos", (F.col("_g") - F.col("_first") + F.lit(1)).cast("bigint")).drop("_g", "_first")


def recommend_common(inner: DataFrame, weights: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """Each member's ``k`` best non-friends of its community by shared-neighbour weight."""
    scores = common_neighbour_scores(inner, weights, edges)
    return rank_per_user(both_directions(scores), k)
