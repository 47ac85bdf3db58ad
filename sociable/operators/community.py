"""Community detection by hub seeding and greedy modularity moves, and its measures.

The detection runs in three phases over an undirected simple graph with
``n`` vertices (loop-only ones included), ``m`` edges and degrees ``k``:

1. **Hubs.** Vertices are visited by degree descending, id ascending, with
   rank ``i = 0, 1, ...`` and threshold ``T(i) = max(2, (2m div n) - 5) + 5i``.
   The longest prefix with ``k > T(i)`` are candidates. A candidate is kept
   while at most ``0.8 n`` vertices were placed by earlier kept hubs; a kept
   hub places itself and every unplaced neighbour with ``k < T(i)``. A hub
   with more than half of its neighbours placed before its turn moves, with
   what it absorbed, into their most frequent community.
2. **Greedy moves.** Every unplaced vertex with ``k > 1`` scores each
   neighbour ``u`` by the integer gain ``2m e - k(u) k(v)`` (``e`` = 1 for an
   unplaced ``u``, else ``v``'s neighbours in ``u``'s community) and joins the
   best community or pairs with the best unplaced neighbour. Moves are
   decided in synchronous rounds (see :func:`assign_by_gain`).
3. **Leaves.** An unplaced degree-one vertex copies its neighbour's label.

Each phase is a set of joins and aggregates. The hub phase works on a
candidate table bounded by ``sqrt(4m/5) + 2`` rows; the greedy rounds cut
lineage with a checkpoint in the shared checkpoint folder.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sociable.operators.aggregates import adjacency, degrees
from sociable.operators.ordering import global_rank
from sociable.session import cut_lineage

BROADCAST_ROWS = 1_000_000

log = logging.getLogger("sociable.community")


def small(df: DataFrame, bound: int) -> DataFrame:
    """Broadcast hint for a table whose row count is proven to be at most ``bound``."""
    return F.broadcast(df) if bound <= BROADCAST_ROWS else df


def graph_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, k)`` for every vertex, 0 for isolated ones."""
    deg = degrees(edges, "k")
    return vertices.select("id").join(deg, "id", "left").select(
        "id", F.coalesce("k", F.lit(0)).cast("bigint").alias("k"))


def graph_size(vertices: DataFrame, edges: DataFrame) -> tuple[int, int]:
    """``(n, m)`` as driver scalars."""
    return vertices.count(), edges.count()


# ---------------------------------------------------------------- phase 1

def hub_candidates(deg: DataFrame, n: int, m: int) -> DataFrame:
    """``(id, degree, rank, threshold)`` of the prefix of the degree order above ``T(i)``.

    Candidates at ranks ``0..H-1`` have ``k > 5i``, so ``5H(H-1)/2 < 2m`` and
    ``H < max_degree / 5 + 1``; hence only the first ``min(sqrt(4m/5),
    max_degree/5) + 2`` vertices of the order can qualify, and only those are
    taken (a bounded top-k, not a global sort).
    """
    if n == 0 or m == 0:
        return deg.select(F.col("id"), F.col("k").alias("degree"), F.lit(0).alias("rank"),
                          F.lit(0).cast("bigint").alias("threshold")).limit(0)
    base = max(2, (2 * m) // n - 5)
    # candidate i has k > 5i: at most sqrt(4m/5) + 1 of them, and at most max_degree / 5 + 1
    max_degree = deg.agg(F.max("k")).first()[0] or 0
    bound = min(int(math.isqrt(4 * m // 5)) + 2, max_degree // 5 + 2)
    order = [F.desc("k"), F.asc("id")]
    head = deg.where(F.col("k") > 0).orderBy(*order).limit(bound)
    ranked = head.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    ranked = ranked.withColumn("threshold", (F.lit(base) + F.lit(5) * F.col("rank")).cast("bigint"))
    failing = ranked.where(F.col("k") <= F.col("threshold")).agg(F.min("rank").alias("stop"))
    stop = failing.first()["stop"]
    kept = ranked if stop is None else ranked.where(F.col("rank") < F.lit(stop))
    return kept.select("id", F.col("k").alias("degree"), "rank", "threshold")


def absorb_neighbors(adj: DataFrame, deg: DataFrame, candidates: DataFrame, n: int,
                     coverage: float = 0.8) -> DataFrame:
    """Kept hubs and what they absorb: ``(id, hub, hub_rank, stage)``.

    A non-hub is owned by the lowest-ranked adjacent candidate whose threshold
    exceeds its degree. Candidates are kept while the running count of
    vertices placed before them stays at most ``coverage * n``; dropping a
    candidate never changes what earlier ones placed, so one pass suffices.
    """
    bound = candidates.count()
    cand = small(candidates.select(F.col("id").alias("hub"), F.col("rank").alias("hub_rank"),
                                   "threshold"), bound)
    offers = (adj.join(cand, adj["id"] == cand["hub"])
              .select("hub", "hub_rank", "threshold", F.col("nbr").alias("id")))
    offers = offers.join(deg, "id").where(F.col("k") < F.col("threshold"))
    owners = offers.groupBy("id").agg(F.min(F.struct("hub_rank", "hub")).alias("o")).select(
        "id", F.col("o.hub").alias("hub"), F.col("o.hub_rank").alias("hub_rank"))
    sizes = owners.groupBy("hub_rank").agg(F.count("*").alias("absorbed"))
    per_hub = cand.join(sizes, "hub_rank", "left").select(
        "hub", "hub_rank", (F.lit(1) + F.coalesce("absorbed", F.lit(0))).alias("placed"))
    before = Window.orderBy("hub_rank").rowsBetween(Window.unboundedPreceding, -1)
    per_hub = per_hub.withColumn("placed_before", F.coalesce(F.sum("placed").over(before), F.lit(0)))
    over = per_hub.where(F.col("placed_before") > F.lit(coverage) * F.lit(n)).agg(F.min("hub_rank").alias("cut"))
    cut = over.first()["cut"]
    kept = per_hub if cut is None else per_hub.where(F.col("hub_rank") < F.lit(cut))
    kept = kept.select("hub", "hub_rank")
    hubs = kept.select(F.col("hub").alias("id"), "hub", "hub_rank", F.lit("hub").alias("stage"))
    absorbed = owners.join(small(kept, bound), ["hub", "hub_rank"]).select(
        "id", "hub", "hub_rank", F.lit("absorbed").alias("stage"))
    return hubs.unionByName(absorbed)


def merge_hubs(adj: DataFrame, deg: DataFrame, placed: DataFrame) -> DataFrame:
    """Resolves hub merges: ``placed`` with a ``community`` column (a founding hub's id).

    A hub merges when more than half of its neighbours were placed by earlier
    hubs. It then joins the community holding most of those neighbours, the
    earliest-founded on ties; since that depends on earlier merges, the small
    per-hub vote table is resolved in rounds, one merge level per round.
    """
    hubs = placed.where(F.col("stage") == "hub").select(F.col("id").alias("hub"), "hub_rank")
    bound = hubs.count()
    hubs = small(hubs, bound)
    owner = placed.select(F.col("id").alias("nbr"), F.col("hub_rank").alias("owner_rank"))
    seen = (adj.join(hubs, adj["id"] == hubs["hub"]).select("hub", "hub_rank", "nbr")
            .join(owner, "nbr").where(F.col("owner_rank") < F.col("hub_rank")))
    votes = seen.groupBy("hub", "hub_rank", "owner_rank").agg(F.count("*").alias("votes"))
    earlier = votes.groupBy("hub").agg(F.sum("votes").alias("earlier"))
    status = (hubs.join(deg.select(F.col("id").alias("hub"), "k"), "hub")
              .join(earlier, "hub", "left")
              .withColumn("merges", F.coalesce(F.col("earlier"), F.lit(0)) * 2 > F.col("k")))
    # community of each hub as the rank of its founder: its own for non-merging hubs, null until resolved
    table = cut_lineage(status.select(
        "hub", "hub_rank", F.when(~F.col("merges"), F.col("hub_rank")).alias("comm_rank")))
    votes = cut_lineage(votes)
    while table.where(F.col("comm_rank").isNull()).count() > 0:
        known = table.where(F.col("comm_rank").isNotNull()).select(
            F.col("hub_rank").alias("owner_rank"), "comm_rank")
        waiting_hubs = table.where(F.col("comm_rank").isNull()).select("hub")
        annotated = cut_lineage(votes.join(waiting_hubs, "hub", "left_semi").join(known, "owner_rank", "left"))
        blocked = annotated.where(F.col("comm_rank").isNull()).select("hub_rank").distinct()
        tallies = (annotated.where(F.col("comm_rank").isNotNull())
                   .join(blocked, "hub_rank", "left_anti")
                   .groupBy("hub_rank", "comm_rank").agg(F.sum("votes").alias("n")))
        best = tallies.groupBy("hub_rank").agg(
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("comm_rank"))).alias("b")).select(
            "hub_rank", F.col("b.comm_rank").alias("new_rank"))
        best = cut_lineage(best)
        if best.isEmpty():
            raise RuntimeError("hub merge resolution made no progress")
        table = cut_lineage(table.join(best, "hub_rank", "left").select(
            "hub", "hub_rank", F.coalesce("comm_rank", "new_rank").alias("comm_rank")))
    resolved = table.select("hub_rank", "comm_rank")
    founders = placed.where(F.col("stage") == "hub").select(
        F.col("hub_rank").alias("comm_rank"), F.col("id").alias("community"))
    comm = resolved.join(founders, "comm_rank").select("hub_rank", "community")
    return placed.join(small(comm, bound), "hub_rank")


def seed_hubs(adj: DataFrame, deg: DataFrame, n: int, m: int, coverage: float = 0.8) -> DataFrame:
    """Phase 1: ``(id, community, stage)`` for hubs and absorbed vertices, merges applied."""
    candidates = hub_candidates(deg, n, m)
    placed = cut_lineage(absorb_neighbors(adj, deg, candidates, n, coverage))
    merged = merge_hubs(adj, deg, placed)
    return merged.select("id", "community", "stage")


# ---------------------------------------------------------------- phase 2

def modularity_gains(adj: DataFrame, deg: DataFrame, labels: DataFrame, m: int) -> DataFrame:
    """``(v, u, community, e, gain)`` for every unlabelled ``v`` with ``k > 1`` and neighbour ``u``.

    ``e`` = 1 when ``u`` is unlabelled, else the number of ``v``'s neighbours
    in ``u``'s community; ``gain = 2m e - k(u) k(v)`` exactly, the modularity
    change being ``gain / (2 m^2)``.
    """
    lab = labels.select("id", "community")
    kv = deg.select(F.col("id").alias("v"), F.col("k").alias("kv"))
    ku = deg.select(F.col("id").alias("u"), F.col("k").alias("ku"))
    pend = kv.where(F.col("kv") > 1).join(lab.select(F.col("id").alias("v")), "v", "left_anti")
    moves = (adj.select(F.col("id").alias("v"), F.col("nbr").alias("u"))
             .join(pend, "v")
             .join(ku, "u")
             .join(lab.select(F.col("id").alias("u"), "community"), "u", "left"))
    counts = (moves.where(F.col("community").isNotNull())
              .groupBy("v", "community").agg(F.count("*").alias("_in")))
    moves = moves.join(counts, ["v", "community"], "left")
    e = F.when(F.col("community").isNull(), F.lit(1)).otherwise(F.col("_in")).cast("bigint")
    return moves.select(
        "v", "u", "community", e.alias("e"),
        (F.lit(2 * m) * e - F.col("ku") * F.col("kv")).cast("bigint").alias("gain"),
        "kv",
    )


def best_moves(gains: DataFrame) -> DataFrame:
    """Per ``v`` the best move: highest gain, then an existing community, then smallest ids."""
    key = F.struct(
        (-F.col("gain")).alias("g"),
        F.col("community").isNull().alias("fresh"),
        F.col("community"),
        F.col("u"),
    )
    best = gains.groupBy("v", "kv").agg(F.min(key).alias("b"))
    return best.select("v", "kv", F.col("b.u").alias("u"), F.col("b.community").alias("community"))


def _apply_moves(moves: DataFrame) -> DataFrame:
    """New ``(id, community)`` rows from best moves: joins, and pairs founding ``{v, u}``."""
    joins = moves.where(F.col("community").isNotNull()).select(F.col("v").alias("id"), "community")
    pairs = moves.where(F.col("community").isNull())
    founded = pairs.select(F.col("v").alias("id"), (F.col("v") + F.lit(0)).alias("community")).unionByName(
        pairs.select(F.col("u").alias("id"), F.col("v").alias("community")))
    return joins.unionByName(founded)


def assign_in_visit_order(adj: DataFrame, deg: DataFrame, labels: DataFrame, m: int) -> DataFrame:
    """Phase 2 with exactly the result of visiting vertices one at a time in visit order.

    Deterministic reservation: a pending vertex reads and may write only its
    footprint, itself plus its unlabelled neighbours. In each round every
    unlabelled vertex is reserved by the first pending vertex (degree
    descending, id ascending) whose footprint holds it, and a pending vertex
    acts when it holds all of its own footprint. Acting vertices cannot affect
    one another or any earlier pending vertex, so applying their moves together
    equals the sequential order. The first pending vertex always acts; the
    number of rounds is at most the number of pending vertices.
    """
    current = cut_lineage(labels.select("id", "community"))
    placed = None
    rounds = 0
    while True:
        gains = cut_lineage(modularity_gains(adj, deg, current, m))
        if gains.isEmpty():
            break
        rounds += 1
        prio = F.struct((-F.col("kv")).alias("nk"), F.col("v").alias("vid"))
        mine = gains.select("v", prio.alias("prio")).distinct()
        foot = mine.select("v", F.col("v").alias("x"), "prio").unionByName(
            gains.where(F.col("community").isNull()).select("v", F.col("u").alias("x"), prio.alias("prio")))
        owner = foot.groupBy("x").agg(F.min("prio").alias("owner"))
        acting = (foot.join(owner, "x").groupBy("v", "prio")
                  .agg(F.min((F.col("owner") == F.col("prio")).cast("int")).alias("free"))
                  .where(F.col("free") == 1).select("v"))
        moves = best_moves(gains.join(acting, "v", "left_semi"))
        new = cut_lineage(_apply_moves(moves))
        placed = new if placed is None else placed.unionByName(new)
        current = cut_lineage(current.unionByName(new))
    log.info("ordered greedy phase: %d rounds", rounds)
    if placed is None:
        return labels.select("id", "community", F.lit("greedy").alias("stage")).limit(0)
    return placed.select("id", "community", F.lit("greedy").alias("stage"))


def assign_by_gain(adj: DataFrame, deg: DataFrame, labels: DataFrame, m: int,
                   schedule: str = "synchronous") -> DataFrame:
    """Phase 2 in synchronous rounds: ``(id, community, stage)`` of the vertices it places.

    ``schedule='ordered'`` gives the exact one-at-a-time result instead, see
    :func:`assign_in_visit_order`; it can need many more rounds.

    In each round every pending vertex picks its best move from the labels at
    the start of the round. Joins to existing communities all apply. A pair
    proposal ``v -> u`` founds the community ``{v, u}`` (named after ``v``)
    when ``u`` is not joining a community in the same round and the proposal
    comes first among all proposals touching ``v`` or ``u``. Their order is a
    hash that changes every round, so that a long chain of proposals breaks up
    in many places at once. Rounds go on until no vertex has a move left; each
    makes progress, since its first proposal or a join always applies.
    """
    if schedule == "ordered":
        return assign_in_visit_order(adj, deg, labels, m)
    if schedule != "synchronous":
        raise ValueError(f"unknown schedule {schedule!r}")
    given = labels.select("id", "community")
    placed = given.limit(0)
    # What a vertex still to be placed sees; a round changes it only where vertices were placed.
    around = cut_lineage(
        deg.where(F.col("k") > 1).select(F.col("id").alias("v"), F.col("k").alias("kv")).join(given.select(F.col("id").alias("v")), "v", "left_anti")
        .join(adj.select(F.col("id").alias("v"), F.col("nbr").alias("u")), "v")
        .join(deg.select(F.col("id").alias("u"), F.col("k").alias("ku")), "u")
        .join(given.withColumnRenamed("id", "u"), "u", "left"), measured=True)
    rounds = 0
    while True:
        moves = cut_lineage(_best_around(around, m), measured=True)
        if moves.isEmpty():
            break
        rounds += 1
        joins = moves.where(F.col("community").isNotNull()).select(F.col("v").alias("id"), "community")
        order = F.struct(F.xxhash64(F.lit(rounds), "v").alias("hash"), F.col("v").alias("id")).alias("order")
        props = moves.where(F.col("community").isNull()).select("v", "u", order)
        props = props.join(joins.select(F.col("id").alias("u")), "u", "left_anti")
        first = props.select(F.explode(F.array("v", "u")).alias("x"), "order").groupBy("x").agg(F.min("order").alias("first"))
        accepted = (props.join(first.select(F.col("x").alias("v"), F.col("first").alias("at_v")), "v")
                    .join(first.select(F.col("x").alias("u"), F.col("first").alias("at_u")), "u")
                    .where((F.col("order") == F.col("at_v")) & (F.col("order") == F.col("at_u"))))
        pairs = accepted.select(F.explode(F.array("v", "u")).alias("id"), F.col("v").alias("community"))
        new = cut_lineage(joins.unionByName(pairs), measured=True)
        placed = placed.unionByName(new)
        around = cut_lineage(
            around.join(new.select(F.col("id").alias("v")), "v", "left_anti")
            .join(new.select(F.col("id").alias("u"), F.col("community").alias("_new")), "u", "left")
            .select("v", "kv", "u", "ku", F.coalesce("community", "_new").alias("community")), measured=True)
    log.info("synchronous greedy phase: %d rounds", rounds)
    return placed.select("id", "community", F.lit("greedy").alias("stage"))


def _best_around(around: DataFrame, m: int) -> DataFrame:
    """``(v, u, community)``: what :func:`best_moves` picks, from the neighbours ``(v, kv, u, ku, community)`` of each vertex."""
    options = around.groupBy("v", "kv", "community").agg(F.count("*").alias("inside"), F.min(F.struct("ku", "u")).alias("near"))
    e = F.when(F.col("community").isNull(), F.lit(1)).otherwise(F.col("inside"))
    key = F.struct((F.col("near.ku") * F.col("kv") - 2 * m * e).alias("loss"), F.col("community").isNull().alias("fresh"),
                   F.col("community"), F.col("near.u").alias("u"))
    return options.groupBy("v").agg(F.min(key).alias("b")).select("v", "b.u", "b.community")


# ---------------------------------------------------------------- phase 3

def attach_leaves(vertices: DataFrame, adj: DataFrame, deg: DataFrame, labels: DataFrame,
                  given_stage: str | None = None) -> DataFrame:
    """Every vertex with a label: unlabelled degree-one vertices copy their neighbour's.

    Returns ``(id, community, stage)`` with community 0 and stage ``none``
    for vertices left unlabelled. With ``given_stage`` existing labels get
    that stage; otherwise ``labels`` must carry its own ``stage`` column.
    """
    lab = labels if given_stage is None else labels.withColumn("stage", F.lit(given_stage))
    lab = lab.select("id", "community", "stage")
    ones = deg.where(F.col("k") == 1).select("id").join(lab.select("id"), "id", "left_anti")
    leaf = (ones.join(adj, "id")
            .join(lab.select(F.col("id").alias("nbr"), F.col("community").alias("_c")), "nbr")
            .select("id", F.col("_c").alias("community"), F.lit("leaf").alias("stage")))
    known = lab.unionByName(leaf)
    return vertices.select("id").join(known, "id", "left").select(
        "id",
        F.coalesce("community", F.lit(0)).cast("bigint").alias("community"),
        F.coalesce("stage", F.lit("none")).alias("stage"),
    )


def renumber(labels: DataFrame, deg: DataFrame) -> DataFrame:
    """Community ids renumbered 1, 2, ... in the visit order of their founders; vertices of stage ``none`` get 0."""
    founders = labels.where(F.col("stage") != "none").select(F.col("community").alias("id")).distinct()
    founders = founders.join(deg, "id")
    numbered = global_rank(founders, [F.desc("k"), F.asc("id")], "number")
    mapping = numbered.select(F.col("id").alias("community"), "number")
    out = labels.join(mapping, "community", "left")
    number = F.when(F.col("stage") == "none", 0).otherwise(F.col("number"))
    return out.select("id", number.cast("bigint").alias("community"), "stage")


def detect_communities(vertices: DataFrame, edges: DataFrame, coverage: float = 0.8,
                       schedule: str = "synchronous") -> DataFrame:
    """``(id, community, stage)`` for every vertex; community 0 means unassigned.

    ``edges`` hold each undirected edge once as ``src < dst`` without loops.
    Stages: hub, absorbed, greedy, leaf, none.
    """
    vertices = cut_lineage(vertices.select("id"))
    edges = cut_lineage(edges.select("src", "dst"))
    deg = cut_lineage(graph_degrees(vertices, edges))
    adj = cut_lineage(adjacency(edges))
    n, m = graph_size(vertices, edges)
    if m == 0:
        return vertices.select("id", F.lit(0).cast("bigint").alias("community"), F.lit("none").alias("stage"))
    seeded = cut_lineage(seed_hubs(adj, deg, n, m, coverage))
    greedy = assign_by_gain(adj, deg, seeded.select("id", "community"), m, schedule)
    labels = seeded.unionByName(greedy)
    labelled = attach_leaves(vertices, adj, deg, labels)
    return renumber(cut_lineage(labelled), deg)


# ---------------------------------------------------------------- measures

def community_members(labels: DataFrame) -> DataFrame:
    """``(community, size, members)`` with the sorted distinct member ids of each label."""
    return labels.groupBy("community").agg(
        F.count_distinct("id").alias("size"),
        F.sort_array(F.collect_set("id")).alias("members"),
    )


def community_modularity(deg: DataFrame, edges: DataFrame, labels: DataFrame, m: int) -> DataFrame:
    """``(community, internal_edges, degree_sum, q)`` with ``q = L/m - (d/2m)^2``.

    Labels without a graph vertex form no community; label 0 is a normal label
    here, callers drop it when it means "unassigned".
    """
    lab = deg.join(labels.select("id", "community"), "id")
    dsum = lab.groupBy("community").agg(F.sum("k").cast("bigint").alias("degree_sum"))
    from sociable.operators.links import internal_edges

    inner = internal_edges(edges, labels).groupBy("community").agg(F.count("*").alias("internal_edges"))
    out = dsum.join(inner, "community", "left").select(
        "community", F.coalesce("internal_edges", F.lit(0)).cast("bigint").alias("internal_edges"), "degree_sum")
    if m == 0:
        q = F.lit(None).cast("double")
    else:
        q = F.col("internal_edges") / F.lit(float(m)) - F.pow(F.col("degree_sum") / F.lit(2.0 * m), 2)
    return out.withColumn("q", q)


def modularity_total(terms: DataFrame) -> DataFrame:
    """One row: ``q_positive`` (positive terms only), ``q_total`` and the number of terms."""
    return terms.agg(
        F.coalesce(F.sum(F.when(F.col("q") > 0, F.col("q"))), F.lit(0.0)).alias("q_positive"),
        F.coalesce(F.sum("q"), F.lit(0.0)).alias("q_total"),
        F.count("*").alias("communities"),
    )


def large_communities(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """``(community, size, threshold)`` for labels with more graph vertices than ``n div c``."""
    n = vertices.count()
    lab = vertices.select("id").join(labels.select("id", "community"), "id")
    sizes = lab.groupBy("community").agg(F.count("*").alias("size"))
    c = sizes.count()
    if c == 0:
        return sizes.select("community", "size", F.lit(0).cast("bigint").alias("threshold")).limit(0)
    threshold = n // c
    return sizes.where(F.col("size") > F.lit(threshold)).select(
        "community", F.col("size").cast("bigint").alias("size"), F.lit(threshold).cast("bigint").alias("threshold"))


def label_agreement(labels: DataFrame, reference: DataFrame) -> DataFrame:
    """How well each community of ``labels`` matches a reference labelling.

    Both inputs are ``(id, community)``. For every community of ``labels``:
    its ``size``, the reference community holding most of its members
    (``circle``, the smaller id on ties, null when none of its members has a
    reference label), how many of its members are in it (``circle_members``)
    and their ``share`` of the size. Counts per (community, reference) pair are
    aggregated map-side, so a very large community costs no single task more
    than its number of distinct reference labels.
    """
    ref = reference.select("id", F.col("community").alias("_ref"))
    joined = labels.select("id", "community").join(ref, "id", "left")
    sizes = joined.groupBy("community").agg(F.count("*").alias("size"))
    pairs = joined.where(F.col("_ref").isNotNull()).groupBy("community", "_ref").agg(F.count("*").alias("_n"))
    best = pairs.groupBy("community").agg(
        F.max(F.struct(F.col("_n"), F.negative(F.col("_ref")).alias("_neg"))).alias("_best"))
    out = sizes.join(best, "community", "left")
    matched = F.coalesce(F.col("_best._n"), F.lit(0)).cast("bigint")
    return out.select(
        "community",
        F.col("size").cast("bigint").alias("size"),
        F.negative(F.col("_best._neg")).alias("circle"),
        matched.alias("circle_members"),
        (matched / F.col("size")).alias("share"),
    )


def internal_degrees(vertices: DataFrame, edges: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(community, id, internal_degree)`` of every labelled vertex, and the internal edges."""
    from sociable.operators.links import internal_edges, labelled_vertices

    inner = internal_edges(edges, labels)
    deg = degrees(inner.select("src", "dst"), "internal_degree")
    members = labelled_vertices(vertices, labels)
    out = members.join(deg, "id", "left").select(
        "community", "id", F.coalesce("internal_degree", F.lit(0)).cast("bigint").alias("internal_degree"))
    return out, inner


def label_propagation(vertices: DataFrame, edges: DataFrame, steps: int = 5) -> DataFrame:
    """``(id, label)`` after ``steps`` synchronous label-propagation updates.

    Labels start as ids. Each step a vertex takes the label most frequent
    among its neighbours, the smallest on ties; a vertex without neighbours
    keeps its own. Neighbour counts are pre-aggregated per (vertex, label).
    """
    adj = cut_lineage(adjacency(edges.select("src", "dst")))
    labels = cut_lineage(vertices.select("id", F.col("id").alias("label")))
    for _ in range(steps):
        heard = adj.join(labels.select(F.col("id").alias("nbr"), "label"), "nbr")
        counts = heard.groupBy("id", "label").agg(F.count("*").alias("n"))
        best = counts.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("neg"), "label")).alias("b"))
        new = labels.join(best.select("id", F.col("b.label").alias("_new")), "id", "left").select(
            "id", F.coalesce("_new", "label").alias("label"))
        labels = cut_lineage(new)
    return labels
