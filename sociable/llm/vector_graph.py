"""Nearest neighbours by beam search on robust-pruned graphs.

Vectors are dealt over shards of bounded size. In each shard a directed graph is
built: a greedy search on the graph so far proposes neighbours for a new vector,
and pruning keeps those that aren't much closer to a neighbour already kept, so
the edges point in diverse directions. A query walks every shard's graph with a
beam of the nearest vectors seen, and the shards' answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sociable.llm.texts import read_table
from sociable.session import cut_lineage

#: Edges per vector, the width of the beam while building, and the relaxation of the pruning rule.
DEGREE, BEAM, RELAX = 32, 64, 1.2
#: The width of the beam for queries: on clustered vectors of 64 numbers it finds over 99 % of the true neighbours.
QUERY_BEAM = 192
#: Vectors whose neighbours are looked at together in one step of a search.
STEP = 4
#: Queries that travel together.
QUERY_BLOCK = 1024


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The places and squared distances of the ``beam`` nearest vectors found for each query, nearest first.

    ``links`` holds the places of each vector's neighbours, -1 for none. All queries take their steps together.
    Places are -1 where fewer are found.
    """
    n, q = len(vectors), len(queries)
    norms, rows = (vectors**2).sum(axis=1), np.arange(q)[:, None]
    seen = np.zeros((q, n + 1), bool)
    seen[:, n] = True  # -1 stands for no vector
    # Starting from a full beam costs one product of matrices, and finds vectors that no edge leads to in small shards.
    entries = np.unique(np.linspace(0, n - 1, min(n, beam)).astype(int))
    seen[:, entries] = True
    places = np.full((q, beam), -1)
    scores = np.full((q, beam), np.inf, np.float32)
    places[:, : len(entries)] = entries
    scores[:, : len(entries)] = norms[entries] - 2 * queries @ vectors[entries].T
    open_ = places >= 0
    active = np.arange(q)
    while len(active):
        # The nearest vectors of each beam whose neighbours haven't been looked at.
        ranked = np.argsort(np.where(open_[active], scores[active], np.inf), axis=1)[:, :STEP]
        at = active[:, None]
        chosen = np.where(open_[at, ranked], places[at, ranked], -1)
        open_[at, ranked] = False
        near = np.where((chosen >= 0)[:, :, None], links[chosen], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[at, near]] = -1
        seen[at, near] = True
        found = norms[near] - 2 * np.einsum("qd,qnd->qn", queries[active], vectors[near])
        found[near < 0] = np.inf
        places_all = np.concatenate([places[active], near], axis=1)
        scores_all = np.concatenate([scores[active], found], axis=1)
        open_all = np.concatenate([open_[active], near >= 0], axis=1)
        best = np.argpartition(scores_all, beam - 1, axis=1)[:, :beam]
        take = np.arange(len(active))[:, None]
        places[active], scores[active] = places_all[take, best], scores_all[take, best]
        open_[active] = open_all[take, best] & (places_all[take, best] >= 0)
        active = active[open_[active].any(axis=1)]
    order = np.argsort(scores, axis=1)
    return places[rows, order], scores[rows, order] + (queries**2).sum(axis=1)[:, None]


def robust_prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int = DEGREE,
                 relax: float = RELAX) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each of the places ``own`` out of its row of ``candidates`` (-1: none).

    The nearest candidate is kept, and with it go all that are ``relax`` times closer to it than to the vector
    itself; then the nearest of the rest, and so on.
    """
    base, others = vectors[own], vectors[candidates]
    norms = (others**2).sum(axis=2)
    to_own = norms - 2 * np.einsum("bd,bcd->bc", base, others) + (base**2).sum(axis=1)[:, None]
    between = norms[:, :, None] + norms[:, None] - 2 * others @ others.transpose(0, 2, 1)
    left = np.where((candidates < 0) | (candidates == own[:, None]), np.inf, np.maximum(to_own, 0))
    rows, kept = np.arange(len(own)), np.full((len(own), degree), -1)
    for k in range(degree):
        nearest = left.argmin(axis=1)
        some = np.isfinite(left[rows, nearest])
        if not some.any():
            break
        kept[some, k] = candidates[rows, nearest][some]
        left[(relax**2 * between[rows, nearest] <= to_own) | (np.arange(left.shape[1]) == nearest[:, None])] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> np.ndarray:
    """The neighbours of each vector, as places in rows of ``degree``, -1 for none.

    The first vectors are linked among themselves; the others join in groups that are small against the graph.
    """
    n = len(vectors)
    links = np.full((n, degree), -1)
    done = min(n, 4 * degree)
    everyone = np.tile(np.arange(done), (done, 1))
    links[:done] = robust_prune(vectors, np.arange(done), everyone, degree)
    while done < n:
        new = np.arange(done, min(n, done + max(16, min(512, done // 10))))
        found = beam_search(vectors[:done], links[:done], vectors[new], beam)[0]
        links[new] = robust_prune(vectors, new, found, degree)
        # Edges back: each vector that was chosen considers the new ones beside its own neighbours.
        source, target = np.repeat(new, degree), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        own, first, times = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(own), min(int(times.max(initial=0)), 2 * degree)), -1)
        place = np.arange(len(target)) - np.repeat(first, times)
        fits = place < back.shape[1]
        back[np.repeat(np.arange(len(own)), times)[fits], place[fits]] = source[fits]
        links[own] = robust_prune(vectors, own, np.concatenate([links[own], back], axis=1), degree)
        done = new[-1] + 1
    return links


def build_shards(vectors: DataFrame, shard_size: int = 8192) -> DataFrame:
    """Graphs over all rows of ``vectors`` (``vector`` as ``array<float>``, ``ids``), one row for each shard.

    Returns ``(dim, shard, shards, vectors, links, ids)``: the vectors and the places of their neighbours as bytes.
    """
    sizes = vectors.groupBy(F.size("vector").alias("dim")).agg(F.ceil(F.count("*") / shard_size).cast("int").alias("shards"))
    dealt = vectors.withColumn("dim", F.size("vector")).join(F.broadcast(sizes), "dim")
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int"))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = np.stack(rows["vector"].to_numpy()).astype(np.float32)
        return pd.DataFrame({
            "dim": [key[0]], "shard": [key[1]], "shards": [key[2]], "vectors": [own.tobytes()],
            "links": [build_graph(own).astype("<i4").tobytes()], "ids": [rows["ids"].tolist()]})

    return dealt.groupBy("dim", "shard", "shards").applyInPandas(
        build, "dim int, shard int, shards int, vectors binary, links binary, ids array<array<long>>")


def search_shards(shards: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each row of ``queries`` (``query_id``, ``vector``) the ``k`` nearest ids in ``shards`` (from ``build_shards``).

    Returns ``(query_id, rank, vec_id, score)`` with the Euclidean distance in double precision; ties go to the
    smaller id. One row with the query's own id and vector is left out. Queries travel to the shards in blocks.
    """
    queries = queries.withColumn("dim", F.size("vector"))
    sizes = queries.groupBy("dim").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks"))
    blocks = (queries.join(sizes, "dim").withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks"))
              .groupBy("dim", "block").agg(F.collect_list(F.struct("query_id", "vector")).alias("queries")))
    layout = shards.select("dim", "shards").distinct()
    visits = blocks.join(F.broadcast(layout), "dim").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    visits = visits.join(shards.drop("shards"), ["dim", "shard"]).select("dim", "queries", "vectors", "links", "ids")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for visit in batch.itertuples():
                vectors = np.frombuffer(visit.vectors, np.float32).reshape(-1, visit.dim)
                links = np.frombuffer(visit.links, "<i4").reshape(len(vectors), -1)
                wanted = np.stack([q["vector"] for q in visit.queries]).astype(np.float32)
                found = beam_search(vectors, links, wanted, max(QUERY_BEAM, 2 * k))[0]
                out = []
                for query, vector, places in zip(visit.queries, wanted.astype(float), found):
                    places = places[places >= 0]
                    exact = np.sqrt(((vectors[places].astype(float) - vector) ** 2).sum(axis=1))
                    # The ids of equally near vectors decide, so all of the last distance that counts are looked at.
                    near = exact <= np.sort(exact)[: k + 1][-1]
                    own = int(query["query_id"])
                    each = sorted((score, int(i)) for place, score in zip(places[near], exact[near].tolist()) for i in visit.ids[place])
                    if (0.0, own) in each:
                        each.remove((0.0, own))
                    out += [(own, i, score) for score, i in each[:k]]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = visits.mapInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def usable(vector: str) -> Column:
    """Whether an array column is a vector with a direction: no null, no component that isn't finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, shard_size: int = 8192) -> DataFrame:
    """The ``k`` nearest other rows of ``vectors`` (``vec_id``, ``embedding``) for each row where ``queries`` holds.

    Rows without an id and unusable vectors take no part; vectors of another length are never near. Equal vectors
    take one place in a graph, with the smallest ``k + 1`` of their ids, since no answer needs more of them.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"))
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = (rows.withColumn("n", smallest).where(F.col("n") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    shards = cut_lineage(build_shards(cut_lineage(distinct), shard_size))
    wanted = rows.where(queries).select(F.col("vec_id").alias("query_id"), "vector").distinct()
    return search_shards(shards, wanted, k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)
