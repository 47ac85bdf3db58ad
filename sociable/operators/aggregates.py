"""Neighbourhood aggregation: degrees, merged edges, neighbour lists and messages.

All of these are grouped aggregates with map-side partial combining, so a
vertex that receives a large share of the edges is pre-reduced in every map
task before its single final group is formed.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sociable.operators.graph import Graph, triplets


def graph_stats(g: Graph) -> DataFrame:
    """One row: ``vertices`` n, ``edges`` m and ``mean_degree`` = 2m div n (0 when n = 0).

    Both counts come from one global aggregate over the union of the two
    tables, so no join of one-row tables is needed.
    """
    marks = g.vertices.select(F.lit(1).alias("_v"), F.lit(0).alias("_e")).unionByName(
        g.edges.select(F.lit(0).alias("_v"), F.lit(1).alias("_e"))
    )
    stats = marks.agg(
        F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("vertices"),
        F.coalesce(F.sum("_e"), F.lit(0)).cast("bigint").alias("edges"),
    )
    return stats.select(
        "vertices",
        "edges",
        F.when(F.col("vertices") > 0, F.expr("(2 * edges) div vertices")).otherwise(F.lit(0))
        .cast("bigint").alias("mean_degree"),
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as ``(id, nbr)``; a loop appears twice."""
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("nbr")).unionByName(
        edges.select(F.col("dst").alias("id"), F.col("src").alias("nbr"))
    )


def degrees(edges: DataFrame, name: str = "degree") -> DataFrame:
    """In-degree plus out-degree per vertex; loops count twice, isolated vertices have no row."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count("*").alias(name))


def in_degrees(edges: DataFrame, name: str = "in_degree") -> DataFrame:
    """Incoming edges per vertex; vertices without any have no row."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias(name))


def out_degrees(edges: DataFrame, name: str = "out_degree") -> DataFrame:
    """Outgoing edges per vertex; vertices without any have no row."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias(name))


def group_edges(edges: DataFrame, **aggs: Column) -> DataFrame:
    """Merges parallel edges of the same direction with the given aggregates."""
    return edges.groupBy("src", "dst").agg(*[a.alias(n) for n, a in aggs.items()])


def collect_neighbors(g: Graph, direction: str = "in", attrs: tuple[str, ...] = ()) -> DataFrame:
    """Per vertex, the sorted array of ``(id, attrs...)`` of its neighbours, one entry per edge.

    ``direction`` is ``in`` (sources of in-edges), ``out`` or ``either``.
    Vertices without neighbours get an empty array. The per-vertex list is
    aggregated before the join to the vertex table, so unmatched vertices get
    ``[]`` and never a struct of nulls.
    """
    v = g.vertices.select("id", *attrs)
    if direction == "in":
        pairs = g.edges.select(F.col("dst").alias("id"), F.col("src").alias("nbr"))
    elif direction == "out":
        pairs = g.edges.select(F.col("src").alias("id"), F.col("dst").alias("nbr"))
    elif direction == "either":
        pairs = adjacency(g.edges)
    else:
        raise ValueError(f"unknown direction {direction!r}")
    nbr_attrs = v.select(F.col("id").alias("nbr"), *attrs)
    entries = pairs.join(nbr_attrs, "nbr", "left")
    lists = entries.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("nbr").alias("id"), *attrs))).alias("neighbors")
    )
    empty = F.array().cast(lists.schema["neighbors"].dataType)
    return g.vertices.select("id").join(lists, "id", "left").select(
        "id", F.coalesce("neighbors", empty).alias("neighbors")
    )


def aggregate_messages(
    g: Graph,
    agg: Callable[[Column], Column] | dict[str, Callable[[Column], Column]],
    to_src: Column | None = None,
    to_dst: Column | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Sends a value along each edge and reduces it per receiving vertex.

    Message expressions may use edge columns and the endpoint structs
    ``src_attr`` and ``dst_attr``. ``where`` filters edges before sending.
    Vertices receiving nothing have no row. ``agg`` is one reducer (result
    column ``msg``) or a dict of named reducers.
    """
    t = triplets(g)
    if where is not None:
        t = t.where(where)
    parts = []
    if to_dst is not None:
        parts.append(t.select(F.col("dst").alias("id"), to_dst.alias("msg")))
    if to_src is not None:
        parts.append(t.select(F.col("src").alias("id"), to_src.alias("msg")))
    if not parts:
        raise ValueError("send at least one of to_src, to_dst")
    msgs = parts[0]
    for p in parts[1:]:
        msgs = msgs.unionByName(p)
    msgs = msgs.where(F.col("msg").isNotNull())
    reducers = agg if isinstance(agg, dict) else {"msg": agg}
    return msgs.groupBy("id").agg(*[f(F.col("msg")).alias(n) for n, f in reducers.items()])


def neighbor_mean(g: Graph, col: str, name: str = "mean") -> DataFrame:
    """Mean of ``col`` over the sources of every vertex's in-edges; 0.0 when none.

    Null source values are not sent. Every vertex has a row. Edges are joined
    with their sources only and averaged before the shuffle, so a vertex with
    very many in-edges is no single task's work.
    """
    values = g.vertices.select(F.col("id").alias("src"), F.col(col).alias("msg")).where(F.col("msg").isNotNull())
    means = g.edges.select("src", "dst").join(values, "src").groupBy(F.col("dst").alias("id")).agg(F.avg("msg").alias("msg"))
    return g.vertices.select("id").join(means, "id", "left").select(
        "id", F.coalesce(F.col("msg").cast("double"), F.lit(0.0)).alias(name)
    )


def add_in_degree(g: Graph, col: str) -> DataFrame:
    """Adds each vertex's in-degree to attribute ``col``; vertices without in-edges keep it."""
    deg = in_degrees(g.edges, "_in")
    joined = g.vertices.select("id", col).join(deg, "id", "left")
    value = F.when(F.col("_in").isNotNull(), F.col(col) + F.col("_in")).otherwise(F.col(col))
    return joined.select("id", value.cast(g.vertices.schema[col].dataType).alias(col))
