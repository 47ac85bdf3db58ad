"""Property graphs as a pair of DataFrames and the transformations on them.

A :class:`Graph` holds ``vertices`` keyed by ``id`` and a bag of ``edges`` keyed
by ``(src, dst)`` with any further attribute columns. Every operator returns new
DataFrames; nothing is collected. User logic arrives as ``Column`` expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    def attribute_columns(self) -> list[str]:
        return [c for c in self.vertices.columns if c != "id"]

    def edge_attribute_columns(self) -> list[str]:
        return [c for c in self.edges.columns if c not in ("src", "dst")]


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids appearing as ``src`` or ``dst``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def from_tables(
    vertices: DataFrame,
    edges: DataFrame,
    defaults: Mapping[str, object] | None = None,
    known_flag: str | None = None,
) -> Graph:
    """Graph from a vertex and an edge table.

    Edge endpoints missing from ``vertices`` are added with the ``defaults``
    (null for attributes without one). Isolated vertices stay. With
    ``known_flag`` a boolean column tells listed vertices from added ones.
    """
    defaults = dict(defaults or {})
    missing = endpoint_ids(edges).join(vertices.select("id"), "id", "left_anti")
    fill = []
    for field in vertices.schema.fields:
        if field.name == "id":
            continue
        value = defaults.get(field.name)
        fill.append(F.lit(value).cast(field.dataType).alias(field.name))
    listed = vertices
    added = missing.select("id", *fill)
    if known_flag:
        listed = listed.withColumn(known_flag, F.lit(True))
        added = added.withColumn(known_flag, F.lit(False))
    return Graph(listed.unionByName(added), edges)


def from_edges(edges: DataFrame, default: object = 1, attr: str = "value") -> Graph:
    """Graph whose vertices are the distinct endpoints, each with a constant attribute."""
    vertices = endpoint_ids(edges).withColumn(attr, F.lit(default))
    return Graph(vertices, edges)


def from_pairs(pairs: DataFrame, default: object = 1) -> Graph:
    """Graph from bare ``(src, dst)`` pairs; every edge gets weight 1 and duplicates stay."""
    edges = pairs.select("src", "dst", F.lit(1).alias("weight"))
    return from_edges(edges, default)


def select_vertices(g: Graph, *cols: Column | str) -> DataFrame:
    return g.vertices.select(*cols)


def filter_vertices(g: Graph, predicate: Column | str) -> DataFrame:
    return g.vertices.where(predicate)


def select_edges(g: Graph, *cols: Column | str) -> DataFrame:
    return g.edges.select(*cols)


def filter_edges(g: Graph, predicate: Column | str) -> DataFrame:
    return g.edges.where(predicate)


def drop_self_loops(g: Graph) -> Graph:
    """Removes loops; the vertex set, loop-only vertices included, is unchanged."""
    return Graph(g.vertices, g.edges.where(F.col("src") != F.col("dst")))


def map_vertices(g: Graph, **exprs: Column) -> Graph:
    """New vertex attributes on the same topology."""
    return Graph(g.vertices.select("id", *[e.alias(n) for n, e in exprs.items()]), g.edges)


def map_edges(g: Graph, keep: tuple[str, ...] = (), **exprs: Column) -> Graph:
    """New edge attributes on the same topology; ``keep`` lists attributes carried over."""
    cols = ["src", "dst", *keep, *[e.alias(n) for n, e in exprs.items()]]
    return Graph(g.vertices, g.edges.select(*cols))


def reverse(g: Graph) -> Graph:
    """Swaps the endpoints of every edge and keeps its attributes."""
    rest = g.edge_attribute_columns()
    edges = g.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *rest)
    return Graph(g.vertices, edges.select(*g.edges.columns))


def triplets(g: Graph) -> DataFrame:
    """Every edge with its endpoints' attributes as structs ``src_attr`` and ``dst_attr``.

    Two equi-joins on the vertex key. A hot endpoint only repeats one vertex
    row, and adaptive execution splits the skewed side of the join.
    """
    attrs = g.attribute_columns()
    as_struct = F.struct(*attrs) if attrs else F.struct(F.lit(None).alias("none"))
    v = g.vertices.select("id", as_struct.alias("attr"))
    out = g.edges.join(
        v.select(F.col("id").alias("src"), F.col("attr").alias("src_attr")), "src", "left"
    ).join(v.select(F.col("id").alias("dst"), F.col("attr").alias("dst_attr")), "dst", "left")
    return out.select(*g.edges.columns, "src_attr", "dst_attr")


def map_triplets(g: Graph, keep: tuple[str, ...] = (), **exprs: Column) -> Graph:
    """Edge attributes derived from the endpoints (``src_attr.x``, ``dst_attr.y``)."""
    t = triplets(g)
    edges = t.select("src", "dst", *keep, *[e.alias(n) for n, e in exprs.items()])
    return Graph(g.vertices, edges)


def subgraph(g: Graph, vertex_predicate: Column | str | None = None,
             edge_predicate: Column | str | None = None) -> Graph:
    """Vertices matching the predicate and the edges whose both ends are kept."""
    vertices = g.vertices if vertex_predicate is None else g.vertices.where(vertex_predicate)
    edges = g.edges if edge_predicate is None else g.edges.where(edge_predicate)
    return induced_subgraph(Graph(vertices, edges), vertices.select("id"))


def induced_subgraph(g: Graph, ids: DataFrame) -> Graph:
    """Subgraph on a table of ids: left-semi joins on both endpoints."""
    keep = ids.select("id").distinct()
    vertices = g.vertices.join(keep, "id", "left_semi")
    edges = g.edges.join(keep.withColumnRenamed("id", "src"), "src", "left_semi").join(
        keep.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )
    return Graph(vertices, edges.select(*g.edges.columns))


def mask(g: Graph, other: Graph, undirected: bool = False) -> Graph:
    """Vertices and edges of ``g`` also present in ``other``, with ``g``'s attributes.

    With ``undirected`` an edge matches when its canonical pair is an edge of
    ``other`` (``other`` given with ``src < dst``).
    """
    vertices = g.vertices.join(other.vertices.select("id"), "id", "left_semi")
    keys = other.edges.select("src", "dst").distinct()
    if undirected:
        left = g.edges.withColumn("_lo", F.least("src", "dst")).withColumn("_hi", F.greatest("src", "dst"))
        right = keys.select(F.col("src").alias("_lo"), F.col("dst").alias("_hi"))
        edges = left.join(right, ["_lo", "_hi"], "left_semi").drop("_lo", "_hi")
    else:
        edges = g.edges.join(keys, ["src", "dst"], "left_semi")
    return Graph(vertices, edges.select(*g.edges.columns))


def join_vertices(g: Graph, table: DataFrame, **exprs: Column) -> Graph:
    """Updates attributes of vertices matched in ``table``; the others keep their values.

    ``exprs`` give the new value of an attribute and may use ``table``'s columns.
    """
    matched = table.withColumn("_matched", F.lit(True))
    joined = g.vertices.join(matched, "id", "left")
    cols = []
    for c in g.vertices.columns:
        if c in exprs:
            cols.append(F.when(F.col("_matched"), exprs[c]).otherwise(g.vertices[c]).alias(c))
        else:
            cols.append(g.vertices[c] if c != "id" else F.col("id"))
    return Graph(joined.select(*cols), g.edges)


def outer_join_vertices(g: Graph, table: DataFrame, keep: tuple[str, ...] = (), **exprs: Column) -> Graph:
    """Recomputes every vertex from an optional match in ``table``; the schema may change."""
    joined = g.vertices.join(table, "id", "left")
    return Graph(joined.select("id", *keep, *[e.alias(n) for n, e in exprs.items()]), g.edges)


def lookup(table: DataFrame, ids: DataFrame, defaults: Mapping[str, object] | None = None,
           key: str = "id") -> DataFrame:
    """Attributes of ``table`` for every requested id; missing attributes take ``defaults``.

    The requested id is always kept, whether or not it is found.
    """
    defaults = dict(defaults or {})
    out = ids.join(table, key, "left")
    cols = []
    for c in out.columns:
        if c in defaults:
            cols.append(F.coalesce(F.col(c), F.lit(defaults[c])).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)
