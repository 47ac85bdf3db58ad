"""The friendship edge list: raw lines to edges (FE) and the simple friend graph (FG).

* ``friend_edges`` keeps one ``(src, dst)`` row per valid line, as written.
* ``friend_graph`` is the undirected simple graph: distinct canonical pairs
  ``src < dst`` without loops, plus every id seen in the edge list as a vertex
  (ids seen only in self-loops included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociable.functions.lines import integer_field, valid_line
from sociable.operators.graph import Graph, endpoint_ids
from sociable.session import cut_lineage


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each raw line with ``valid``, ``src``, ``dst`` and the optional integer ``weight`` field."""
    return lines.select(
        "source_file",
        "line_no",
        "line",
        valid_line("line").alias("valid"),
        integer_field("line", 0).alias("src"),
        integer_field("line", 1).alias("dst"),
        integer_field("line", 2, "int").alias("third"),
    )


def parse_weighted_edges(lines: DataFrame) -> DataFrame:
    """One row per valid line; ``weight`` is the third field when it is a 32-bit integer, else 1."""
    parsed = classify_lines(lines).where("valid")
    return parsed.select(
        "source_file", "line_no", "src", "dst",
        F.coalesce("third", F.lit(1)).cast("int").alias("weight"),
    )


def friend_edges(lines: DataFrame, keep_origin: bool = False) -> DataFrame:
    """FE: one ``(src, dst)`` row per valid line, as written; a multiset."""
    parsed = classify_lines(lines).where("valid")
    cols = ["source_file", "line_no", "src", "dst"] if keep_origin else ["src", "dst"]
    return parsed.select(*cols)


def edge_vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids appearing as ``src`` or ``dst``."""
    return endpoint_ids(edges)


def simple_edges(edges: DataFrame) -> DataFrame:
    """Distinct canonical pairs ``src < dst`` of a multigraph, loops removed."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def friend_graph(lines: DataFrame) -> Graph:
    """FG as a Graph: vertices ``(id)`` of every FE id, edges ``(src, dst)`` with ``src < dst``."""
    fe = friend_edges(lines)
    return Graph(edge_vertices(fe), simple_edges(fe))


def held_friend_graph(lines: DataFrame) -> Graph:
    """:func:`friend_graph`, materialised; the lines are parsed once for both its vertices and its edges."""
    fe = cut_lineage(friend_edges(lines))
    return Graph(cut_lineage(edge_vertices(fe)), cut_lineage(simple_edges(fe)))
