"""Queries over the friendship edge list and the simple friend graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociable.operators import aggregates as agg
from sociable.operators import graph as gr
from sociable.operators import ranking
from sociable.plans.common_sql import FRIEND_EDGES_CTE, FRIEND_GRAPH_CTE, with_ctes
from sociable.sources.friends import (
    friend_edges,
    friend_graph,
    parse_weighted_edges,
)
from sociable.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friend_lines")


def friend_degree_table(lines: DataFrame) -> DataFrame:
    """``(id, degree)`` in the friend graph for every vertex, 0 for loop-only ids."""
    fg = friend_graph(lines)
    deg = agg.degrees(fg.edges)
    return fg.vertices.join(deg, "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))


def parse_friend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as weighted edges; an integer third field is the weight, else 1."""
    return parse_weighted_edges(_lines(spark, data_dir))


PARSE_FRIEND_LINES_SQL = with_ctes(FRIEND_EDGES_CTE) + """
SELECT source_file, line_no, CAST(f_[1] AS BIGINT) AS src, CAST(f_[2] AS BIGINT) AS dst,
       CAST(CASE WHEN len(f_) >= 3 AND regexp_full_match(f_[3], '-?[0-9]+')
                  AND TRY_CAST(f_[3] AS INTEGER) IS NOT NULL THEN CAST(f_[3] AS INTEGER) ELSE 1 END AS INTEGER) AS weight
FROM fv_ WHERE valid
"""


def friend_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct edge-list endpoints with the constant attribute 1."""
    g = gr.from_edges(friend_edges(_lines(spark, data_dir)), 1, "value")
    return g.vertices.select("id", F.col("value").cast("bigint").alias("value"))


FRIEND_VERTICES_SQL = with_ctes(FRIEND_GRAPH_CTE) + "SELECT id, CAST(1 AS BIGINT) AS value FROM fgv"


def friend_pair_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight-1 edges from the bare friend pairs, duplicates kept."""
    return gr.from_pairs(friend_edges(_lines(spark, data_dir))).edges


FRIEND_PAIR_GRAPH_SQL = with_ctes(FRIEND_EDGES_CTE) + "SELECT src, dst, CAST(1 AS INTEGER) AS weight FROM fe"


def drop_self_loops_graph(spark: SparkSession, data_dir: str) -> gr.Graph:
    """The edge-list multigraph without loops; its vertex set is unchanged."""
    return gr.drop_self_loops(gr.from_edges(friend_edges(_lines(spark, data_dir))))


def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge-list rows without self-loops, repeats and reversed copies kept."""
    return drop_self_loops_graph(spark, data_dir).edges


DROP_SELF_LOOPS_SQL = with_ctes(FRIEND_EDGES_CTE) + "SELECT src, dst FROM fe WHERE src <> dst"


def friend_graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex count, edge count and integer mean degree of the friend graph."""
    return agg.graph_stats(friend_graph(_lines(spark, data_dir)))


FRIEND_GRAPH_STATS_SQL = with_ctes(FRIEND_GRAPH_CTE) + """
SELECT (SELECT count(*) FROM fgv) AS vertices, (SELECT count(*) FROM fg) AS edges,
       CAST(CASE WHEN (SELECT count(*) FROM fgv) = 0 THEN 0
            ELSE (2 * (SELECT count(*) FROM fg)) // (SELECT count(*) FROM fgv) END AS BIGINT) AS mean_degree
"""


def friend_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree in the raw multigraph: loops add two, repeated lines add again."""
    return agg.degrees(friend_edges(_lines(spark, data_dir)))


FRIEND_DEGREES_SQL = with_ctes(FRIEND_EDGES_CTE) + """
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM fe UNION ALL SELECT dst FROM fe) GROUP BY id
"""


def count_matching_lines(spark: SparkSession, data_dir: str,
                         needles: tuple[str, ...] = ("#", "\t", ",")) -> DataFrame:
    """Number of raw lines containing each needle (exact, case-sensitive).

    One pass over the lines with a conditional count per needle, then the
    one-row result is unpivoted into one row per needle.
    """
    lines = _lines(spark, data_dir)
    counts = lines.agg(*[
        F.count_if(F.contains(F.col("line"), F.lit(n))).alias(f"n{i}") for i, n in enumerate(needles)
    ])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").cast("bigint").alias("lines"))
        for i, n in enumerate(needles)
    ]))
    return counts.select(stacked.alias("s")).select("s.needle", "s.lines")


COUNT_MATCHING_LINES_SQL = """
SELECT needle, (SELECT count(*) FROM friend_lines WHERE contains(line, needle)) AS lines
FROM (VALUES ('#'), (chr(9)), (',')) AS t(needle)
"""


def degree_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-isolated friend-graph vertices ranked by degree descending, id ascending."""
    return ranking.degree_order(friend_degree_table(_lines(spark, data_dir))).select("id", "degree", "rank")


DEGREE_ORDER_SQL = with_ctes(FRIEND_GRAPH_CTE) + """
SELECT id, k AS degree, row_number() OVER (ORDER BY k DESC, id ASC) AS rank FROM fdeg WHERE k > 0
"""


def degree_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-degree vertex (larger id on ties) and lowest-degree vertex (smaller id on ties)."""
    return ranking.degree_extremes(friend_degree_table(_lines(spark, data_dir)))


DEGREE_EXTREMES_SQL = with_ctes(FRIEND_GRAPH_CTE) + """
SELECT (SELECT id FROM fdeg WHERE k > 0 ORDER BY k DESC, id DESC LIMIT 1) AS max_id,
       (SELECT max(k) FROM fdeg WHERE k > 0) AS max_degree,
       (SELECT id FROM fdeg WHERE k > 0 ORDER BY k ASC, id ASC LIMIT 1) AS min_id,
       (SELECT min(k) FROM fdeg WHERE k > 0) AS min_degree
"""


def top_super_nodes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-degree vertices, larger id first on ties, ranked 1..k."""
    top = ranking.top_k(friend_degree_table(_lines(spark, data_dir)), k, "degree")
    return top.select("id", "degree", F.col("rank").cast("int").alias("rank"))


TOP_SUPER_NODES_SQL = with_ctes(FRIEND_GRAPH_CTE) + """
SELECT id, k AS degree, CAST(row_number() OVER (ORDER BY k DESC, id DESC) AS INTEGER) AS rank
FROM fdeg WHERE k > 0 ORDER BY k DESC, id DESC LIMIT 3
"""
