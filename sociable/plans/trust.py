"""Queries over the trust property graph of current members and trust events.

Vertices are the current members plus every trust endpoint; an id seen only in
trust events gets name 'unknown', role 'missing' and age 0. Edges are the
deduplicated trust events with both endpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociable.functions.columns import normalize_label, utc_month
from sociable.operators import aggregates as agg
from sociable.operators import graph as gr
from sociable.operators import ranking
from sociable.plans.common_sql import (
    CIRCLE_LABELS_CTE,
    CURRENT_MEMBERS_CTE,
    FRIEND_GRAPH_CTE,
    TRUST_EDGES_CTE,
    TRUST_VERTICES_CTE,
    with_ctes,
)
from sociable.sources.circles import circle_labels
from sociable.sources.friends import friend_graph
from sociable.sources.members import current_members, member_vertex_table
from sociable.sources.tables import read_table
from sociable.sources.trust import trust_edges

UNKNOWN_MEMBER = {"name": "unknown", "role": "missing", "age": 0}


def trust_graph(members: DataFrame, events: DataFrame) -> gr.Graph:
    """The trust property graph with a ``known`` flag on listed members."""
    te = trust_edges(events).select("event_id", "src", "dst", "label", "weight")
    return gr.from_tables(member_vertex_table(members), te, UNKNOWN_MEMBER, known_flag="known")


def _te(spark: SparkSession, data_dir: str) -> DataFrame:
    return trust_edges(read_table(spark, data_dir, "trust_events"))


def _graph(spark: SparkSession, data_dir: str) -> gr.Graph:
    return trust_graph(read_table(spark, data_dir, "members"), read_table(spark, data_dir, "trust_events"))


# ---------------------------------------------------------------- vertices

def member_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members as vertices (id, name, role, age)."""
    return member_vertex_table(read_table(spark, data_dir, "members"))


MEMBER_VERTICES_SQL = with_ctes(CURRENT_MEMBERS_CTE) + "SELECT member_id AS id, name, role, age FROM cm"


def trust_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members plus trust endpoints, unknown ids with default attributes."""
    return _graph(spark, data_dir).vertices


TRUST_GRAPH_VERTICES_SQL = with_ctes(TRUST_VERTICES_CTE) + "SELECT id, name, role, age, known FROM tv"


def member_role_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members projected to (id, name, role)."""
    g = gr.Graph(member_vertices(spark, data_dir), _te(spark, data_dir))
    return gr.select_vertices(g, "id", "name", "role")


MEMBER_ROLE_VIEW_SQL = with_ctes(CURRENT_MEMBERS_CTE) + "SELECT member_id AS id, name, role FROM cm"


def members_with_role(spark: SparkSession, data_dir: str, role: str = "postdoc") -> DataFrame:
    """Current members holding ``role`` (compared lower-cased and trimmed)."""
    wanted = role.strip(" \t\r\n").lower()
    g = gr.Graph(member_vertices(spark, data_dir), _te(spark, data_dir))
    return gr.filter_vertices(g, F.col("role") == F.lit(wanted))


MEMBERS_WITH_ROLE_SQL = with_ctes(CURRENT_MEMBERS_CTE) + (
    "SELECT member_id AS id, name, role, age FROM cm WHERE role = 'postdoc'"
)


def member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust-graph vertices reduced to their name; the topology is unchanged."""
    g = gr.map_vertices(_graph(spark, data_dir), name=F.col("name"))
    return g.vertices


MEMBER_NAMES_SQL = with_ctes(TRUST_VERTICES_CTE) + "SELECT id, name FROM tv"


# ---------------------------------------------------------------- edges

def trust_edge_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust edges projected to (event_id, label, src, dst)."""
    g = gr.Graph(member_vertices(spark, data_dir), _te(spark, data_dir))
    return gr.select_edges(g, "event_id", "label", "src", "dst")


TRUST_EDGE_VIEW_SQL = with_ctes(TRUST_EDGES_CTE) + "SELECT event_id, label, src, dst FROM te"


def filter_trust_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust edges whose source id is greater than their destination id."""
    g = gr.Graph(member_vertices(spark, data_dir), _te(spark, data_dir))
    return gr.filter_edges(g, F.col("src") > F.col("dst")).select("event_id", "src", "dst", "label", "weight")


FILTER_TRUST_EDGES_SQL = with_ctes(TRUST_EDGES_CTE) + (
    "SELECT event_id, src, dst, label, weight FROM te WHERE src > dst"
)


def concat_edge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trust edge with attr = src, label (or 'null') and dst joined without separator."""
    g = gr.Graph(member_vertices(spark, data_dir), _te(spark, data_dir))
    attr = F.concat(F.col("src").cast("string"), F.coalesce("label", F.lit("null")), F.col("dst").cast("string"))
    return gr.map_edges(g, keep=("event_id",), attr=attr).edges.select("event_id", "src", "dst", "attr")


CONCAT_EDGE_LABELS_SQL = with_ctes(TRUST_EDGES_CTE) + (
    "SELECT event_id, src, dst, CAST(src AS VARCHAR) || COALESCE(label, 'null') || CAST(dst AS VARCHAR) AS attr FROM te"
)


def reverse_trust_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trust edge reversed, attributes kept."""
    g = gr.Graph(member_vertices(spark, data_dir), _te(spark, data_dir).select(
        "event_id", "src", "dst", "label", "weight"))
    return gr.reverse(g).edges.select("event_id", "src", "dst", "label", "weight")


REVERSE_TRUST_EDGES_SQL = with_ctes(TRUST_EDGES_CTE) + (
    "SELECT event_id, dst AS src, src AS dst, label, weight FROM te"
)


def trust_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trust edge with its source's name and its target's role."""
    t = gr.triplets(_graph(spark, data_dir))
    return t.select("event_id", "src", "dst", F.col("src_attr.name").alias("src_name"),
                    F.col("dst_attr.role").alias("dst_role"))


TRUST_TRIPLETS_SQL = with_ctes(TRUST_VERTICES_CTE) + """
SELECT te.event_id, te.src, te.dst, s.name AS src_name, d.role AS dst_role
FROM te JOIN tv s ON s.id = te.src JOIN tv d ON d.id = te.dst
"""


def edge_source_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trust edge with attr = the name of its source vertex."""
    g = gr.map_triplets(_graph(spark, data_dir), keep=("event_id",), attr=F.col("src_attr.name"))
    return g.edges.select("event_id", "src", "dst", "attr")


EDGE_SOURCE_NAMES_SQL = with_ctes(TRUST_VERTICES_CTE) + """
SELECT te.event_id, te.src, te.dst, s.name AS attr FROM te JOIN tv s ON s.id = te.src
"""


def subgraph_by_age_graph(spark: SparkSession, data_dir: str, min_age: int = 30) -> gr.Graph:
    """Vertices older than ``min_age`` (isolated ones included) and the edges between them."""
    return gr.subgraph(_graph(spark, data_dir), F.col("age") > F.lit(min_age))


def subgraph_by_age(spark: SparkSession, data_dir: str, min_age: int = 30) -> DataFrame:
    """Trust edges whose both ends are older than ``min_age``."""
    return subgraph_by_age_graph(spark, data_dir, min_age).edges.select("event_id", "src", "dst")


SUBGRAPH_BY_AGE_SQL = with_ctes(TRUST_VERTICES_CTE) + """
SELECT te.event_id, te.src, te.dst FROM te
JOIN tv s ON s.id = te.src JOIN tv d ON d.id = te.dst WHERE s.age > 30 AND d.age > 30
"""


def mutual_trust_friends_graph(spark: SparkSession, data_dir: str) -> gr.Graph:
    """The trust graph masked by the friend graph (canonical pairs match)."""
    trust = gr.Graph(
        _te(spark, data_dir).select(F.explode(F.array("src", "dst")).alias("id")).distinct(),
        _te(spark, data_dir).select("event_id", "src", "dst", "label", "weight"),
    )
    friends = friend_graph(read_table(spark, data_dir, "friend_lines"))
    return gr.mask(trust, friends, undirected=True)


def mutual_trust_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust edges between members who are also friends, in the trust direction."""
    return mutual_trust_friends_graph(spark, data_dir).edges


MUTUAL_TRUST_FRIENDS_SQL = with_ctes(FRIEND_GRAPH_CTE, TRUST_EDGES_CTE) + """
SELECT te.event_id, te.src, te.dst, te.label, te.weight FROM te
JOIN fg ON fg.src = least(te.src, te.dst) AND fg.dst = greatest(te.src, te.dst)
"""


def member_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust-graph vertices with their friend-graph degree (0 when not a friend-graph vertex)."""
    g = _graph(spark, data_dir)
    fg = friend_graph(read_table(spark, data_dir, "friend_lines"))
    deg = agg.degrees(fg.edges, "k")
    out = gr.outer_join_vertices(g, deg, keep=("name",), friends=F.coalesce(F.col("k"), F.lit(0)).cast("bigint"))
    return out.vertices


MEMBER_FRIEND_COUNTS_SQL = with_ctes(TRUST_VERTICES_CTE, FRIEND_GRAPH_CTE) + """
SELECT tv.id, tv.name, COALESCE(fdeg.k, 0) AS friends FROM tv LEFT JOIN fdeg ON fdeg.id = tv.id
"""


def lookup_circle_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and age of each circle's owner; age 0 when the owner or its age is missing."""
    circles = read_table(spark, data_dir, "circles").select("circle_id", F.col("owner_id").alias("id"))
    table = member_vertex_table(read_table(spark, data_dir, "members")).select(
        "id", F.col("name").alias("owner_name"), F.col("age").alias("owner_age"))
    found = gr.lookup(table, circles, {"owner_age": 0})
    return found.select("circle_id", F.col("id").alias("owner_id"), "owner_name",
                        F.col("owner_age").cast("int").alias("owner_age"))


LOOKUP_CIRCLE_OWNERS_SQL = with_ctes(CURRENT_MEMBERS_CTE) + """
SELECT c.circle_id, c.owner_id, cm.name AS owner_name, COALESCE(cm.age, 0) AS owner_age
FROM circles c LEFT JOIN cm ON cm.member_id = c.owner_id
"""


# ---------------------------------------------------------------- aggregates

def trust_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust edges received per member."""
    return agg.in_degrees(_te(spark, data_dir))


TRUST_IN_DEGREES_SQL = with_ctes(TRUST_EDGES_CTE) + "SELECT dst AS id, count(*) AS in_degree FROM te GROUP BY dst"


def trust_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust edges sent per member."""
    return agg.out_degrees(_te(spark, data_dir))


TRUST_OUT_DEGREES_SQL = with_ctes(TRUST_EDGES_CTE) + "SELECT src AS id, count(*) AS out_degree FROM te GROUP BY src"


def merge_parallel_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parallel trust edges of one direction merged: event count and summed weight."""
    return agg.group_edges(
        _te(spark, data_dir),
        events=F.count("*"),
        weight=F.sum("weight").cast("bigint"),
    )


MERGE_PARALLEL_TRUST_SQL = with_ctes(TRUST_EDGES_CTE) + """
SELECT src, dst, count(*) AS events, CAST(sum(weight) AS BIGINT) AS weight FROM te GROUP BY src, dst
"""


def collect_trusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex the sorted list of (id, name) of its trusters, one entry per trust edge."""
    return agg.collect_neighbors(_graph(spark, data_dir), "in", ("name",))


COLLECT_TRUSTERS_SQL = with_ctes(TRUST_VERTICES_CTE) + """,
nb_ AS (SELECT te.dst AS id,
               list({'id': te.src, 'name': s.name} ORDER BY te.src, s.name NULLS FIRST) AS neighbors
        FROM te JOIN tv s ON s.id = te.src GROUP BY te.dst)
SELECT tv.id, COALESCE(nb_.neighbors, []) AS neighbors FROM tv LEFT JOIN nb_ USING (id)
"""


def strongest_trust_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest weight and message count of the positive trust edges each member receives."""
    g = gr.Graph(member_vertices(spark, data_dir), _te(spark, data_dir))
    positive = (normalize_label("label") == F.lit("trusts")) & F.col("weight").isNotNull()
    return agg.aggregate_messages(
        g,
        {"max_weight": F.max, "messages": F.count},
        to_dst=F.col("weight"),
        where=positive,
    )


STRONGEST_TRUST_RECEIVED_SQL = with_ctes(TRUST_EDGES_CTE) + r"""
SELECT dst AS id, max(weight) AS max_weight, count(*) AS messages FROM te
WHERE lower(trim(label, ' ' || chr(9) || chr(13) || chr(10))) = 'trusts' AND weight IS NOT NULL
GROUP BY dst
"""


def follower_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age of each vertex's trusters, attached to every vertex (0.0 when none)."""
    return agg.neighbor_mean(_graph(spark, data_dir), "age", "mean_age")


FOLLOWER_MEAN_AGE_SQL = with_ctes(TRUST_VERTICES_CTE) + """
SELECT tv.id, COALESCE(m.mean_age, 0.0) AS mean_age FROM tv LEFT JOIN (
  SELECT te.dst AS id, avg(s.age) AS mean_age FROM te JOIN tv s ON s.id = te.src
  WHERE s.age IS NOT NULL GROUP BY te.dst) m ON m.id = tv.id
"""


def age_plus_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex's age plus its trust in-degree; vertices without in-edges keep their age."""
    return agg.add_in_degree(_graph(spark, data_dir), "age")


AGE_PLUS_IN_DEGREE_SQL = with_ctes(TRUST_VERTICES_CTE) + """
SELECT tv.id, CAST(CASE WHEN d.n IS NULL THEN tv.age ELSE tv.age + d.n END AS INTEGER) AS age
FROM tv LEFT JOIN (SELECT dst AS id, count(*) AS n FROM te GROUP BY dst) d ON d.id = tv.id
"""


# ---------------------------------------------------------------- ranking

def most_trusted(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` members with the most incoming trust edges, larger id first on ties."""
    return ranking.top_k(agg.in_degrees(_te(spark, data_dir)), k, "in_degree", rank=None)


MOST_TRUSTED_SQL = with_ctes(TRUST_EDGES_CTE) + """
SELECT dst AS id, count(*) AS in_degree FROM te GROUP BY dst ORDER BY in_degree DESC, id DESC LIMIT 50
"""


def mark_trusted(spark: SparkSession, data_dir: str, fraction: float = 0.03) -> DataFrame:
    """Every trust vertex flagged ``trusted`` when in the top fraction by in-degree."""
    return ranking.mark_trusted(_te(spark, data_dir), fraction)


_TRUSTED_CTE = """
ind_ AS (SELECT dst AS id, count(*) AS in_degree FROM te GROUP BY dst),
rk_ AS (SELECT id, in_degree, row_number() OVER (ORDER BY in_degree DESC, id DESC) AS r FROM ind_),
n_ AS (SELECT count(*) AS n FROM (SELECT src AS id FROM te UNION SELECT dst FROM te)),
trusted_ AS (SELECT id, in_degree FROM rk_ WHERE r <= (SELECT floor(n * 0.03 + 0.5) FROM n_))
"""

MARK_TRUSTED_SQL = with_ctes(TRUST_EDGES_CTE, _TRUSTED_CTE) + """
SELECT v.id, (t.id IS NOT NULL) AS trusted FROM (SELECT src AS id FROM te UNION SELECT dst FROM te) v
LEFT JOIN trusted_ t USING (id)
"""


def trusted_activity(spark: SparkSession, data_dir: str, fraction: float = 0.03) -> DataFrame:
    """Out-degree of each trusted member that trusts someone."""
    return ranking.trusted_activity(_te(spark, data_dir).persist(), fraction)


TRUSTED_ACTIVITY_SQL = with_ctes(TRUST_EDGES_CTE, _TRUSTED_CTE) + """
SELECT src AS id, count(*) AS activity FROM te WHERE src IN (SELECT id FROM trusted_) GROUP BY src
"""


def trust_leaderboard(spark: SparkSession, data_dir: str, fraction: float = 0.05) -> DataFrame:
    """Ids of the most active ``fraction`` of trusted members."""
    activity = ranking.trusted_activity(_te(spark, data_dir).persist())
    return ranking.leaderboard(activity, fraction).select("id")


TRUST_LEADERBOARD_SQL = with_ctes(TRUST_EDGES_CTE, _TRUSTED_CTE) + """,
act_ AS (SELECT src AS id, count(*) AS activity FROM te WHERE src IN (SELECT id FROM trusted_) GROUP BY src),
ra_ AS (SELECT id, row_number() OVER (ORDER BY activity DESC, id DESC) AS r FROM act_)
SELECT id FROM ra_ WHERE r <= (SELECT floor(count(*) * 0.05 + 0.5) FROM act_)
"""


def trust_ranking_history(spark: SparkSession, data_dir: str, paid: int = 50,
                          trusted_fraction: float = 0.03, leader_fraction: float = 0.05) -> DataFrame:
    """Paid, trusted and leaderboard members of every UTC calendar month of event time.

    The trust ranking is applied to each month's trust edges on their own, so
    the result shows how the ranking moves over time. One row per member that
    is paid or trusted in a month: ``(month, id, in_degree, rank, paid,
    trusted, activity, leaderboard)``.
    """
    te = _te(spark, data_dir).withColumn("month", utc_month())
    return ranking.ranking_by_period(te, "month", paid, trusted_fraction, leader_fraction)


TRUST_RANKING_HISTORY_SQL = with_ctes(TRUST_EDGES_CTE) + """,
tm_ AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS month, src, dst
        FROM te),
pop_ AS (SELECT month, count(*) AS n FROM (SELECT month, src AS id FROM tm_ UNION SELECT month, dst FROM tm_)
         GROUP BY month),
ind_ AS (SELECT month, dst AS id, count(*) AS in_degree FROM tm_ GROUP BY month, dst),
rk_ AS (SELECT month, id, in_degree,
               row_number() OVER (PARTITION BY month ORDER BY in_degree DESC, id DESC) AS rank,
               floor(p.n * 0.03 + 0.5) AS nt
        FROM ind_ JOIN pop_ p USING (month)),
kept_ AS (SELECT month, id, in_degree, rank, rank <= 50 AS paid, rank <= nt AS trusted FROM rk_
          WHERE rank <= 50 OR rank <= nt),
act_ AS (SELECT t.month, t.src AS id, count(*) AS activity FROM tm_ t
         JOIN kept_ k ON k.month = t.month AND k.id = t.src AND k.trusted GROUP BY t.month, t.src),
ra_ AS (SELECT month, id, row_number() OVER (PARTITION BY month ORDER BY activity DESC, id DESC) AS r,
               count(*) OVER (PARTITION BY month) AS na FROM act_)
SELECT k.month, k.id, k.in_degree, k.rank, k.paid, k.trusted, COALESCE(a.activity, 0) AS activity,
       COALESCE(r.r <= floor(r.na * 0.05 + 0.5), false) AS leaderboard
FROM kept_ k LEFT JOIN act_ a USING (month, id) LEFT JOIN ra_ r USING (month, id)
"""


# ---------------------------------------------------------------- summaries

def role_trust_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust events counted by the roles of truster and trusted member."""
    return role_summary(_graph(spark, data_dir))


def role_summary(g: gr.Graph) -> DataFrame:
    """``(src_role, dst_role, events, pairs, distrusts)`` of the edges of ``g``, whose vertices have a ``role``.

    Edges are counted by pair, then by the trusters' role, before the trusted member's role is looked up. A member whom
    very many trust is then a few rows, not one task's work.
    """
    distrust = (normalize_label("label") == F.lit("distrusts")).cast("int")
    pairs = g.edges.groupBy("src", "dst").agg(F.count("*").alias("events"), F.sum(distrust).alias("distrusts"))
    role = lambda end: g.vertices.select(F.col("id").alias(end), F.col("role").alias(f"{end}_role"))
    received = pairs.join(role("src"), "src", "left").groupBy("dst", "src_role").agg(
        F.sum("events").alias("events"), F.count("*").alias("pairs"), F.sum("distrusts").alias("distrusts"))
    return received.join(role("dst"), "dst", "left").groupBy("src_role", "dst_role").agg(
        F.sum("events").alias("events"), F.sum("pairs").alias("pairs"), F.coalesce(F.sum("distrusts"), F.lit(0)).alias("distrusts"))


ROLE_TRUST_SUMMARY_SQL = with_ctes(TRUST_VERTICES_CTE) + r"""
SELECT s.role AS src_role, d.role AS dst_role, count(*) AS events,
       count(DISTINCT (te.src, te.dst)) AS pairs,
       CAST(COALESCE(sum(CASE WHEN lower(trim(te.label, ' ' || chr(9) || chr(13) || chr(10))) = 'distrusts'
                         THEN 1 ELSE 0 END), 0) AS BIGINT) AS distrusts
FROM te JOIN tv s ON s.id = te.src JOIN tv d ON d.id = te.dst
GROUP BY s.role, d.role
"""


def member_trust_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current member: name, role, friend count, trust received and given, circle."""
    cm = current_members(read_table(spark, data_dir, "members")).select("member_id", "name", "role")
    te = _te(spark, data_dir)
    fg = friend_graph(read_table(spark, data_dir, "friend_lines"))
    friends = agg.degrees(fg.edges, "friends").withColumnRenamed("id", "member_id")
    received = agg.in_degrees(te, "trusted_by").withColumnRenamed("id", "member_id")
    given = agg.out_degrees(te, "trusts").withColumnRenamed("id", "member_id")
    labels = circle_labels(read_table(spark, data_dir, "circle_members")).select(
        F.col("id").alias("member_id"), F.col("community").alias("circle"))
    out = cm.join(friends, "member_id", "left").join(received, "member_id", "left") \
        .join(given, "member_id", "left").join(labels, "member_id", "left")
    return out.select(
        "member_id", "name", "role",
        F.coalesce("friends", F.lit(0)).cast("bigint").alias("friends"),
        F.coalesce("trusted_by", F.lit(0)).cast("bigint").alias("trusted_by"),
        F.coalesce("trusts", F.lit(0)).cast("bigint").alias("trusts"),
        "circle",
    )


MEMBER_TRUST_PROFILE_SQL = with_ctes(CURRENT_MEMBERS_CTE, TRUST_EDGES_CTE, FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE) + """
SELECT cm.member_id, cm.name, cm.role, COALESCE(fd.k, 0) AS friends,
       COALESCE(r.n, 0) AS trusted_by, COALESCE(g.n, 0) AS trusts, cl.community AS circle
FROM cm
LEFT JOIN fdeg fd ON fd.id = cm.member_id
LEFT JOIN (SELECT dst AS id, count(*) AS n FROM te GROUP BY dst) r ON r.id = cm.member_id
LEFT JOIN (SELECT src AS id, count(*) AS n FROM te GROUP BY src) g ON g.id = cm.member_id
LEFT JOIN cl ON cl.id = cm.member_id
"""
