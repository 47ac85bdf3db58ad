"""Queries on friend-graph communities: circle labels, modularity and detection phases.

Circle labels give every member with an open membership one community (the
circle joined earliest); detection labels come from hub seeding, greedy
modularity moves and leaf attachment over the friend graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociable.operators import community as cd
from sociable.operators import graph as gr
from sociable.operators.aggregates import adjacency, degrees
from sociable.operators.links import internal_edges
from sociable.operators.ranking import half_up
from sociable.operators.ordering import global_rank
from sociable.plans.common_sql import CIRCLE_LABELS_CTE, FRIEND_GRAPH_CTE, with_ctes
from sociable.sources.circles import circle_labels, current_circle_members
from sociable.sources.friends import friend_graph
from sociable.sources.tables import read_table
from sociable.session import cut_lineage


def _fg(spark: SparkSession, data_dir: str) -> gr.Graph:
    return friend_graph(read_table(spark, data_dir, "friend_lines"))


def _cl(spark: SparkSession, data_dir: str) -> DataFrame:
    return circle_labels(read_table(spark, data_dir, "circle_members"))


# ---------------------------------------------------------------- circles

def circle_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend edges inside every circle's current membership, once per circle."""
    fg = _fg(spark, data_dir)
    cur = current_circle_members(read_table(spark, data_dir, "circle_members"))
    a = cur.select("circle_id", F.col("member_id").alias("src"))
    b = cur.select("circle_id", F.col("member_id").alias("dst"))
    return fg.edges.join(a, "src").join(b, ["circle_id", "dst"]).select("circle_id", "src", "dst")


_CURRENT_CIRCLE_CTE = """
ccm_ AS (SELECT DISTINCT circle_id, member_id FROM circle_members WHERE left_at IS NULL)
"""

CIRCLE_SUBGRAPHS_SQL = with_ctes(FRIEND_GRAPH_CTE, _CURRENT_CIRCLE_CTE) + """
SELECT a.circle_id, fg.src, fg.dst FROM fg
JOIN ccm_ a ON a.member_id = fg.src JOIN ccm_ b ON b.member_id = fg.dst AND b.circle_id = a.circle_id
"""


def label_friend_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend-graph vertices with their circle label, 0 for those without one."""
    fg = _fg(spark, data_dir)
    start = gr.Graph(fg.vertices.withColumn("community", F.lit(0).cast("bigint")), fg.edges)
    labels = _cl(spark, data_dir).withColumnRenamed("community", "label")
    return gr.join_vertices(start, labels, community=F.col("label")).vertices


LABEL_FRIEND_VERTICES_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE) + """
SELECT fgv.id, COALESCE(cl.community, 0) AS community FROM fgv LEFT JOIN cl USING (id)
"""


def top_circles_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """The top fraction of circles by current member count, larger circle_id first on ties."""
    circles = read_table(spark, data_dir, "circles").select("circle_id")
    cur = current_circle_members(read_table(spark, data_dir, "circle_members"))
    counts = cur.groupBy("circle_id").agg(F.count("*").alias("members"))
    sized = circles.join(counts, "circle_id", "left").select(
        "circle_id", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"))
    keep = half_up(circles.count(), fraction)
    if keep <= 0:
        return sized.limit(0)
    ranked = global_rank(sized, [F.desc("members"), F.desc("circle_id")], "_r")
    return ranked.where(F.col("_r") <= F.lit(keep)).select("circle_id", "members")


TOP_CIRCLES_FRACTION_SQL = with_ctes(_CURRENT_CIRCLE_CTE) + """,
sz_ AS (SELECT c.circle_id, COALESCE(n.members, 0) AS members FROM circles c
        LEFT JOIN (SELECT circle_id, count(*) AS members FROM ccm_ GROUP BY circle_id) n USING (circle_id)),
rk_ AS (SELECT *, row_number() OVER (ORDER BY members DESC, circle_id DESC) AS r FROM sz_)
SELECT circle_id, members FROM rk_ WHERE r <= (SELECT floor(count(*) * 0.1 + 0.5) FROM circles)
"""


def circle_overlap_with_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per circle: current members, friendships inside, friendships leaving, and density."""
    edges = cut_lineage(_fg(spark, data_dir).edges)
    circles = read_table(spark, data_dir, "circles").select("circle_id")
    return circle_overlap(edges, circles, cut_lineage(current_circle_members(read_table(spark, data_dir, "circle_members"))))


def circle_overlap(edges: DataFrame, circles: DataFrame, inside: DataFrame) -> DataFrame:
    """``(circle_id, members, internal, boundary, density)`` for each of ``circles``.

    ``edges`` are the simple friendships and ``inside`` the distinct ``(circle_id, member_id)``. Of two friends the one in
    fewer circles is followed into them, so a member with very many friends and circles doesn't bring all of one together
    with all of the other. The friendships that leave a circle are what its members' degrees hold beyond the internal ones.
    """
    held = inside.groupBy("member_id").agg(F.count("*").alias("held"))
    end = lambda name: held.select(F.col("member_id").alias(name), F.col("held").alias(f"_{name}"))
    pairs = edges.select("src", "dst").join(end("src"), "src").join(end("dst"), "dst")
    fewer = F.col("_src") <= F.col("_dst")
    pairs = pairs.select(F.when(fewer, F.col("src")).otherwise(F.col("dst")).alias("member_id"),
                         F.when(fewer, F.col("dst")).otherwise(F.col("src")).alias("friend"))
    internal = (pairs.join(inside, "member_id").select("circle_id", F.col("friend").alias("member_id"))
                .join(inside, ["circle_id", "member_id"]).groupBy("circle_id").agg(F.count("*").alias("internal")))
    ends = inside.join(degrees(edges, "k").withColumnRenamed("id", "member_id"), "member_id", "left")
    members = ends.groupBy("circle_id").agg(F.count("*").alias("members"), F.sum("k").alias("ends"))
    out = circles.join(members, "circle_id", "left").join(internal, "circle_id", "left")
    m, internal, ends = [F.coalesce(c, F.lit(0)).cast("bigint") for c in ("members", "internal", "ends")]
    return out.select(
        "circle_id", m.alias("members"), internal.alias("internal"), (ends - 2 * internal).alias("boundary"),
        F.when(m >= 2, internal.cast("double") / (m * (m - 1) / F.lit(2.0))).alias("density"),
    )


CIRCLE_OVERLAP_WITH_FRIENDS_SQL = with_ctes(FRIEND_GRAPH_CTE, _CURRENT_CIRCLE_CTE) + """,
mem_ AS (SELECT circle_id, count(*) AS members FROM ccm_ GROUP BY circle_id),
io_ AS (
  SELECT c.circle_id,
         count(*) FILTER (WHERE a.member_id IS NOT NULL AND b.member_id IS NOT NULL) AS internal,
         count(*) FILTER (WHERE (a.member_id IS NULL) <> (b.member_id IS NULL)) AS boundary
  FROM circles c CROSS JOIN fg
  LEFT JOIN ccm_ a ON a.circle_id = c.circle_id AND a.member_id = fg.src
  LEFT JOIN ccm_ b ON b.circle_id = c.circle_id AND b.member_id = fg.dst
  GROUP BY c.circle_id)
SELECT c.circle_id, COALESCE(m.members, 0) AS members, COALESCE(io_.internal, 0) AS internal,
       COALESCE(io_.boundary, 0) AS boundary,
       CASE WHEN COALESCE(m.members, 0) >= 2
            THEN io_.internal / (m.members * (m.members - 1) / 2.0) END AS density
FROM circles c LEFT JOIN mem_ m USING (circle_id) LEFT JOIN io_ USING (circle_id)
"""


# ---------------------------------------------------------------- modularity

def community_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and size of every circle-label community."""
    return cd.community_members(_cl(spark, data_dir))


COMMUNITY_MEMBERS_SQL = with_ctes(CIRCLE_LABELS_CTE) + """
SELECT community, count(DISTINCT id) AS size, list_sort(list(DISTINCT id)) AS members FROM cl GROUP BY community
"""


def _modularity_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    fg, deg, _, m = _fg_parts(spark, data_dir)
    return cd.community_modularity(deg, fg.edges, _cl(spark, data_dir), m)


def community_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity term of every circle-label community of the friend graph."""
    return _modularity_terms(spark, data_dir)


_MODULARITY_CTE = """
m_ AS (SELECT count(*) AS m FROM fg),
lab_ AS (SELECT fdeg.id, fdeg.k, cl.community FROM fdeg JOIN cl USING (id)),
ds_ AS (SELECT community, sum(k) AS degree_sum FROM lab_ GROUP BY community),
li_ AS (SELECT a.community, count(*) AS internal_edges FROM fg
        JOIN cl a ON a.id = fg.src JOIN cl b ON b.id = fg.dst AND a.community = b.community GROUP BY a.community),
terms_ AS (
  SELECT ds_.community, CAST(COALESCE(li_.internal_edges, 0) AS BIGINT) AS internal_edges,
         CAST(ds_.degree_sum AS BIGINT) AS degree_sum,
         COALESCE(li_.internal_edges, 0) / (SELECT m FROM m_)
           - pow(ds_.degree_sum / (2.0 * (SELECT m FROM m_)), 2) AS q
  FROM ds_ LEFT JOIN li_ USING (community))
"""

COMMUNITY_MODULARITY_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE, _MODULARITY_CTE) + (
    "SELECT community, internal_edges, degree_sum, q FROM terms_"
)


def modularity_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity of the circle-label partition: positive terms only, and all terms."""
    return cd.modularity_total(_modularity_terms(spark, data_dir))


MODULARITY_TOTAL_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE, _MODULARITY_CTE) + """
SELECT COALESCE(sum(q) FILTER (WHERE q > 0), 0.0) AS q_positive, COALESCE(sum(q), 0.0) AS q_total,
       count(*) AS communities FROM terms_
"""


def large_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circle-label communities larger than n div c among friend-graph vertices."""
    fg = _fg(spark, data_dir)
    return cd.large_communities(fg.vertices, _cl(spark, data_dir))


_LARGE_CTE = """
lsz_ AS (SELECT cl.community, count(*) AS size FROM fgv JOIN cl USING (id) GROUP BY cl.community),
lth_ AS (SELECT (SELECT count(*) FROM fgv) // (SELECT count(*) FROM lsz_) AS threshold),
large_ AS (SELECT community, size, (SELECT threshold FROM lth_) AS threshold FROM lsz_
           WHERE size > (SELECT threshold FROM lth_))
"""

LARGE_COMMUNITIES_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE, _LARGE_CTE) + (
    "SELECT community, size, threshold FROM large_"
)


def community_subgraphs_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Internal degrees of labelled vertices and the internal edges ``(community, src, dst)``."""
    fg = _fg(spark, data_dir)
    return cd.internal_degrees(fg.vertices, fg.edges, _cl(spark, data_dir))


def community_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled friend-graph vertex with its degree inside its community."""
    return community_subgraphs_parts(spark, data_dir)[0]


COMMUNITY_SUBGRAPHS_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE) + """,
ie_ AS (SELECT a.community, fg.src, fg.dst FROM fg JOIN cl a ON a.id = fg.src
        JOIN cl b ON b.id = fg.dst AND a.community = b.community),
idg_ AS (SELECT id, count(*) AS d FROM (SELECT src AS id FROM ie_ UNION ALL SELECT dst FROM ie_) GROUP BY id)
SELECT cl.community, fgv.id, COALESCE(idg_.d, 0) AS internal_degree
FROM fgv JOIN cl USING (id) LEFT JOIN idg_ USING (id)
"""


# ---------------------------------------------------------------- detection phases

def _fg_parts(spark: SparkSession, data_dir: str):
    """The friend graph materialised once, its degrees, and its vertex and edge counts."""
    fg = _fg(spark, data_dir)
    fg = gr.Graph(cut_lineage(fg.vertices), cut_lineage(fg.edges))
    deg = cd.graph_degrees(fg.vertices, fg.edges)
    n, m = cd.graph_size(fg.vertices, fg.edges)
    return fg, deg, n, m


def hub_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix of the degree order whose degrees stay above the rising threshold."""
    fg, deg, n, m = _fg_parts(spark, data_dir)
    return cd.hub_candidates(deg, n, m)


_HUB_CTE = """
nm_ AS (SELECT (SELECT count(*) FROM fgv) AS n, (SELECT count(*) FROM fg) AS m),
ord_ AS (SELECT id, k, CAST(row_number() OVER (ORDER BY k DESC, id ASC) - 1 AS INTEGER) AS rank FROM fdeg WHERE k > 0),
thr_ AS (SELECT id, k, rank, CAST(greatest(2, (2 * (SELECT m FROM nm_)) // (SELECT n FROM nm_) - 5) + 5 * rank AS BIGINT)
         AS threshold FROM ord_),
cand_ AS (SELECT id, k, rank, threshold FROM thr_
          WHERE rank < COALESCE((SELECT min(rank) FROM thr_ WHERE k <= threshold), 9223372036854775807))
"""

HUB_CANDIDATES_SQL = with_ctes(FRIEND_GRAPH_CTE, _HUB_CTE) + (
    "SELECT id, k AS degree, rank, threshold FROM cand_"
)


def hub_absorption(spark: SparkSession, data_dir: str, coverage: float = 0.8) -> DataFrame:
    """Placed vertices of the hub phase, before merging: ``(id, hub, stage)``."""
    fg, deg, n, m = _fg_parts(spark, data_dir)
    adj = adjacency(fg.edges)
    cands = cd.hub_candidates(deg, n, m)
    return cd.absorb_neighbors(adj, deg, cands, n, coverage).select("id", "hub", "stage")


HUB_ABSORPTION_SQL = with_ctes(FRIEND_GRAPH_CTE, _HUB_CTE) + """,
offer_ AS (SELECT fadj.nbr AS id, c.id AS hub, c.rank FROM cand_ c JOIN fadj ON fadj.id = c.id
           JOIN fdeg x ON x.id = fadj.nbr WHERE x.k < c.threshold),
own_ AS (SELECT id, arg_min(hub, rank) AS hub, min(rank) AS rank FROM offer_ GROUP BY id),
size_ AS (SELECT c.id AS hub, c.rank, 1 + COALESCE((SELECT count(*) FROM own_ o WHERE o.rank = c.rank), 0) AS placed
          FROM cand_ c),
cum_ AS (SELECT hub, rank, COALESCE(sum(placed) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS before FROM size_),
kept_ AS (SELECT hub, rank FROM cum_
          WHERE rank < COALESCE((SELECT min(rank) FROM cum_ WHERE before > 0.8 * (SELECT n FROM nm_)), 2147483647))
SELECT hub AS id, hub, 'hub' AS stage FROM kept_
UNION ALL
SELECT own_.id, own_.hub, 'absorbed' FROM own_ JOIN kept_ ON kept_.rank = own_.rank
"""


def hub_merging(spark: SparkSession, data_dir: str, coverage: float = 0.8) -> DataFrame:
    """Hub-phase labels after merges: ``(id, community, stage)``, community = founding hub id."""
    fg, deg, n, m = _fg_parts(spark, data_dir)
    return cd.seed_hubs(adjacency(fg.edges), deg, n, m, coverage)


def modularity_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer gain of every move of an unlabelled vertex (k > 1) towards a neighbour, circle labels given."""
    fg, deg, n, m = _fg_parts(spark, data_dir)
    gains = cd.modularity_gains(adjacency(fg.edges), deg, _cl(spark, data_dir), m)
    return gains.select("v", "u", "community", "e", "gain")


MODULARITY_GAINS_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE) + """,
mv_ AS (SELECT fadj.id AS v, fadj.nbr AS u, cl.community FROM fadj
        JOIN fdeg kv ON kv.id = fadj.id AND kv.k > 1
        LEFT JOIN cl ON cl.id = fadj.nbr
        WHERE fadj.id NOT IN (SELECT id FROM cl)),
cnt_ AS (SELECT v, community, count(*) AS n FROM mv_ WHERE community IS NOT NULL GROUP BY v, community)
SELECT mv_.v, mv_.u, mv_.community, CAST(CASE WHEN mv_.community IS NULL THEN 1 ELSE cnt_.n END AS BIGINT) AS e,
       CAST(2 * (SELECT count(*) FROM fg) * CASE WHEN mv_.community IS NULL THEN 1 ELSE cnt_.n END
            - ku.k * kv.k AS BIGINT) AS gain
FROM mv_ LEFT JOIN cnt_ ON cnt_.v = mv_.v AND cnt_.community = mv_.community
JOIN fdeg ku ON ku.id = mv_.u JOIN fdeg kv ON kv.id = mv_.v
"""


def greedy_assignment(spark: SparkSession, data_dir: str, coverage: float = 0.8) -> DataFrame:
    """Labels after the hub phase and the greedy moves: ``(id, community, stage)``."""
    fg, deg, n, m = _fg_parts(spark, data_dir)
    adj, deg = cut_lineage(adjacency(fg.edges)), cut_lineage(deg)
    seeded = cut_lineage(cd.seed_hubs(adj, deg, n, m, coverage))
    greedy = cd.assign_by_gain(adj, deg, seeded.select("id", "community"), m)
    return seeded.unionByName(greedy)


def leaf_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circle labels kept, unlabelled degree-one vertices copying their neighbour's, others 0."""
    fg, deg, n, m = _fg_parts(spark, data_dir)
    return cd.attach_leaves(fg.vertices, adjacency(fg.edges), deg, _cl(spark, data_dir), given_stage="given")


LEAF_ATTACHMENT_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE) + """
SELECT fgv.id,
       COALESCE(cl.community, CASE WHEN d.k = 1 THEN nl.community END, 0) AS community,
       CASE WHEN cl.community IS NOT NULL THEN 'given'
            WHEN d.k = 1 AND nl.community IS NOT NULL THEN 'leaf' ELSE 'none' END AS stage
FROM fgv JOIN fdeg d USING (id) LEFT JOIN cl USING (id)
LEFT JOIN fadj a ON a.id = fgv.id AND d.k = 1
LEFT JOIN cl nl ON nl.id = a.nbr
"""


def detect_communities(spark: SparkSession, data_dir: str, coverage: float = 0.8) -> DataFrame:
    """A community label for every friend-graph vertex (0 = unassigned), with its stage."""
    fg = _fg(spark, data_dir)
    return cd.detect_communities(fg.vertices, fg.edges, coverage)


def label_propagation(spark: SparkSession, data_dir: str, steps: int = 5) -> DataFrame:
    """Labels after ``steps`` synchronous label-propagation updates on the friend graph."""
    fg = _fg(spark, data_dir)
    return cd.label_propagation(fg.vertices, fg.edges, steps)


def _label_propagation_sql(steps: int = 5) -> str:
    parts = ["l0 AS (SELECT id, id AS label FROM fgv)"]
    for i in range(1, steps + 1):
        parts.append(f"""c{i} AS (SELECT fadj.id, l.label, count(*) AS n FROM fadj JOIN l{i-1} l ON l.id = fadj.nbr
               GROUP BY fadj.id, l.label),
b{i} AS (SELECT id, arg_min(label, (-n, label)) AS label FROM c{i} GROUP BY id),
l{i} AS (SELECT p.id, COALESCE(b.label, p.label) AS label FROM l{i-1} p LEFT JOIN b{i} b USING (id))""")
    return with_ctes(FRIEND_GRAPH_CTE, ",\n".join(parts)) + f"SELECT id, label FROM l{steps}"


LABEL_PROPAGATION_SQL = _label_propagation_sql(5)


def detected_community_modularity(spark: SparkSession, data_dir: str, coverage: float = 0.8) -> DataFrame:
    """Size and modularity term of every detected community (unassigned vertices excluded).

    Tracks detection quality run over run: the terms sum to the partition's
    modularity, and small or negative terms point at communities worth merging.
    """
    fg = _fg(spark, data_dir)
    vertices = cut_lineage(fg.vertices)
    edges = cut_lineage(fg.edges)
    labels = cut_lineage(cd.detect_communities(vertices, edges, coverage))
    assigned = labels.where(F.col("community") != 0).select("id", "community")
    deg = cd.graph_degrees(vertices, edges)
    terms = cd.community_modularity(deg, edges, assigned, edges.count())
    sizes = assigned.groupBy("community").agg(F.count("*").alias("size"))
    return terms.join(sizes, "community").select("community", "size", "internal_edges", "degree_sum", "q")


def detection_circle_agreement(spark: SparkSession, data_dir: str, coverage: float = 0.8) -> DataFrame:
    """For every detected community, its most common circle and the share of its members in that circle.

    Judges detection against the circles members chose themselves: a share
    near 1 means the community mirrors one circle, a low share that it joins
    people from many circles or from none.
    """
    fg = _fg(spark, data_dir)
    vertices = cut_lineage(fg.vertices)
    edges = cut_lineage(fg.edges)
    labels = cut_lineage(cd.detect_communities(vertices, edges, coverage))
    assigned = labels.where(F.col("community") != 0).select("id", "community")
    return cd.label_agreement(assigned, _cl(spark, data_dir))
