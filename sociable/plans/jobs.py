"""Batch jobs that write their results: ingestion, merges, exports and the end-to-end runs.

Each job takes an input folder and writes to ``output_dir(spark, name, data_dir)``
(below ``spark.sociable.output.dir`` or the shared checkpoint folder). There the
results of a batch job replace those of its earlier runs, see
:func:`~sociable.sources.sinks.replacing`; the merged member and trust-event
tables only gain new numbered sub-folders. The
``*_job``-style entry points return the DataFrame the job publishes, read back
from what was written where the job persists a table.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociable.operators import aggregates as agg
from sociable.operators import community as cd
from sociable.operators import evaluation as ev
from sociable.operators import links as lk
from sociable.operators import ranking
from sociable.plans import links as link_plans
from sociable.plans.common_sql import (
    CIRCLE_LABELS_CTE,
    CURRENT_MEMBERS_CTE,
    FRIEND_EDGES_CTE,
    FRIEND_GRAPH_CTE,
    TRUST_EDGES_CTE,
    with_ctes,
)
from sociable.plans.links import LINK_PREDICTION_ROWS_SQL, Community, held_out_scores, labelled_graph
from sociable.session import cut_lineage, output_dir
from sociable.sources import sinks
from sociable.sources.circles import circle_labels
from sociable.sources.friends import (
    classify_lines,
    friend_edges,
    friend_graph,
    held_friend_graph,
)
from sociable.sources.members import latest_versions, normalize_profiles
from sociable.sources.tables import read_table
from sociable.sources.trust import trust_edges

log = logging.getLogger("sociable")


# ---------------------------------------------------------------- ingestion and merges

@dataclass(frozen=True)
class IngestReport:
    valid: int
    quarantined: int


def ingest_friend_lines(lines: DataFrame, out: str) -> IngestReport:
    """Writes valid lines as edges to ``out/edges`` and invalid ones to ``out/quarantine``.

    Neither folder may exist yet.
    """
    classified = classify_lines(lines)
    classified.where("valid").select("source_file", "line_no", "src", "dst") \
        .write.parquet(f"{out}/edges")
    classified.where(~F.col("valid")).select("source_file", "line_no", "line") \
        .write.parquet(f"{out}/quarantine")
    spark = lines.sparkSession
    report = IngestReport(spark.read.parquet(f"{out}/edges").count(),
                          spark.read.parquet(f"{out}/quarantine").count())
    log.info("friend lines: %d valid, %d quarantined", report.valid, report.quarantined)
    return report


def _replacing(spark: SparkSession, name: str, data_dir: str):
    """A folder for the results of one run of job ``name`` on ``data_dir``, replacing those of the run before."""
    return sinks.replacing(spark, output_dir(spark, name, data_dir))


def friend_edge_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean edge table of the friend edge list; invalid lines are quarantined."""
    with _replacing(spark, "friend_edge_ingest", data_dir) as out:
        ingest_friend_lines(read_table(spark, data_dir, "friend_lines"), out)
    return spark.read.parquet(f"{out}/edges")


def merge_member_profiles(batch: DataFrame, table: str) -> DataFrame:
    """Upserts profile versions into the snapshot table at ``table``; returns the live profiles.

    The table keeps the highest version of every member, deleted ones
    included, so that a late lower version can never resurrect or overwrite
    a member. The published table at ``<table>_live`` has no deleted members,
    and clean roles and ages.
    """
    spark = batch.sparkSession
    snaps = sinks.Snapshots(spark, table)
    incoming = latest_versions(batch)
    current = snaps.read()
    combined = incoming if current is None else current.unionByName(incoming)
    state = snaps.commit(latest_versions(combined))
    return sinks.Snapshots(spark, table.rstrip("/") + "_live").commit(normalize_profiles(state))


def member_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-profile table after merging the members table into the persistent profiles."""
    table = output_dir(spark, "member_profiles", data_dir)
    return merge_member_profiles(read_table(spark, data_dir, "members"), table)


TRUST_EVENT_COLUMNS = ("event_id", "src", "dst", "label", "weight", "event_time", "ingest_time")


def merge_trust_events(batch: DataFrame, table: str) -> DataFrame:
    """Adds a batch of trust events to the event table keyed by event_id; returns the table.

    Events lacking src or dst go to ``<table>_quarantine``, once per event_id.
    Replaying a batch adds nothing to either table.
    """
    spark = batch.sparkSession
    rows = batch.select(*TRUST_EVENT_COLUMNS)
    has_ends = F.col("src").isNotNull() & F.col("dst").isNotNull()
    events = sinks.KeyedLog(spark, table, ["event_id"])
    quarantine = sinks.KeyedLog(spark, table.rstrip("/") + "_quarantine", ["event_id"])
    added = events.append(rows.where(has_ends))
    held = quarantine.append(rows.where(~has_ends))
    log.info("trust events: %d added, %d quarantined", added, held)
    return events.read()


def trust_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated trust-event table after merging the trust_events table."""
    return merge_trust_events(read_table(spark, data_dir, "trust_events"), output_dir(spark, "trust_events", data_dir))


# ---------------------------------------------------------------- trust ranking

def trust_ranking_run(events: DataFrame, out: str, paid: int = 50, trusted: float = 0.03,
                      active: float = 0.05) -> DataFrame:
    """Pays the ``paid`` most trusted, flags the trusted fraction, publishes the most active of them.

    Writes '(id,in_degree)' lines to ``out/need_pay`` and leaderboard ids to
    ``out/leaderboard``; returns ``(member_id, in_degree, activity)`` of the
    leaderboard.
    """
    te = cut_lineage(trust_edges(events).select("src", "dst"))
    indeg = agg.in_degrees(te)
    top = ranking.top_k(indeg, paid, "in_degree", rank=None)
    sinks.write_lines(sinks.label_lines(top, "id", "in_degree"), f"{out}/need_pay")
    trusted_rows = ranking.trusted_members(te, trusted)
    activity = agg.out_degrees(te.join(trusted_rows.select(F.col("id").alias("src")), "src", "left_semi"),
                               "activity")
    board = ranking.leaderboard(cut_lineage(activity), active)
    board = board.join(trusted_rows, "id").select(F.col("id").alias("member_id"), "in_degree", "activity")
    board = cut_lineage(board)
    sinks.write_lines(board.select(F.col("member_id").cast("string").alias("line")), f"{out}/leaderboard")
    return board


def trust_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid, trusted and leaderboard members of the trust events; writes the two lists."""
    with _replacing(spark, "trust_ranking", data_dir) as out:
        return trust_ranking_run(read_table(spark, data_dir, "trust_events"), out)


def most_trusted_written(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most trusted members, also written as '(id,in_degree)' lines."""
    te = trust_edges(read_table(spark, data_dir, "trust_events"))
    top = cut_lineage(ranking.top_k(agg.in_degrees(te), k, "in_degree", rank=None))
    with _replacing(spark, "need_pay", data_dir) as out:
        sinks.write_lines(sinks.label_lines(top, "id", "in_degree"), out)
    return top


def trust_leaderboard_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard ids, also written as text lines."""
    te = cut_lineage(trust_edges(read_table(spark, data_dir, "trust_events")).select("src", "dst"))
    board = cut_lineage(ranking.leaderboard(cut_lineage(ranking.trusted_activity(te))).select("id"))
    with _replacing(spark, "leaderboard", data_dir) as out:
        sinks.write_lines(board.select(F.col("id").cast("string").alias("line")), out)
    return board


# ---------------------------------------------------------------- exports

def edge_shards(lines: DataFrame, width: int = 100) -> DataFrame:
    """``(shard, src, dst)`` per valid line with ``shard = src / width`` truncated toward zero."""
    fe = friend_edges(lines)
    return fe.select(F.expr(f"src div {int(width)}").alias("shard"), "src", "dst")


def write_edge_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge list split into shards of 100 source ids, written as a partitioned folder."""
    shards = cut_lineage(edge_shards(read_table(spark, data_dir, "friend_lines")))
    with _replacing(spark, "edge_shards", data_dir) as path:
        sinks.write_edge_shards(shards, path)
    return shards


def circle_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    fg = friend_graph(read_table(spark, data_dir, "friend_lines"))
    labels = circle_labels(read_table(spark, data_dir, "circle_members"))
    labelled = fg.vertices.join(labels, "id", "left").select("id", F.coalesce("community", F.lit(0)).alias("community"))
    return sinks.label_lines(labelled)


def write_circle_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """'(id,label)' lines for every friend-graph vertex, label 0 when it has no circle."""
    with _replacing(spark, "circle_labels", data_dir) as path:
        sinks.write_lines(circle_label_lines(spark, data_dir), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def community_files(c: Community, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(community, line)`` rows of 'id k t' vertex lines and 'u v 1' edge lines of large communities."""
    keep = large.select("community")
    members = c.members.join(keep, "community", "left_semi")
    inner = c.inner.join(keep, "community", "left_semi")
    feats = lk.vertex_features(members.select("id"), inner.select("src", "dst")).join(members, "id")
    vertex_lines = feats.select("community", F.concat_ws(" ", "id", "degree", "triangles").alias("line"))
    edge_lines = inner.select("community", F.concat_ws(" ", "src", "dst", F.lit("1")).alias("line"))
    return vertex_lines, edge_lines


def write_community_vertex_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """'id k t' lines of every large circle community's members, one folder per community."""
    c = link_plans.circle_community(spark, data_dir)
    large = cd.large_communities(c.graph.vertices, c.members)
    vertex_lines, _ = community_files(c, large)
    vertex_lines = cut_lineage(vertex_lines)
    with _replacing(spark, "community_vertices", data_dir) as out:
        sinks.write_partitioned_lines(vertex_lines, out, "community")
    return vertex_lines


def write_community_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """'u v 1' lines of every large circle community's internal friendships, one folder per community."""
    c = link_plans.circle_community(spark, data_dir)
    large = cd.large_communities(c.graph.vertices, c.members)
    _, edge_lines = community_files(c, large)
    edge_lines = cut_lineage(edge_lines)
    with _replacing(spark, "community_edges", data_dir) as out:
        sinks.write_partitioned_lines(edge_lines, out, "community")
    return edge_lines


def write_gexf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend graph with circle labels as a GEXF 1.2 document; returns its node and edge rows."""
    fg = friend_graph(read_table(spark, data_dir, "friend_lines"))
    labels = circle_labels(read_table(spark, data_dir, "circle_members"))
    nodes = fg.vertices.join(labels, "id", "left").select(
        "id", F.coalesce("community", F.lit(0)).cast("string").alias("label"))
    rows = sinks.gexf_rows(nodes, fg.edges.withColumn("label", F.lit("1")))
    rows = cut_lineage(rows)
    with _replacing(spark, "friend_graph.gexf", data_dir) as out:
        sinks.write_gexf(rows, out)
    return rows


def write_roc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """'label score' lines of the held-out link-prediction rows."""
    rows = cut_lineage(link_plans.link_prediction_rows(spark, data_dir).select("label", "score"))
    with _replacing(spark, "roc_lines", data_dir) as out:
        sinks.write_scores(rows, out)
    return rows


def graph_export_run(lines: DataFrame, out: str) -> DataFrame:
    """Writes '(id,0)' lines for every edge-list vertex and a GEXF file of the loop-free edges."""
    fe = friend_edges(lines)
    vertices = cut_lineage(fe.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
                           .withColumn("community", F.lit(0).cast("bigint")))
    sinks.write_lines(sinks.label_lines(vertices), f"{out}/vertex_labels")
    nodes = vertices.select("id", F.col("id").cast("string").alias("label"))
    edges = fe.where(F.col("src") != F.col("dst")).withColumn("label", F.lit("1"))
    sinks.write_gexf(sinks.gexf_rows(nodes, edges), f"{out}/graph.gexf")
    return vertices


def graph_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole edge-list graph re-exported without loops: vertex labels (all 0) and a GEXF file."""
    with _replacing(spark, "graph_export", data_dir) as out:
        return graph_export_run(read_table(spark, data_dir, "friend_lines"), out)


# ---------------------------------------------------------------- end-to-end jobs

@dataclass(frozen=True)
class CommunityRun:
    labels: DataFrame
    modularity: DataFrame
    large: DataFrame
    seconds: float


def community_detection_run(lines: DataFrame, out: str, coverage: float = 0.8) -> CommunityRun:
    """Detects communities of the whole friend graph, scores them and exports them.

    Writes '(id,label)' lines (``out/vertex_labels``), 'id k t' and 'u v 1'
    files of every large community (``out/community_vertices``,
    ``out/community_edges``) and a GEXF file (``out/graph.gexf``).
    """
    started = time.time()
    fg = held_friend_graph(lines)
    vertices, edges = fg.vertices, fg.edges
    labels = cut_lineage(cd.detect_communities(vertices, edges, coverage))
    assigned = labels.where(F.col("community") != 0).select("id", "community")
    deg = cd.graph_degrees(vertices, edges)
    terms = cd.community_modularity(deg, edges, assigned, edges.count())
    total = cut_lineage(cd.modularity_total(terms))
    c = labelled_graph(fg, assigned)
    large = cut_lineage(cd.large_communities(vertices, assigned))
    vertex_lines, edge_lines = community_files(c, large)
    sinks.write_partitioned_lines(vertex_lines, f"{out}/community_vertices", "community")
    sinks.write_partitioned_lines(edge_lines, f"{out}/community_edges", "community")
    seconds = time.time() - started
    sinks.write_lines(sinks.label_lines(labels), f"{out}/vertex_labels")
    nodes = labels.select("id", F.col("community").cast("string").alias("label"))
    sinks.write_gexf(sinks.gexf_rows(nodes, edges.withColumn("label", F.lit("1"))), f"{out}/graph.gexf")
    row = total.first()
    log.info("communities: %d, modularity %.6f (all terms %.6f), %.1f s",
             row["communities"], row["q_positive"], row["q_total"], seconds)
    return CommunityRun(labels, total, large, seconds)


def community_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community labels of the whole friend graph; modularity, large communities and GEXF are written."""
    with _replacing(spark, "community_detection", data_dir) as out:
        return community_detection_run(read_table(spark, data_dir, "friend_lines"), out).labels


def link_prediction_run(c: Community, out: str, train_pct: int = 90, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Held-out NDCC evaluation: writes train/test edges, 'label score' lines; returns rows and AUC."""
    h = held_out_scores(c, train_pct, seed)
    train = h.train.select("community", F.concat_ws(" ", "src", "dst", F.lit("1")).alias("line"))
    test = h.test.select("community", F.concat_ws(" ", "src", "dst", F.lit("1")).alias("line"))
    sinks.write_partitioned_lines(train, f"{out}/train", "community")
    sinks.write_partitioned_lines(test, f"{out}/test", "community")
    rows = cut_lineage(h.rows)
    sinks.write_scores(rows, f"{out}/roc_lines")
    areas = cut_lineage(ev.auc(rows))
    return rows, areas


def link_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, normalised candidate scores of the held-out split; AUC per community is written."""
    with _replacing(spark, "link_prediction", data_dir) as out:
        rows, areas = link_prediction_run(link_plans.circle_community(spark, data_dir), out)
        areas.write.parquet(f"{out}/auc")
    return rows


def friend_recommendation_run(lines: DataFrame, k: int = 10, coverage: float = 0.8, large_only: bool = False, neighbors: str = "concat",
                              labels: DataFrame | None = None) -> DataFrame:
    """Recommends each member's ``k`` best non-friends in its community.

    Communities are detected unless ``labels`` ``(id, community)`` are given;
    ``large_only`` keeps only communities larger than the average size;
    ``neighbors`` is ``concat`` (popularity-like, as the original scoring) or
    ``common`` (shared neighbours only, better for personal recommendations).
    """
    fg = held_friend_graph(lines)
    vertices, edges = fg.vertices, fg.edges
    if labels is None:
        labels = cut_lineage(cd.detect_communities(vertices, edges, coverage))
        labels = labels.where(F.col("community") != 0)
    assigned = labels.select("id", "community")
    if large_only:
        large = cd.large_communities(vertices, assigned).select("community")
        assigned = assigned.join(large, "community", "left_semi")
    c = labelled_graph(fg, assigned)
    if neighbors == "concat":
        return lk.recommend_concat(c.members, edges, c.inner, k)
    if neighbors == "common":
        return lk.recommend_common(c.inner, lk.community_weights(c.members, c.inner), edges, k)
    raise ValueError(f"unknown neighbors {neighbors!r}")


def friend_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best non-friends per member inside its detected community, by concat NDCC."""
    recs = friend_recommendation_run(read_table(spark, data_dir, "friend_lines"))
    with _replacing(spark, "friend_recommendations", data_dir) as out:
        recs.write.parquet(out)
    return spark.read.parquet(out)


def recommend_friends_detected(spark: SparkSession, data_dir: str, k: int = 10, coverage: float = 0.8) -> DataFrame:
    """Ten best non-friends per member of a large detected community, by concat NDCC.

    Communities come from detection over the whole friend graph; only those
    larger than the average community size (unassigned vertices counted in the
    average) are kept, as the community export does, so members of small,
    loosely knit groups get no suggestions instead of weak ones.
    """
    return friend_recommendation_run(read_table(spark, data_dir, "friend_lines"), k, coverage,
                                     large_only=True)


# ---------------------------------------------------------------- reference SQL of the written results

FRIEND_EDGE_INGEST_SQL = with_ctes(FRIEND_EDGES_CTE) + "SELECT source_file, line_no, src, dst FROM fe"

MEMBER_PROFILE_MERGE_SQL = with_ctes(CURRENT_MEMBERS_CTE) + (
    "SELECT member_id, version, name, role, age, updated_at FROM cm"
)

TRUST_EVENTS_MERGE_SQL = with_ctes(TRUST_EDGES_CTE) + (
    "SELECT event_id, src, dst, label, weight, event_time, ingest_time FROM te"
)

TRUST_RANKING_JOB_SQL = with_ctes(TRUST_EDGES_CTE) + """,
ind_ AS (SELECT dst AS id, count(*) AS in_degree FROM te GROUP BY dst),
rk_ AS (SELECT id, in_degree, row_number() OVER (ORDER BY in_degree DESC, id DESC) AS r FROM ind_),
n_ AS (SELECT count(*) AS n FROM (SELECT src AS id FROM te UNION SELECT dst FROM te)),
trusted_ AS (SELECT id, in_degree FROM rk_ WHERE r <= (SELECT floor(n * 0.03 + 0.5) FROM n_)),
act_ AS (SELECT src AS id, count(*) AS activity FROM te WHERE src IN (SELECT id FROM trusted_) GROUP BY src),
ra_ AS (SELECT id, activity, row_number() OVER (ORDER BY activity DESC, id DESC) AS r FROM act_)
SELECT ra_.id AS member_id, trusted_.in_degree, ra_.activity FROM ra_ JOIN trusted_ USING (id)
WHERE r <= (SELECT floor(count(*) * 0.05 + 0.5) FROM act_)
"""

WRITE_EDGE_SHARDS_SQL = with_ctes(FRIEND_EDGES_CTE) + (
    "SELECT CAST(trunc(src / 100) AS BIGINT) AS shard, src, dst FROM fe"
)

WRITE_CIRCLE_LABELS_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE) + """
SELECT '(' || fgv.id || ',' || COALESCE(cl.community, 0) || ')' AS line FROM fgv LEFT JOIN cl USING (id)
"""

_LARGE_FILES_CTE = """
mem_ AS (SELECT fgv.id, cl.community FROM fgv JOIN cl USING (id)),
lsz_ AS (SELECT community, count(*) AS size FROM mem_ GROUP BY community),
large_ AS (SELECT community FROM lsz_ WHERE size > (SELECT count(*) FROM fgv) // (SELECT count(*) FROM lsz_)),
ie_ AS (SELECT a.community, fg.src, fg.dst FROM fg JOIN mem_ a ON a.id = fg.src
        JOIN mem_ b ON b.id = fg.dst AND a.community = b.community WHERE a.community IN (SELECT community FROM large_)),
iadj_ AS (SELECT src AS id, dst AS nbr FROM ie_ UNION ALL SELECT dst, src FROM ie_),
ik_ AS (SELECT id, count(*) AS k FROM iadj_ GROUP BY id),
it_ AS (SELECT x.id, count(*) AS t FROM iadj_ x JOIN iadj_ y ON x.id = y.id AND x.nbr < y.nbr
        JOIN ie_ e ON e.src = x.nbr AND e.dst = y.nbr GROUP BY x.id)
"""

WRITE_COMMUNITY_VERTEX_FILES_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE, _LARGE_FILES_CTE) + """
SELECT mem_.community, mem_.id || ' ' || COALESCE(ik_.k, 0) || ' ' || COALESCE(it_.t, 0) AS line
FROM mem_ LEFT JOIN ik_ USING (id) LEFT JOIN it_ USING (id) WHERE mem_.community IN (SELECT community FROM large_)
"""

WRITE_COMMUNITY_EDGE_FILES_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE, _LARGE_FILES_CTE) + """
SELECT community, src || ' ' || dst || ' 1' AS line FROM ie_
"""

WRITE_GEXF_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE) + """
SELECT 'node' AS kind, fgv.id AS source, CAST(NULL AS BIGINT) AS target, CAST(COALESCE(cl.community, 0) AS VARCHAR) AS label
FROM fgv LEFT JOIN cl USING (id)
UNION ALL
SELECT 'edge', src, dst, '1' FROM fg
"""

WRITE_ROC_LINES_SQL = LINK_PREDICTION_ROWS_SQL.replace(
    "SELECT community, src, dst, label, score FROM rows_", "SELECT label, score FROM rows_")

GRAPH_EXPORT_JOB_SQL = with_ctes(FRIEND_GRAPH_CTE) + "SELECT id, CAST(0 AS BIGINT) AS community FROM fgv"


def split_friend_edges_written(spark: SparkSession, data_dir: str, train_pct: int = 90, seed: int = 42) -> DataFrame:
    """Seeded train/test split of every friend edge, written as one folder partitioned by side."""
    split = cut_lineage(link_plans.split_friend_edges(spark, data_dir, train_pct, seed))
    with _replacing(spark, "friend_edge_split", data_dir) as out:
        split.write.partitionBy("split").parquet(out)
    return split
