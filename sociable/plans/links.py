"""Link-prediction queries: NDCC features, candidate scores, held-out evaluation, recommendations.

Communities are the circle labels unless stated otherwise. A community's
internal graph holds the friend edges whose two ends carry its label; the
held-out evaluation splits those edges 90/10 by a seeded md5 bucket and
computes features on the training part only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociable.operators import community as cd
from sociable.operators import evaluation as ev
from sociable.operators import links as lk
from sociable.plans.common_sql import CIRCLE_LABELS_CTE, FRIEND_GRAPH_CTE, with_ctes
from sociable.sources.circles import circle_labels
from sociable.sources.friends import friend_graph, held_friend_graph
from sociable.sources.tables import read_table
from sociable.operators.graph import Graph
from sociable.session import cut_lineage


@dataclass(frozen=True)
class Community:
    """Friend graph, labelled members and internal edges of a labelling."""

    graph: Graph
    members: DataFrame
    inner: DataFrame


def labelled_graph(graph: Graph, labels: DataFrame) -> Community:
    members = lk.labelled_vertices(graph.vertices, labels)
    return Community(graph, members, lk.internal_edges(graph.edges, labels))


def circle_community(spark: SparkSession, data_dir: str) -> Community:
    """The circle-labelled friend graph, materialised once.

    Scoring reads the graph several times across lineage cuts; without this
    every cut would parse and deduplicate the raw lines again.
    """
    fg = held_friend_graph(read_table(spark, data_dir, "friend_lines"))
    labels = cut_lineage(circle_labels(read_table(spark, data_dir, "circle_members")))
    return labelled_graph(fg, labels)


# ---------------------------------------------------------------- features

def vertex_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and edges among neighbours of every friend-graph vertex."""
    fg = friend_graph(read_table(spark, data_dir, "friend_lines"))
    return lk.vertex_features(fg.vertices, fg.edges)


_TRIANGLES_CTE = """
tri_ AS (SELECT x.id, count(*) AS t FROM fadj x JOIN fadj y ON x.id = y.id AND x.nbr < y.nbr
         JOIN fg e ON e.src = x.nbr AND e.dst = y.nbr GROUP BY x.id),
feat_ AS (SELECT fdeg.id, fdeg.k AS degree, COALESCE(tri_.t, 0) AS triangles FROM fdeg LEFT JOIN tri_ USING (id))
"""

VERTEX_FEATURES_SQL = with_ctes(FRIEND_GRAPH_CTE, _TRIANGLES_CTE) + "SELECT id, degree, triangles FROM feat_"


def ndcc_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering coefficient and NDCC weight of every friend-graph vertex."""
    return lk.ndcc_weights(vertex_features(spark, data_dir)).select("id", "clustering", "weight")


NDCC_WEIGHTS_SQL = with_ctes(FRIEND_GRAPH_CTE, _TRIANGLES_CTE) + """
SELECT id,
       CASE WHEN degree > 1 THEN 2.0 * triangles / (degree * (degree - 1.0)) ELSE 0.0 END AS clustering,
       CASE WHEN degree > 1 THEN (1.0 + 2.0 * triangles / (degree * (degree - 1.0))) / degree ELSE 0.0 END AS weight
FROM feat_
"""


# ---------------------------------------------------------------- split

def split_friend_edges(spark: SparkSession, data_dir: str, train_pct: int = 90, seed: int = 42) -> DataFrame:
    """Every friend edge (src < dst) with its md5 bucket and train/test side."""
    fg = friend_graph(read_table(spark, data_dir, "friend_lines"))
    return lk.split_edges(fg.edges, train_pct, seed)


SPLIT_FRIEND_EDGES_SQL = with_ctes(FRIEND_GRAPH_CTE) + """
SELECT src, dst, CAST(b AS INTEGER) AS bucket, CASE WHEN b < 90 THEN 'train' ELSE 'test' END AS split
FROM (SELECT src, dst, ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 8))::BIGINT % 100 AS b FROM fg)
"""


# ---------------------------------------------------------------- scores with circle labels

_INTERNAL_CTE = """
mem_ AS (SELECT fgv.id, cl.community FROM fgv JOIN cl USING (id)),
ie_ AS (SELECT a.community, fg.src, fg.dst FROM fg JOIN cl a ON a.id = fg.src
        JOIN cl b ON b.id = fg.dst AND a.community = b.community),
iadj_ AS (SELECT src AS id, dst AS nbr FROM ie_ UNION ALL SELECT dst, src FROM ie_),
ik_ AS (SELECT id, count(*) AS k FROM iadj_ GROUP BY id),
it_ AS (SELECT x.id, count(*) AS t FROM iadj_ x JOIN iadj_ y ON x.id = y.id AND x.nbr < y.nbr
        JOIN ie_ e ON e.src = x.nbr AND e.dst = y.nbr GROUP BY x.id),
iw_ AS (SELECT mem_.id, mem_.community, COALESCE(ik_.k, 0) AS k,
               CASE WHEN COALESCE(ik_.k, 0) > 1
                    THEN 2.0 * COALESCE(it_.t, 0) / (ik_.k * ik_.k * (ik_.k - 1.0)) + 1.0 / ik_.k
                    ELSE 0.0 END AS w
        FROM mem_ LEFT JOIN ik_ USING (id) LEFT JOIN it_ USING (id)),
is_ AS (SELECT mem_.id, mem_.community, COALESCE(s.s, 0.0) AS s FROM mem_ LEFT JOIN
        (SELECT iadj_.id, sum(iw_.w) AS s FROM iadj_ JOIN iw_ ON iw_.id = iadj_.nbr GROUP BY iadj_.id) s USING (id)),
cand_ AS (SELECT a.community, a.id AS src, b.id AS dst FROM mem_ a JOIN mem_ b
          ON a.community = b.community AND a.id < b.id
          WHERE NOT EXISTS (SELECT 1 FROM fg WHERE fg.src = a.id AND fg.dst = b.id)),
concat_ AS (SELECT c.community, c.src, c.dst, su.s + sv.s AS score FROM cand_ c
            JOIN is_ su ON su.id = c.src JOIN is_ sv ON sv.id = c.dst WHERE su.s + sv.s > 0),
common_ AS (SELECT w.community, least(x.nbr, y.nbr) AS src, greatest(x.nbr, y.nbr) AS dst, sum(w.w) AS score
            FROM iadj_ x JOIN iadj_ y ON x.id = y.id AND x.nbr < y.nbr JOIN iw_ w ON w.id = x.id
            WHERE NOT EXISTS (SELECT 1 FROM fg WHERE fg.src = x.nbr AND fg.dst = y.nbr)
            GROUP BY w.community, least(x.nbr, y.nbr), greatest(x.nbr, y.nbr))
"""

_CIRCLE_SCORES = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE, _INTERNAL_CTE)


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All same-community pairs (src < dst) of friend-graph vertices that are not friends."""
    c = circle_community(spark, data_dir)
    return lk.candidate_pairs(c.members, c.graph.edges).select("community", "src", "dst")


CANDIDATE_PAIRS_SQL = _CIRCLE_SCORES + "SELECT community, src, dst FROM cand_"


def ndcc_concat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concat NDCC score S(src) + S(dst) of every candidate pair with a positive score."""
    c = circle_community(spark, data_dir)
    return lk.concat_scores(c.members, c.graph.edges, c.inner)


NDCC_CONCAT_SCORES_SQL = _CIRCLE_SCORES + "SELECT community, src, dst, score FROM concat_"


def ndcc_common_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common-neighbour NDCC score of every non-adjacent same-community pair sharing a neighbour."""
    c = circle_community(spark, data_dir)
    weights = lk.community_weights(c.members, c.inner)
    return lk.common_neighbour_scores(c.inner, weights, c.graph.edges).select("community", "src", "dst", "score")


NDCC_COMMON_SCORES_SQL = _CIRCLE_SCORES + "SELECT community, src, dst, score FROM common_"


def ndcc_large_communities(spark: SparkSession, data_dir: str, min_degree: int = 9) -> DataFrame:
    """Concat scores inside large communities for pairs whose internal degrees are at least ``min_degree``."""
    c = circle_community(spark, data_dir)
    large = cd.large_communities(c.graph.vertices, c.members).select("community")
    sums = lk.concat_sums(c.members, c.inner).where(F.col("degree") >= F.lit(min_degree))
    return lk.scored_pairs(sums.join(large, "community", "left_semi"), c.graph.edges)


_LARGE_CTE = """
lsz_ AS (SELECT community, count(*) AS size FROM mem_ GROUP BY community),
large_ AS (SELECT community FROM lsz_
           WHERE size > (SELECT count(*) FROM fgv) // (SELECT count(*) FROM lsz_))
"""

NDCC_LARGE_COMMUNITIES_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE, _INTERNAL_CTE, _LARGE_CTE) + """
SELECT c.community, c.src, c.dst, c.score FROM concat_ c
JOIN large_ USING (community) JOIN iw_ a ON a.id = c.src JOIN iw_ b ON b.id = c.dst
WHERE a.k >= 9 AND b.k >= 9
"""


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concat scores divided by their community's best score."""
    c = circle_community(spark, data_dir)
    sums = lk.concat_sums(c.members, c.inner)
    scores, best = lk.scored_pairs(sums, c.graph.edges), lk.best_concat_scores(sums, c.inner)
    return lk.normalize_scores(scores, best=best).select("community", "src", "dst", "score")


NORMALIZE_SCORES_SQL = _CIRCLE_SCORES + """
SELECT community, src, dst, score / max(score) OVER (PARTITION BY community) AS score FROM concat_
"""


def recommend_friends(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each member's ``k`` best non-friends of its circle community by concat score."""
    c = circle_community(spark, data_dir)
    return lk.recommend_concat(c.members, c.graph.edges, c.inner, k)


_RECOMMEND_TAIL = """,
both_ AS (SELECT src AS "user", dst AS candidate, community, score FROM {t}
          UNION ALL SELECT dst, src, community, score FROM {t}),
rk_ AS (SELECT *, CAST(row_number() OVER (PARTITION BY "user" ORDER BY round(score, 9) DESC, candidate) AS INTEGER)
        AS rank FROM both_)
SELECT "user", candidate, community, score, rank FROM rk_ WHERE rank <= 10
"""

RECOMMEND_FRIENDS_SQL = _CIRCLE_SCORES + _RECOMMEND_TAIL.format(t="concat_")


def recommend_friends_common(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each member's ``k`` best non-friends of its circle community by common-neighbour score."""
    c = circle_community(spark, data_dir)
    weights = lk.community_weights(c.members, c.inner)
    return lk.recommend_common(c.inner, weights, c.graph.edges, k)


RECOMMEND_FRIENDS_COMMON_SQL = _CIRCLE_SCORES + _RECOMMEND_TAIL.format(t="common_")


# ---------------------------------------------------------------- held-out evaluation

@dataclass(frozen=True)
class HeldOut:
    """Train and test edges per community and the labelled, normalised candidate scores."""

    train: DataFrame
    test: DataFrame
    rows: DataFrame


def split_community_edges(c: Community, train_pct: int = 90, seed: int = 42) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The internal edges with their side, materialised, then the training and the held-out ones."""
    split = cut_lineage(lk.split_edges(c.inner, train_pct, seed))
    train, test = [split.where(F.col("split") == side).select("community", "src", "dst") for side in ("train", "test")]
    return split, train, test


def held_out_scores(c: Community, train_pct: int = 90, seed: int = 42) -> HeldOut:
    """Split each community's edges, score candidates by concat NDCC on the training part.

    ``rows`` holds ``(community, src, dst, label, score)`` for every candidate
    (same-label pair that is not a training edge) with a positive raw score;
    scores are divided by the community's best, and label 1 marks test edges.
    One join with all internal edges drops the training edges and marks the others.
    """
    split, train, test = split_community_edges(c, train_pct, seed)
    sums = lk.concat_sums(c.members, train)
    pairs = lk.pairs_within_groups(sums, ["community"], value="s").where(F.col("score") > 0)
    known = split.select("src", "dst", (F.col("split") == "test").alias("_held"))
    candidates = pairs.join(known, ["src", "dst"], "left").where(F.coalesce("_held", F.lit(True)))
    rows = lk.normalize_scores(candidates, best=lk.best_concat_scores(sums, train)).select(
        "community", "src", "dst", F.when(F.col("_held"), 1).otherwise(0).alias("label"), "score")
    return HeldOut(train, test, rows)


def _held_out(spark: SparkSession, data_dir: str) -> HeldOut:
    return held_out_scores(circle_community(spark, data_dir))


def link_prediction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, normalised concat scores of the held-out evaluation."""
    return _held_out(spark, data_dir).rows


HELD_OUT_CTE = """
mem_ AS (SELECT fgv.id, cl.community FROM fgv JOIN cl USING (id)),
ie_ AS (SELECT a.community, fg.src, fg.dst,
               ('0x' || substr(md5(concat_ws(':', 42, fg.src, fg.dst)), 1, 8))::BIGINT % 100 AS b
        FROM fg JOIN cl a ON a.id = fg.src JOIN cl b ON b.id = fg.dst AND a.community = b.community),
tr_ AS (SELECT community, src, dst FROM ie_ WHERE b < 90),
ts_ AS (SELECT community, src, dst FROM ie_ WHERE b >= 90),
tadj_ AS (SELECT src AS id, dst AS nbr FROM tr_ UNION ALL SELECT dst, src FROM tr_),
tk_ AS (SELECT id, count(*) AS k FROM tadj_ GROUP BY id),
tt_ AS (SELECT x.id, count(*) AS t FROM tadj_ x JOIN tadj_ y ON x.id = y.id AND x.nbr < y.nbr
        JOIN tr_ e ON e.src = x.nbr AND e.dst = y.nbr GROUP BY x.id),
tw_ AS (SELECT mem_.id, mem_.community,
               CASE WHEN COALESCE(tk_.k, 0) > 1
                    THEN 2.0 * COALESCE(tt_.t, 0) / (tk_.k * tk_.k * (tk_.k - 1.0)) + 1.0 / tk_.k
                    ELSE 0.0 END AS w
        FROM mem_ LEFT JOIN tk_ USING (id) LEFT JOIN tt_ USING (id)),
ts2_ AS (SELECT mem_.id, COALESCE(s.s, 0.0) AS s FROM mem_ LEFT JOIN
         (SELECT tadj_.id, sum(tw_.w) AS s FROM tadj_ JOIN tw_ ON tw_.id = tadj_.nbr GROUP BY tadj_.id) s USING (id)),
hc_ AS (SELECT a.community, a.id AS src, b.id AS dst FROM mem_ a JOIN mem_ b
        ON a.community = b.community AND a.id < b.id
        WHERE NOT EXISTS (SELECT 1 FROM tr_ WHERE tr_.src = a.id AND tr_.dst = b.id)),
raw_ AS (SELECT c.community, c.src, c.dst, su.s + sv.s AS raw FROM hc_ c
         JOIN ts2_ su ON su.id = c.src JOIN ts2_ sv ON sv.id = c.dst WHERE su.s + sv.s > 0),
rows_ AS (SELECT r.community, r.src, r.dst, CAST(CASE WHEN ts_.src IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label,
                 r.raw / max(r.raw) OVER (PARTITION BY r.community) AS score
          FROM raw_ r LEFT JOIN ts_ ON ts_.src = r.src AND ts_.dst = r.dst)
"""

_HELD_OUT = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE, HELD_OUT_CTE)

LINK_PREDICTION_ROWS_SQL = _HELD_OUT + "SELECT community, src, dst, label, score FROM rows_"


def score_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised score of every held-out friendship of a community, 0 when unscored."""
    c = circle_community(spark, data_dir)
    _, train, test = split_community_edges(c)
    sums = lk.concat_sums(c.members, train)
    source, target = [sums.select(F.col("id").alias(end), F.col("s").alias(f"_{end}")) for end in ("src", "dst")]
    scored = test.join(source, "src").join(target, "dst").join(lk.best_concat_scores(sums, train), "community", "left")
    total = F.col("_src") + F.col("_dst")
    return scored.select("community", "src", "dst", F.when(total > 0, total / F.col("best")).otherwise(0.0).alias("score"))


SCORE_HELD_OUT_SQL = _HELD_OUT + """
SELECT ts_.community, ts_.src, ts_.dst, COALESCE(rows_.score, 0.0) AS score
FROM ts_ LEFT JOIN rows_ ON rows_.src = ts_.src AND rows_.dst = ts_.dst
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """True- and false-positive rates at every distinct score, per community."""
    return ev.roc_curve(_held_out(spark, data_dir).rows)


_ROC_CTE = """,
sc_ AS (SELECT community, round(score, 9) AS threshold, sum(label) AS pos, sum(1 - label) AS neg
        FROM rows_ GROUP BY community, round(score, 9)),
tot_ AS (SELECT community, sum(pos) AS P, sum(neg) AS N FROM sc_ GROUP BY community HAVING sum(pos) > 0 AND sum(neg) > 0),
cum_ AS (SELECT sc_.*, tot_.P, tot_.N,
                sum(pos) OVER (PARTITION BY sc_.community ORDER BY threshold DESC) AS tp,
                sum(neg) OVER (PARTITION BY sc_.community ORDER BY threshold DESC) AS fp
         FROM sc_ JOIN tot_ USING (community))
"""

ROC_CURVE_SQL = _HELD_OUT + _ROC_CTE + """
SELECT community, threshold, tp / P AS tpr, fp / N AS fpr FROM cum_
"""


def auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the held-out evaluation, per community."""
    return ev.auc(_held_out(spark, data_dir).rows)


AUC_SQL = _HELD_OUT + _ROC_CTE + """
SELECT community, CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives,
       sum(pos * ((N - fp) + neg / 2.0)) / (P * N) AS auc
FROM cum_ GROUP BY community, P, N
"""


def held_out_auc(graph: Graph, labels: DataFrame, train_pct: int = 90, seed: int = 42) -> DataFrame:
    """``(community, size, positives, negatives, auc)`` of the held-out evaluation under any labelling."""
    c = labelled_graph(graph, labels)
    split, train, _ = split_community_edges(c, train_pct, seed)
    sums = lk.concat_sums(c.members, train)
    known = split.select("community", "src", "dst", (F.col("split") == "test").alias("held"))
    areas = ev.auc_of_sums(sums, known, cut_lineage(lk.best_concat_scores(sums, train)))
    sizes = c.members.groupBy("community").agg(F.count("*").alias("size"))
    return areas.join(sizes, "community").select("community", "size", "positives", "negatives", "auc")


def detected_link_prediction_auc(spark: SparkSession, data_dir: str, coverage: float = 0.8, train_pct: int = 90, seed: int = 42) -> DataFrame:
    """AUC of held-out concat NDCC link prediction inside each detected community.

    The evaluation of :func:`auc`, with communities found by detection over the
    whole friend graph instead of circles (unassigned vertices left out), so
    the two groupings can be compared by how well they predict held-out
    friendships. As in the original flow, detection sees the held-out edges.
    """
    fg = held_friend_graph(read_table(spark, data_dir, "friend_lines"))
    detected = cut_lineage(cd.detect_communities(fg.vertices, fg.edges, coverage))
    labels = detected.where(F.col("community") != 0).select("id", "community")
    return held_out_auc(fg, labels, train_pct, seed)


def common_auc(c: Community, train_pct: int = 90, seed: int = 42) -> DataFrame:
    """AUC per community of common-neighbour scores over all candidates, unscored ones at 0.

    Only pairs with a shared training neighbour are materialised; the zero
    bucket is counted: candidates are the ``s (s - 1) / 2`` same-label pairs
    minus the training edges, and positives are the test edges.
    """
    _, train, test = split_community_edges(c, train_pct, seed)
    weights = lk.community_weights(c.members, train)
    scored = lk.common_neighbour_scores(train, weights, train)
    truth = test.select("src", "dst", F.lit(1).alias("_t"))
    rows = scored.join(truth, ["src", "dst"], "left").select(
        "community", "src", "dst", F.coalesce("_t", F.lit(0)).cast("int").alias("label"), "score")
    sizes = c.members.groupBy("community").agg(F.count("*").alias("_s"))
    trains = train.groupBy("community").agg(F.count("*").alias("_tr"))
    tests = test.groupBy("community").agg(F.count("*").alias("_ts"))
    seen = rows.groupBy("community").agg(F.sum("label").alias("_sp"), F.count("*").alias("_sn"))
    zero = (sizes.join(trains, "community", "left").join(tests, "community", "left")
            .join(seen, "community", "left")
            .select("community",
                    (F.coalesce("_ts", F.lit(0)) - F.coalesce("_sp", F.lit(0))).alias("pos"),
                    (F.col("_s") * (F.col("_s") - 1) / 2 - F.coalesce("_tr", F.lit(0)) - F.coalesce("_ts", F.lit(0))
                     - (F.coalesce("_sn", F.lit(0)) - F.coalesce("_sp", F.lit(0)))).cast("bigint").alias("neg")))
    return ev.auc(rows, zero)


def link_prediction_common_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per community of common-neighbour NDCC on the held-out split, all candidates counted."""
    return common_auc(circle_community(spark, data_dir))


LINK_PREDICTION_COMMON_AUC_SQL = with_ctes(FRIEND_GRAPH_CTE, CIRCLE_LABELS_CTE, HELD_OUT_CTE) + """,
cs_ AS (SELECT least(x.nbr, y.nbr) AS src, greatest(x.nbr, y.nbr) AS dst, sum(tw_.w) AS score
        FROM tadj_ x JOIN tadj_ y ON x.id = y.id AND x.nbr < y.nbr JOIN tw_ ON tw_.id = x.id
        GROUP BY least(x.nbr, y.nbr), greatest(x.nbr, y.nbr)),
all_ AS (SELECT hc_.community, hc_.src, hc_.dst, COALESCE(cs_.score, 0.0) AS score,
                CASE WHEN ts_.src IS NULL THEN 0 ELSE 1 END AS label
         FROM hc_ LEFT JOIN cs_ ON cs_.src = hc_.src AND cs_.dst = hc_.dst
         LEFT JOIN ts_ ON ts_.src = hc_.src AND ts_.dst = hc_.dst),
sc_ AS (SELECT community, round(score, 9) AS threshold, sum(label) AS pos, sum(1 - label) AS neg
        FROM all_ GROUP BY community, round(score, 9)),
tot_ AS (SELECT community, sum(pos) AS P, sum(neg) AS N FROM sc_ GROUP BY community HAVING sum(pos) > 0 AND sum(neg) > 0),
cum_ AS (SELECT sc_.*, tot_.P, tot_.N,
                sum(neg) OVER (PARTITION BY sc_.community ORDER BY threshold DESC) AS fp
         FROM sc_ JOIN tot_ USING (community))
SELECT community, CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives,
       sum(pos * ((N - fp) + neg / 2.0)) / (P * N) AS auc
FROM cum_ GROUP BY community, P, N
"""
