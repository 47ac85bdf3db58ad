"""How members stand in the trust network beyond counts: mutual groups, weighted trust, and profiles at the time of an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sociable.functions.columns import clean_age, normalize_label, normalize_role
from sociable.operators.components import connected_components
from sociable.operators.influence import pagerank
from sociable.plans.common_sql import TRUST_EDGES_CTE, with_ctes
from sociable.session import cut_lineage
from sociable.sources.tables import read_table
from sociable.sources.trust import trust_edges, trust_vertex_ids


def positive_pairs(te: DataFrame) -> DataFrame:
    """The distinct ``(src, dst)`` of different members of whom the first has said to trust the second."""
    return te.where((normalize_label("label") == "trusts") & (F.col("src") != F.col("dst"))).select("src", "dst").distinct()


def trust_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Every trust vertex with its share of all trust, where trust from highly trusted members counts more."""
    te = cut_lineage(trust_edges(read_table(spark, data_dir, "trust_events")).select("src", "dst", "label"))
    return pagerank(cut_lineage(trust_vertex_ids(te)), positive_pairs(te), damping)


def mutual_groups(te: DataFrame) -> DataFrame:
    """``(id, group_id, size, received, from_group)`` of every member in mutual trust with another.

    Mutual trust of any length of chain makes a group, named by its smallest id. ``received`` counts all trust edges to
    the member, and ``from_group`` those from its own group, self-trust included.
    """
    te = cut_lineage(te.select("src", "dst", "label"))
    ties = (positive_pairs(te).groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
            .agg(F.count("*").alias("n")).where("n = 2"))
    groups = cut_lineage(connected_components(ties).select(F.col("node").alias("id"), F.col("component").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("size"))
    # Counting by the source's group first leaves few rows for a member that very many trust.
    sources = te.join(groups.select(F.col("id").alias("src"), F.col("group_id").alias("source_group")), "src", "left")
    counts = sources.groupBy(F.col("dst").alias("id"), "source_group").agg(F.count("*").alias("n"))
    own = F.when(F.col("source_group") == F.col("group_id"), F.col("n"))
    received = counts.join(groups, "id").groupBy("id", "group_id").agg(
        F.sum("n").alias("received"), F.coalesce(F.sum(own), F.lit(0)).cast("bigint").alias("from_group"))
    return received.join(sizes, "group_id").select("id", "group_id", "size", "received", "from_group")


def mutual_trust_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of members tied by mutual trust, and how much of each one's trust comes from inside."""
    return mutual_groups(trust_edges(read_table(spark, data_dir, "trust_events")))


def profile_periods(members: DataFrame) -> DataFrame:
    """``(member_id, since, until, version, role, age)``: which profile of a member holds from when to when.

    At any time the highest version written so far holds, even if a lower one was written later. While that version is
    deleted there is no row. ``until`` is null for the last period.
    """
    written = members.groupBy("member_id", "version").agg(F.min(F.struct("updated_at", "role", "age", "deleted")).alias("p"))
    times = Window.partitionBy("member_id").orderBy("p.updated_at", "version")
    leading = written.withColumn("highest", F.max("version").over(times)).where("version = highest")
    # Of versions written at the same moment only the last counts, as the period of the others is empty.
    periods = leading.withColumn("until", F.lead("p.updated_at").over(times))
    return periods.where("not p.deleted and (until is null or until > p.updated_at)").select(
        "member_id", F.col("p.updated_at").alias("since"), "until", "version",
        normalize_role("p.role").alias("role"), clean_age("p.age").alias("age"))


def events_with_profiles(te: DataFrame, members: DataFrame) -> DataFrame:
    """Each trust event with the profiles that both ends had when it happened, null where there was none."""
    periods = cut_lineage(profile_periods(members))
    out = te.select("event_id", "event_time", "src", "dst")
    for end in ("src", "dst"):
        p = periods.select(F.col("member_id").alias("_id"), F.col("since").alias("_since"), F.col("until").alias("_until"),
                           *[F.col(c).alias(f"{end}_{c}") for c in ("version", "role", "age")])
        held = (F.col("event_time") >= F.col("_since")) & (F.col("_until").isNull() | (F.col("event_time") < F.col("_until")))
        out = out.join(p, (F.col(end) == F.col("_id")) & held, "left").drop("_id", "_since", "_until")
    return out


def trust_event_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust events with both members' role, age and profile version at the time of the event."""
    return events_with_profiles(trust_edges(read_table(spark, data_dir, "trust_events")), read_table(spark, data_dir, "members"))


MUTUAL_TRUST_GROUPS_SQL = with_ctes(TRUST_EDGES_CTE).replace("WITH ", "WITH RECURSIVE ", 1) + """,
p_ AS (SELECT DISTINCT src, dst FROM te WHERE lower(trim(label, ' \t\r\n')) = 'trusts' AND src <> dst),
tie_ AS (SELECT a.src, a.dst FROM p_ a JOIN p_ b ON a.src = b.dst AND a.dst = b.src),
reach_ AS (SELECT DISTINCT src AS id, src AS other FROM tie_ UNION SELECT reach_.id, tie_.dst FROM reach_ JOIN tie_ ON reach_.other = tie_.src),
group_ AS (SELECT id, min(other) AS group_id, count(*) AS size FROM reach_ GROUP BY id)
SELECT g.id, g.group_id, g.size, count(*) AS received, count(*) FILTER (WHERE s.group_id = g.group_id) AS from_group
FROM group_ g JOIN te ON te.dst = g.id LEFT JOIN group_ s ON s.id = te.src GROUP BY ALL
"""

TRUST_EVENT_PROFILES_SQL = with_ctes(TRUST_EDGES_CTE) + """,
one_ AS (SELECT DISTINCT member_id, version, role, age, updated_at, deleted FROM members),
at_ AS (SELECT e.event_id, x.end_, arg_max(m, m.version) AS m FROM te e, (VALUES ('s'), ('d')) x(end_)
        JOIN one_ m ON m.member_id = CASE WHEN x.end_ = 's' THEN e.src ELSE e.dst END AND m.updated_at <= e.event_time GROUP BY ALL),
live_ AS (SELECT event_id, end_, m.version AS version, nullif(lower(trim(m.role, ' \t\r\n')), '') AS role,
          CASE WHEN m.age BETWEEN 0 AND 130 THEN m.age END AS age FROM at_ WHERE NOT m.deleted)
SELECT te.event_id, te.event_time, te.src, te.dst, s.version AS src_version, s.role AS src_role, s.age AS src_age,
       d.version AS dst_version, d.role AS dst_role, d.age AS dst_age
FROM te LEFT JOIN live_ s ON s.event_id = te.event_id AND s.end_ = 's' LEFT JOIN live_ d ON d.event_id = te.event_id AND d.end_ = 'd'
"""
