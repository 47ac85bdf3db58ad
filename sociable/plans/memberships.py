"""Jobs on members as a whole: circles worth joining, and the erasure of members who left."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sociable.operators.aggregates import adjacency
from sociable.plans.common_sql import CURRENT_MEMBERS_CTE, FRIEND_GRAPH_CTE, with_ctes
from sociable.session import cut_lineage, output_dir
from sociable.sources import sinks
from sociable.sources.circles import current_circle_members
from sociable.sources.friends import classify_lines, friend_edges, simple_edges
from sociable.sources.members import current_members, latest_versions
from sociable.sources.tables import TABLES, read_table

log = logging.getLogger("sociable")


def recommend_circles(users: DataFrame, friendships: DataFrame, circles: DataFrame, inside: DataFrame, k: int = 10,
                      many: int = 100) -> DataFrame:
    """``(user, circle_id, friends, rank)``: the ``k`` circles that most friends of each user are in, but not the user.

    ``users`` has ``id``, ``friendships`` each pair once, ``circles`` ``circle_id``, and ``inside`` distinct ``(circle_id,
    member_id)``. Members of more than ``many`` circles are busy. Bringing all their friends together with all their circles
    would take the product of both, so only those circles of theirs are looked at that can be among a user's best: circles
    that other friends are in too, and the first of the circles ranked by these busy friends alone.
    """
    known = cut_lineage(inside.join(circles.select("circle_id"), "circle_id", "left_semi"))
    around = adjacency(friendships).select(F.col("id").alias("user"), F.col("nbr").alias("member_id"))
    around = cut_lineage(around.join(users.select(F.col("id").alias("user")), "user", "left_semi"))
    held = known.groupBy("member_id").agg(F.count("*").alias("held"))
    busy = cut_lineage(held.where(F.col("held") > many).select("member_id"))
    busy_circles = known.join(busy, "member_id", "left_semi")
    busy_friends = cut_lineage(around.join(busy, "member_id", "left_semi"))
    near = cut_lineage(around.join(known.join(busy, "member_id", "left_anti"), "member_id").groupBy("user", "circle_id").agg(
        F.count("*").alias("friends")))
    also = near.select("user", "circle_id").join(busy_circles, "circle_id").join(busy_friends, ["user", "member_id"], "left_semi")
    near = near.unionByName(also.select("user", "circle_id", F.lit(1).cast("bigint").alias("friends"))).groupBy(
        "user", "circle_id").agg(F.sum("friends").alias("friends"))
    # Users with the same busy friends share one ranking. A user's own circles are all that can be missing from its first places.
    sets = cut_lineage(busy_friends.groupBy("user").agg(F.sort_array(F.collect_set("member_id")).alias("busy")))
    shared = sets.select("busy").distinct().select("busy", F.explode("busy").alias("member_id")).join(busy_circles, "member_id")
    place = F.row_number().over(Window.partitionBy("busy").orderBy(F.desc("friends"), F.asc("circle_id")))
    shared = shared.groupBy("busy", "circle_id").agg(F.count("*").alias("friends")).withColumn("place", place)
    places = F.sequence(F.lit(1), (k + F.coalesce("held", F.lit(0))).cast("int"))
    first = sets.join(held.withColumnRenamed("member_id", "user"), "user", "left").select("user", "busy", F.explode(places).alias("place"))
    counts = near.unionByName(first.join(shared, ["busy", "place"]).select("user", "circle_id", "friends")).groupBy(
        "user", "circle_id").agg(F.max("friends").alias("friends"))
    counts = counts.join(known.select(F.col("member_id").alias("user"), "circle_id"), ["user", "circle_id"], "left_anti")
    order = Window.partitionBy("user").orderBy(F.desc("friends"), F.asc("circle_id"))
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user", "circle_id", "friends", "rank")


def circle_recommendation_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten circles that most friends of each current member are in."""
    read = lambda name: read_table(spark, data_dir, name)
    return recommend_circles(
        current_members(read("members")).select(F.col("member_id").alias("id")), simple_edges(friend_edges(read("friend_lines"))),
        read("circles"), current_circle_members(read("circle_members")), k)


def erase_members(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Removes every member whose latest version is deleted from the tables, given and returned by name.

    Also returns an account for each erased member: the friend lines, trust events, memberships and circles that named it.
    Invalid friend lines go too, since they could name anyone. Circles stay, without an owner.
    """
    erased = cut_lineage(latest_versions(tables["members"]).where("deleted").select("member_id"))
    lines = classify_lines(tables["friend_lines"]).where("valid")
    events = tables["trust_events"].select("event_id", "src", "dst").dropDuplicates(["event_id"])
    ends = lambda rows: rows.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("member_id"))
    account = erased
    for name, rows in (("friend_lines", ends(lines)), ("trust_events", ends(events)),
                       ("memberships", tables["circle_members"].distinct().select("member_id")),
                       ("circles", tables["circles"].select(F.col("owner_id").alias("member_id")))):
        counts = rows.join(erased, "member_id", "left_semi").groupBy("member_id").agg(F.count("*").alias(name))
        account = account.join(counts, "member_id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))

    def without(rows: DataFrame, *columns: str) -> DataFrame:
        for column in columns:
            rows = rows.join(erased.withColumnRenamed("member_id", "_erased"), F.col(column) == F.col("_erased"), "left_anti")
        return rows

    owners = erased.select(F.col("member_id").alias("_erased"))
    circles = tables["circles"].join(owners, F.col("owner_id") == F.col("_erased"), "left").withColumn(
        "owner_id", F.when(F.col("_erased").isNull(), F.col("owner_id"))).drop("_erased")
    return account, {
        "members": without(tables["members"], "member_id"),
        "friend_lines": without(lines, "src", "dst").select(*tables["friend_lines"].columns),
        "trust_events": without(tables["trust_events"], "src", "dst"),
        "circles": circles,
        "circle_members": without(tables["circle_members"], "member_id"),
    }


def member_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes copies of all tables without deleted members, and returns what was removed for each of them."""
    account, cleaned = erase_members({name: read_table(spark, data_dir, name) for name in TABLES})
    with sinks.replacing(spark, output_dir(spark, "erased_members", data_dir)) as out:
        for name, rows in cleaned.items():
            rows.write.parquet(f"{out}/{name}.parquet")
        account.write.parquet(f"{out}/account")
        log.info("erased members are gone from the tables in %s", out)
    return spark.read.parquet(f"{out}/account")


CIRCLE_RECOMMENDATION_SQL = with_ctes(FRIEND_GRAPH_CTE, CURRENT_MEMBERS_CTE) + """,
in_ AS (SELECT DISTINCT circle_id, member_id FROM circle_members WHERE left_at IS NULL),
n_ AS (SELECT a.id, i.circle_id, count(*) AS friends FROM fadj a JOIN in_ i ON i.member_id = a.nbr
       WHERE a.id IN (SELECT member_id FROM cm) AND i.circle_id IN (SELECT circle_id FROM circles)
       AND (i.circle_id, a.id) NOT IN (SELECT (circle_id, member_id) FROM in_) GROUP BY ALL),
r_ AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY friends DESC, circle_id) AS r FROM n_)
SELECT id AS user, circle_id, friends, CAST(r AS INTEGER) AS rank FROM r_ WHERE r <= 10
"""

MEMBER_ERASURE_SQL = with_ctes(FRIEND_GRAPH_CTE, CURRENT_MEMBERS_CTE) + """,
gone_ AS (SELECT member_id FROM lv_ WHERE p.deleted),
ev_ AS (SELECT DISTINCT event_id, src, dst FROM trust_events)
SELECT member_id,
  (SELECT count(*) FROM fe WHERE src = member_id OR dst = member_id) AS friend_lines,
  (SELECT count(*) FROM ev_ WHERE src = member_id OR dst = member_id) AS trust_events,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM circle_members) c WHERE c.member_id = gone_.member_id) AS memberships,
  (SELECT count(*) FROM circles WHERE owner_id = member_id) AS circles
FROM gone_
"""
