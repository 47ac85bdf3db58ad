"""Member profiles: the current version of every live member (CM)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociable.functions.columns import clean_age, normalize_role

PROFILE_COLUMNS = ("version", "name", "role", "age", "updated_at", "deleted")


def latest_versions(members: DataFrame) -> DataFrame:
    """Per member_id the row with the highest version, deleted ones included.

    One aggregate with partial (map-side) combining; identical repeats collapse.
    """
    latest = members.groupBy("member_id").agg(
        F.max(F.struct(*PROFILE_COLUMNS)).alias("p")
    )
    return latest.select("member_id", *[F.col(f"p.{c}").alias(c) for c in PROFILE_COLUMNS])


def normalize_profiles(latest: DataFrame) -> DataFrame:
    """Live rows of ``latest_versions`` with role and age cleaned."""
    return latest.where(~F.col("deleted")).select(
        "member_id",
        "version",
        "name",
        normalize_role("role").alias("role"),
        clean_age("age").alias("age"),
        "updated_at",
    )


def current_members(members: DataFrame) -> DataFrame:
    """CM: ``member_id, version, name, role, age, updated_at`` of every live member."""
    return normalize_profiles(latest_versions(members))


def member_vertex_table(members: DataFrame) -> DataFrame:
    """Current members as vertices ``(id, name, role, age)``."""
    return current_members(members).select(F.col("member_id").alias("id"), "name", "role", "age")
