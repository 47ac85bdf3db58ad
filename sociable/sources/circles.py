"""Circles: current memberships and one community label per member (CL)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_circle_members(circle_members: DataFrame) -> DataFrame:
    """Distinct ``(circle_id, member_id)`` with a membership row whose ``left_at`` is null."""
    return (
        circle_members.where(F.col("left_at").isNull())
        .select("circle_id", "member_id")
        .distinct()
    )


def circle_labels(circle_members: DataFrame) -> DataFrame:
    """CL as ``(id, community)``: per member, the open membership joined earliest.

    Ties on ``joined_at`` go to the smaller circle_id.
    """
    open_rows = circle_members.where(F.col("left_at").isNull())
    first = open_rows.groupBy("member_id").agg(
        F.min(F.struct("joined_at", "circle_id")).alias("first")
    )
    return first.select(F.col("member_id").alias("id"), F.col("first.circle_id").alias("community"))
