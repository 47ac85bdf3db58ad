"""Connected components of a large graph by repeated star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociable.session import cut_lineage


def _star(links: DataFrame) -> DataFrame:
    """Links every neighbour ``v`` of ``u`` to the smallest node among ``u`` and its neighbours."""
    least = links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node, as ``(node, component)``.

    ``links`` has ``(u, v)``, in any direction and with repeats. Large stars
    pass larger neighbours on to the smallest one, small stars do so with the
    smaller neighbours; they alternate until every node hangs on the smallest
    of its component, in about as many rounds as the logarithm of the number
    of nodes. Every round is written to the checkpoint folder. No component is
    gathered in one place.
    """
    links = links.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links, before = cut_lineage(links, measured=True), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _star(large)
        small = (small.select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(small.select("u", F.col("least").alias("v")))
                 .where(F.col("u") != F.col("v")).distinct())
        links = cut_lineage(small, measured=True)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
