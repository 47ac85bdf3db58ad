"""Trust events: deduplicated directed trust edges (TE)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ("event_id", "src", "dst", "label", "weight", "event_time", "ingest_time")


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event_id; redelivered copies are identical, so any copy will do."""
    return events.dropDuplicates(["event_id"])


def trust_edges(events: DataFrame) -> DataFrame:
    """TE: one row per event_id with non-null ``src`` and ``dst``.

    The null filter runs before the deduplicating shuffle (copies agree on it),
    so it is pushed down to the scan.
    """
    kept = events.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return dedupe_events(kept)


def trust_vertex_ids(te: DataFrame) -> DataFrame:
    """Distinct ``src`` and ``dst`` values of TE, as ``id``."""
    return te.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
