"""Streaming aggregates over trust events.

* :func:`start_trust_counts` keeps per-member received trust counts current.
  Events are deduplicated by event_id in the stream's state store for the
  whole stream (however far apart copies arrive), counted per dst with a
  streaming aggregation in update mode, and every micro-batch writes only
  the members it changed; the table is compacted every few batches.
* :func:`start_daily_activity` keeps daily totals by event day. Each
  micro-batch adds its new events to a day-partitioned event table (keys
  already stored are skipped), recomputes only the days it touched, and
  replaces those days in the result table. Events older than the newest
  event time seen minus the allowed lateness are dropped as too late, and
  days past that horizon are final.

Both keep their progress in a checkpoint folder, so a restarted query neither
loses nor double-counts events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sociable.functions.columns import normalize_label, utc_day
from sociable.sources import sinks
from sociable.sources.tables import streamed_table
from sociable.session import output_dir

TRUST_EVENT_SCHEMA = (
    "event_id bigint, src bigint, dst bigint, label string, weight int, "
    "event_time timestamp, ingest_time timestamp"
)


def read_trust_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Trust events arriving as Parquet files below ``path``, which may be a pattern.

    Without ``files_per_trigger`` a micro-batch takes all files that wait.
    """
    reader = spark.readStream.schema(TRUST_EVENT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


# ---------------------------------------------------------------- received counts

COUNT_COLUMNS = ("member_id", "events", "trusts", "distrusts")


def received_counts(events: DataFrame) -> DataFrame:
    """Per dst: events, trusts and distrusts; works on a stream or a table."""
    label = normalize_label("label")
    return events.groupBy(F.col("dst").alias("member_id")).agg(
        F.count("*").alias("events"),
        F.count_if(label == F.lit("trusts")).alias("trusts"),
        F.count_if(label == F.lit("distrusts")).alias("distrusts"),
    )


def counts_table(spark: SparkSession, table: str, compact_every: int = 16) -> sinks.LatestRows:
    """The per-member counts table written by :func:`start_trust_counts`."""
    return sinks.LatestRows(spark, table, ["member_id"], compact_every)


def _merge_counts(table: str, compact_every: int):
    def merge(batch: DataFrame, batch_id: int) -> None:
        # update mode emits the new totals of the members touched by this batch only
        counts_table(batch.sparkSession, table, compact_every).commit(batch.select(*COUNT_COLUMNS))
    return merge


def start_trust_counts(stream: DataFrame, table: str, checkpoint: str, compact_every: int = 16) -> StreamingQuery:
    """Starts the query that keeps ``table`` (newest totals per member) current.

    Every ``compact_every``-th micro-batch also rewrites the whole table once;
    the others write only the members whose totals changed.
    """
    kept = stream.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    unique = kept.dropDuplicates(["event_id"])
    counts = received_counts(unique)
    return (counts.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(_merge_counts(table, compact_every))
            .start())


def trust_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the received-counts stream over the trust events until it is caught up; returns the table."""
    out = output_dir(spark, "trust_stream_counts", data_dir)
    query = start_trust_counts(read_trust_stream(spark, streamed_table(data_dir, "trust_events")), f"{out}/table", f"{out}/_checkpoint")
    query.processAllAvailable()
    query.stop()
    return counts_table(spark, f"{out}/table").read()


# ---------------------------------------------------------------- daily totals

@dataclass(frozen=True)
class DailyTables:
    events: str
    days: str
    lateness_days: int = 31


DAY_COLUMNS = ("day", "events", "senders", "receivers", "distrusts")


def daily_totals(events: DataFrame) -> DataFrame:
    """Per UTC day of event_time: events, distinct senders and receivers, distrusts."""
    return events.groupBy("day").agg(
        F.count("*").alias("events"),
        F.count_distinct("src").alias("senders"),
        F.count_distinct("dst").alias("receivers"),
        F.count_if(normalize_label("label") == F.lit("distrusts")).alias("distrusts"),
    )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_day())


def _merge_days(tables: DailyTables):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = sinks.KeyedLog(spark, tables.events, ["event_id"], partition_by=["day"])
        late = F.col("ingest_time") > F.col("event_time") + F.expr(f"INTERVAL {tables.lateness_days} DAYS")
        batch = _with_day(batch.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & ~F.coalesce(late, F.lit(False))))
        stored.append(batch, scope=["day"])
        # Also when nothing was added: an earlier attempt may have stopped between the events and the totals.
        touched = batch.select("day").distinct()
        everything = stored.read()
        if everything is None:
            return
        recomputed = daily_totals(everything.join(touched, "day", "left_semi"))
        snaps = sinks.Snapshots(spark, tables.days)
        current = snaps.read()
        merged = recomputed if current is None else current.join(
            touched, "day", "left_anti").unionByName(recomputed.select(*DAY_COLUMNS))
        snaps.commit(merged.select(*DAY_COLUMNS))
    return merge


def start_daily_activity(stream: DataFrame, tables: DailyTables, checkpoint: str) -> StreamingQuery:
    """Starts the query that keeps the daily totals table current."""
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(_merge_days(tables))
            .start())


def daily_trust_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the daily-totals stream over the trust events until it is caught up; returns the table."""
    out = output_dir(spark, "daily_trust_activity", data_dir)
    tables = DailyTables(f"{out}/events", f"{out}/days")
    query = start_daily_activity(read_trust_stream(spark, streamed_table(data_dir, "trust_events")), tables, f"{out}/_checkpoint")
    query.processAllAvailable()
    query.stop()
    return sinks.Snapshots(spark, tables.days).read()


# ---------------------------------------------------------------- reference SQL of the final tables

TRUST_STREAM_COUNTS_SQL = r"""
WITH te AS (
  SELECT event_id, any_value(dst) AS dst, any_value(label) AS label
  FROM trust_events WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY event_id)
SELECT dst AS member_id, count(*) AS events,
       count(*) FILTER (WHERE lower(trim(label, ' ' || chr(9) || chr(13) || chr(10))) = 'trusts') AS trusts,
       count(*) FILTER (WHERE lower(trim(label, ' ' || chr(9) || chr(13) || chr(10))) = 'distrusts') AS distrusts
FROM te GROUP BY dst
"""

DAILY_TRUST_ACTIVITY_SQL = r"""
WITH te AS (
  SELECT event_id, any_value(src) AS src, any_value(dst) AS dst, any_value(label) AS label,
         any_value(event_time) AS event_time
  FROM trust_events WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY event_id)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS events,
       count(DISTINCT src) AS senders, count(DISTINCT dst) AS receivers,
       count(*) FILTER (WHERE lower(trim(label, ' ' || chr(9) || chr(13) || chr(10))) = 'distrusts') AS distrusts
FROM te GROUP BY 1
"""
