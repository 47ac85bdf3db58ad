"""Streaming jobs: results equal the batch answers, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sociable.functions.columns import utc_day
from sociable.sources import sinks
from sociable.streaming import trust as trust_stream
from sociable.sources.trust import trust_edges
from tests.conftest import data_root


def split_into_files(spark, table: str, folder: str, parts: int) -> None:
    df = spark.read.parquet(os.path.join(data_root(), "odd", f"{table}.parquet"))
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


@pytest.mark.parametrize("parts,compact_every", [(2, 16), (5, 2)])
def test_trust_counts_across_batches(spark, tmp_path, parts, compact_every):
    src = tmp_path / "in"
    split_into_files(spark, "trust_events", str(src), parts)
    landing = tmp_path / "landing"
    os.makedirs(landing)
    for part in (f"part{i}" for i in range(parts)):
        for f in os.listdir(src / part):
            if f.endswith(".parquet"):
                os.link(src / part / f, landing / f"{part}-{f}")
    table = str(tmp_path / "counts")
    q = trust_stream.start_trust_counts(trust_stream.read_trust_stream(spark, str(landing)), table,
                                        str(tmp_path / "ckpt"), compact_every)
    q.processAllAvailable()
    q.stop()
    got = trust_stream.counts_table(spark, table).read()
    te = trust_edges(spark.read.parquet(os.path.join(data_root(), "odd", "trust_events.parquet")))
    want = trust_stream.received_counts(te)
    assert got.count() == want.count()
    assert got.select(*trust_stream.COUNT_COLUMNS).exceptAll(want.select(*trust_stream.COUNT_COLUMNS)).count() == 0


@pytest.fixture(params=["file", "folder"])
def stored_tables(request, spark, tmp_path):
    """The tables of the streaming jobs, each as one file or as a folder of part files."""
    for name in ("trust_events", "friend_lines"):
        source = os.path.join(data_root(), "odd", f"{name}.parquet")
        if request.param == "file":
            shutil.copy(source, tmp_path / f"{name}.parquet")
        else:
            spark.read.parquet(source).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def assert_same(got, want):
    got = got.select(*want.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def daily(events):
    return trust_stream.daily_totals(events.withColumn("day", utc_day()))


def test_daily_totals_after_a_stop_between_events_and_totals(spark, tmp_path, monkeypatch):
    """The first attempt at each batch stops before it writes totals; files arrive newest events first."""
    events = spark.read.parquet(os.path.join(data_root(), "odd", "trust_events.parquet"))
    landing, tables = str(tmp_path / "in"), trust_stream.DailyTables(str(tmp_path / "events"), str(tmp_path / "days"))
    edges = [r[0] for r in events.selectExpr("explode(percentile(month(event_time), array(0.6, 0.3, 0.0)))").collect()]
    commit, upper = sinks.Snapshots.commit, 13.0

    def stopped(self, df):
        raise RuntimeError("stopped")

    for lower in edges:
        part = events.where((F.month("event_time") >= lower) & (F.month("event_time") < upper))
        part.coalesce(1).write.mode("append").parquet(landing)
        upper = lower
        for attempt in (stopped, commit):
            monkeypatch.setattr(sinks.Snapshots, "commit", attempt)
            query = trust_stream.start_daily_activity(
                trust_stream.read_trust_stream(spark, landing), tables, str(tmp_path / "checkpoint"))
            if attempt is stopped:
                with pytest.raises(StreamingQueryException):
                    query.processAllAvailable()
            else:
                query.processAllAvailable()
            query.stop()
    assert_same(sinks.Snapshots(spark, tables.days).read(), daily(trust_edges(events)))


def test_trust_counts_restart(spark, tmp_path):
    """A second start goes on where the first one stopped."""
    events = spark.read.parquet(os.path.join(data_root(), "odd", "trust_events.parquet"))
    landing, table = str(tmp_path / "in"), str(tmp_path / "counts")
    for part in (0, 1, None):
        if part is not None:
            events.where(F.pmod(F.xxhash64("event_id", "ingest_time"), F.lit(2)) == part).write.mode("append").parquet(landing)
        query = trust_stream.start_trust_counts(
            trust_stream.read_trust_stream(spark, landing), table, str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        query.stop()
    assert_same(trust_stream.counts_table(spark, table).read(), trust_stream.received_counts(trust_edges(events)))
