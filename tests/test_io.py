"""Line parsing, writers and persistent merges."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from sociable.plans import jobs
from sociable.sources import sinks
from sociable.sources.friends import classify_lines, parse_weighted_edges

# raw edge-list lines made up for the test, covering valid and invalid shapes
LINES = [
    ("10 20", True, 10, 20, 1),
    ("10\t20\r", True, 10, 20, 1),
    ("  10 ,, 20  7 extra", True, 10, 20, 7),
    ("-5 6 notanumber", True, -5, 6, 1),
    ("5 5", True, 5, 5, 1),
    ("7 8 99999999999", True, 7, 8, 1),
    ("# 1 2", False, None, None, None),
    ("", False, None, None, None),
    ("   ", False, None, None, None),
    ("42", False, None, None, None),
    ("src dst", False, None, None, None),
    ("1;2", False, None, None, None),
    ("1 99999999999999999999", False, None, None, None),
    ("+1 2", False, None, None, None),
    (",1 2", False, None, None, None),
]


def test_line_validity_and_weights(spark):
    df = spark.createDataFrame([("f.txt", i, line) for i, (line, *_rest) in enumerate(LINES)],
                               "source_file string, line_no bigint, line string")
    got = {r["line_no"]: r for r in classify_lines(df).collect()}
    weighted = {r["line_no"]: r for r in parse_weighted_edges(df).collect()}
    for i, (line, valid, src, dst, weight) in enumerate(LINES):
        assert got[i]["valid"] is valid, line
        if valid:
            assert (weighted[i]["src"], weighted[i]["dst"], weighted[i]["weight"]) == (src, dst, weight), line
        else:
            assert i not in weighted


def test_edge_shards_are_not_listed_again(spark, sf0001):
    """There can be hundreds of thousands of shard folders; the rows that the job returns come without reading them."""
    shards = jobs.write_edge_shards(spark, sf0001)
    assert not shards.inputFiles()
    assert shards.count() > 0


def test_a_line_is_searched_not_split(spark):
    lines = spark.createDataFrame([("f.txt", 1, "10\r 20\t-7,8")], "source_file string, line_no bigint, line string")
    parsed = classify_lines(lines)
    assert "split(" not in parsed._jdf.queryExecution().optimizedPlan().toString()
    assert parsed.select("valid", "src", "dst", "third").first() == (True, 10, 20, -7)


def test_gexf_parses_and_escapes(spark, tmp_path):
    nodes = spark.createDataFrame([(1, 'a<"&b'), (2, "plain"), (3, "3")], "id bigint, label string")
    edges = spark.createDataFrame([(1, 2, "x"), (2, 3, "y>z"), (1, 2, "x")], "src bigint, dst bigint, label string")
    path = str(tmp_path / "g.gexf")
    sinks.write_gexf(sinks.gexf_rows(nodes, edges), path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    text = "".join(open(os.path.join(path, p), encoding="utf-8").read() for p in parts)
    root = ET.fromstring(text)
    ns = {"g": "http://www.gexf.net/1.2draft"}
    labels = {n.get("id"): n.get("label") for n in root.iter("{http://www.gexf.net/1.2draft}node")}
    assert labels == {"1": 'a<"&b', "2": "plain", "3": "3"}
    assert len(root.findall(".//g:edge", ns)) == 3


def test_member_merge_is_idempotent_and_order_free(spark, tmp_path):
    rows = [(1, 1, "a", " Prof ", 40, False), (1, 2, "a2", "staff", 200, False), (2, 1, "b", "", 20, False),
            (2, 2, "b", "x", 21, True), (3, 1, None, None, None, False)]
    schema = "member_id bigint, version int, name string, role string, age int, deleted boolean"
    df = spark.createDataFrame(rows, schema).withColumn("updated_at", F.current_timestamp())
    late = df.where("version = 2")
    early = df.where("version = 1")
    one = jobs.merge_member_profiles(late, str(tmp_path / "a"))
    one = jobs.merge_member_profiles(early, str(tmp_path / "a"))
    two = jobs.merge_member_profiles(df, str(tmp_path / "b"))
    two = jobs.merge_member_profiles(df, str(tmp_path / "b"))
    def key(r):
        return (r["member_id"], r["version"], r["name"], r["role"], r["age"])
    a = sorted(map(key, one.collect()))
    b = sorted(map(key, two.collect()))
    assert a == b == [(1, 2, "a2", "staff", None), (3, 1, None, None, None)]


def test_trust_merge_replay_adds_nothing(spark, tmp_path):
    schema = ("event_id bigint, src bigint, dst bigint, label string, weight int, "
              "event_time timestamp, ingest_time timestamp")
    rows = [(1, 10, 20, "trusts", 3), (1, 10, 20, "trusts", 3), (2, None, 20, "trusts", 1), (3, 30, 10, None, None)]
    df = spark.createDataFrame(rows, "event_id bigint, src bigint, dst bigint, label string, weight int") \
        .withColumn("event_time", F.current_timestamp()).withColumn("ingest_time", F.current_timestamp())
    df = df.select(*[c.split()[0] for c in schema.split(", ")])
    table = str(tmp_path / "events")
    first = jobs.merge_trust_events(df, table).count()
    again = jobs.merge_trust_events(df, table).count()
    assert first == again == 2
    assert spark.read.parquet(table + "_quarantine/*").count() == 1


def test_text_edge_and_vertex_readers(spark, tmp_path):
    import pytest
    from pyspark.errors import PySparkException

    from sociable.sources.text import read_edges, read_vertices

    edges_file = tmp_path / "edges.txt"
    edges_file.write_text("# comment\n1 2\n3 4 7 extra\n\n5\t6\n")
    got = sorted(tuple(r) for r in read_edges(spark, str(edges_file), sep="[ \t]+", comment="#").collect())
    assert got == [(1, 2, 1), (3, 4, 1), (5, 6, 1)]
    with_attr = read_edges(spark, str(edges_file), sep="[ \t]+", attr_type="int", comment="#", on_error="drop")
    assert sorted(tuple(r) for r in with_attr.collect()) == [(1, 2, None), (3, 4, 7), (5, 6, None)]
    users = tmp_path / "users.txt"
    users.write_text("1,ann,28\n2,bo,31\n")
    v = read_vertices(spark, str(users), "id bigint, name string, age int", sep=",")
    assert sorted(tuple(r) for r in v.collect()) == [(1, "ann", 28), (2, "bo", 31)]
    bad = tmp_path / "bad.txt"
    bad.write_text("1 2\nx y\n")
    with pytest.raises(PySparkException):
        read_edges(spark, str(bad)).collect()


def test_latest_rows_keep_the_newest_row_of_each_key(spark, tmp_path):
    import random

    from sociable.sources.sinks import LatestRows

    rnd = random.Random(3)
    table = LatestRows(spark, str(tmp_path / "latest"), ["k"], compact_every=3)
    want = {}
    for n in range(8):
        rows = {rnd.randrange(12): (rnd.choice([None, rnd.randrange(100)]), f"v{n}") for _ in range(6)}
        df = spark.createDataFrame([(k, a, b) for k, (a, b) in rows.items()], "k bigint, a bigint, b string")
        table.commit(df)
        if n == 4:
            table.commit(df)  # a retried micro-batch commits the same change set again
        want.update(rows)
        got = {r["k"]: (r["a"], r["b"]) for r in table.read().collect()}
        assert got == want
    assert table.read().columns == ["k", "a", "b"]
