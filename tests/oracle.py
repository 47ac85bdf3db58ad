"""Comparison of a Spark query result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("members", "friend_lines", "trust_events", "circles", "circle_members")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)


def assert_matches(df, con, sql: str) -> None:
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        want = set(expected)
        have = set(got)
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in expected if r not in have][:5]
        raise AssertionError(f"unexpected rows {extra}; missing rows {missing}")
