"""Benchmark passages against a plain search for every window, and texts without them."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sociable.llm import decontamination
from sociable.llm.decontamination import benchmark_passages, decontaminate
from tests.llm.conftest import prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_passages(rows, items, window=10):
    """The covered places and the items of each text, by looking for every window in every text."""
    for id_, text in rows:
        own, covered, found = words(text), set(), set()
        for item, item_text in items:
            other = words(item_text)
            n = min(window, len(other))
            for at in range(len(other) - n + 1 if other else 0):
                hits = [i for i in range(len(own) - n + 1) if own[i : i + n] == other[at : at + n]]
                covered.update(i + k for i in hits for k in range(n))
                found.update([str(item)] if hits and item is not None else [])
        if covered:
            yield id_, sorted(covered), sorted(found)


@pytest.fixture(scope="module")
def items():
    """Benchmark items with shared windows, a short one, one without an id, and odd ones; all made up."""
    return [(1, prose(500, 40)), (2, prose(500, 20) + " and more of it"), (10, "Only four words here"), (None, prose(501, 15)),
            (4, None), (5, " - "), (6, "日本語 テキスト"), (7, prose(502, 10))]


@pytest.fixture(scope="module")
def rows(items):
    """Texts that hold whole items, parts of them in other letter cases and with other gaps, or none."""
    quote = prose(500, 40)
    return [(1, prose(1, 50)), (2, prose(2, 30) + " " + quote + " " + prose(3, 30)), (3, quote.upper().replace(" ", " -- ")),
            (4, " ".join(quote.split()[5:16])), (5, " ".join(quote.split()[5:14])), (6, "… only FOUR words, here; and more"),
            (7, None), (8, ""), (9, prose(501, 15)), (10, "x日本語 テキスト"), (11, "日本語 テキスト"), (2, prose(4, 30)),
            (12, prose(5, 5000) + " " + prose(502, 10)), (13, quote), (13, quote), (None, quote + "\n" + quote)]


@pytest.mark.parametrize("limit", [5_000_000, 0])
def test_matches_a_plain_search(spark, rows, items, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", limit)
    docs = spark.createDataFrame(rows, "id long, text string")
    found = benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    keyed = docs.select("id", decontamination._row_key("id", "text").alias("key")).join(found, "key")
    got = sorted(((r.id, r.covered, r["items"]) for r in keyed.collect()), key=repr)
    assert got == sorted(plain_passages(rows, items), key=repr)


def test_cuts_out_passages_and_drops_documents(spark, rows, items):
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("covered", F.lit("kept"))
    items = spark.createDataFrame(items, "item_id long, text string")
    clean = decontaminate(docs, items, id_="id", max_share=0.5)
    assert clean.columns == docs.columns
    left = {r.id: r.text for r in clean.where("id is not null and id != 2").collect()}
    assert set(left) == {1, 5, 7, 8, 10, 12}
    assert left[1] == rows[0][1] and left[7] is None and left[8] == ""
    assert words(left[12]) == words(prose(5, 5000))
    two = sorted(words(r.text) for r in clean.where("id = 2").collect())
    assert two == sorted([words(prose(2, 30) + " " + prose(3, 30)), words(prose(4, 30))])


def test_cut_texts_keep_gaps_and_order(spark):
    text = "  One, two -- three!\nfour (five) six. "
    row = spark.createDataFrame([(text,)], "text string")
    cut = lambda places: row.select(decontamination.without_words(F.col("text"), F.lit(places).cast("array<int>"))).first()[0]
    assert cut([1, 2]) == "  One, four (five) six. "
    assert cut([0, 3, 5]) == "  two -- three!\nfive) "
    assert cut([0, 1, 2, 3, 4, 5]) == "  "


def test_empty_tables(spark, rows, items):
    docs, none = spark.createDataFrame(rows, "id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert benchmark_passages(docs, none).count() == 0
    assert decontaminate(docs, none, id_="id").count() == len(rows)
    assert benchmark_passages(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
