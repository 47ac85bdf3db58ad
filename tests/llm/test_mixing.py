"""Targets against plain water-filling, words taken against the targets, and the mixed texts themselves."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sociable.llm.mixing import document_mix, mix, rotating_weights
from tests.llm.conftest import prose


def plain_targets(sizes, weights, epochs=3.0):
    """Shares of the total by weight; a source above its cap gets the cap, and the rest is shared anew."""
    left, capped = sum(sizes.values()), {}
    while True:
        open_ = {s: w for s, w in weights.items() if s not in capped}
        targets = {s: left * w / sum(open_.values()) for s, w in open_.items()} if open_ else {}
        over = {s: epochs * sizes[s] for s, t in targets.items() if t > epochs * sizes[s]}
        if not over:
            return capped | targets
        capped |= over
        left -= sum(over.values())


def test_document_mix(spark, odd_dir, odd_documents, empty_dir):
    found = document_mix(spark, odd_dir).collect()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    rows = odd_documents.collect()
    assert sorted((str(r.doc_id), r.size) for r in found) == sorted((str(r.doc_id), words(r.text)) for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r.source] += words(r.text)
    targets = plain_targets(sizes, {"s1": 1, "s2": 2, None: 3})
    source = {str(r.doc_id): r.source for r in rows}
    taken = defaultdict(int)
    for r in found:
        own = source[str(r.doc_id)]
        assert r.source_size == sizes[own] and r.target == pytest.approx(targets[own]) and 0 <= r.taken <= 3 * r.size
        taken[own] += r.taken
    assert all(abs(taken[s] - t) <= 3 for s, t in targets.items())
    assert sorted(found, key=repr) == sorted(document_mix(spark, odd_dir).collect(), key=repr)
    assert document_mix(spark, empty_dir).count() == 0


def test_many_sources_are_clamped_in_turn(spark):
    sizes = {f"s{i:02}": 10 * 2**i for i in range(12)}
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    weights = {s: 1 + i % 3 for i, s in enumerate(sizes)}
    assert {r.source: r.weight for r in rotating_weights(docs).collect()} == weights
    taken = Counter()
    for r in mix(docs, rotating_weights(docs)).collect():
        taken[r.source] += len(r.text.split())
    for source, target in plain_targets(sizes, weights).items():
        assert abs(taken[source] - target) <= 1, source


def test_mixed_texts_repeat_whole_and_in_part(spark, odd_documents):
    docs = odd_documents.withColumn("n_chars", F.length("text"))
    mixed = mix(docs, rotating_weights(docs))
    assert mixed.columns == docs.columns
    whole = {(r.doc_id, r.text) for r in docs.collect()}
    parts = [r for r in mixed.collect() if (r.doc_id, r.text) not in whole]
    assert len(parts) <= 4 and all(r.n_chars == len(r.text) for r in parts)


def test_no_weight_means_nothing_taken(spark):
    docs = spark.createDataFrame([(1, prose(1, 30), "a"), (2, prose(2, 30), "b")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert {r.source for r in mix(docs, weights).collect()} == {"a"}
