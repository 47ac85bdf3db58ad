"""Base scores against a plain count, normalised probabilities, and a gain on texts that weren't trained on."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from sociable.llm.lm_scoring import LogBilinear, document_scores, score_texts
from tests.llm.conftest import prose


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def held(doc_id):
    return doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2


def base_scores(rows):
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score) of each row, by plain counting."""
    counts = Counter(t for doc_id, text in rows if not held(doc_id) for t in tokens(text))
    total = sum(counts.values())
    for doc_id, text in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        yield doc_id, held(doc_id), len(own), sum(counts[t] > 0 for t in own), total, base


def test_base_scores_match_a_plain_count(spark, odd_dir, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    want = sorted(base_scores(rows), key=repr)
    found = document_scores(spark, odd_dir).collect()
    got = sorted((tuple(r)[:6] for r in found), key=repr)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert np.allclose([g[5] for g in got], [w[5] for w in want])
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)


def test_rare_words_count_the_same_by_the_join(spark, odd_documents):
    from pyspark.sql import functions as F

    docs = odd_documents.select("doc_id", "text", F.lit(True).alias("training"))
    few = score_texts(docs, "training", common=50, classes=20, rounds=1, words=5).collect()
    many = score_texts(docs, "training", common=10**6, classes=20, rounds=1, words=5).collect()
    key = lambda r: (str(r.doc_id), r.n_tokens)
    for a, b in zip(sorted(few, key=key), sorted(many, key=key)):
        assert (a.doc_id, a.n_tokens, a.n_known) == (b.doc_id, b.n_tokens, b.n_known)
        assert a.base_score == pytest.approx(b.base_score) and a.score == pytest.approx(b.score, rel=0.05)


def test_no_training_text_and_no_rows(spark, empty_dir):
    from pyspark.sql import functions as F

    assert document_scores(spark, empty_dir).count() == 0
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string").withColumn("training", F.lit(False))
    row = score_texts(docs, "training").first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)


def test_probabilities_add_up_to_one():
    model = LogBilinear.start(np.array([50.0, 30, 10, 5, 5]), rank=4)
    rng = np.random.default_rng(1)
    classes = rng.choice(5, 4000, p=model.noise)
    model.train(classes, 0, rng, np.full_like(model.rows, 1e-6))
    tables = model.tables()
    for before in ([1, 2], [0, 3], [4, 4]):
        each = [np.exp(model.log_probabilities(np.array([*before, w]), 0, tables)[-1]) for w in range(5)]
        assert sum(each) == pytest.approx(1, abs=1e-5)


def test_contexts_help_on_unseen_texts(spark):
    """Made-up texts that alternate between two vocabularies by document: the words before tell which one it is."""
    rows = []
    for i in range(600):
        text = prose(i, 120, 60)
        rows.append((i, text if i % 2 else text.replace("a", "o").replace("e", "u"), i % 5 != 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(4)
    found = score_texts(docs, "training", classes=100, passes=20).where("doc_id % 5 = 0").selectExpr("sum(base_score) b", "sum(score) s").first()
    assert found.s > 0.95 * found.b


def test_words_beyond_the_most_frequent_are_told_apart(spark):
    """Made-up texts in two vocabularies of equally frequent words, of which only a few are predicted in one step."""
    rng = random.Random(4)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(100)}" for _ in range(150)), i % 5 != 0) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(4)
    found = score_texts(docs, "training", classes=20, passes=10).where("doc_id % 5 = 0").selectExpr("sum(base_score) b", "sum(score) s").first()
    assert found.s > 0.93 * found.b


def test_one_product_gives_the_whole_score_of_a_target():
    model = LogBilinear.start(np.arange(300, 0, -1).astype(float), rank=4, single=20)
    model.train(np.random.default_rng(3).integers(0, 300, 5000), 0, np.random.default_rng(4), np.full_like(model.rows, 1e-6))
    one, two = model.tables()
    apart = model.context[7] @ model.turns[0] + model.context[9] @ model.turns[1]
    assert np.allclose((one[7] + two[9]) @ model.first[:, :5].T, apart @ model.first[:, :4].T + model.first[:, 4], atol=1e-5)
