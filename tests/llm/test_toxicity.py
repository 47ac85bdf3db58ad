"""Pairs of terms that are harmless apart, held-out accuracy, and odd tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sociable.llm.toxicity import BUCKETS, FactorizationMachine, document_toxicity, learn_toxicity, text_terms, word_terms
from tests.llm.conftest import prose


def test_learns_pairs_that_weights_alone_miss():
    """Made-up texts: toxic if both or neither of two marks occur, so that no single term tells anything."""
    rng = random.Random(3)
    texts, toxic = [], []
    for _ in range(800):
        first, second = rng.random() < 0.5, rng.random() < 0.5
        words = [rng.choice(["rain", "tree", "stone"])] + ["zumpfel"] * first + ["quarnix"] * second
        texts.append(text_terms(" ".join(words)))
        toxic.append(first == second and first)
    machine = FactorizationMachine.fit(texts, np.array(toxic))
    assert machine.score("rain zumpfel quarnix") > 0.7
    assert max(machine.score("rain zumpfel"), machine.score("tree quarnix"), machine.score("stone")) < 0.5


def test_learns_pairs_of_marks_as_common_in_both_classes(spark):
    """Made-up texts: toxic if both or neither of two marks occur, each of which half the texts of either class have."""
    marks = ["", " zumpfel", " quarnix", " zumpfel quarnix"]
    rows = [(i, prose(i, 40) + marks[i % 4], int(i % 4 in (0, 3))) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = learn_toxicity(docs.where("doc_id < 1000").select("doc_id", "text"), docs.select("doc_id", "toxic"))
    right = [(machine.score(text) > 0.5) == bool(toxic) for _, text, toxic in rows[1000:]]
    assert sum(right) >= 0.95 * len(right)


def test_score_is_the_sum_over_all_terms_and_pairs():
    rng = np.random.default_rng(1)
    machine = FactorizationMachine(-0.3, rng.normal(0, 0.1, BUCKETS), rng.normal(0, 0.1, (BUCKETS, 3)))
    for text in (None, "", "one", "Straße One one two", prose(4, 60)):
        terms = sorted({t for word in (text or "").lower().replace(".", " ").split() for t in word_terms(word)})
        margin = -0.3 + sum(machine.weights[t] for t in terms)
        margin += sum(machine.factors[a] @ machine.factors[b] for i, a in enumerate(terms) for b in terms[:i])
        assert machine.score(text) == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_documents(spark, tmp_path):
    """Made-up insults mark the toxic half; two thirds of the labels teach, the rest test."""
    insults = ["you grubble", "what a snorkwit", "filthy grubble"]
    rows = [(i, prose(i, 60) + (" " + insults[i % 3] + " " + prose(i + 1, 10)) * (i % 2)) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(600).selectExpr("id doc_id", "1 quality", "cast(id % 2 as int) toxic").write.parquet(f"{tmp_path}/labels.parquet")
    found = document_toxicity(spark, str(tmp_path)).where("held_out").collect()
    assert len(found) > 100
    assert sum(r.predicted == r.doc_id % 2 for r in found) >= 0.97 * len(found)


def test_odd_and_empty_tables(spark, odd_dir, odd_documents, empty_dir):
    found = document_toxicity(spark, odd_dir).collect()
    assert len(found) == odd_documents.count()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in found)
    assert document_toxicity(spark, empty_dir).count() == 0
