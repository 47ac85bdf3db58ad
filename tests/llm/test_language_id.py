"""Held-out accuracy on made-up languages, texts without letters, and odd tables."""

from __future__ import annotations

import random

from sociable.llm.language_id import UNKNOWN, document_languages, learn_filters

#: Letters from which the words of three made-up languages are drawn.
LETTERS = {"xa": "abcdefgh", "xb": "efghijkl", "xc": "aäöüßklm"}


def text_in(lang, seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(n))


def test_held_out_accuracy(spark, tmp_path):
    langs = list(LETTERS)
    rows = [(i, text_in(langs[i % 3], i), langs[i % 3], "s") for i in range(900)]
    rows += [(1000, "123 !?", "xa", "s"), (1001, None, "xa", "s"), (1002, "", None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_languages(spark, str(tmp_path)).collect()
    tested = [r for r in found if r.held_out and r.doc_id < 900]
    assert len(tested) > 100 and sum(r.lang_pred == langs[r.doc_id % 3] for r in tested) >= 0.98 * len(tested)
    assert [r.lang_pred for r in found if r.doc_id >= 1000] == [UNKNOWN] * 3
    assert all(0 <= r.score <= 1 for r in found)


def test_filters_have_every_language_of_an_ngram(spark):
    docs = spark.createDataFrame([(text_in(lang, i), lang) for lang in LETTERS for i in range(50)], "text string, lang string")
    filters = learn_filters(docs)
    shares = dict(zip(filters.languages, filters.shares("efgh " * 20)))
    assert shares["xa"] > 0.5 and shares["xb"] > 0.5 and shares["xc"] < 0.1


def test_odd_and_empty_tables(spark, odd_dir, odd_documents, empty_dir):
    found = document_languages(spark, odd_dir).collect()
    assert len(found) == odd_documents.count() and {r.lang_pred for r in found} <= {"en", "de", UNKNOWN}
    assert document_languages(spark, empty_dir).count() == 0


def test_hundreds_of_languages_are_learned(spark):
    """Made-up languages, each with ten words of its own."""
    rows = []
    for i in range(300):
        rng = random.Random(i)
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(10)]
        rows += [(" ".join(rng.choices(words, k=30)), f"l{i:03}") for _ in range(4)]
    filters = learn_filters(spark.createDataFrame(rows, "text string, lang string"))
    assert len(filters.languages) == 300
    assert all(filters.identify(text)[0] == language for text, language in rows)
