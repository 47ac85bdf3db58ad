"""Word statistics against a plain version, and the verdicts of the line rules."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sociable.llm.quality import clean_documents, document_quality
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) by plain loops."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen, repeats = set(), set()
    for run in runs:
        (repeats if run in seen else seen).add(run)
    covered = {i + k for i, run in enumerate(runs) if run in repeats for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_plain_loops(spark, odd_dir, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    want = []
    for doc_id, text in rows:
        own = statistics(text)
        want.append((doc_id, *own, own[0] < 50 or 100 * own[4] > 50 * own[0]))
    found = document_quality(spark, odd_dir).collect()
    assert sorted((tuple(r)[:7] for r in found), key=repr) == sorted(want, key=repr)
    assert not any(r.kept and r.base_failed for r in found)


def test_repeats_of_every_kind(spark):
    texts = ["a b c a b c", "a a a a", "a b c x a b c y b c x", "a b", "a b c d", "a b c\na b c\n\na b c", "é b c É b c é b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in clean_documents(docs).collect()}
    assert found == {i: statistics(t) for i, t in enumerate(texts)}


def test_bad_lines_go_and_bad_documents_with_them(spark):
    good = prose(1, 120)
    menu = "Home | About us | Contact | Login"
    texts = [good, f"{menu}\n{good}\nAll rights reserved.", "\n".join([menu, *["buy now >>> $$$ ***"] * 30, good[:80] + "."]), None]
    found = {r.id: r for r in clean_documents(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()}
    assert found[0].cleaned == good and found[0].readable
    assert found[1].cleaned == good and found[1].readable and 0 < found[1].lost < 0.5
    assert not found[2].readable and not found[3].readable


def test_no_rows(spark, empty_dir):
    assert document_quality(spark, empty_dir).count() == 0


def test_plan_has_no_python(spark, odd_dir):
    plan = document_quality(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
