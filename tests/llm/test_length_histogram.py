"""Totals for context limits and quantiles against plain sums over all lengths."""

from __future__ import annotations

import random

from sociable.llm.length_histogram import document_lengths, length_histogram, length_quantile, tokens_within
from sociable.llm.token_store import document_tokens


def test_sums_match_plain_ones(spark):
    rng = random.Random(2)
    lengths = [int(10 ** (5 * rng.random())) for _ in range(3000)] + [0, 0, 7, 7]
    histogram = length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "length long")).cache()
    rows = histogram.collect()
    assert {r.length for r in rows} == set(lengths)
    for r in rows:
        longer = [n for n in lengths if n >= r.length]
        assert (r.n_docs, r.docs_from, r.tokens_from) == (lengths.count(r.length), len(longer), sum(longer))
        assert r.kept_tokens == sum(min(n, r.length) for n in lengths)
    for limit in (0, 1, 512, 5001, 10**6):
        assert tokens_within(histogram, limit) == sum(min(n, limit) for n in lengths)
    for share in (0.01, 0.5, 0.9, 1.0):
        assert length_quantile(histogram, share) == min(n for n in set(lengths) if sum(m <= n for m in lengths) >= share * len(lengths))


def test_documents(spark, odd_dir, empty_dir):
    found = document_lengths(spark, odd_dir).collect()
    stored = [r.n_tokens - 1 for r in document_tokens(spark, odd_dir).collect()]  # without the end of the document
    assert {r.length: r.n_docs for r in found} == {n: stored.count(n) for n in stored}
    empty = document_lengths(spark, empty_dir)
    assert empty.count() == 0 and tokens_within(empty, 5) == 0 and length_quantile(empty, 0.5) is None
