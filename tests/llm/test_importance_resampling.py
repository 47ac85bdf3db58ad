"""Features, weights and the draw against plain counting, and a draw that leans towards its target."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from sociable.llm import texts
from sociable.llm.importance_resampling import resample
from tests.llm.conftest import prose


def features(text, longest, buckets):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % buckets for run in runs]


def plain_draw(rows, target, percent, longest, buckets, min_words, seed):
    found = [(i, *features(text, longest, buckets)) for i, text in rows]
    own = Counter(b for *_, each in found for b in each)
    other = Counter(b for text in target for b in features(text, longest, buckets)[1])
    s, t = sum(own.values()) + buckets, sum(other.values()) + buckets
    out = []
    for i, words, each in found:
        gains = [math.floor(1000 * math.log((other[b] + 1) * s / ((own[b] + 1) * t))) for b in each]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(each), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    enough = sorted((r for r in out if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(enough[: percent * len(enough) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=repr)


@pytest.mark.parametrize("longest", [1, 3])
def test_matches_plain_counting(spark, odd_documents, monkeypatch, longest):
    monkeypatch.setattr(texts, "PART_BYTES", 5000)
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    target = [prose(3, 200), None, "", "Ä é ß 日本語"]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(3)
    options = {"percent": 30, "longest": longest, "buckets": 500, "min_words": 20, "seed": 9}
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), **options).collect()
    assert sorted(map(tuple, found), key=repr) == plain_draw(rows, target, **options)


def test_draws_what_resembles_the_target(spark):
    """Made-up documents in two vocabularies; the target uses one of them."""
    both = [prose(i, 60) if i % 2 else prose(i, 60).replace("a", "o").replace("e", "u") for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(both)), "id long, text string")
    drawn = resample(docs, spark.createDataFrame([(prose(1000, 2000),)], "text string"), percent=20, longest=1).where("rank is not null")
    ids = [r.id for r in drawn.collect()]
    assert len(ids) == 80 and sum(i % 2 for i in ids) >= 60


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string")
    one = spark.createDataFrame([(1, "a b c")], "id long, text string")
    assert resample(none, one).count() == 0
    assert tuple(resample(one, none, min_words=1, percent=100).first())[:2] == (1, 5)
