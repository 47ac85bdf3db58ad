"""Fingerprints and groups against brute force over all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sociable.llm.simhash import PAIRS_UP_TO, document_duplicates, golay_keys, keep_one, near_duplicates
from tests.llm.conftest import prose


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=2):
    """The smallest place reachable from each fingerprint, comparing all pairs."""
    prints = np.array(prints, np.uint64)
    group = np.arange(len(prints))
    while True:
        near = [group[np.bitwise_count(prints ^ p) <= distance].min() for p in prints]
        if (near == group).all():
            return group.tolist()
        group = np.array(near)


def test_documents_match_brute_force(spark, odd_dir, odd_documents):
    rows = sorted(((r.doc_id, r.text) for r in odd_documents.collect()), key=lambda r: (r[0] is None, r[0] or 0))
    prints = [plain_fingerprint(t) for _, t in rows]
    want = [(r[0], f"{p:016x}", rows[g][0]) for r, p, g in zip(rows, prints, plain_groups(prints))]
    assert sorted(map(tuple, document_duplicates(spark, odd_dir).collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("distance", [1, 2])
def test_every_pair_within_reach_shares_a_key(distance):
    rng = np.random.default_rng(distance)
    a = rng.integers(-(2**63), 2**63 - 1, 20_000)
    b = a.copy()
    for _ in range(distance):
        b ^= np.left_shift(np.int64(1), rng.integers(0, 64, len(a)))
    keys_a, keys_b = golay_keys(a), golay_keys(b)
    assert (keys_a[:, :, None] == keys_b[:, None]).any(axis=(1, 2)).all()


def test_crowded_fingerprints_match_brute_force(spark):
    """More than enough fingerprints around a few centres that keys are shared by many."""
    from pyspark.sql import functions as F

    from sociable.operators.components import connected_components
    from sociable.llm.simhash import _links

    rng = np.random.default_rng(5)
    centres = rng.integers(-(2**63), 2**63 - 1, 4)
    near = np.concatenate([c ^ np.left_shift(np.int64(1), rng.integers(0, 64, 300)) ^ np.left_shift(np.int64(1), rng.integers(0, 64, 300)) for c in centres])
    prints = np.unique(np.concatenate([near, rng.integers(-(2**63), 2**63 - 1, 200)]))
    assert len(prints) > 4 * PAIRS_UP_TO
    found = connected_components(_links(spark.createDataFrame([(int(p),) for p in prints], "fp long"), 2))
    groups = {r.node: r.component for r in found.collect()}
    want = plain_groups(prints.view(np.uint64))
    by_group = lambda labels: {frozenset(np.flatnonzero(np.array(labels) == x).tolist()) for x in set(labels)}
    assert by_group([groups.get(int(p), int(p)) for p in prints]) == by_group(want)
    assert found.where(F.col("component") > F.col("node")).count() == 0


def test_one_of_each_group_stays(spark, odd_documents):
    kept = keep_one(odd_documents)
    assert kept.columns == odd_documents.columns
    prints = [plain_fingerprint(r.text) for r in odd_documents.collect()]
    left = [plain_fingerprint(r.text) for r in kept.collect()]
    assert len(left) == len(set(plain_groups(prints))) and len(set(plain_groups(left))) == len(left)


def test_no_rows_and_bad_distance(spark, empty_dir):
    assert document_duplicates(spark, empty_dir).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(spark.createDataFrame([(1, prose(1, 5))], "id long, text string"), max_distance=3)
