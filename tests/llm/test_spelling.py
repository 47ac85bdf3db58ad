"""Near words and their groups against comparing all pairs of words one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from sociable.llm import spelling
from sociable.llm.spelling import letter_counts, one_edit, spelling_variants
from tests.llm.conftest import prose


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, min_length=5, least=3, ratio=2):
    lower = ("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "") for text in texts)
    counts = Counter(w for text in lower for w in re.findall("[a-zÀ-ÿ]+", text))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= least}
    form, n_near = {}, {}
    for word, n in words.items():
        others = [v for v in words if near(word, v)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word], n_near[word] = best if best and words[best] >= ratio * n else None, len(others)
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, n, n_near[word], words.get(form[word])


def variants_of(spark, texts, **options):
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    return sorted(map(tuple, spelling_variants(docs, **options).collect()))


@pytest.fixture(scope="module")
def misspelt_texts():
    """Made-up texts whose words were changed by one letter now and then, accented and doubled letters included."""
    rng, texts = random.Random(5), ["Ægæon ægæon ÆGÆON", "z" * 3000 + " " + "z" * 3001 + " " + "z" * 2999 + "y", None, "", "12 -"]
    for i in range(60):
        words = prose(i, 150, 120).split(" ")
        for k in range(0, len(words), 4):
            at = rng.randrange(len(words[k]) + 1)
            words[k] = words[k][:at] + rng.choice(["", "é", "a", "r"]) + words[k][at + rng.randrange(2) :]
        texts.append(" ".join(words))
    return texts


def test_matches_comparing_all_pairs(spark, misspelt_texts):
    want = sorted(plain_variants(misspelt_texts, least=2))
    assert sum(w[1] is not None for w in want) > 50
    assert variants_of(spark, misspelt_texts, least=2) == want


def test_blocks_of_few_words_give_the_same(spark, misspelt_texts, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 2)
    assert variants_of(spark, misspelt_texts, least=2) == sorted(plain_variants(misspelt_texts, least=2))


def test_ties_and_chains(spark):
    """``colour`` leads over ``colou`` to ``colo``; of two near words as frequent as each other the first counts."""
    texts = ["colour"] * 3 + ["colou"] * 6 + ["colo"] * 12 + ["batter"] * 8 + ["butter"] * 8 + ["bitter"] * 4
    found = {r[0]: r[1:] for r in variants_of(spark, texts, min_length=4)}
    assert found["colour"] == ("colou", "colo", 3, 1, 6) and found["colo"] == (None, "colo", 12, 1, None)
    assert found["bitter"] == ("batter", "batter", 4, 2, 8) and found["butter"] == (None, "butter", 8, 2, None)


def test_empty_tables(spark):
    assert variants_of(spark, []) == [] and variants_of(spark, [None, "short words"]) == []


def test_words_one_edit_apart_are_at_most_two_apart_in_letters():
    codes = lambda word: np.array([[ord(c) for c in word]])
    for a, b in (("straße", "strasse"[:6]), ("abcd", "abxcd"), ("aaaa", "aaaaa"), ("éèê", "éèë")):
        distance = ((letter_counts(codes(a)) - letter_counts(codes(b))) ** 2).sum()
        assert one_edit(codes(a), codes(b))[0] == near(a, b)
        assert distance <= 2 or not near(a, b)
