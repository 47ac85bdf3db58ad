"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight, every term has a small vector; the product of two terms'
vectors adds to the score when both occur. So pairs count that are harmless
apart, such as an insult and the mention of a group. All terms take part, since
one that tells nothing by itself may tell with another; hashing them into a fixed
number of buckets bounds the memory. By itself a term counts for more, the less
likely its share in toxic and in other texts differ by chance, so that a few
labelled texts are enough to learn which ones tell.

Null and empty texts score as texts without known terms. Texts are read whole,
however long; a term counts once in a text. Equal texts get equal scores.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sociable.llm.texts import in_fold, read_table, sample_texts
from sociable.session import cut_lineage

_WORDS = re.compile(r"\w+")
#: Beginnings of words are terms too: a stem is known in forms not seen before.
STEMS = (4, 5, 6)
BUCKETS = 1 << 18


def word_terms(word: str) -> list[int]:
    """The buckets of a word and of its beginnings."""
    return [crc32(word.encode()) % BUCKETS] + [crc32(f"{word[:n]}-".encode()) % BUCKETS for n in STEMS if len(word) >= n]


def text_terms(text: str | None) -> np.ndarray:
    """The distinct hashed terms of a text."""
    words = set(_WORDS.findall(text.lower())) if text else ()
    return np.unique(np.array([t for w in words for t in word_terms(w)], np.int32))


def _telling(toxic: np.ndarray, other: np.ndarray, n1: int, n0: int, certain: float = 7) -> np.ndarray:
    """How far to trust each term by itself, up to 1, by the numbers of toxic and other texts that have it.

    It grows with the square of the difference between its shares, in standard errors, of which ``certain`` are enough.
    """
    share = (toxic + other) / (n1 + n0)
    error = np.sqrt(np.maximum(share * (1 - share), 1 / (n1 + n0)) * (1 / n1 + 1 / n0))
    return np.clip((np.abs(toxic / n1 - other / n0) / error / certain) ** 2, 0.02, 1).astype(np.float32)


@dataclass
class FactorizationMachine:
    """A weight and factors for each bucket of terms; those of buckets not seen in training are 0."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    seen: dict[str, tuple[int, ...]] = field(default_factory=dict)

    @classmethod
    def fit(cls, texts: list[np.ndarray], toxic: np.ndarray, rank: int = 8, steps: int = 130, batch: int = 256, rate: float = 0.02,
            decay: float = 10, rare: int = 1000, seed: int = 7) -> FactorizationMachine:
        """Learns from the terms of each text and whether it is toxic, by Adam with a falling rate, in ``steps`` batches or a few more.

        The factors of a term in few texts learn slowly, at half the rate if it is in ``rare`` of them, or else each text
        would be known by the pairs that only it has. With one class alone, every score is that class.
        """
        n, n1, n0 = len(texts), int(toxic.sum()), int((~toxic).sum())
        if not n1 or not n0:
            return cls(20.0 if n1 else -20.0, np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, rank), np.float32))
        sizes = np.array([len(own) for own in texts])
        terms, marked = np.concatenate(texts), np.repeat(toxic, sizes)
        found = [np.bincount(terms[marked == mark], minlength=BUCKETS) for mark in (True, False)]
        known = np.flatnonzero(found[0] + found[1])
        place = np.zeros(BUCKETS, np.int32)
        place[known] = np.arange(len(known))
        telling = _telling(found[0][known], found[1][known], n1, n0)
        often = (found[0] + found[1])[known, None]
        rng = np.random.default_rng(seed)
        share = np.where(toxic, 0.5 * n / n1, 0.5 * n / n0)  # both classes weigh the same
        # Column 0 holds the weights, the others the factors; the last row only the bias, as the weight of a term in every text.
        x = np.concatenate([np.zeros((len(known) + 1, 1)), rng.normal(0, 0.02, (len(known) + 1, rank))], axis=1).astype(np.float32)
        x[-1] = 0
        rates = np.concatenate([np.full((len(known), 1), 5), np.repeat(often / (often + rare), rank, axis=1)], axis=1)
        rates = (rate * np.concatenate([rates, np.ones((1, rank + 1))])).astype(np.float32)
        first, batches = np.cumsum(sizes) - sizes, []
        for own in np.array_split(rng.permutation(n), -(-n // batch)):
            own = own[sizes[own] > 0]
            at = np.concatenate([np.zeros(0, np.int32), *(place[terms[first[i] : first[i] + sizes[i]]] for i in own)])
            by_term = np.argsort(at, kind="stable").astype(np.int32)
            terms_begin = np.flatnonzero(np.diff(at[by_term], prepend=-1))
            batches.append((own, at, np.repeat(np.arange(len(own), dtype=np.int32), sizes[own])[by_term],
                            terms_begin, at[by_term[terms_begin]], np.cumsum(sizes[own]) - sizes[own]))
        batches = [b for b in batches if len(b[0])]
        m, v = np.zeros_like(x), np.zeros_like(x)
        plan = [k for _ in range(0, steps, max(1, len(batches))) for k in rng.permutation(len(batches))]
        for step, k in enumerate(plan, 1):
            own, at, texts_by_term, terms_begin, own_terms, texts_begin = batches[k]
            picked = x[at]
            sums = np.add.reduceat(picked[:, 1:], texts_begin)
            margin = x[-1, 0] + np.add.reduceat(picked[:, 0] * telling[at], texts_begin) + 0.5 * (
                (sums**2).sum(axis=1) - np.add.reduceat((picked[:, 1:] ** 2).sum(axis=1), texts_begin))
            error = (share[own] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[own]) / len(own)).astype(np.float32)[:, None]
            each = np.add.reduceat(np.concatenate([error, error * sums], axis=1)[texts_by_term], terms_begin)
            each[:, 1:] -= x[own_terms, 1:] * each[:, :1]
            each[:, 0] *= telling[own_terms]
            slope = np.float32(decay / len(x)) * x
            slope[own_terms] += each
            slope[-1, 0] = error.sum()
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            left = 1 - (step - 1) / len(plan)
            x -= rates * np.float32(left / (1 - 0.9**step)) * m / (np.sqrt(v / np.float32(1 - 0.999**step)) + np.float32(1e-8))
        rows = np.zeros((BUCKETS, rank + 1), np.float32)
        rows[known] = x[:-1]
        rows[known, 0] *= telling
        return cls(float(x[-1, 0]), rows[:, 0].copy(), rows[:, 1:].copy())

    def score(self, text: str | None) -> float:
        """The probability that ``text`` is toxic; null counts as empty."""
        found: set[int] = set()
        if text:
            for word in set(_WORDS.findall(text.lower())):
                known = self.seen.get(word)
                if known is None:
                    known = tuple(word_terms(word))
                    if len(self.seen) >= 300_000:
                        self.seen.clear()
                    self.seen[word] = known
                found.update(known)
        at = np.array(sorted(found), np.int64)
        factors = self.factors[at]
        pairs = 0.5 * float((factors.sum(axis=0) ** 2 - (factors**2).sum(axis=0)).sum())
        margin = self.bias + float(self.weights[at].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts_per_class: int = 4000) -> FactorizationMachine:
    """Fits the machine on ``(doc_id, text)`` with the marks ``(doc_id, toxic)`` in ``labels``.

    It sees about ``texts_per_class`` distinct texts of either class. Of several marks of a
    document the largest counts; null marks, ids and texts teach nothing.
    """
    marks = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("label"))
    hashed = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("h"))
    terms = pandas_udf(lambda texts: texts.map(lambda text: text_terms(text).tobytes()), "binary")
    sample = sample_texts(docs, hashed.join(marks, "doc_id").select("h", "label"), texts_per_class)
    rows = sample.select(F.col("label").cast("int").alias("label"), terms("text").alias("terms")).toPandas()
    toxic, texts = rows["label"].to_numpy(int) > 0, [np.frombuffer(t, np.int32) for t in rows["terms"]]
    del rows
    return FactorizationMachine.fit(texts, toxic)


def toxicity_of(spark: SparkSession, machine: FactorizationMachine, text: Column) -> Column:
    """The probability that a text column is toxic; an empty or null text scores as one without known terms."""
    shared = spark.sparkContext.broadcast(machine)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", in_fold("doc_id", 3, 1))
    machine = learn_toxicity(docs.where(~F.col("held_out")), read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", "held_out", toxicity_of(spark, machine, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
