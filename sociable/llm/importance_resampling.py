"""Resampling of documents towards the word use of a target collection.

Runs of consecutive words are features, hashed into buckets. A feature gains as
much as its bucket is more frequent in the target than among all documents, on
a log scale; a document weighs the mean gain of its features. Adding seeded
Gumbel noise and taking the highest scores draws documents without replacement,
each with a chance that grows with the exponential of its weight.

Texts are handled in Arrow arrays: they are lower-cased, split and encoded by a
dictionary at once, so that only distinct words and pairs are hashed.

Null texts and texts without words have no features and weigh 0. Missing ids
count as empty text in the noise. Ties go to the smaller id. Long texts are read
whole; a few at a time are looked at together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociable.llm.texts import arrow_parts, read_table
from sociable.operators.ordering import global_rank
from sociable.session import cut_lineage

#: What separates words once A-Z are in lower case: ASCII characters other than digits and letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words, the place of the text that each run is in, and its bucket."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts), GAP)
    parents = pc.list_parent_indices(words).to_numpy().astype(np.int64)
    coded = pc.dictionary_encode(pc.list_flatten(words))
    index, distinct = coded.indices.to_numpy().astype(np.int64), [w.encode() for w in coded.dictionary.to_pylist()]
    if b"" in distinct:  # beside gaps at either end of a text
        filled = index != distinct.index(b"")
        parents, index = parents[filled], index[filled]
    runs, sums = index, np.array([crc32(w) for w in distinct], np.int64)
    yield parents, (sums % buckets)[runs]
    for n in range(2, longest + 1):
        # A run is a shorter run and the next word of the same text; its checksum goes on from that of the shorter run.
        inside = parents[n - 1 :] == parents[: len(parents) - n + 1]
        pairs = runs[: len(inside)] * len(distinct) + index[n - 1 :]
        known, place = np.unique(pairs[inside], return_inverse=True)
        before, last = np.divmod(known, max(len(distinct), 1))
        sums = np.array([crc32(b" " + distinct[w], int(sums[run])) for run, w in zip(before, last)], np.int64)
        runs = np.zeros(len(inside), np.int64)
        runs[inside] = place
        yield parents[: len(inside)][inside], (sums % buckets)[place]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket; every task sends one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in arrow_parts(batch.column(0)):
                for _, found in hashed_features(part, longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much more frequent each bucket is in the target, smoothed by one and rounded down."""
    s, t, n = int(documents.sum()), int(target.sum()), len(documents)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(texts: pa.Array, gains: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers of words and of features of each text, and the mean gain of its features, rounded down."""
    n, sums, words = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), None
    for parents, buckets in hashed_features(texts, longest, len(gains)):
        if len(parents):
            edges = np.flatnonzero(np.diff(parents, prepend=-1))
            n[parents[edges]] += np.diff(edges, append=len(parents))
            sums[parents[edges]] += np.add.reduceat(gains[buckets], edges)
        words = n.copy() if words is None else words
    return words, n, sums // np.maximum(n, 1)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
             min_words: int = 20, seed: int = 0) -> DataFrame:
    """Draws ``percent`` of the rows of ``docs`` (``id``, ``text``) that have ``min_words``, to resemble ``target`` (``text``).

    Returns every row's ``id``, ``n_features``, ``weight``, ``score`` and ``rank``, which is null for rows not drawn.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weights(texts: pa.Array) -> pa.Array:
        parts = [weigh(part, shared.value, longest) for part in arrow_parts(texts)]
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *(p[k] for p in parts)])) for k in range(3)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / float(2**32))))
    scored = docs.select("id", weights("text").alias("w")).select(
        "id", "w.n_features", "w.weight", (F.col("w.weight") + noise).cast("long").alias("score"),
        (F.col("w.n_words") >= min_words).alias("enough"))
    scored = cut_lineage(scored)
    drawn = scored.where("enough").count() * percent // 100
    ranked = global_rank(scored, [F.desc("enough"), F.desc("score"), F.asc_nulls_last("id")])
    rank = F.when(F.col("enough") & (F.col("rank") <= drawn), F.col("rank"))
    return ranked.select("id", "n_features", "weight", "score", rank.alias("rank"))


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the words of the benchmark."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    drawn = resample(docs, read_table(spark, data_dir, "benchmark"), percent=10, longest=1, seed=2024)
    return drawn.withColumnRenamed("id", "doc_id")
