"""Near-duplicate groups by SimHash, with candidates from Golay-code fuzzy hashing.

The 64 bits of a fingerprint fall into three segments. If two fingerprints
differ in at most two bits, then going round the segments there is one without
a difference whose successor has at most one. The perfect binary Golay code of
23 bits turns the successor into the codewords near it: segments that differ in
one bit share at least one of them. The equal segment and a shared codeword
make a key, on which candidates are joined and then verified.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from sociable.operators.components import connected_components
from sociable.llm.texts import lower_words, read_table
from sociable.session import cut_lineage

SEED = 42
#: Lowest bit and width of the segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: Keys shared by more fingerprints than this are linked through common neighbours instead of pairs.
PAIRS_UP_TO = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned SimHash of the word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64. Fewer words
    than ``shingle`` make one shingle; no words give zero.
    """
    words = lower_words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _remainders(words: np.ndarray) -> np.ndarray:
    """The remainders of 23-bit words divided by the generator: zero for codewords."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


def _near_codewords() -> np.ndarray:
    """By remainder, what turns a word into the nearest codewords of itself and of its neighbours at one bit: 6 columns."""
    ones = np.concatenate([[0], 1 << np.arange(23)])
    errors = np.unique(ones[:, None, None] ^ ones[:, None] ^ ones)  # at most three bits, not always distinct ones
    nearest = np.zeros(2048, np.int64)
    nearest[_remainders(errors)] = errors
    around = nearest[np.arange(2048)[:, None] ^ _remainders(ones)] ^ ones
    return np.array([np.resize(np.unique(row), 6) for row in around])


_NEAR = _near_codewords()


def golay_keys(prints: np.ndarray) -> np.ndarray:
    """The 18 join keys of each signed 64-bit fingerprint, some of them repeated."""
    bits = prints.astype(np.int64).view(np.uint64)
    parts = [(bits >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    keys = []
    for i, part in enumerate(parts):
        other = parts[(i + 1) % 3]
        codewords = (other[:, None] ^ _NEAR[_remainders(other)]) >> 11
        keys.append((i << 34 | part << 12)[:, None] | codewords)
    return np.concatenate(keys, axis=1)


def _links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links between the distinct ``fp`` that connect all within ``max_distance`` bits, as ``(u, v)``."""
    keys_of = pandas_udf(lambda fp: pd.Series(list(golay_keys(fp.to_numpy()))), "array<long>")
    keyed = cut_lineage(prints.select("fp", F.explode(F.array_distinct(keys_of("fp"))).alias("key")))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    keyed = cut_lineage(keyed.join(shared, "key"))
    few = keyed.where(F.col("n") <= PAIRS_UP_TO)
    distance = F.bit_count(F.col("u").bitwiseXOR(F.col("v")))
    pairs = (few.select("key", F.col("fp").alias("u")).join(few.select("key", F.col("fp").alias("v")), "key")
             .where((F.col("u") > F.col("v")) & (distance <= max_distance)).select("u", "v"))
    # Two fingerprints are within two bits if and only if some value is within one bit of both.
    many = keyed.where(F.col("n") > PAIRS_UP_TO).select("fp").distinct()
    flips = [F.col("fp").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)]
    around = many.select("fp", F.explode(F.array("fp", *flips)).alias("at"))
    if max_distance == 2:
        centres = around.groupBy("at").agg(F.min("fp").alias("v"), F.max("fp").alias("last")).where("v != last")
        near = around.join(centres.select("at", "v"), "at").select(F.col("fp").alias("u"), "v").where("u != v")
    else:
        near = around.join(many.select(F.col("fp").alias("at")), "at").select(F.col("fp").alias("u"), F.col("at").alias("v"))
    return pairs.unionByName(near)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Groups the texts of ``docs`` (``id``, ``text``) whose fingerprints are linked, directly or over others.

    Two fingerprints link if they differ in at most ``max_distance`` (1 or 2)
    bits. Returns ``(id, fp, component_id)`` with the signed fingerprint and
    the smallest id of the group, null if none has an id. Texts without words
    have fingerprint 0 and link like all others.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance is 1 or 2")
    print_of = pandas_udf(lambda texts: pd.Series(
        np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)), "long")
    docs = cut_lineage(docs.select("id", print_of("text").alias("fp")))
    prints = docs.groupBy("fp").agg(F.min("id").alias("id"))
    groups = connected_components(_links(prints.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    prints = prints.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = prints.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = prints.join(least, "component").select("fp", "component_id")
    return docs.join(classes, "fp").select("id", "fp", "component_id")


def keep_one(docs: DataFrame, text: str = "text", shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each group stays, with all its columns.

    Rows are known by 128 bits of hashes of all their columns, and the smallest stays. Nothing depends on the order
    or the place of rows, which can change when a lost executor's work is done again.
    """
    key = F.struct(F.xxhash64(*docs.columns).alias("h1"), F.xxhash64(F.lit(1), *docs.columns).alias("h2")).alias("id")
    groups = near_duplicates(docs.select(key, F.col(text).alias("text")), shingle, max_distance)
    first = cut_lineage(groups.where(F.col("id") == F.col("component_id")).groupBy("id").agg(F.count("*").alias("n")))
    rows = docs.select(F.struct("*").alias("doc"), key)
    single = rows.join(first.where("n = 1"), "id", "left_semi").select("doc.*")
    repeated = rows.join(first.where("n > 1"), "id", "left_semi").groupBy("id").agg(F.first("doc").alias("doc"))
    return single.unionByName(repeated.select("doc.*"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    hexed = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return near_duplicates(docs, shingle=3, max_distance=2).select(
        F.col("id").alias("doc_id"), hexed.alias("fingerprint"), "component_id")
