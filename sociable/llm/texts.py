"""Words, folds and bounded samples shared by the text operators.

A *word* is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sociable.session import cut_lineage

#: The white space between words, and a word, as regular expressions.
GAP = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text in Arrow arrays that are looked at together.
PART_BYTES = 8_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def lower_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8, with A-Z in lower case; none for null.

    On bytes, ``lower`` changes A-Z alone and ``split`` splits at exactly the
    six white-space characters named above.
    """
    return text.encode("utf-8").lower().split() if text else []


def in_parts(texts: pd.Series, characters: int = 2_000_000) -> Iterator[pd.Series]:
    """``texts`` in parts of about so many characters, one text at least, to bound what a task holds at once."""
    filled = texts.str.len().fillna(0).cumsum().to_numpy(float) // characters
    edges = [0, *np.flatnonzero(np.diff(filled)) + 1, len(texts)]
    return (texts.iloc[a:b] for a, b in zip(edges, edges[1:]) if a < b)


def arrow_parts(texts: pa.Array, size: int | None = None) -> Iterator[pa.Array]:
    """``texts`` in parts of about ``size`` bytes, one text at least, with nulls as empty texts."""
    texts = pc.fill_null(texts, "")
    filled = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // (size or PART_BYTES)
    edges = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(edges, edges[1:]) if a < b)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, as text, leaves ``fold`` when divided by ``folds``; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def sample_texts(docs: DataFrame, classes: DataFrame, per_class: int) -> DataFrame:
    """About ``per_class`` distinct texts of each class, as ``(label, text)``.

    ``classes`` has ``(h, label)``, where ``h`` is the ``xxhash64`` of a text in
    ``docs``; of several labels the largest counts. A text is taken if its hash
    lies below the share its class needs, so copies count once, reruns agree,
    and the sample is bounded by the number of classes, not by the size of the table.
    """
    known = cut_lineage(classes.where(F.col("label").isNotNull()).groupBy("h").agg(F.max("label").alias("label")))
    sizes = known.groupBy("label").agg(F.count("*").alias("size"))
    chosen = known.join(F.broadcast(sizes), "label").where(
        F.col("h") / float(2**64) + 0.5 <= F.least(F.lit(1.0), per_class / F.col("size"))).select("h", "label")
    texts = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("h"), "text")
    return (texts.join(F.broadcast(chosen), "h").groupBy("h")
            .agg(F.first("text").alias("text"), F.first("label").alias("label")).select("label", "text"))


class WordCodes:
    """Encodes texts word by word, keeping the codes of words already seen.

    ``encode`` maps a list of words to one byte string each. Texts repeat their
    words a lot, so most are looked up. The first ``limit`` words are kept,
    which frequent ones are soon among; others are encoded again each time.
    """

    def __init__(self, encode: Callable[[list], Iterable[bytes]], limit: int = 300_000):
        self.encode, self.limit, self.codes = encode, limit, {}

    def encode_all(self, words: list) -> bytes:
        """The codes of ``words`` in a row."""
        try:
            return b"".join(map(self.codes.__getitem__, words))
        except KeyError:
            missing = [w for w in set(words) if w not in self.codes]
        found = dict(zip(missing, self.encode(missing)))
        if len(self.codes) + len(found) <= self.limit:
            self.codes.update(found)
            return b"".join(map(self.codes.__getitem__, words))
        return b"".join([found[w] if w in found else self.codes[w] for w in words])
