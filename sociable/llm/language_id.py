"""Language identification with bit-sliced Bloom filters of character n-grams.

Each cell of the filter holds one bit per language, so one look-up tells every
language that has an n-gram. A text goes to the language that holds most of
its n-grams, after the share expected from false positives is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.functions import pandas_udf

from sociable.llm.texts import in_fold, read_table, sample_texts

CELL_BITS = 19
UNKNOWN = "und"
#: Odd multipliers of the filter's hash functions.
HASHES = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
#: Bytes of letters stay (those of non-ASCII characters count as letters); all others become a space.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
#: The bits of each byte value, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def grams(text: str) -> np.ndarray:
    """The 4-byte n-grams of the lower-cased words, spaces around them included, as 32-bit codes."""
    letters = _LETTERS[np.frombuffer(f" {text.lower()}   ".encode(), np.uint8)]
    space = letters == 32
    keep = np.ones(len(letters), bool)
    keep[1:-2] = ~(space[1:-2] & space[:-3])
    b = letters[keep].astype(np.uint32)
    return b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24


def _cells(codes: np.ndarray) -> Iterator[np.ndarray]:
    for k in HASHES:
        yield (codes * np.uint32(k)) >> np.uint32(32 - CELL_BITS)


@dataclass
class LanguageFilters:
    """The learned languages, the filter's cells, and each language's share of false positives.

    ``cells`` has a row of 64-bit numbers for every 64 languages.
    """

    languages: list[str]
    cells: np.ndarray
    false_share: np.ndarray

    @classmethod
    def build(cls, languages: list[str], language: np.ndarray, codes: np.ndarray) -> LanguageFilters:
        """``language[i]`` (a position in ``languages``) has the n-gram ``codes[i]``."""
        cells = np.zeros((-(-len(languages) // 64), 1 << CELL_BITS), np.uint64)
        bits = np.uint64(1) << (language % 64).astype(np.uint64)
        for at in _cells(codes.astype(np.uint32)):
            np.bitwise_or.at(cells, (language // 64, at), bits)
        filled = np.array([np.count_nonzero(cells[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))])
        return cls(languages, cells, (filled / (1 << CELL_BITS)) ** len(HASHES))

    def shares(self, text: str) -> np.ndarray:
        """For each language, the share of the text's n-grams that it holds, corrected for false positives."""
        codes = grams(text)
        places = list(_cells(codes))
        masks = [np.bitwise_and.reduce([row[at] for at in places]) for row in self.cells]
        hits = np.concatenate([
            np.bincount((masks[i // 8] >> np.uint64(8 * (i % 8)) & np.uint64(255)).astype(np.uint8), minlength=256) @ _BITS
            for i in range((len(self.languages) + 7) // 8)
        ])[: len(self.languages)]
        return np.clip((hits / len(codes) - self.false_share) / (1 - self.false_share), 0, 1)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and the lead of its share over the next one's, relative to both (0.5 to 1)."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        shares = self.shares(text)
        best = int(shares.argmax())
        rest = max(np.delete(shares, best), default=0.0)
        total = shares[best] + rest
        return self.languages[best], float(shares[best] / total) if total else 0.0


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for label, texts in batch.groupby("label")["text"]:
            codes, n = np.unique(np.concatenate([grams(t) for t in texts]), return_counts=True)
            yield pd.DataFrame({"label": label, "code": codes.astype(np.int64), "n": n})


def learn_filters(docs: DataFrame, texts_per_language: int = 3000, contrast: float = 0.2,
                  min_count: int = 3) -> LanguageFilters:
    """Learns the filters from ``(text, lang)``; rows where either is null teach nothing.

    The n-grams come from about ``texts_per_language`` distinct texts of each
    language. A language has an n-gram if it shows it ``min_count`` times and at no less than ``contrast`` of the rate of the language where it
    is most frequent, so that a few foreign lines in its texts do no harm.
    """
    classes = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("h"), F.col("lang").alias("label"))
    sample = sample_texts(docs, classes, texts_per_language)
    counts = (sample.mapInPandas(_count_grams, "label string, code long, n long")
              .groupBy("label", "code").agg(F.sum("n").alias("n")))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("label"))
    found = (counts.withColumn("rate", rate)
             .withColumn("best", F.max("rate").over(Window.partitionBy("code")))
             .where((F.col("rate") >= contrast * F.col("best")) & (F.col("n") >= min_count))
             .select("label", "code").toPandas())
    languages = sorted(found["label"].unique())
    place = {language: i for i, language in enumerate(languages)}
    return LanguageFilters.build(languages, found["label"].map(place).to_numpy(np.int64), found["code"].to_numpy(np.int64))


def language_of(spark: SparkSession, filters: LanguageFilters, text: Column) -> Column:
    """The struct ``(language, score)`` of a text column; ``und`` and 0 for null or no letter."""
    shared = spark.sparkContext.broadcast(filters)

    @pandas_udf("language string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.identify(t) for t in texts], columns=["language", "score"])

    return identify(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", in_fold("doc_id", 5, 0))
    filters = learn_filters(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_of(spark, filters, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))
