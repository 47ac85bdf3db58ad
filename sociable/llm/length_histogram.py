"""Token counts for every context limit from an exact histogram of document lengths.

Documents are counted by their encoded length. Sums over the lengths from the
longest down then tell, for any limit, how many documents fit, how many tokens
are left after cutting at the limit, and which length a share of the documents
stays below, without another look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sociable.llm.texts import read_table
from sociable.llm.token_store import text_ids, tokenizer_json
from sociable.session import cut_lineage

#: Lengths that share a slice when sums run from the longest length down.
SLICE = 4096


def encoded_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The number of ids of ``text`` for every row, as ``length``; 0 for null."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @pandas_udf("long")
    def length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([len(ids) // 4 for ids in text_ids(texts, shared.value)], dtype="int64")

    return docs.select(length("text").alias("length"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per ``length`` that occurs, with sums over the whole table.

    Returns ``length``, ``n_docs`` (of that length), ``n_tokens`` (theirs together), ``docs_from`` and ``tokens_from``
    (of documents at least as long), and ``kept_tokens``: what is left of all documents if each is cut to
    ``length``. Null lengths don't count. The sums run inside slices of neighbouring lengths and then over the
    slices, so that no task holds all lengths.
    """
    # Materialised, since the rows, the slices and the total below would each encode all texts again.
    rows = cut_lineage(lengths.where(F.col("length").isNotNull()).groupBy("length").agg(F.count("*").alias("n_docs")))
    rows = rows.withColumn("n_tokens", F.col("length") * F.col("n_docs")).withColumn("slice", F.floor(F.col("length") / SLICE))
    down = Window.orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("slice").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
    slices = rows.groupBy("slice").agg(F.sum("n_docs").alias("d"), F.sum("n_tokens").alias("t")).select(
        "slice", *[F.coalesce(F.sum(c).over(down), F.lit(0)).alias(f"longer_{c}") for c in "dt"])
    total = rows.agg(F.sum("n_tokens").alias("total"))
    rows = rows.join(slices, "slice").select(
        "length", "n_docs", "n_tokens", (F.sum("n_docs").over(inside) + F.col("longer_d")).alias("docs_from"),
        (F.sum("n_tokens").over(inside) + F.col("longer_t")).alias("tokens_from"))
    everything = total.first()[0] or 0
    kept = F.lit(everything) - F.col("tokens_from") + F.col("docs_from") * F.col("length")
    return rows.withColumn("kept_tokens", kept)


def tokens_within(histogram: DataFrame, limit: int) -> int:
    """The tokens left of all documents if each is cut to ``limit``, which need not be a length that occurs."""
    longer = histogram.where(F.col("length") >= limit).orderBy("length").first()
    if longer is None:
        return histogram.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    return longer["kept_tokens"] - longer["docs_from"] * (longer["length"] - limit)


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed; null without documents."""
    total = histogram.agg(F.max("docs_from")).first()[0]
    fits = F.lit(total) - F.col("docs_from") + F.col("n_docs") >= F.lit(share) * F.lit(total)
    return histogram.where(fits).agg(F.min("length")).first()[0] if total else None


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The histogram of all documents' encoded lengths, with the totals for a context limit at each of them."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return length_histogram(encoded_lengths(docs, tokenizer_json("word_bpe_49k.json")))
