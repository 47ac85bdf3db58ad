"""Removal of benchmark passages from training texts, with built-in functions only.

A benchmark item is cut into windows of consecutive words. The hashes of all
windows are broadcast as a set, which the windows of every training text are
looked up in; so only hits ever leave their task. A hit is verified on its
words before it counts. Passages found are cut out of a document, or the
document goes if too much of it is benchmark text.

Null texts have no words and are never hit, as are texts of gaps alone. Items
without words have no windows. Equal rows get equal results. Texts are read
whole, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sociable.llm.texts import read_table
from sociable.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: A set of hashes with more members isn't broadcast; the windows are then joined by a shuffle.
BROADCAST_HASHES = 5_000_000


def word_array(text: Column) -> Column:
    """The words of a text with A-Z in lower case; null for null."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), GAP + "+"), "")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``(gram, n, hash, items)``: every window of ``window`` words, its length and the items that it is in.

    An item of fewer words is one window. ``items`` are the sorted ids as text; an item without an id gives windows, but no id.
    """
    words = items.select(F.col("item_id").cast("string").alias("item"), word_array(F.col("text")).alias("words"))
    n = F.least(F.lit(window), F.size("words"))
    windows = words.where(F.size("words") > 0).select("item", n.alias("n"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.slice("words", i, n))).alias("words"))
    return windows.groupBy(F.array_join("words", " ").alias("gram"), "n", F.xxhash64("words").alias("hash")).agg(
        F.sort_array(F.collect_set("item")).alias("items"))


def _row_key(id_: str, text: str) -> Column:
    return F.struct(F.xxhash64(id_, text).alias("h1"), F.xxhash64(F.lit(1), id_, text).alias("h2"))


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The benchmark passages in ``docs`` (``id``, ``text``), as ``(key, covered, items)`` for each row that has some.

    ``key`` stands for the row's id and text, ``covered`` are the places of the words inside any window that occurs,
    in order and from 0, and ``items`` the sorted ids of the items whose windows occur.
    """
    grams = cut_lineage(item_windows(items.select("item_id", "text"), window))
    lengths = sorted(r.n for r in grams.select("n").distinct().collect())  # at most ``window`` of them
    hashes = grams.select("hash").distinct()
    if hashes.count() <= BROADCAST_HASHES:
        hashes = F.broadcast(hashes)
    rows = docs.select(_row_key("id", "text").alias("key"), word_array(F.col("text")).alias("words"))
    found = []
    for n in lengths:
        last = F.size("words") - n + 1
        each = F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice("words", i, n))))
        # The outer form keeps Spark from computing the hashes once more, to drop texts without any.
        windows = rows.withColumn("each", each).select("key", "words", F.posexplode_outer("each").alias("at", "hash"))
        # A text that can't be null needs no test for null, which Spark would make for every window instead of the hits.
        gram = F.coalesce(F.array_join(F.slice("words", F.col("at") + 1, n), " "), F.lit(""))
        found.append(windows.join(hashes, "hash").select("key", "at", F.lit(n).alias("n"), gram.alias("gram")))
    if not found:
        return docs.select(_row_key("id", "text").alias("key"), F.array().cast("array<int>").alias("covered"),
                           F.array().cast("array<string>").alias("items")).limit(0)
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    places = F.flatten(F.transform("windows", lambda w: F.sequence(w["at"], w["at"] + w["n"] - 1)))
    return hits.join(grams.select("gram", "items"), "gram").groupBy("key").agg(
        F.collect_set(F.struct("at", "n")).alias("windows"), F.collect_set("items").alias("sets")).select(
        "key", F.sort_array(F.array_distinct(places)).alias("covered"),
        F.sort_array(F.array_distinct(F.flatten("sets"))).alias("items"))


def without_words(text: Column, covered: Column) -> Column:
    """``text`` without the words at the sorted places ``covered``, each with the gap behind it."""
    head = F.regexp_extract(text, f"^{GAP}*", 0)
    pieces = F.regexp_extract_all(text, F.lit(f"({WORD}{GAP}*)"), F.lit(1))
    # Runs of places begin and end where the place beside them isn't covered; what lies between runs stays.
    starts = F.filter(covered, lambda at, i: ~F.coalesce(F.get(covered, i - 1) == at - 1, F.lit(False)))
    ends = F.filter(covered, lambda at, i: ~F.coalesce(F.get(covered, i + 1) == at + 1, F.lit(False)))
    begin = F.concat(F.array(F.lit(0)), F.transform(ends, lambda at: at + 1))
    end = F.concat(starts, F.array(F.size(pieces)))
    kept = F.zip_with(begin, end, lambda a, b: F.array_join(F.slice(pieces, a + 1, F.greatest(b - a, F.lit(0))), ""))
    return F.concat(head, F.array_join(kept, ""))


def decontaminate(docs: DataFrame, items: DataFrame, id_: str = "doc_id", text: str = "text", window: int = 10,
                  max_share: float = 0.5) -> DataFrame:
    """``docs`` without the benchmark passages of ``items`` (``item_id``, ``text``), with all columns.

    Passages are cut out of the text. A document goes if they cover more than ``max_share`` of its words.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_).alias("id"), F.col(text).alias("text"))
    found = benchmark_passages(rows, items, window)
    rows = rows.withColumn("key", _row_key("id", "text")).join(found, "key", "left")
    clean = F.when(F.col("covered").isNull(), F.col("text")).otherwise(without_words(F.col("text"), F.col("covered")))
    left = F.col("covered").isNull() | (F.size("covered") <= max_share * F.regexp_count("text", F.lit(WORD)))
    return rows.where(left).select(F.col("doc").withField(text, clean).alias("doc")).select("doc.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and which items those are from."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    found = benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    rows = docs.select("id", _row_key("id", "text").alias("key"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    size = lambda c: F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(c)).cast("long")
    return rows.join(found, "key", "left").select(
        F.col("id").alias("doc_id"), "n_words",
        size("covered").alias("n_hit"), size("items").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("covered").isNotNull().alias("contaminated"))
