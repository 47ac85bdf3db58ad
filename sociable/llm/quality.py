"""Line-first cleaning of documents with built-in functions only.

Rules on punctuation, navigation and boilerplate judge every line by itself.
Lines that fail are removed; a document that loses too much of its text this
way is rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sociable.llm.texts import GAP, read_table

SYMBOLS = r"[#*$%&|<>]"
#: The end of a sentence, with closing quotes or brackets.
SENTENCE_END = r"[.!?:;,…。！？][\"')\]”’»]*[\x20\x09-\x0D]*$"
#: Words that carry symbols, or sentence marks in a row.
NOISY_WORD = r"[#*$%&|<>]{2,}|[!?]{2,}|(?<![^\x20\x09-\x0D])[|<>»•](?![^\x20\x09-\x0D])"
NAVIGATION = (
    r"(?i)^[\x20\x09-\x0D]*(home|menu|log ?in|sign (in|up)|search|contact( us)?|about( us)?|next|previous|back|share|skip to .*)"
    r"([\x20\x09-\x0D]*[|<>/»•·-][\x20\x09-\x0D]*[^|<>/»•·]{1,30})*[\x20\x09-\x0D]*$"
)
BOILERPLATE = (
    r"(?i)all rights reserved|copyright (\(c\)|©|[0-9]{4})|©|licensed under|privacy policy|terms of (use|service)"
    r"|(use|accept)s? cookies|enable javascript|lorem ipsum|subscribe to our|click here"
)


def word_array(text: Column) -> Column:
    """The words of a text as an array; empty for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP + "+"), lambda word: word != "")


def good_line(line: Column) -> Column:
    """Whether a line reads as running text.

    It ends like a sentence, at most one word in five is noisy, it isn't a menu, and it holds no boilerplate phrase.
    """
    gaps = F.regexp_count(line, F.lit(GAP + "+"))
    return (line.rlike(SENTENCE_END) & (F.regexp_count(line, F.lit(NOISY_WORD)) * 5 <= gaps + 1)
            & ~line.rlike(NAVIGATION) & ~line.rlike(BOILERPLATE))


def repeated_words(docs: DataFrame, words: str, name: str, window: int = 3) -> DataFrame:
    """Adds ``name``: the number of words in runs of ``window`` words that occur twice or more in the array ``words``.

    Runs are sorted by their 64-bit hash inside each row, equal neighbours are
    repeats, and the words under their places are counted once.
    """
    last = F.size(words) - (window - 1)
    runs = F.when(last >= 2, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(1)) - 1),
        lambda i: F.struct(F.xxhash64(*[F.get(F.col(words), i + k) for k in range(window)]).alias("h"), i.alias("at")))))
    docs = docs.withColumn("_runs", runs)
    same = lambda i, j: F.coalesce(F.get(F.col("_runs"), i)["h"] == F.get(F.col("_runs"), j)["h"], F.lit(False))
    places = F.sort_array(F.transform(F.filter("_runs", lambda run, i: same(i, i - 1) | same(i, i + 1)), lambda run: run["at"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("at"))
    covered = F.aggregate(places, start, lambda done, at: F.struct(
        (done["n"] + F.least(F.lit(window), at - done["at"])).alias("n"), at.alias("at")), lambda done: done["n"])
    return docs.withColumn(name, F.coalesce(covered, F.lit(0)).cast("long")).drop("_runs")


def clean_documents(docs: DataFrame, max_loss: float = 0.5) -> DataFrame:
    """Cleans and judges ``docs`` (``id``, ``text``); null counts as empty.

    Returns ``id``, the word statistics ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one) and ``n_repeat_words`` (words in three-word runs that occur again),
    ``cleaned`` (the good lines), ``lost`` (the share of characters in lines
    removed, blank lines aside) and ``readable``: at most ``max_loss`` is lost
    and something is left.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    docs = docs.select("id", text.alias("text"), word_array(F.col("text")).alias("words"), lines.alias("lines"))
    docs = repeated_words(docs, "words", "n_repeat_words")
    docs = docs.select(
        "id", F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(GAP))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.filter("lines", good_line).alias("good"),
        F.aggregate("lines", F.lit(0), lambda n, line: n + F.length(line)).alias("chars"))
    kept = F.aggregate("good", F.lit(0), lambda n, line: n + F.length(line))
    docs = docs.withColumn("lost", F.when(F.col("chars") > 0, 1 - kept / F.col("chars")).otherwise(0.0))
    return docs.select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array_join("good", "\n").alias("cleaned"), "lost",
        ((F.col("lost") <= max_loss) & (F.size("good") > 0)).alias("readable"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word statistics of every document, and whether the line rules keep it."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return clean_documents(docs).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("readable")).alias("kept"), "lost")
