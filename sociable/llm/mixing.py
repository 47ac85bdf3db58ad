"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of the total, but no more than a number
of epochs over its own data; what the capped sources can't take is shared by
the others in proportion to their weights. Documents are then repeated whole
as often as fits, and the rest comes from documents in seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sociable.llm.texts import GAP, WORD, read_table
from sociable.operators.ordering import global_rank
from sociable.session import cut_lineage

#: The seeded order of a source is cut into 2 ** SLICE_BITS slices.
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """The number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Adds ``target`` to ``(source, size, weight)``: shares of the total size, capped at ``max_epochs`` times the size.

    The water level is the target per unit of weight. Sources whose cap lies
    below it are clamped and the level rises, until no further source is. The
    driver only sees sums. A null or negative weight counts as zero.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("size") * F.lit(float(max_epochs))
    sources = cut_lineage(sources.withColumn("weight", weight))
    total = sources.agg(F.sum("size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        at_cap, n, open_weight = sources.agg(
            F.sum(F.when(full, cap)), F.count(F.when(full, 1)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == clamped or not open_weight:
            break
        level, clamped = max(level, (total - (at_cap or 0.0)) / open_weight), n
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if open_weight else
                              F.when(F.col("weight") > 0, cap).otherwise(0.0))


def plan_mix(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """How often each document is taken: ``docs`` has ``(key, source, size)``, ``weights`` has ``(source, weight)``.

    ``key`` is a 64-bit hash of what identifies a document. Returns one row
    ``(key, source, size, source_size, target, copies, extra)`` for all rows
    that agree in the first three: whole copies, and words of one more. Along
    the seeded order of a source, documents give all their words as ``extra``
    until the target is met; the one at the boundary gives what is missing.
    Rows that agree share alike, to the word. A null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(F.col("source").alias("name")).agg(F.max("weight").alias("weight"))
    sizes = sizes.join(weights, F.col("source").eqNullSafe(F.col("name")), "left")
    targets = source_targets(sizes.select("source", F.col("source_size").alias("size"), "weight"), max_epochs)
    targets = cut_lineage(targets.select(F.col("source").alias("name"), F.col("size").alias("source_size"), "target"))

    order = F.xxhash64(F.lit(seed), "key")
    groups = (docs.groupBy("source", "key", "size").agg(F.count("*").alias("n"))
              .withColumn("order", order).withColumn("slice", F.shiftright("order", 64 - SLICE_BITS))
              .withColumn("words", F.col("n") * F.col("size")))
    slices = groups.groupBy("source", "slice").agg(F.sum("words").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("in_source"), F.col("slice").alias("in_slice"),
                           F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before_slice"))
    inside = Window.partitionBy("source", "slice").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    groups = (groups.withColumn("before", F.coalesce(F.sum("words").over(inside), F.lit(0)))
              .join(slices, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("slice") == F.col("in_slice")))
              .join(targets, F.col("source").eqNullSafe(F.col("name"))))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = F.round(F.col("target")).cast("long") - F.col("copies") * F.col("source_size")
    left = F.greatest(F.lit(0), F.least(wanted - F.col("before_slice") - F.col("before"), F.col("words")))
    groups = (groups.withColumn("copies", copies.cast("long"))
              .withColumn("extra", F.floor(left / F.col("n")).cast("long")))
    return groups.select("key", "source", "size", "source_size", "target", "copies", "extra")


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the plan's columns to ``docs``, which has ``key``, ``source`` and ``size``."""
    plan = plan.withColumnsRenamed({"key": "plan_key", "source": "plan_source", "size": "plan_size"})
    same = ((F.col("key") == F.col("plan_key")) & F.col("source").eqNullSafe(F.col("plan_source"))
            & (F.col("size") == F.col("plan_size")))
    return docs.join(plan, same).drop("plan_key", "plan_source", "plan_size")


def rotating_weights(docs: DataFrame) -> DataFrame:
    """The weights 1, 2, 3, repeating, for the sources of ``docs`` by code point, null last."""
    ranked = global_rank(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    return ranked.select("source", ((F.col("rank") - 1) % 3 + 1).alias("weight"))


def mix(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` (``doc_id``, ``text``, ``source`` and others) as often as they are taken.

    A document taken in part has its first words, a space between them; an
    ``n_chars`` column then tells the new length.
    """
    keyed = [F.xxhash64("doc_id", "text").alias("key"), "source", word_count(F.col("text")).alias("size")]
    plan = plan_mix(cut_lineage(docs.select(*keyed)), weights, max_epochs, seed).where("copies > 0 or extra > 0")
    taken = _with_plan(docs.select(F.struct("*").alias("doc"), *keyed), plan)
    in_part = (F.col("extra") > 0) & (F.col("extra") < F.col("size"))
    whole = F.col("copies") + ((F.col("extra") > 0) & ~in_part).cast("int")
    cuts = F.concat(F.array_repeat(F.lit(False), whole.cast("int")), F.array_repeat(F.lit(True), in_part.cast("int")))
    rows = taken.select("doc", "extra", F.explode(cuts).alias("cut"))
    words = F.filter(F.split(F.col("doc.text"), GAP + "+"), lambda w: w != "")
    text = F.when(F.col("cut"), F.array_join(F.slice(words, F.lit(1), F.greatest(F.col("extra"), F.lit(1)).cast("int")), " ")).otherwise(F.col("doc.text"))
    doc = F.col("doc").withField("text", text)
    rows = rows.select(doc.alias("doc"), "cut")
    if "n_chars" in docs.columns:
        length = F.when(F.col("cut"), F.length("doc.text")).otherwise(F.col("doc.n_chars"))
        rows = rows.select(F.col("doc").withField("n_chars", length.cast(docs.schema["n_chars"].dataType)).alias("doc"))
    return rows.select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources, weighing 1, 2, 3 and so on, takes from every document."""
    docs = read_table(spark, data_dir, "documents")
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.xxhash64("doc_id", "text").alias("key")))
    plan = plan_mix(sized, rotating_weights(sized), max_epochs=3.0)
    return _with_plan(sized, plan).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("extra")).alias("taken"))
