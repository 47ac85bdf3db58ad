"""Groups of spelling variants: words that one inserted, deleted or replaced character turns into each other.

Words are dealt into blocks by how many of their letters fall into each of four
groups of the alphabet, so all words of a block have the same length. One edit
changes those numbers by one at most in a way that leaves few neighbouring
blocks. For two such blocks, a product of their letter-count matrices gives the
squared distances of all pairs at once; pairs at most two apart are verified
character by character.

Every word points to a much more frequent near word, if there is one, and over
that to the form that its group is known by.

Null texts and texts without letters have no words. Of equally frequent near
words the first in code-point order counts. Very long words take part like all
others; a block holds fewer of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociable.llm.texts import arrow_parts
from sociable.session import cut_lineage

#: A word, once A-Z are in lower case.
_LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Columns of the letter counts: a to z, and shared ones for accented letters.
COLUMNS = 32
#: Columns are dealt over so many groups, whose sums name a block.
GROUPS = 4
#: A block has at most about so many words, and so many characters.
BLOCK_WORDS, BLOCK_CHARACTERS = 2048, 2_000_000
#: Differences of the groups' sums that one edit can make, one of each pair of opposites.
STEPS = sorted(d for d in product((-1, 0, 1), repeat=GROUPS)
               if sum(map(abs, d)) <= 2 and abs(sum(d)) <= 1 and d >= (0,) * GROUPS)


def count_words(texts: DataFrame, held: int = 200_000) -> DataFrame:
    """How often each run of letters occurs in the column ``text``, as ``(word, n)``; counted in each task first."""

    def sent(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in chain.from_iterable(arrow_parts(batch.column(0)) for batch in batches):
            for text in pc.ascii_lower(part).to_pylist():
                counts.update(_LETTERS.findall(text))
            if len(counts) > held:
                yield sent(counts)
                counts.clear()
        yield sent(counts)

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_columns(codes: np.ndarray) -> np.ndarray:
    """The column that each code point is counted in."""
    return np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % (COLUMNS - 26))


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How many letters of each row fall into each column; single precision where its products stay exact."""
    n, length = codes.shape
    places = letter_columns(codes.astype(np.int64)) + COLUMNS * np.arange(n)[:, None]
    return np.bincount(places.ravel(), minlength=n * COLUMNS).reshape(n, COLUMNS).astype(np.float32 if length < 2048 else float)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit turns each row of ``a`` into that of ``b``, given as code points; ``b`` is as long or longer by one."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    ahead = np.cumprod(a == b[:, :-1], axis=1, dtype=bool).sum(axis=1)
    behind = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1, dtype=bool).sum(axis=1)
    return ahead + behind >= a.shape[1]


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``a`` and ``b``, words as code points, that one edit turns into each other."""
    if a.shape[1] > b.shape[1]:
        return near_pairs(b, a)[::-1]
    x, y = letter_counts(a), letter_counts(b)
    squared = (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * (x @ y.T)
    i, j = np.nonzero(squared <= 2)
    part = max(1, BLOCK_CHARACTERS // b.shape[1])
    right = [one_edit(a[i[at : at + part]], b[j[at : at + part]]) for at in range(0, len(i), part)]
    right = np.concatenate([np.zeros(0, bool), *right])
    return i[right], j[right]


def best_of(own: np.ndarray, other: np.ndarray, owners: np.ndarray, others: np.ndarray, ns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each row of ``owners`` among ``own``: the number of its partners ``other``, and the most frequent by ``ns``.

    The words are sorted, so places stand for their order.
    """
    if len(own):
        order = np.lexsort((other, -ns[other], own))
        own, other = own[order], other[order]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        text = lambda rows: pa.array([row.tobytes().decode("utf-32-le") for row in rows])
        yield pa.RecordBatch.from_arrays([
            text(owners[own[first]]), pa.array(np.diff(first, append=len(own))), text(others[other[first]]), pa.array(ns[other[first]]),
        ], ["word", "n_near", "best", "best_n"])


def _blocks(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(cell, part, words, ns)`` with the sorted words of each block in a row, and the number of ``parts`` of each ``cell``."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = []
            for word in batch["word"]:
                columns = letter_columns(np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.int64))
                cells.append(np.bincount(columns % GROUPS, minlength=GROUPS))
            yield batch.assign(cell=cells)

    dealt = cut_lineage(words.mapInPandas(deal, "word string, n long, cell array<int>"))
    n = F.greatest(F.count("*") / BLOCK_WORDS, F.sum(F.length("word")) / BLOCK_CHARACTERS)
    sizes = cut_lineage(dealt.groupBy("cell").agg(F.ceil(n).cast("int").alias("parts")))
    blocks = dealt.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    blocks = blocks.groupBy("cell", "part").agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("w"))
    return cut_lineage(blocks.select("cell", "part", F.array_join("w.word", "").alias("words"), F.col("w.n").alias("ns"))), sizes


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (``word``, ``n``) with a near word: ``n_near``, and the most frequent one as ``best``, ``best_n``."""
    blocks, sizes = _blocks(words)
    steps = F.array(*[F.array(*map(F.lit, step)) for step in STEPS])
    left = blocks.withColumn("step", F.explode(steps)).select(
        F.col("cell").alias("own_cell"), F.col("part").alias("own_part"), F.col("words").alias("own_words"), F.col("ns").alias("own_ns"),
        F.zip_with("cell", "step", lambda c, d: c + d).alias("cell"))
    left = left.join(sizes, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = left.join(blocks, ["cell", "part"]).where((F.col("cell") != F.col("own_cell")) | (F.col("part") >= F.col("own_part")))
    pairs = pairs.select((F.struct("cell", "part") == F.struct("own_cell", "own_part")).alias("same"), "own_words", "own_ns", "words", "ns")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):  # one pair of blocks at a time, so that few words are in memory
                same, own_text, own_ns, text, ns = (column[k] for column in batch.columns)
                own_ns, ns = own_ns.values.to_numpy(), ns.values.to_numpy()
                owners, others = (np.frombuffer(t.as_py().encode("utf-32-le"), "<u4").reshape(len(n), -1)
                                  for t, n in ((own_text, own_ns), (text, ns)))
                i, j = near_pairs(owners, others)
                yield from best_of(i, j, owners, others, ns)
                if not same.as_py():  # there, both directions are among the pairs already
                    yield from best_of(j, i, others, owners, own_ns)

    found = pairs.mapInArrow(compare, "word string, n_near long, best string, best_n long")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("b")).select(
        "word", "n_near", "b.best", (-F.col("b.less")).alias("best_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``forms`` (``word``, ``form``) leads. They may not go round in circles.

    Each round doubles the number of forms followed, so few are needed.
    """
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(texts: DataFrame, min_length: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """The words of the column ``text`` that have ``min_length`` letters and occur ``least`` times, with the form each is a variant of.

    Returns ``word``; ``form``, its most frequent near word if that occurs ``ratio`` times as often (2 or more), or else null;
    ``root``, the last form reached from the word, itself if it has none; ``n``, how often the word occurs; ``n_near``, the
    number of its near words; and ``form_n``.
    """
    words = cut_lineage(count_words(texts).where((F.length("word") >= min_length) & (F.col("n") >= least)))
    enough = F.col("best_n") >= ratio * F.col("n")
    found = cut_lineage(words.join(near_words(words), "word", "left").select(
        "word", F.when(enough, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best_n")).alias("form_n")))
    return found.join(roots(found.where(F.col("form").isNotNull())), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
