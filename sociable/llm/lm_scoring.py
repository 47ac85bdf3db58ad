"""Log-probabilities of texts under a log-bilinear language model.

The model predicts each word from the two before it: the vectors of the context
words, each turned by a matrix of its place, add up to a predicted vector, whose
product with a word's own vector is that word's score. It is trained by
noise-contrastive estimation on every training text: each task improves the
shared parameters on its own texts, and the results are averaged by weight.

The most frequent words have vectors of their own. All others share vectors in
bins, by their hash, so that every word takes part, but the size of the model
doesn't depend on that of the corpus. Within a bin a word counts as its smoothed
frequency, for which all words are counted; so the probabilities of all words
that can occur, unseen ones together, add up to one.

The most frequent words are predicted in one step, the others in two: first a
branch, then a word among those of the branch. Both steps add up to one over
about as many outcomes as the square root of the number of words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sociable.llm.texts import in_fold, in_parts, lower_words, read_table
from sociable.session import cut_lineage

#: Ends a text and counts as a token; it can't be a word, since words hold no line feed.
END = b"\n"


def encode(texts: Iterable[str | None], places: dict[bytes, int]) -> tuple[list[list[bytes]], np.ndarray]:
    """The tokens of each text, and the places of all tokens in a row: -1 for those that ``places`` lacks."""
    tokens = [[*lower_words(text), END] for text in texts]
    flat = map(places.get, chain.from_iterable(tokens), repeat(-1))
    return tokens, np.fromiter(flat, np.int64, sum(map(len, tokens)))


def in_bins(tokens: list[list[bytes]], places: np.ndarray, own: int, bins: int) -> np.ndarray:
    """The model's word for each token: its place if that is below ``own``, or else one of the ``bins`` after those."""
    words, rare = places.copy(), np.flatnonzero((places < 0) | (places >= own))
    if len(rare):
        flat = list(chain.from_iterable(tokens))
        words[rare] = [own + crc32(flat[i]) % bins for i in rare.tolist()]
    return words


def _log_totals(scores: np.ndarray) -> np.ndarray:
    """The log of the summed exponentials of each row; ``scores``, which are near log-probabilities, are used up."""
    np.clip(scores, -80, 80, out=scores)
    return np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], scores.dtype))


@dataclass
class LogBilinear:
    """Parameters over words, of which the first ``single`` are predicted in one step and the others by their branches.

    ``rows`` holds all that training changes, in rows of ``rank + 2`` numbers: the words' vectors as contexts, and one
    for the start of a text, each with a level for either step; the matrices of the two places; the vectors of the first
    step's outcomes and of the second's as targets, each with its own score. Levels let training treat the scores as
    log-probabilities; normalising takes them out again.
    """

    rows: np.ndarray
    noise: np.ndarray
    single: int

    def __post_init__(self):
        n, rank = len(self.noise), self.rows.shape[1] - 2
        self.branches = self.branches_for(n, self.single)
        self.context = self.rows[: n + 1, :rank]
        self.turns = self.rows[n + 1 : n + 1 + 2 * rank, :rank].reshape(2, rank, rank)
        #: Where the targets of each step begin.
        self.begin = (n + 1 + 2 * rank, n + 1 + 2 * rank + self.single + self.branches)
        self.first, self.second = self.rows[self.begin[0] : self.begin[1]], self.rows[self.begin[1] :]

    @staticmethod
    def branches_for(words: int, single: int) -> int:
        return int(np.ceil(np.sqrt(words - single)))

    @classmethod
    def start(cls, counts: np.ndarray, rank: int = 16, seed: int = 11, single: int = 250) -> LogBilinear:
        """A model that knows the words' frequencies and no contexts yet."""
        n, single = len(counts), min(single, len(counts))
        noise = (counts + 1.0) / (counts + 1.0).sum()
        rows = np.zeros((2 * n + 1 + 2 * rank + cls.branches_for(n, single), rank + 2), np.float32)
        rows[: n + 1, :rank] = np.random.default_rng(seed).normal(0, 0.5, (n + 1, rank))
        rows[n + 1 : n + 1 + 2 * rank, :rank] = np.concatenate([np.eye(rank), np.eye(rank) / 2])
        model = cls(rows, noise, single)
        for targets, share in zip((model.first, model.second), model.shares()):
            targets[:, rank] = np.log(share)
        return model

    def outcomes(self, words: np.ndarray) -> np.ndarray:
        """What the first step predicts for each word: itself or its branch."""
        return np.where(words < self.single, words, self.single + (words - self.single) % max(self.branches, 1))

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """How frequent the outcomes of the first step are, and those of the second among themselves."""
        first = np.bincount(self.outcomes(np.arange(len(self.noise))), self.noise)
        second = self.noise[self.single :]
        return first, second / second.sum()

    def contexts(self, words: np.ndarray, ends: int) -> tuple[np.ndarray, np.ndarray]:
        """The words one and two places before each token; ``ends`` is the word that ends a text."""
        start = len(self.noise)
        one = np.r_[start, words[:-1]]
        one[one == ends] = start
        two = np.r_[start, one[:-1]]
        two[one == start] = start
        return one, two

    def train(self, words: np.ndarray, ends: int, rng: np.random.Generator, step: np.ndarray,
              rate: float = 0.1, batch: int = 1024, samples: int = 16) -> None:
        """One pass of noise-contrastive estimation over the tokens of whole texts.

        A word that follows the same two words several times is looked at once, with that weight. The tokens of a batch
        share their noise, so that all scores are matrix products. ``step`` holds the squared slopes so far, by which
        the rates fall (Adagrad); only the rows that a batch touches change.
        """
        n, rank = len(self.noise), self.context.shape[1]
        one, two = self.contexts(words, ends)
        pairs, pair = np.unique(one * (n + 1) + two, return_inverse=True)
        runs, times = np.unique(pair * n + words, return_counts=True)
        one, two = np.divmod(pairs[runs // n], n + 1)
        words, times = runs % n, times.astype(np.float32)
        shares = self.shares()
        sums = [np.cumsum(share) for share in shares]
        logs = [np.log(samples * share).astype(np.float32) for share in shares]
        turned = np.arange(n + 1, n + 1 + 2 * rank)
        order = rng.permutation(len(words))
        for begin in range(0, len(order), batch):
            at = order[begin : begin + batch]
            c1, c2 = one[at], two[at]
            seen1, seen2 = self.rows.take(c1, axis=0), self.rows.take(c2, axis=0)
            r1, r2, levels = seen1[:, :rank], seen2[:, :rank], seen1[:, rank:] + seen2[:, rank:]
            predicted = r1 @ self.turns[0] + r2 @ self.turns[1]
            slope, lift = np.zeros_like(predicted), np.zeros((len(at), 2), np.float32)
            rows, slopes = [c1, c2, turned], []
            later = np.flatnonzero(words[at] >= self.single)
            for k, (own, outcomes, targets) in enumerate((
                    (slice(None), self.outcomes(words[at]), self.first), (later, words[at][later] - self.single, self.second))):
                if not len(outcomes):
                    continue
                noise = np.minimum(np.searchsorted(sums[k], rng.random(samples)), len(targets) - 1)
                context, weight, level = predicted[own], times[at][own], levels[own, k]
                target, others = targets.take(outcomes, axis=0), targets.take(noise, axis=0)
                true = np.einsum("bk,bk->b", context, target[:, :rank]) + target[:, rank] - logs[k][outcomes] + level
                false = context @ others[:, :rank].T + (others[:, rank] - logs[k][noise]) + level[:, None]
                up = weight / (1 + np.exp(np.clip(true, -30, 30)))
                down = -weight[:, None] / (1 + np.exp(-np.clip(false, -30, 30)))
                slope[own] += up[:, None] * target[:, :rank] + down @ others[:, :rank]
                lift[own, k] = up + down.sum(axis=1)
                rows += [self.begin[k] + outcomes, self.begin[k] + noise]
                slopes += [np.column_stack([up[:, None] * context, up, np.zeros_like(up)]),
                           np.column_stack([down.T @ context, down.sum(axis=0), np.zeros(samples, np.float32)])]
            turns = np.zeros((2 * rank, rank + 2), np.float32)
            turns[:, :rank] = np.concatenate([r1.T @ slope, r2.T @ slope])
            slopes = np.concatenate([*(np.column_stack([slope @ turn.T, lift]) for turn in self.turns), turns, *slopes])
            rows = np.concatenate(rows)
            by_row = np.argsort(rows)
            rows = rows[by_row]
            edges = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            rows, slopes = rows[edges], np.add.reduceat(slopes.take(by_row, axis=0), edges)
            slopes /= times[at].sum()
            squares = step.take(rows, axis=0)
            squares += slopes * slopes
            step[rows] = squares
            slopes *= rate
            slopes /= np.sqrt(squares, out=squares)
            self.rows[rows] += slopes

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What each context adds to the predicted vector, one and two places before the word.

        The vector ends with a 1, so that its product with a target and the target's own score is the whole score.
        """
        last = np.zeros((len(self.context), 1), np.float32)
        return np.hstack([self.context @ self.turns[0], last + 1]), np.hstack([self.context @ self.turns[1], last])

    def log_probabilities(self, words: np.ndarray, ends: int, tables: tuple[np.ndarray, np.ndarray],
                          batch: int = 256) -> np.ndarray:
        """The natural log of each token's probability after its context, normalised over all words.

        The totals of the first step are computed once for each distinct context, in batches.
        """
        n, rank = len(self.noise), self.context.shape[1]
        one, two = self.contexts(words, ends)
        pairs, pair = np.unique(one * (n + 1) + two, return_inverse=True)
        one, two = np.divmod(pairs, n + 1)
        predicted = tables[0].take(one, axis=0) + tables[1].take(two, axis=0)
        targets, second = np.ascontiguousarray(self.first[:, : rank + 1].T), self.second[:, : rank + 1]
        totals = np.zeros(len(pairs))
        for at in range(0, len(pairs), batch):
            totals[at : at + batch] = _log_totals(predicted[at : at + batch] @ targets)
        outcomes = self.outcomes(words)
        found = np.einsum("bk,bk->b", predicted.take(pair, axis=0), self.first.take(outcomes, axis=0)[:, : rank + 1]) - totals[pair]
        later = np.flatnonzero(outcomes >= self.single)
        later = later[np.argsort(outcomes[later], kind="stable")]
        edges = np.flatnonzero(np.diff(outcomes[later], prepend=-1))
        for a, b in zip(edges, [*edges[1:], len(later)]):
            at, branch = later[a:b], outcomes[later[a]] - self.single
            members = np.ascontiguousarray(second[branch :: self.branches].T)
            for part in np.split(at, range(4 * batch, len(at), 4 * batch)):
                scores = predicted.take(pair[part], axis=0) @ members
                reached = scores[np.arange(len(part)), (words[part] - self.single) // self.branches]
                found[part] += reached - _log_totals(scores)
        return found


def count_words(docs: DataFrame, held: int = 500_000) -> DataFrame:
    """How often each token occurs in ``text``, as ``(word, n)`` with the word as UTF-8; counted in each task first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(lower_words(text))
            counts[END] += len(batch)
            if len(counts) > held:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _averaged(docs: DataFrame, model: LogBilinear, places: dict[bytes, int], passes: int) -> LogBilinear:
    """The mean of the models that the tasks reach from ``model`` on their own texts, by their numbers of tokens.

    Each part of a task's texts is gone over ``passes`` times. A row of parameters is the mean over the tasks that changed it.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, places))
    columns = [f"p{k}" for k in range(model.rows.shape[1])]

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, known = shared.value
        own = LogBilinear(start.rows.copy(), start.noise, start.single)
        rng, step, tokens = np.random.default_rng(5), np.full_like(own.rows, 1e-6), 0
        for batch in batches:
            for texts in in_parts(batch["text"]):
                words = in_bins(*encode(texts, known), len(known), len(start.noise) - len(known))
                for _ in range(passes):
                    own.train(words, known[END], rng, step)
                tokens += len(words)
        changed = np.flatnonzero((own.rows != start.rows).any(axis=1))
        for at in range(0, len(changed), 50_000):
            rows = changed[at : at + 50_000]
            yield pd.DataFrame(own.rows[rows], columns=columns).assign(row=rows, tokens=tokens)

    schema = ", ".join([*(f"{c} float" for c in columns), "row long", "tokens long"])
    sums = docs.select("text").mapInPandas(train, schema).groupBy("row").agg(
        *[(F.sum(F.col(c) * F.col("tokens")) / F.sum("tokens")).cast("float").alias(c) for c in columns])
    found, rows = sums.toPandas(), model.rows.copy()
    rows[found["row"].to_numpy(np.int64)] = found[columns].to_numpy(np.float32)
    return LogBilinear(rows, model.noise, model.single)


def score_texts(docs: DataFrame, training: str, classes: int = 100, rank: int = 16, rounds: int = 1,
                passes: int = 1, common: int = 1_000_000, words: int = 4096, bins: int = 12288) -> DataFrame:
    """Scores ``text`` of every row of ``docs`` with a model of the rows where the boolean column ``training`` holds.

    Returns the other columns of ``docs`` with ``n_tokens`` (the end of the text counts as one), ``n_known`` (tokens
    that occur in training texts), ``train_tokens``, ``base_score`` (log10 under smoothed word frequencies) and
    ``score`` (log10 under the model, whose vectors have ``rank`` numbers). Null counts as an empty text. Without
    training texts all words are unseen.

    The model knows the ``words`` most frequent words of the training texts and has ``bins`` for the others; it predicts the
    ``classes`` most frequent words in one step. Words that make up at least one in ``common`` training tokens go to every
    task, so there are ``common`` of them at most; the counts of the others are joined. Long texts are trained on and
    scored a few at a time.
    """
    spark = docs.sparkSession
    taught = docs.where(F.col(training)).select("text")
    counts = cut_lineage(count_words(taught))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = (F.col("n") * common >= total) | (F.col("word") == F.lit(END))
    top = counts.where(frequent).toPandas().sort_values(["n", "word"], ascending=[False, True])
    if END not in set(top["word"]):
        top = pd.concat([top, pd.DataFrame({"word": [END], "n": [0]})])
    # The end of a text is always predicted by itself, like the most frequent words.
    top = pd.concat([top[top["word"] == END], top[top["word"] != END]])
    places = {bytes(word): i for i, word in enumerate(top["word"])}
    known, own = top["n"].to_numpy(np.int64), min(words, len(top))
    binned = counts.groupBy((F.crc32("word") % bins).alias("bin")).agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).toPandas()
    in_bin = np.zeros((2, bins), np.int64)
    in_bin[:, binned["bin"].to_numpy(np.int64)] = binned[["tokens", "words"]].to_numpy(np.int64).T
    for word, n in zip(top["word"][:own], known[:own].tolist()):  # these have vectors of their own
        in_bin[:, crc32(word) % bins] -= (n, int(n > 0))
    model = LogBilinear.start(np.r_[known[:own], in_bin[0]].astype(float), rank, single=min(classes, own))
    predicted = {word: i for word, i in places.items() if i < own}
    for _ in range(rounds):
        model = _averaged(taught, model, predicted, passes)
    # Within a bin, all unseen words together count as one more.
    totals = np.r_[np.zeros(own), np.log10(in_bin.sum(axis=0) + 1.0)]
    shared = spark.sparkContext.broadcast((model, model.tables(), places, np.log10(known + 1.0), known > 0, totals))

    @pandas_udf("n_tokens long, n_known long, logs double, score double, words array<binary>, times array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, tables, places, logs, seen, totals = shared.value
        logs, seen = np.r_[logs, 0.0], np.r_[seen, False]  # the last is for words not in places
        for texts in chain.from_iterable(map(in_parts, batches)):
            tokens, at = encode(texts, places)
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
            first = np.cumsum(sizes) - sizes
            words = in_bins(tokens, at, own, bins)
            scores = model.log_probabilities(words, places[END], tables) / np.log(10)
            scores += np.where(words >= own, logs[at] - totals[words], 0)
            rare = [Counter(t for t, i in zip(words, at[a : a + n]) if i < 0) for words, a, n in zip(tokens, first, sizes)]
            add = lambda values: np.add.reduceat(values, first) if len(first) else values
            yield pd.DataFrame({
                "n_tokens": sizes, "n_known": add(seen[at].astype(np.int64)), "logs": add(logs[at]), "score": add(scores),
                "words": [list(c) for c in rare], "times": [list(c.values()) for c in rare]})

    others = F.struct(*[c for c in docs.columns if c not in ("text", training)]).alias("doc")
    scored = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), others, score("text").alias("s")))
    rare = scored.select("row", F.explode(F.arrays_zip("s.words", "s.times")).alias("w")).select("row", "w.words", "w.times")
    found = (rare.join(counts.where(~frequent), F.col("words") == F.col("word")).groupBy("row")
             .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")))
    logs = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc.*", "s.n_tokens", (F.col("s.n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("s.logs") + logs - F.col("s.n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("s.score") + logs).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", in_fold("doc_id", 7, 2)).withColumn("training", ~F.col("held_out"))
    return score_texts(docs, "training").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
