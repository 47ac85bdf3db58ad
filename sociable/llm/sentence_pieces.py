"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces and finds, in one pass over a text, every piece
that ends at each position, the longest first and the shorter ones over its
output links. Each of them may improve the best score up to that position, so
the best segmentation is known when the pass ends. Ids, scores and ties are
those of a SentencePiece model of the unigram type with the same pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from sentencepiece import SentencePieceProcessor

from sociable.llm.texts import WordCodes, in_parts, read_table

SPACE = "▁"
#: A run of spaces with the word after it; pieces don't reach from a word into the next space.
UNIT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0


class PieceCodec:
    """Encodes texts to piece ids and back, for the pieces, scores and normalisation of a model file."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.pieces = [self.model.id_to_piece(i) for i in ids]
        self.automaton = ahocorasick.Automaton()
        usual, self.of_byte = [], {}
        for i, piece in enumerate(self.pieces):
            if self.model.is_byte(i):
                self.of_byte[int(piece[1:-1], 16)] = i
            elif not (self.model.is_control(i) or self.model.is_unknown(i)):
                usual.append(i)
                self.automaton.add_word(piece, (len(piece), self.model.get_score(i), i))
        self.automaton.make_automaton()
        self.single = {self.pieces[i] for i in usual if len(self.pieces[i]) == 1}
        self.unknown_score = min((self.model.get_score(i) for i in usual), default=0.0) - UNKNOWN_PENALTY
        apart = bool(self.of_byte) or {SPACE, "\n"} <= self.single  # else unknown characters could join over units
        self.by_unit = apart and all(UNIT.fullmatch(self.pieces[i]) for i in usual)
        self.prefixed = self.model.normalize("a") == SPACE + "a"
        self.surfaces = [self._surface(i) for i in ids]
        self.units = WordCodes(lambda units: (np.array(self.segment(u), "<i4").tobytes() for u in units))

    def _surface(self, i: int) -> bytes:
        if self.model.is_byte(i):
            return bytes([int(self.pieces[i][1:-1], 16)])
        if self.model.is_control(i):
            return b""
        return (" ⁇ " if self.model.is_unknown(i) else self.pieces[i].replace(SPACE, " ")).encode("utf-8")

    def segment(self, text: str) -> list[int]:
        """The ids of the best-scoring pieces of a normalised text.

        A character that is no piece can stand for itself; it becomes its UTF-8 bytes' ids, or else, together with
        unknown neighbours, the unknown id.
        """
        best, back = np.full(len(text) + 1, -np.inf).tolist(), [(0, -1)] * (len(text) + 1)
        best[0] = 0.0
        found, waiting = self.automaton.iter(text), (-1, None)
        for end, character in enumerate(text):
            while waiting is not None and waiting[0] <= end:
                if waiting[0] == end:
                    length, score, piece = waiting[1]
                    if (score := best[end + 1 - length] + score) > best[end + 1]:
                        best[end + 1], back[end + 1] = score, (length, piece)
                waiting = next(found, None)
            if character not in self.single and (score := best[end] + self.unknown_score) > best[end + 1]:
                best[end + 1], back[end + 1] = score, (1, -1)
        ids, at = [], len(text)
        while at:
            length, piece = back[at]
            if piece >= 0:
                ids.append(piece)
            elif self.of_byte:
                ids += [self.of_byte[b] for b in reversed(text[at - 1].encode("utf-8"))]
            elif not ids or ids[-1] != self.model.unk_id():
                ids.append(self.model.unk_id())
            at -= length
        return ids[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for null."""
        normal = self.model.normalize(text) if text else ""
        if not self.by_unit:
            return np.array(self.segment(normal), "<i4")
        return np.frombuffer(self.units.encode_all(UNIT.findall(normal)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, as the model's normalisation left it."""
        text = b"".join(map(self.surfaces.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefixed and text.startswith(" ") else text


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(spark: SparkSession, model: bytes, text: Column) -> Column:
    """The struct ``(ids, lossless)`` of a text column: its piece ids, and whether they decode to the very same text.

    A null text counts as empty. Only what the model's normalisation changes is lost.
    """
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("ids array<int>, lossless boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(shared.value)
        for texts in chain.from_iterable(map(in_parts, batches)):
            ids = [own.encode(text) for text in texts]
            yield pd.DataFrame({"ids": ids, "lossless": [own.decode(i) == (t or "") for i, t in zip(ids, texts)]})

    return encode(text)


def piece_model(name: str, folder: str | None = None) -> bytes:
    """The model file ``name`` of ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``ids`` and ``lossless`` for every row of ``docs`` (``doc_id``, ``text``)."""
    found = docs.select("doc_id", encode_pieces(docs.sparkSession, model, F.col("text")).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_pieces"), "found.ids", "found.lossless")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encoded_documents(read_table(spark, data_dir, "documents"), piece_model("piece_bpe_32k.model"))
