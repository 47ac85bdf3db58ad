"""Ids against the SentencePiece library's own unigram encoder over the same pieces, and exact round trips."""

from __future__ import annotations

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from sociable.llm.sentence_pieces import PieceCodec, document_pieces, piece_model
from sociable.llm.texts import in_parts
from tests.llm.conftest import odd_texts, prose


def as_unigram(change=lambda model: None) -> bytes:
    """The shared model file as a model of the unigram type, which the library encodes by the best total score."""
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(piece_model("piece_bpe_32k.model"))
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    change(model)
    return model.SerializeToString()


def without_bytes(model) -> None:
    model.trainer_spec.byte_fallback = False
    for piece in model.pieces:
        if piece.type == piece.BYTE:
            piece.type = piece.UNUSED


def over_spaces(model) -> None:
    model.pieces[300].piece = "a▁b"


@pytest.mark.parametrize("change", [lambda model: None, without_bytes, over_spaces])
def test_ids_match_the_library(change):
    model = as_unigram(change)
    codec, library = PieceCodec(model), SentencePieceProcessor(model_proto=model)
    texts = [*odd_texts()[1:], "a b a b", "  two  spaces   ", "tabs\tand\nlines\n\n", *(prose(i, 80) for i in range(20))]
    for text in texts:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text), text[:80]
        assert codec.decode(ids) == library.decode(ids.tolist())


def test_documents_round_trip(spark, odd_dir, odd_documents, empty_dir):
    found = document_pieces(spark, odd_dir).collect()
    assert len(found) == odd_documents.count() and all(r.lossless and r.n_pieces == len(r.ids) for r in found)
    assert document_pieces(spark, empty_dir).count() == 0


def test_parts_hold_every_text_once():
    texts = pd.Series([None, "a" * 50, "b" * 5, None, "c" * 5, "", "d" * 200, "e"])
    parts = list(in_parts(texts, characters=20))
    assert pd.concat(parts).equals(texts) and len(parts) > 3 and not list(in_parts(texts.iloc[:0].astype(object)))
