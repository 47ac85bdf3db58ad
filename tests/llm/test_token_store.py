"""Stores read back exactly what the tokenizer gives for whole texts."""

from __future__ import annotations

import os
import random
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from sociable.llm.texts import WordCodes
from sociable.llm.token_store import document_tokens, knows_plain_words, read_store, text_ids, tokenizer_json, write_store


def expected(rows):
    """(doc_id, n_tokens, crc) of each row from whole texts, in ascending order of the ids, null last."""
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, len(ids), crc32(np.array(ids, "<u4").tobytes())


def test_round_trip(spark, odd_dir, odd_documents):
    want = list(expected([(r.doc_id, r.text) for r in odd_documents.collect()]))
    found = sorted(document_tokens(spark, odd_dir).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [w[0] for w in want]
    ends = np.cumsum([r.n_tokens for r in found])
    assert [r.start for r in found] == [0, *ends[:-1]]
    for doc_id, own in groupby(zip(want, found), key=lambda x: x[0][0]):
        own = list(own)  # rows that share an id may come in any order
        assert sorted(w[1:] for w, _ in own) == sorted((r.n_tokens, r.ids_crc32) for _, r in own), doc_id


def test_single_documents_are_read_by_the_index(spark, odd_documents, tmp_path):
    write_store(odd_documents, f"{tmp_path}/store", tokenizer_json("word_bpe_49k.json"), end_id=2)
    whole = {r.doc_id: (r.start, bytes(r.ids)) for r in read_store(spark, f"{tmp_path}/store").collect()}
    found = read_store(spark, f"{tmp_path}/store", only=[17, 2**62 + 1, 12345]).collect()
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in found} == {i: whole[i] for i in (17, 2**62 + 1)}


def test_plain_words_get_the_ids_of_the_whole_tokenizer():
    tokenizer, rng = tokenizer_json("word_bpe_49k.json"), random.Random(3)
    assert knows_plain_words(tokenizer)
    signs = "aeinrstzAEàÀéßüÖíñÿ÷×ſKÅİ.,;!?$#%&<>|'`-_^~09\u0301\xad\x7f"
    words = ["".join(rng.choices(signs, weights=[9] * 10 + [1] * (len(signs) - 10), k=rng.randint(1, 14))) for _ in range(20_000)]
    words += [word.rstrip("|'09") + sign for word, sign in zip(words, "...,,,!?$$$" * 900)]
    model = Tokenizer.from_str(tokenizer)
    for word, ids in zip(words, text_ids(pd.Series(words), tokenizer)):
        assert np.frombuffer(ids, "<u4").tolist() == model.encode(word, add_special_tokens=False).ids, word


def test_no_rows(spark, empty_dir):
    assert document_tokens(spark, empty_dir).count() == 0


def test_words_beyond_the_limit_are_encoded_again():
    codes = WordCodes(lambda words: (w.upper() for w in words), limit=3)
    texts = [[b"a", b"b"], [b"c", b"d", b"a"], [b"a", b"e", b"e"], []]
    assert [codes.encode_all(text) for text in texts] == [b"".join(text).upper() for text in texts]
    assert len(codes.codes) <= 3
