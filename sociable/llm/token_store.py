"""Token ids of documents in compressed shards with an offset index.

A store is a folder with two Parquet tables. ``dictionary`` has one row: a
zstandard dictionary, trained on the ids of a sample, and its hash. ``blocks``
has rows of about a megabyte. Each holds consecutive documents, every one
compressed by itself with the dictionary, and the index of where each ends, so
that a short document is read without its neighbours. The ids are little-endian
unsigned 32-bit integers. Documents are in ascending order of their id.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sociable.llm.texts import WordCodes, read_table
from sociable.session import run_dir

#: Compressed bytes after which a block is closed.
BLOCK_BYTES = 1 << 20
LEVEL = 3
BLOCKS = ("shard int, first_token long, n_tokens long, dictionary_hash long, doc_ids array<long>,"
          " lengths array<long>, ends array<long>, frames binary")


#: How a tokenizer cuts words if a run of letters is one piece and a run of other signs another.
LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Western letters, then ASCII signs other than ' and |, with which contractions and special tokens are written.
PLAIN_WORD = re.compile(r"([a-zà-öø-ÿ]*)([!-&(-/:-@\[-`{}~]*)")


def byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else the next free one from 256."""
    hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {byte: 256 + i for i, byte in enumerate(hidden)}


def knows_plain_words(tokenizer: str) -> bool:
    """Whether ``tokenizer`` (in JSON) lower-cases, cuts by ``LETTERS_APART`` and has a byte-level vocabulary."""
    parts = json.loads(tokenizer)
    changes = [x["type"] for x in (parts["normalizer"] or {}).get("normalizers", [])]
    cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (changes == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in cuts] == ["Split", "ByteLevel"]
            and cuts[0]["pattern"] == {"Regex": LETTERS_APART} and not cuts[1]["add_prefix_space"])


@lru_cache(maxsize=1)
def word_codes(tokenizer: str) -> WordCodes:
    """Ids by word, as bytes, for a tokenizer (in JSON) that drops white space and so encodes each word for itself.

    Most distinct words are plain. Where their pieces are known beforehand, they go straight to the vocabulary's
    merges, which takes half the time of the whole tokenizer.
    """
    whole, characters = Tokenizer.from_str(tokenizer), byte_characters()
    merges, direct = whole.model, knows_plain_words(tokenizer)

    def encode(words: list[bytes]) -> Iterator[bytes]:
        for word in words:
            text = word.decode("utf-8")
            plain = PLAIN_WORD.fullmatch(text.lower()) if direct else None
            if plain:
                pieces = [x.encode("utf-8").decode("latin-1").translate(characters) for x in plain.groups() if x]
                ids = [token.id for piece in pieces for token in merges.tokenize(piece)]
            else:
                ids = whole.encode(text, add_special_tokens=False).ids  # a batch would start threads
            yield np.array(ids, "<u4").tobytes()

    return WordCodes(encode, limit=1_000_000)


def text_ids(texts: pd.Series, tokenizer: str) -> Iterator[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
    words = word_codes(tokenizer)
    for text in texts:
        own = text.encode("utf-8").split() if text else []
        yield words.encode_all(own)


def train_dictionary(docs: DataFrame, tokenizer: str, documents: int = 2000, size: int = 1 << 16) -> bytes:
    """A zstandard dictionary from the ids of about ``documents`` documents; without enough of them it is empty.

    It only decides how well the ids compress, so of very long documents 4,096 ids are enough.
    """
    share = min(1.0, documents / max(1, docs.count()))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"ids": [ids[: 4 * 4096] for ids in text_ids(batch["text"], tokenizer)]})

    sample = docs.where(F.xxhash64("text") / float(2**64) + 0.5 <= share).select("text").distinct()
    ids = [bytes(x) for x in sample.mapInPandas(encode, "ids binary").toPandas()["ids"]]
    try:
        return zstandard.train_dictionary(size, sorted(ids)).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encodes ``docs`` (``doc_id``, ``text``) into a new store at ``path``; ``end_id`` follows each document.

    Null texts count as empty. Null ids come last; rows with equal ids are in the order of their texts' hashes.
    """
    dictionary = train_dictionary(docs, tokenizer)
    digest = crc32(dictionary)
    spark, end = docs.sparkSession, np.array([end_id], "<u4").tobytes()
    shared = spark.sparkContext.broadcast((dictionary, tokenizer))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dictionary, tokenizer = shared.value
        compressor = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        shard, before, size = 0, 0, 0
        doc_ids, lengths, frames = [], [], []

        def block() -> pd.DataFrame:
            return pd.DataFrame({
                "shard": [shard], "first_token": [before], "n_tokens": [sum(lengths)], "dictionary_hash": [digest],
                "doc_ids": [doc_ids], "lengths": [lengths], "ends": [np.cumsum([len(f) for f in frames])],
                "frames": [b"".join(frames)]})

        for batch in batches:
            shard = int(batch["shard"].iloc[0])
            for doc_id, ids in zip(batch["doc_id"], text_ids(batch["text"], tokenizer)):
                frame = compressor.compress(ids + end)
                if doc_id is not None:  # documents without an id come last, and the index has none for them
                    doc_ids.append(int(doc_id))
                lengths.append(len(ids) // 4 + 1)
                frames.append(frame)
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield block()
                    before, size = before + sum(lengths), 0
                    doc_ids, lengths, frames = [], [], []
        if frames:
            yield block()

    order = [F.col("doc_id").asc_nulls_last(), F.col("tie")]
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    # As text, since pandas would turn ids beside nulls into floating-point numbers.
    blocks = ordered.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.spark_partition_id().alias("shard")).mapInPandas(pack, BLOCKS)
    blocks.write.parquet(f"{path}/blocks")
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash long, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")


def read_store(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """The documents of a store as ``(doc_id, start, n_tokens, ids)``; ``ids`` are bytes, ``start`` counts the ids before.

    With ``only``, just the documents with these ids are decompressed.
    """
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    wanted = None if only is None else set(only)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(dictionary)))
        for batch in batches:
            for block in batch.itertuples():
                if block.dictionary_hash != digest:
                    raise ValueError(f"a block was written with another dictionary: {block.dictionary_hash}, not {digest}")
                starts = block.start + np.cumsum(block.lengths) - block.lengths
                froms = np.r_[0, block.ends[:-1]].astype(int)
                doc_ids = [*map(int, block.doc_ids), *[None] * (len(starts) - len(block.doc_ids))]
                chosen = [i for i, x in enumerate(doc_ids) if wanted is None or x in wanted]
                yield pd.DataFrame({
                    "doc_id": pd.Series([doc_ids[i] for i in chosen], dtype="Int64"), "start": starts[chosen],
                    "n_tokens": np.asarray(block.lengths)[chosen],
                    "ids": [reader.decompress(block.frames[froms[i] : block.ends[i]]) for i in chosen]})

    blocks = spark.read.parquet(f"{path}/blocks")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("all")).select(
        "shard", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    if only is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.lit(only)))
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("before") + F.col("first_token"))
    return placed.select("start", "dictionary_hash", "doc_ids", "lengths", "ends", "frames").mapInPandas(
        unpack, "doc_id long, start long, n_tokens long, ids binary")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` of ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in the stored corpus, how many they are, and their checksum, as read back."""
    path = run_dir(spark, "document_tokens", data_dir)
    write_store(read_table(spark, data_dir, "documents"), path, tokenizer_json("word_bpe_49k.json"), end_id=2)
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
