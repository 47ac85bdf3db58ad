"""From raw documents to token ids of a clean, mixed training corpus.

Each stage takes the session, the documents that its predecessor kept and the
folder with the tables, and returns documents again; the last returns ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociable.llm.language_id import UNKNOWN, language_of, learn_filters
from sociable.llm.mixing import mix, rotating_weights
from sociable.llm.sentence_pieces import encoded_documents, piece_model
from sociable.llm.simhash import keep_one
from sociable.llm.texts import read_table
from sociable.llm.toxicity import learn_toxicity, toxicity_of
from sociable.session import run_dir

#: Documents that score at least this are toxic.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model of the labelled ones doesn't find toxic."""
    machine = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_of(spark, machine, F.col("text")) < TOXIC)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus names; those without letters or known n-grams go."""
    filters = learn_filters(docs)
    found = language_of(spark, filters, F.col("text"))
    return docs.where((found["language"] != UNKNOWN) & (found["score"] > 0))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one(docs, shingle=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated and cut so that the sources come near their target weights."""
    return mix(docs, rotating_weights(docs), max_epochs=3.0)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encoded_documents(docs, piece_model("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written to a new folder and read again by the next."""
    docs, path = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline", sf_dir)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/stage-{k}")
        docs = spark.read.parquet(f"{path}/stage-{k}")
    return docs
