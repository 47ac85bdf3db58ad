"""Documents made up for the tests of the text operators, with all kinds of odd rows."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ba", "ne", "ti", "ro", "lu", "sha", "mi", "ko", "re", "da"]


def prose(seed: int, n_words: int, vocabulary: int = 300) -> str:
    """Lines of sentences from a seeded random vocabulary."""
    rng = random.Random(seed)
    words = ["".join(random.Random(i).choices(SYLLABLES, k=1 + i % 4)) + "x" * (i % 3 == 0) for i in range(vocabulary)]
    picked = [words[int(vocabulary * rng.random() ** 2)] for _ in range(n_words)]
    return "\n".join(" ".join(picked[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, other scripts, control characters, one very long word and one very long text."""
    return [None, "", " \t\n\x0b ", "a", "Ä é ß", "日本語 テキスト", "x\x1cy\x1fz", "é İ ΑΣ ΣΑ", "#*$ %&| <>",
            "<|endoftext|> don't we'll", "w" * 30_000, prose(99, 20_000), "one\r\ntwo\r\n\r\none\r", "🙂🙂 👩‍👩‍👧 ok"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with repeated rows, null ids and columns whose names the operators use themselves."""
    texts = odd_texts() + [prose(i, 20 + 13 * i) for i in range(40)]
    rows = [(i, text, ["en", "de", None][i % 3], ["s1", "s2", None][i % 3], i, 0.5, "n") for i, text in enumerate(texts)]
    rows += [rows[20], rows[20], (None, prose(7, 60), None, None, 0, 0.5, "n"), (None, None, None, None, 0, None, None),
             (2**62 + 1, prose(8, 50), "en", "s1", 1, 0.5, "n")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id long, score double, row string")


@pytest.fixture(scope="session")
def odd_dir(spark, odd_documents, tmp_path_factory):
    """A folder with those documents as the table ``documents``, and labels with nulls and repeats."""
    path = str(tmp_path_factory.mktemp("odd"))
    odd_documents.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(54)] + [(3, 1, 1), (3, 1, 1), (None, 1, 1), (4, None, None), (900, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="session")
def empty_dir(spark, odd_dir, tmp_path_factory):
    """The same tables without rows."""
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path
