"""Reading the social-network tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("members", "friend_lines", "trust_events", "circles", "circle_members")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def streamed_table(data_dir: str, name: str) -> str:
    """The path of table ``name`` for a streaming read.

    A stream takes no single file as its source; the pattern stands for the one file or for the folder of part files.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
