"""Reading delimited text edge lists and vertex lists into DataFrames.

Lines are split on a separator (space, tab, comma or a regular expression);
fields after the ones used are ignored. Malformed lines raise an error by
default, as a strict reader should, or are dropped with ``on_error='drop'``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sociable.functions.columns import trim_blanks


def _fields(spark: SparkSession, path: str, sep: str, comment: str | None) -> DataFrame:
    lines = spark.read.text(path).select(trim_blanks("value").alias("value"))
    lines = lines.where(F.col("value") != F.lit(""))
    if comment:
        lines = lines.where(~F.col("value").startswith(comment))
    pattern = sep if len(sep) > 1 else re.escape(sep)
    return lines.select("value", F.split("value", pattern).alias("f"))


def _typed(raw, type_name: str, on_error: str):
    if on_error == "raise":
        return raw.cast(type_name)
    return raw.try_cast(type_name)


def read_edges(spark: SparkSession, path: str, sep: str = " ", attr_type: str | None = None,
               comment: str | None = None, on_error: str = "raise") -> DataFrame:
    """Edges ``(src, dst[, attr])`` from text lines.

    ``attr_type`` names the type of the third field; without it every edge
    gets the attribute 1. ``comment`` skips lines starting with that text.
    """
    f = _fields(spark, path, sep, comment)
    cols = [_typed(F.get("f", 0), "bigint", on_error).alias("src"),
            _typed(F.get("f", 1), "bigint", on_error).alias("dst")]
    if attr_type:
        cols.append(_typed(F.get("f", 2), attr_type, on_error).alias("attr"))
    else:
        cols.append(F.lit(1).alias("attr"))
    edges = f.select(*cols)
    if on_error == "drop":
        edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    else:
        edges = edges.withColumn("src", F.coalesce("src", F.raise_error(F.lit("malformed edge line"))))
        edges = edges.withColumn("dst", F.coalesce("dst", F.raise_error(F.lit("malformed edge line"))))
    return edges


def read_vertices(spark: SparkSession, path: str, schema: StructType | str, sep: str = " ",
                  comment: str | None = None, on_error: str = "raise") -> DataFrame:
    """Vertices from text lines: the fields in order, typed by ``schema`` (first field ``id``)."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    f = _fields(spark, path, sep, comment)
    cols = [_typed(F.get("f", i), field.dataType.simpleString(), on_error).alias(field.name)
            for i, field in enumerate(schema.fields)]
    vertices = f.select(*cols)
    key = schema.fields[0].name
    if on_error == "drop":
        return vertices.where(F.col(key).isNotNull())
    return vertices.withColumn(key, F.coalesce(key, F.raise_error(F.lit("malformed vertex line"))))
