"""Writers for job results: text lines, partitioned folders, GEXF and keyed tables.

No writer removes files: a target folder must not exist yet (Spark's default
save mode). A job's results live at one fixed path, where each run adds a
numbered folder (see :func:`replacing`); readers ask :func:`current_result` for
the newest complete one, so a run replaces the one before as soon as it ends,
and a run that fails replaces nothing. Keyed tables that must survive across runs are stored
as append-only batch folders (see :class:`KeyedLog`), as numbered
snapshots (see :class:`Snapshots`) or as change sets with periodic compaction
(see :class:`LatestRows`).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sociable.functions.columns import xml_escape


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """One text line per row of ``column``, in a new folder."""
    lines.select(F.col(column).cast("string").alias("value")).write.text(path)


def write_partitioned_lines(df: DataFrame, path: str, by: str, column: str = "line") -> None:
    """Text lines in one sub-folder per value of ``by``, in a new folder.

    Rows are range-partitioned on ``(by, line)`` first: each task writes few
    sub-folders, and a value holding many rows is still written by many tasks.
    """
    ranged = df.select(by, column).repartitionByRange(_partitions(df), by, column)
    ranged.write.partitionBy(by).text(path)


def write_edge_shards(shards: DataFrame, path: str) -> None:
    """Edges as 'src dst' lines in one sub-folder per shard, in a new folder."""
    ranged = shards.repartitionByRange(_partitions(shards), "shard", "src", "dst")
    ranged.select("shard", "src", "dst").write.partitionBy("shard").option(
        "sep", " ").csv(path)


def label_lines(labels: DataFrame, id_col: str = "id", value_col: str = "community") -> DataFrame:
    """``(line)`` rows '(id,value)'."""
    return labels.select(F.format_string("(%d,%d)", F.col(id_col), F.col(value_col)).alias("line"))


def gexf_rows(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(kind, source, target, label)`` rows of a graph file: nodes then edges."""
    n = nodes.select(F.lit("node").alias("kind"), F.col("id").alias("source"),
                     F.lit(None).cast("bigint").alias("target"), F.col("label").cast("string").alias("label"))
    e = edges.select(F.lit("edge").alias("kind"), F.col("src").alias("source"), F.col("dst").alias("target"),
                     F.col("label").cast("string").alias("label"))
    return n.unionByName(e)


GEXF_HEADER = [
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
    ' <graph mode="static" defaultedgetype="directed">',
    ' <nodes>',
]
GEXF_MIDDLE = [' </nodes>', ' <edges>']
GEXF_FOOTER = [' </edges>', ' </graph>', '</gexf>']


def write_gexf(rows: DataFrame, path: str) -> None:
    """A static directed GEXF 1.2 document whose parts, read in name order, form one file.

    Node and edge rows become XML lines; together with header, separator and
    footer lines they are range-partitioned on ``(section, source, target,
    position)`` and sorted within partitions, so the part files follow the
    document order and no task holds the whole graph.
    """
    spark = rows.sparkSession
    node = F.format_string(' <node id="%d" label="%s" />', F.col("source"), xml_escape(F.coalesce("label", F.lit(""))))
    edge = F.format_string(' <edge source="%d" target="%d" label="%s" />', F.col("source"), F.col("target"),
                           xml_escape(F.coalesce("label", F.lit(""))))
    body = rows.select(
        F.when(F.col("kind") == "node", F.lit(1)).otherwise(F.lit(3)).alias("section"),
        F.col("source").alias("k1"),
        F.coalesce(F.col("target"), F.lit(0)).alias("k2"),
        F.lit(0).cast("bigint").alias("k3"),
        F.when(F.col("kind") == "node", node).otherwise(edge).alias("value"),
    )
    fixed = []
    for section, lines in ((0, GEXF_HEADER), (2, GEXF_MIDDLE), (4, GEXF_FOOTER)):
        fixed += [(section, 0, 0, i, line) for i, line in enumerate(lines)]
    frame = spark.createDataFrame(fixed, "section int, k1 bigint, k2 bigint, k3 bigint, value string")
    doc = body.unionByName(frame)
    order = ["section", "k1", "k2", "k3"]
    doc = doc.repartitionByRange(_partitions(rows), *order).sortWithinPartitions(*order)
    doc.select("value").write.text(path)


def write_scores(labeled: DataFrame, path: str) -> None:
    """'label score' lines, in a new folder."""
    labeled.select(F.concat_ws(" ", F.col("label").cast("string"), F.col("score").cast("string")).alias("v")) \
        .write.text(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _numbered_children(spark: SparkSession, path: str, prefix: str, complete_only: bool = True) -> list[int]:
    """Numbers ``N`` of the ``<prefix>N`` sub-folders; by default only those whose write completed."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            done = not complete_only or fs.exists(status.getPath().suffix("/_SUCCESS"))
            if done:
                try:
                    out.append(int(name[len(prefix):]))
                except ValueError:
                    pass
    return sorted(out)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder below ``path`` for one run's results, which replace the earlier ones when the block ends without an error."""
    run = f"{path.rstrip('/')}/run={_next_number(spark, path, ('run=',))}"
    yield run
    fs, done = _hadoop_fs(spark, f"{run}/_SUCCESS")
    if not fs.exists(done):  # a run that writes several folders has none of its own yet
        fs.create(done).close()


def current_result(spark: SparkSession, path: str) -> str:
    """The folder with the results of the newest complete run at ``path``."""
    runs = _numbered_children(spark, path, "run=")
    if not runs:
        raise FileNotFoundError(f"no complete run at {path}")
    return f"{path.rstrip('/')}/run={runs[-1]}"


class Snapshots:
    """A table stored as numbered complete snapshots ``<path>/snapshot=N``; the highest is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest_number(self) -> int:
        nums = _numbered_children(self.spark, self.path, "snapshot=")
        return nums[-1] if nums else 0

    def read(self) -> DataFrame | None:
        n = self.latest_number()
        if n == 0:
            return None
        return self.spark.read.parquet(f"{self.path}/snapshot={n}")

    def commit(self, df: DataFrame) -> DataFrame:
        n = _next_number(self.spark, self.path, ("snapshot=",))
        target = f"{self.path}/snapshot={n}"
        df.write.parquet(target)
        return self.spark.read.parquet(target)


class LatestRows:
    """A table of the newest row of each key, written as change sets with periodic compaction.

    ``commit(changes)`` writes only the changed rows, as ``<path>/batch=n``;
    every ``compact_every``-th commit also writes the whole current table once
    as ``<path>/base=n+1``. A read takes the newest complete base and the change
    sets after it and keeps each key's row from the highest number. The write
    per commit is therefore the size of the change plus an amortised share of
    one full rewrite, not a full rewrite each time. Commits are numbered in
    order above every existing folder; a retried micro-batch writes the same
    rows again under a new number, which leaves every key's newest row as it was.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], compact_every: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.compact_every = max(1, compact_every)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The current rows; with ``before``, only bases numbered below it are used."""
        bases = [n for n in _numbered_children(self.spark, self.path, "base=") if before is None or n < before]
        base = bases[-1] if bases else None
        later = [n for n in _numbered_children(self.spark, self.path, "batch=") if base is None or n > base]
        if before is not None:
            later = [n for n in later if n <= before]
        parts = []
        if base is not None:
            parts.append(self.spark.read.parquet(f"{self.path}/base={base}").withColumn("_seq", F.lit(base)))
        for n in later:
            parts.append(self.spark.read.parquet(f"{self.path}/batch={n}").withColumn("_seq", F.lit(n)))
        if not parts:
            return None
        if len(parts) == 1 and base is not None:
            return parts[0].drop("_seq")
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        values = [c for c in rows.columns if c not in self.key and c != "_seq"]
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.col("_seq")).alias("_row"))
        return newest.select(*self.key, *[F.col(f"_row.{c}").alias(c) for c in values])

    def commit(self, changes: DataFrame) -> None:
        number = _next_number(self.spark, self.path, ("batch=", "base="))
        changes.write.parquet(f"{self.path}/batch={number}")
        if number % self.compact_every == 0:
            current = self.read(before=number + 1)
            current.write.parquet(f"{self.path}/base={number + 1}")


class KeyedLog:
    """An append-only table of rows unique on ``key``, stored as ``<path>/batch=N`` folders.

    ``append`` writes only rows whose key is not yet present, so replaying a
    batch adds nothing and the batch order does not matter.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.partition_by = list(partition_by or [])

    def batches(self) -> list[int]:
        return _numbered_children(self.spark, self.path, "batch=")

    def read(self) -> DataFrame | None:
        nums = self.batches()
        if not nums:
            return None
        try:
            # the common base makes "batch" a partition column, beside those that the rows are partitioned by
            paths = [f"{self.path}/batch={n}" for n in nums]
            return self.spark.read.option("basePath", self.path).parquet(*paths).drop("batch")
        except AnalysisException:
            return None

    def append(self, rows: DataFrame, scope: list[str] | None = None) -> int:
        """Adds the new keys of ``rows``; returns the number of rows written.

        ``scope`` names partition columns that every copy of a key shares
        (such as the event day); the lookup of stored keys is then limited
        to the partitions the batch touches.
        """
        fresh = rows.dropDuplicates(self.key)
        existing = self.read()
        if existing is not None:
            stored = existing
            if scope:
                stored = stored.join(rows.select(*scope).distinct(), scope, "left_semi")
            fresh = fresh.join(stored.select(*self.key), self.key, "left_anti")
        nums = self.batches()
        target = f"{self.path}/batch={_next_number(self.spark, self.path, ('batch=',))}"
        if self.partition_by:
            # each task writes a few partitions' files; a hot partition still spreads over tasks
            fresh = fresh.repartitionByRange(_partitions(fresh), *self.partition_by, *self.key)
        staged = fresh.persist()
        written = staged.count()
        if written or not nums:
            staged.write.partitionBy(*self.partition_by).parquet(target)
        staged.unpersist()
        return written


def _next_number(spark: SparkSession, path: str, prefixes: tuple[str, ...]) -> int:
    """One above every numbered sub-folder, complete or left over from a failed write."""
    taken = [n for prefix in prefixes for n in _numbered_children(spark, path, prefix, complete_only=False)]
    return max(taken, default=0) + 1
