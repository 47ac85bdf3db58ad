"""Session helpers: shared folders for lineage cuts and job outputs.

On a cluster both folders must live on shared storage. The checkpoint folder is
read from ``spark.checkpoint.dir``; only a local-mode session without that
setting gets a fresh folder of its own, so that tests run out of the box.
Job outputs go to ``spark.sociable.output.dir`` when it is set, otherwise to an
``outputs`` folder beside the checkpoints. Nothing already there is replaced:
batch results go to a new folder per run, and persistent tables only add
new numbered folders.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.sociable.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, configured on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sociable-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder for the written results of job ``name``.

    With ``source`` (the input folder) the results of different inputs go to
    different sub-folders, so that persistent tables and stream progress of
    one input are never merged with another's.
    """
    root = _conf(spark, OUTPUT_DIR_CONF)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/outputs"
    path = f"{root.rstrip('/')}/{name}"
    if source is not None:
        path += "/input-" + hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return path


def run_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A new folder, below :func:`output_dir`, for the results of one run of job ``name``.

    Named by the UTC start time and a random suffix, so a rerun never writes
    over an earlier run's results.
    """
    stamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    return f"{output_dir(spark, name, source)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame, measured: bool = False) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used between the rounds of iterative operators so that plans stay small and
    a lost executor only recomputes work since the last cut. The planner goes on
    with its estimate of the size of ``df``. Joined round after round, estimates
    multiply into numbers so long that planning takes minutes; loops with such
    joins ask for the ``measured`` size instead.
    """
    checkpoint_dir(df.sparkSession)
    if not measured:
        return df.checkpoint(eager=True)
    held = df.persist()
    held.count()
    cut = held.select("*").checkpoint(eager=True)
    held.unpersist()
    return cut
