"""Global ranks and running totals without a single-partition window.

A window without ``partitionBy`` moves every row into one task. Instead the
rows are range-partitioned on the sort key into a fixed number of partitions,
numbered inside each partition, and shifted by the row counts of the earlier
partitions. Only the small table of per-partition counts is broadcast; its
size is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sociable.session import cut_lineage

_LOCAL_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1, 2, ... following ``order``, which must be a total order.

    The range-partitioned, sorted rows are numbered with
    ``monotonically_increasing_id`` (partition index in the high bits, row
    position in the low bits) and checkpointed, so that the per-partition
    counts and the numbers come from the same materialised rows.
    """
    p = _partitions(df, partitions)
    numbered = (
        df.repartitionByRange(p, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered)
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = numbered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = numbered.join(F.broadcast(offsets), part == F.col("_part"))
    return joined.withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("bigint")).drop(
        "_pos", "_part", "_offset"
    )


def grouped_running_total(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    values: dict[str, str],
    partitions: int | None = None,
) -> DataFrame:
    """Adds inclusive running sums of ``values`` (output name -> input column) per ``group``.

    Rows are range-partitioned on ``group + order``, so a group that holds a
    large share of the rows is spread over several partitions. Sums run inside
    each (partition, group) slice and are shifted by the totals of the same
    group's earlier slices.
    """
    p = _partitions(df, partitions)
    keyed = (
        df.repartitionByRange(p, *[F.col(g) for g in group], *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    keyed = cut_lineage(keyed)
    inside = Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = keyed
    for out, src in values.items():
        local = local.withColumn(f"_local_{out}", F.sum(src).over(inside))
    totals = keyed.groupBy("_slice", *group).agg(*[F.sum(src).alias(f"_tot_{out}") for out, src in values.items()])
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", *group,
        *[F.coalesce(F.sum(f"_tot_{out}").over(earlier), F.lit(0)).alias(f"_off_{out}") for out in values],
    )
    joined = local.join(offsets, ["_slice", *group])
    for out in values:
        joined = joined.withColumn(out, F.col(f"_local_{out}") + F.col(f"_off_{out}"))
    drop = ["_slice"] + [f"_local_{o}" for o in values] + [f"_off_{o}" for o in values]
    return joined.drop(*drop)
