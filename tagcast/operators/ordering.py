"""Global positions and running sums without a single-task window.

A window with no partition key sorts the whole table in one task.  Instead
the rows are range-partitioned on the order columns and sorted inside each
partition; each row's global position is its partition's offset (a prefix
sum over a table with one row per partition) plus its position inside the
partition.  The partitioned table is checkpointed first so that the ids
Spark assigns inside partitions are fixed before offsets are derived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagcast.session import checkpoint_root

_LOCAL_BITS = 33


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_mid")
    )
    return ranged.checkpoint(eager=True)


def with_positions(
    df: DataFrame,
    order: list[Column],
    value: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (0-based, in ``order``) and, given ``value``, ``running``.

    ``running`` is the sum of ``value`` over all rows up to and including
    this one.  Rows must be unique in ``order`` for positions to be stable.
    """
    base = df if value is None else df.withColumn("_value", value)
    ranged = _ranged(base, order, partitions)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        aggs.append(F.sum("_value").alias("_v"))
    per_part = ranged.groupBy("_part").agg(*aggs)
    prefix = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(prefix), F.lit(0)).alias("_n_before"),
        *([F.coalesce(F.sum("_v").over(prefix), F.lit(0)).alias("_v_before")] if value is not None else []),
    )
    # One row per partition: a size bounded by the partition count.
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(
        "position", F.col("_n_before") + F.col("_local")
    )
    if value is not None:
        inside = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn("running", F.col("_v_before") + F.sum("_value").over(inside)).drop("_value", "_v_before")
    return out.drop("_part", "_local", "_n_before")
