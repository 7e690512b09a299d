"""Even shards from a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) of a ring of fixed cells.  A
document belongs to the first shard clockwise from its own cell; if that one
is full, it goes on to the next.  Documents are only counted by cell, so the
ring is filled from a table whose size does not depend on the data, and each
document then finds its shard from its cell and its place in it.
"""

from __future__ import annotations

import math

import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagcast.session import checkpoint_root, table_path

SHARDS = 8
VIRTUAL_NODES = 128
#: Cells of the ring: the most rows of the tables that describe it.
CELLS = 1 << 16


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, list[int]]]:
    """Arcs of the ring: first cell, last cell, and the shards in the order met clockwise from there."""
    points = sorted((xxhash.xxh64_intdigest(f"{s}/{v}") % CELLS, s) for s in range(shards) for v in range(virtual_nodes))
    arcs, after = [], [s for _, s in points] * 2
    begin = 0
    for i, (cell, _) in enumerate(points):
        if cell >= begin:
            arcs.append((begin, cell, list(dict.fromkeys(after[i : i + len(points)]))))
            begin = cell + 1
    if begin < CELLS:
        arcs.append((begin, CELLS - 1, list(dict.fromkeys(after[: len(points)]))))
    return arcs


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    load: float = 1.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Give every row of ``docs`` (``doc_id``, ``text``) a shard and a slot in it.

    No shard takes more than ``load`` times its even share of the rows, so at
    1.0 their counts differ by one at most; a higher value moves fewer rows
    when rows or shards are added.  Returns ``doc_id``, ``size`` (UTF-8 bytes
    of the text plus 1), ``text_crc32``, ``shard`` and ``slot``, which counts
    from 0 without gaps.  A null text has no bytes.  Rows with a null or
    repeated ``doc_id`` are spread by their text.  An empty table gives an
    empty one.
    """
    if shards < 1 or load < 1:
        raise ValueError("at least one shard and a load of 1 are needed")
    spark = docs.sparkSession
    checkpoint_root(spark)
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32")
    ).withColumn("hash", F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_crc32"))))
    in_cell = Window.partitionBy("cell").orderBy("hash", "doc_id", "text_crc32", "size")
    ranked = (
        rows.withColumn("cell", F.pmod("hash", F.lit(CELLS)).cast("int"))
        .withColumn("rank", F.row_number().over(in_cell).cast("long") - 1)
        .checkpoint()
    )
    counts = ranked.groupBy("cell").agg(F.count("*").alias("waiting"))
    pieces = _fill(spark, counts, shards, load, virtual_nodes)
    placed = ranked.join(pieces, "cell").withColumn(
        "piece",
        F.filter("pieces", lambda p: (p["first"] <= F.col("rank")) & (F.col("rank") < p["first"] + p["taken"]))[0],
    )
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.col("piece.shard").alias("shard"),
        (F.col("piece.slot") + F.col("rank") - F.col("piece.first")).alias("slot"),
    )


def _fill(spark: SparkSession, counts: DataFrame, shards: int, load: float, virtual_nodes: int) -> DataFrame:
    """For each cell the runs of its documents that a shard takes, found hop by hop around the ring."""
    arcs = spark.createDataFrame(ring(shards, virtual_nodes), "first int, last int, route array<int>")
    cells = arcs.select(F.explode(F.sequence("first", "last")).alias("cell"), "route")
    waiting = cells.join(counts, "cell").withColumn("first", F.lit(0).cast("long")).checkpoint()
    total = waiting.agg(F.coalesce(F.sum("waiting"), F.lit(0))).first()[0]
    free = [total // shards + (s < total % shards) if load == 1 else math.ceil(load * total / shards) for s in range(shards)]
    taken = None
    for hop in range(shards if total else 1):
        before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
        space = F.array(*[F.lit(x).cast("long") for x in free])[F.col("shard")]
        asked = (
            waiting.withColumn("shard", F.col("route")[hop])
            .withColumn("room", space - F.coalesce(F.sum("waiting").over(before), F.lit(0)))
            .withColumn("taken", F.greatest(F.lit(0), F.least("waiting", "room")))
            .checkpoint()
        )
        here = asked.filter("taken > 0").select("cell", F.lit(hop).alias("hop"), "shard", "first", "taken")
        taken = here if taken is None else taken.unionByName(here)
        for r in here.groupBy("shard").agg(F.sum("taken").alias("n")).collect():  # one row a shard
            free[r.shard] -= r.n
        waiting = asked.filter("waiting > taken").select(
            "cell", "route", (F.col("waiting") - F.col("taken")).alias("waiting"), (F.col("first") + F.col("taken")).alias("first")
        )
        if waiting.isEmpty():
            break
    earlier = Window.partitionBy("shard").orderBy("hop", "cell").rowsBetween(Window.unboundedPreceding, -1)
    slotted = taken.withColumn("slot", F.coalesce(F.sum("taken").over(earlier), F.lit(0)))
    return slotted.groupBy("cell").agg(F.collect_list(F.struct("first", "taken", "shard", "slot")).alias("pieces"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards whose row counts differ by one at most."""
    placed = assign_shards(spark.read.parquet(table_path(folder, "documents")))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
