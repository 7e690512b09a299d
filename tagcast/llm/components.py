"""Connected components of a link table, by alternating large and small stars.

Each round sends every node's higher neighbours to its least neighbour, then
its lower ones.  Only minima are aggregated, so a node with any number of
links never has them gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcast.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (a bigint, b bigint) with the least node it can reach.

    Returns ``node`` and ``root``, one row per node that is linked to another
    one.  Self links, repeated links and links with a null end add nothing.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .filter("a is not null and b is not null and high > low")
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return (
        both.filter("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), "low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
