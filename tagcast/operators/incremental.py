"""Train on new rows without counting the old ones again.

Training keeps pair counts, item counts and, for every pair of a row and an item,
its ``reach``: the largest length or frequency up to which sampling keeps it.  New
rows bring their own pairs.  They also make items more frequent, and a stored pair
leaves the sample once its item's frequency passes its reach.  Only rows that lose
a pair are counted again, once as they were and once as they are; everything else
is added.  The result equals training on all rows together.

A row must be added whole: its pairs may not arrive in parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcast.functions import sample_hash
from tagcast.operators.cco import (
    TrainSettings,
    binary_matrix,
    cooccurrence_counts,
    item_marginals,
    row_lengths,
    score_counts,
    top_indicators,
    universe_size,
)
from tagcast.operators.interactions import drop_sentinel
from tagcast.sources.tables import stored

_NO_LIMIT = (1 << 63) - 1


@dataclass
class Counted:
    """What training keeps of all rows so far."""

    pairs: DataFrame  # modality, row_id, item, reach
    items: DataFrame  # modality, item, n_rows: rows with the item
    kept: DataFrame  # the same, in the sample
    counts: DataFrame  # modality, target, feature, k11
    n_rows: int


def _summed(tables: list[DataFrame], keys: list[str], value: str) -> DataFrame:
    """The tables' values added up by key, without keys that come to nothing."""
    rows = tables[0].select(*keys, value)
    for more in tables[1:]:
        rows = rows.unionByName(more.select(*keys, value))
    return rows.groupBy(*keys).agg(F.sum(value).alias(value)).filter(F.col(value) != 0)


def _negative(table: DataFrame, value: str) -> DataFrame:
    return table.withColumn(value, -F.col(value))


def add_rows(before: Counted | None, interactions: DataFrame, settings: TrainSettings, path: str) -> Counted:
    """Add whole new rows (modality, row_id, item) to what is counted; the tables go under ``path``."""
    matrix = binary_matrix(interactions)
    n_rows = universe_size(matrix).first()["n_rows"] + (before.n_rows if before else 0)
    trainable = drop_sentinel(matrix.filter(F.col("modality").isin(*settings.modalities)), settings.keep_sentinel_in)
    drawn = sample_hash(settings.seed, F.col("modality"), F.col("row_id"), F.col("item"))
    reach = F.when(drawn == 0, F.lit(_NO_LIMIT)).otherwise(F.expr(f"{settings.max_interactions * (1 << 32) - 1} div drawn"))
    measured = trainable.withColumn("drawn", drawn).withColumn("reach", reach).join(row_lengths(trainable), ["modality", "row_id"])
    pairs = stored(measured.filter("n_items <= reach").select("modality", "row_id", "item", "reach"), f"{path}/pairs")

    item, pair = ["modality", "item"], ["modality", "target", "feature"]
    found = item_marginals(trainable).withColumn("n_before", F.lit(0).cast("bigint"))
    if before:
        known = before.items.withColumn("n_before", F.col("n_rows"))
        found = found.unionByName(known).groupBy(*item).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_before").alias("n_before"))
    items = stored(found, f"{path}/items")
    fresh = stored(pairs.join(items, item).filter("n_rows <= reach").select("modality", "row_id", "item"), f"{path}/fresh")
    kept, counts = [item_marginals(fresh)], [cooccurrence_counts(fresh, settings.primary)]
    if before:
        grown = items.filter((F.col("n_rows") > F.col("n_before")) & (F.col("n_rows") > settings.max_interactions))
        leaving = before.pairs.join(grown, item).filter("n_before <= reach and n_rows > reach")
        gone = stored(leaving.select("modality", "row_id", "item"), f"{path}/gone")
        touched = before.pairs.join(gone.select("row_id").distinct(), "row_id", "left_semi").join(items, item)
        touched = stored(touched.filter("n_before <= reach"), f"{path}/touched")
        were, are = (cooccurrence_counts(rows, settings.primary) for rows in (touched, touched.filter("n_rows <= reach")))
        kept += [before.kept, _negative(item_marginals(gone), "n_rows")]
        counts += [before.counts, _negative(were, "k11"), are]
        pairs = before.pairs.unionByName(pairs)
    return Counted(
        pairs,
        items.drop("n_before"),
        stored(_summed(kept, item, "n_rows"), f"{path}/kept"),
        stored(_summed(counts, pair, "k11"), f"{path}/counts"),
        n_rows,
    )


def read_counted(spark, paths: list[str], n_rows: int) -> Counted:
    """What ``add_rows`` left under each of ``paths``, in the order they were added."""
    read = lambda name: spark.read.parquet(f"{paths[-1]}/{name}")
    pairs = spark.read.parquet(*[f"{path}/pairs" for path in paths])
    return Counted(pairs, read("items").drop("n_before"), read("kept"), read("counts"), n_rows)


def indicators(counted: Counted, settings: TrainSettings) -> DataFrame:
    """The model's indicators from what is counted."""
    scored = score_counts(counted.counts, counted.kept, counted.n_rows, settings.primary)
    return top_indicators(scored, settings.max_indicators)
