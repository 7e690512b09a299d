"""Honour delete notices: take withdrawn posts out of every stored collection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.plans.archive import archive_interactions
from tagcast.plans.live import extract_live_interactions
from tagcast.plans.pairfiles import read_pair_files
from tagcast.session import run_folder
from tagcast.sources.live import withdrawn_posts
from tagcast.sources.pairs import write_pairs
from tagcast.sources.tables import read_table, stored


def purge_deleted_posts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The pairs of all collections without those of withdrawn posts.

    Under ``out``: ``pair_files`` holds the earlier run's pair files written
    anew, ``removed`` the withdrawn posts that each collection held.
    """
    out = out or run_folder(spark, "purged")
    collections = {
        "archive": archive_interactions(spark, folder),
        "live": extract_live_interactions(spark, folder),
        "pair_files": read_pair_files(spark, folder),
    }
    pairs = reduce(DataFrame.unionByName, [p.withColumn("collection", F.lit(name)) for name, p in collections.items()])
    notices = withdrawn_posts(read_table(spark, folder, "live_posts")).withColumn("withdrawn", F.lit(True))
    told = pairs.join(notices, "row_id", "left").withColumn("withdrawn", F.col("withdrawn").isNotNull())
    told.write.mode("overwrite").partitionBy("withdrawn").parquet(f"{out}/pairs")
    told = spark.read.schema(told.schema).parquet(f"{out}/pairs")
    stored(told.filter("withdrawn").select("collection", "row_id").distinct(), f"{out}/removed")
    kept = told.filter("not withdrawn").select("collection", "modality", "row_id", "item")
    write_pairs(kept.filter(F.col("collection") == "pair_files"), f"{out}/pair_files")
    return kept
