"""Keep the archive model current week by week, and report what every week changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.operators import interactions as ix, posts as po
from tagcast.operators.cco import TrainSettings
from tagcast.operators.incremental import Counted, add_rows, indicators, read_counted
from tagcast.operators.model import Model, build_vocabulary, has_model, load_model, save_model
from tagcast.plans.archive import ARCHIVE_SETTINGS
from tagcast.session import run_folder
from tagcast.sources.tables import read_table, stored
from tagcast.streaming.refresh import monday

_KEY = ["modality", "target", "feature"]


def changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Indicators that only one of two models holds, each as that model has it."""
    columns = [*_KEY, "k11", "llr_micro", "rank"]
    mark = lambda df, change: df.select(F.lit(change).alias("change"), *columns)
    if before is None:
        return mark(after, "added")
    added, removed = after.join(before, _KEY, "left_anti"), before.join(after, _KEY, "left_anti")
    return mark(added, "added").unionByName(mark(removed, "removed"))


def train_incrementally(
    spark: SparkSession, folder: str, out: str | None = None, settings: TrainSettings = ARCHIVE_SETTINGS
) -> DataFrame:
    """Add each week's new posts to the archive model; one row for every indicator that a week adds or removes.

    Under ``out``: ``rejects`` holds invalid posts, ``models`` one version for each
    week, ``weeks`` what is counted so far and the changes.  A week is done once its
    model is published, so a run on the same ``out`` goes on with the first week
    that is not.
    """
    out = out or run_folder(spark, "train_incrementally")
    rows = read_table(spark, folder, "search_posts")
    po.split_archive_rejects(rows).write.mode("overwrite").parquet(f"{out}/rejects")
    posts = po.archive_posts(rows).withColumn("week", monday(F.col("fetched_at")))
    weeks = [str(r.week) for r in posts.select("week").distinct().orderBy("week").collect()]
    done = [w for w in weeks if has_model(spark, f"{out}/models", w)]
    counted: Counted | None = None
    if done:
        last = load_model(spark, f"{out}/models", done[-1])
        counted = read_counted(spark, [f"{out}/weeks/{w}" for w in done], last.n_rows)
    if waiting := weeks[len(done):]:
        pairs = run_folder(spark, "weekly_pairs")
        # The week travels in the row's key, so one pass over the posts gives every week's pairs.
        dated = posts.filter(F.col("week") >= waiting[0]).withColumn("key", F.struct("post_id", "week"))
        found = ix.extract_interactions(dated, row_col="key")
        found.select("modality", F.col("row_id.post_id").alias("row_id"), "row_id.week", "item").write.partitionBy("week").parquet(pairs)
    for place, week in enumerate(waiting, len(done)):
        path = f"{out}/weeks/{week}"
        new = spark.read.parquet(f"{pairs}/week={week}")
        counted = add_rows(counted, new, settings, path)
        found = stored(indicators(counted, settings), f"{path}/indicators")
        before = spark.read.parquet(f"{out}/weeks/{weeks[place - 1]}/indicators") if place else None
        changes(before, found).write.mode("overwrite").parquet(f"{path}/changes")
        save_model(Model(found, build_vocabulary(counted.items), settings, counted.n_rows), f"{out}/models", week)
    result = None
    for week in weeks:
        own = spark.read.parquet(f"{out}/weeks/{week}/changes").select(F.lit(week).cast("date").alias("week"), "*")
        result = own if result is None else result.unionByName(own)
    if result is None:
        return spark.createDataFrame([], "week date, change string, modality string, target string, feature string, k11 bigint, llr_micro bigint, rank int")
    return result
