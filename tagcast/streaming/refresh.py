"""Score the live feed with a model that is trained anew in every week of the feed.

The feed's week at a message is the latest week of arrival seen up to it.  When a
batch enters a new week, a model is trained on the archive and on all posts of
earlier weeks of the feed, and saved as a version named by the week's Monday.  The
stream goes on with it.  The weeks that one batch enters are trained from one reading
of these posts.  Posts are told apart and dated by the tables that earlier
batches wrote, so neither the cut into batches nor a restart changes a result.
Messages must arrive in the order of ``stream_seq``, as a feed delivers them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagcast.operators.model import has_model, load_model
from tagcast.plans.live import recommend_posts
from tagcast.sources import live as lv
from tagcast.streaming.feed import on_topic
from tagcast.streaming.scoring import earlier_batches, write_batch


def monday(time: Column) -> Column:
    """The Monday (UTC) of a timestamp's week, whatever the session's time zone."""
    day = F.floor(F.unix_micros(time) / F.lit(86_400_000_000))
    return F.date_add(F.lit(dt.date(1970, 1, 1)), (day - F.pmod(day + 3, F.lit(7))).cast("int"))


def _week_starts(batch: DataFrame, latest: dt.date | None) -> list[tuple[int, dt.date]]:
    """Where in the batch each week of the feed begins: (stream_seq, Monday); one row per week."""
    first = batch.groupBy(monday(F.col("received_at")).alias("week")).agg(F.min("stream_seq").alias("seq"))
    starts = [(-1, latest)] if latest else []
    for row in sorted(first.collect(), key=lambda r: r.seq):
        if not starts or row.week > starts[-1][1]:
            starts.append((row.seq, row.week))
    return starts


def refresh_batch(
    batch: DataFrame, batch_id: int, train: Callable[[DataFrame, list[dt.date]], None], models: str, terms: DataFrame, out: str, k: int
) -> None:
    """Write a batch's rejects, new posts and suggestions, each from the model of its week."""
    spark = batch.sparkSession
    batch = batch.persist()
    write_batch(lv.split_live_rejects(batch), f"{out}/rejects", batch_id)
    posts = lv.first_live_posts(lv.parse_live_posts(batch))
    known = earlier_batches(f"{out}/posts", batch, batch_id)
    if known is not None:
        posts = posts.join(known.select("query_id"), "query_id", "left_anti")
    weeks = earlier_batches(f"{out}/weeks", batch, batch_id)
    starts = _week_starts(batch, weeks.agg(F.max("week")).first()[0] if weeks is not None else None)
    if not starts:
        batch.unpersist()
        return
    week = F.coalesce(*[F.when(F.col("stream_seq") >= seq, F.lit(day)) for seq, day in reversed(starts)])
    write_batch(posts.withColumn("week", week), f"{out}/posts", batch_id)
    posts = spark.read.parquet(f"{out}/posts/batch_id={batch_id}")
    seen = posts if known is None else known.select(*posts.columns).unionByName(posts)
    if entered := [day for _, day in starts if not has_model(spark, models, str(day))]:
        train(seen, entered)
    found = None
    for _, day in starts:
        model = load_model(spark, models, str(day))
        tracked = on_topic(posts.filter(F.col("week") == F.lit(day)), terms)
        scored = recommend_posts(tracked, model, k=k).withColumn("model_week", F.lit(day))
        found = scored if found is None else found.unionByName(scored)
    write_batch(found, f"{out}/recommendations", batch_id)
    write_batch(spark.createDataFrame([(starts[-1][1],)], "week date"), f"{out}/weeks", batch_id)
    batch.unpersist()


def refresh_stream(
    stream: DataFrame,
    train: Callable[[DataFrame, list[dt.date]], None],
    models: str,
    terms: DataFrame,
    out: str,
    checkpoint: str,
    k: int = 4,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream.

    ``train`` gets the feed's posts with their ``week``, and weeks.  For each of these it
    saves a model of the posts before it under ``models``, named by the week.
    """
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: refresh_batch(df, batch_id, train, models, terms, out, k))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
