"""Incremental pair extraction: pages in fetch order, resumable after a stop.

Pages (rows sharing a page_id) are ordered by fetch time, then page_id, and
cut into consecutive batches.  Each batch writes the pairs of its valid
posts that no earlier batch held, the post ids it now holds, its
quarantined rows, and finally a record that it is done.  Every write goes
to the batch's own partition in overwrite mode, so a batch redone after a
stop replaces its earlier output instead of adding to it; the first batch
replaces the files of any earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tagcast.operators import interactions as ix
from tagcast.operators import posts as po
from tagcast.operators.ordering import with_positions
from tagcast.session import run_folder
from tagcast.sources.pairs import parse_pair_lines
from tagcast.sources.tables import read_table


def _done_batches(spark: SparkSession, state: str) -> int:
    try:
        row = spark.read.parquet(state).agg(F.max("batch").alias("b")).first()
    except AnalysisException:
        return -1
    return -1 if row["b"] is None else int(row["b"])


def _write(df: DataFrame, path: str, batch: int, fmt: str, partition: list[str]) -> None:
    writer = df.withColumn("batch", F.lit(batch)).write.partitionBy("batch", *partition)
    if batch == 0:
        writer = writer.mode("overwrite")
    else:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    getattr(writer, fmt)(path)


def extract_incrementally(
    search_posts: DataFrame,
    out: str,
    pages_per_batch: int = 1,
    max_batches: int | None = None,
) -> int:
    """Process the next unrecorded batches of pages; return how many were run.

    ``max_batches`` stops early (as an interrupted run would); calling again
    with the same ``out`` resumes after the last recorded batch.
    """
    spark = search_posts.sparkSession
    state, held, pairs, rejects = (f"{out}/{n}" for n in ("state", "held", "pairs", "rejects"))
    flat = po.flatten_archive_posts(search_posts)
    start = _done_batches(spark, state) + 1
    pages = flat.groupBy("page_id").agg(F.min("fetched_at").alias("fetched_at"))
    if start:  # pages are told by their ids, so the archive may have grown since
        pages = pages.join(spark.read.parquet(state).select("page_id"), "page_id", "left_anti")
    ordered = with_positions(pages, [F.col("fetched_at"), F.col("page_id")]).select(
        "page_id", (F.floor(F.col("position") / pages_per_batch).cast("int") + start).alias("batch")
    )
    if max_batches is not None:
        ordered = ordered.filter(F.col("batch") < start + max_batches)
    # One pass lays the pages out by batch; each batch then reads its own folder alone.
    flat.join(ordered, "page_id").repartition("batch", "page_id").write.partitionBy("batch").mode("overwrite").parquet(f"{out}/pages")
    laid_out = spark.read.schema(flat.withColumn("batch", F.lit(0)).schema).parquet(f"{out}/pages")
    last = laid_out.agg(F.max("batch").alias("b")).first()["b"]
    if last is None:
        return 0
    ran = 0
    for batch in range(start, last + 1):
        rows = laid_out.filter(F.col("batch") == batch).drop("batch")
        firsts = po.first_copies(rows)
        if batch > 0:
            firsts = firsts.join(spark.read.parquet(held).filter(F.col("batch") < batch).select("post_id"), "post_id", "left_anti")
        firsts = firsts.checkpoint(eager=True)
        new_pairs = ix.extract_interactions(firsts).select(
            "modality", F.concat_ws(",", "row_id", "item").alias("value")
        )
        _write(new_pairs, pairs, batch, "text", ["modality"])
        bad = rows.filter(~F.col("valid")).select("page_id", "slot", F.lit(po.MISSING_FIELD).alias("reason"))
        _write(bad.dropDuplicates(["page_id", "slot"]), rejects, batch, "parquet", [])
        _write(firsts.select("post_id"), held, batch, "parquet", [])
        _write(rows.select("page_id").distinct(), state, batch, "parquet", [])
        ran += 1
    return ran


def read_extracted_pairs(spark: SparkSession, out: str) -> DataFrame:
    """All pair lines written so far, as (modality, row_id, item)."""
    lines = spark.read.option("lineSep", "\n").text(f"{out}/pairs")
    return parse_pair_lines(lines, "value").select("modality", "row_id", "item")


def extract_pages_incremental(
    spark: SparkSession, folder: str, out: str | None = None, batches: int = 4
) -> DataFrame:
    """Extract the archive's pair files page batch by page batch."""
    out = out or run_folder(spark, "extract_pages_incremental")
    posts = read_table(spark, folder, "search_posts")
    n_pages = posts.select("page_id").distinct().count()
    extract_incrementally(posts, out, pages_per_batch=max(1, -(-n_pages // batches)))
    return read_extracted_pairs(spark, out)
