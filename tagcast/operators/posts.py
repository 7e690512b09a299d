"""Archived posts: validation, flattening, quarantine, de-duplication.

A stored search row is *valid* when the message and every field the
extractor needs (id, body, actor, entities, hashtags, mentions) is present
and the post id - the text after the last colon of ``message.id`` - is not
empty.  Every stored row is either flattened into ``posts`` or quarantined
into ``rejects``; the two never overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcast.functions import id_suffix
from tagcast.operators.ordering import with_positions

MISSING_FIELD = "missing_field"


def _is_valid(msg: Column) -> Column:
    post_id = id_suffix(msg["id"])
    return (
        msg.isNotNull()
        & msg["id"].isNotNull()
        & msg["body"].isNotNull()
        & msg["actor"].isNotNull()
        & msg["entities"].isNotNull()
        & msg["entities"]["hashtags"].isNotNull()
        & msg["entities"]["user_mentions"].isNotNull()
        & (post_id != "")
    )


def flatten_archive_posts(search_posts: DataFrame) -> DataFrame:
    """Project every stored row to flat columns with a ``valid`` flag.

    Columns: page_id, slot, fetched_at, valid, post_id, body, location,
    hashtags, mentions, poster_id, posted_at.
    """
    msg = F.col("message")
    return search_posts.select(
        "page_id",
        "slot",
        "fetched_at",
        F.coalesce(_is_valid(msg), F.lit(False)).alias("valid"),
        id_suffix(msg["id"]).alias("post_id"),
        msg["body"].alias("body"),
        msg["actor"]["location"]["displayName"].alias("location"),
        F.transform(msg["entities"]["hashtags"], lambda h: h["text"]).alias("hashtags"),
        F.transform(msg["entities"]["user_mentions"], lambda m: m["id"]).alias("mentions"),
        id_suffix(msg["actor"]["id"]).alias("poster_id"),
        msg["postedTime"].alias("posted_at"),
    )


def parse_archive_posts(search_posts: DataFrame) -> DataFrame:
    """Valid stored rows, one each; repeats and refetched copies stay."""
    return (
        flatten_archive_posts(search_posts)
        .filter("valid")
        .select("page_id", "slot", "post_id", "body", "location", "hashtags", "mentions")
    )


def split_archive_rejects(search_posts: DataFrame) -> DataFrame:
    """Stored rows that lack a required field, once per (page_id, slot)."""
    return (
        flatten_archive_posts(search_posts)
        .filter(~F.col("valid"))
        .select("page_id", "slot", F.lit(MISSING_FIELD).alias("reason"))
        .dropDuplicates(["page_id", "slot"])
    )


def first_copies(flat: DataFrame) -> DataFrame:
    """One row per valid post id: the copy fetched first, with its copy count.

    Ties on fetch time go to the smaller page_id, then slot.  ``min_by`` of a
    whole post sorts its input.  The rows are therefore partitioned by post
    first: a task sorts one shuffle partition, not all that it scans.
    """
    order_key = F.struct("fetched_at", "page_id", "slot")
    payload = F.struct(
        "fetched_at", "page_id", "slot", "body", "location", "hashtags", "mentions", "poster_id", "posted_at"
    )
    return (
        flat.filter("valid")
        .repartition("post_id")
        .groupBy("post_id")
        .agg(F.min_by(payload, order_key).alias("p"), F.count(F.lit(1)).alias("n_copies"))
        .select("post_id", "p.*", "n_copies")
    )


def dedupe_archive_posts(search_posts: DataFrame) -> DataFrame:
    """One row per post id with the first copy's location and the copy count."""
    return first_copies(flatten_archive_posts(search_posts)).select(
        "post_id", "page_id", "slot", "fetched_at", "n_copies"
    )


def archive_posts(search_posts: DataFrame) -> DataFrame:
    """Deduplicated valid posts with their content, one row per post id."""
    return first_copies(flatten_archive_posts(search_posts)).select(
        "post_id", "body", "location", "hashtags", "mentions", "poster_id", "posted_at", "fetched_at", "page_id", "slot"
    )


def limit_posts(posts: DataFrame, n: int = 50000) -> DataFrame:
    """Keep the ``n`` lowest post ids (code-point order) of deduplicated posts.

    Only ids are put in order, over range partitions.  The first id beyond
    the cut then filters the posts where they are.
    """
    ids = with_positions(posts.select("post_id"), [F.col("post_id")])
    beyond = ids.filter(F.col("position") == n).first()
    kept = posts if beyond is None else posts.filter(F.col("post_id") < beyond["post_id"])
    return kept.select("post_id", "body", "location", "hashtags", "mentions")
