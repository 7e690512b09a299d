"""Interactions: ``(modality, row_id, item)`` pairs and query features.

Training reads interactions; serving reads features ``(query_id, modality,
feature)``.  Both are built here from flattened posts with built-in array
expressions, one pass per post and no shuffle until de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcast.functions import SENTINEL, archive_words, clean_token, live_tokens

LOCATION, WORD, HASHTAG, MENTION = "location", "word", "hashtag", "mention"
POST_MODALITIES = (LOCATION, WORD, HASHTAG, MENTION)
TRAINED_MODALITIES = (HASHTAG, WORD, MENTION)


def _or_sentinel(items: Column) -> Column:
    return F.when(F.size(items) > 0, items).otherwise(F.array(F.lit(SENTINEL)))


def location_items(location: Column) -> Column:
    """Cleaned place name as a one-element array; the sentinel when absent or empty."""
    cleaned = clean_token(location)
    return F.array(F.when(cleaned.isNull() | (cleaned == ""), F.lit(SENTINEL)).otherwise(cleaned))


def word_items(body: Column) -> Column:
    """Cleaned body tokens, without empty tokens and links; repeats kept."""
    return F.filter(archive_words(body), lambda t: (t != "") & ~t.contains("http"))


def hashtag_items(hashtags: Column, sentinel: bool = True) -> Column:
    """Cleaned hashtag texts, empty and null ones dropped; the sentinel when none remain."""
    cleaned = F.filter(
        F.transform(F.coalesce(hashtags, F.array().cast("array<string>")), clean_token),
        lambda t: t.isNotNull() & (t != ""),
    )
    return _or_sentinel(cleaned) if sentinel else cleaned


def mention_items(mentions: Column, sentinel: bool = True, drop_empty: bool = True) -> Column:
    """Mentioned account ids as stored; the sentinel when there are none.

    Null ids are always dropped; ``drop_empty`` also drops ``''``, which the
    live parser uses for a mention without an id.
    """
    ids = F.filter(
        F.coalesce(mentions, F.array().cast("array<string>")),
        (lambda m: m.isNotNull() & (m != "")) if drop_empty else (lambda m: m.isNotNull()),
    )
    return _or_sentinel(ids) if sentinel else ids


def _tagged(modality: str, items: Column) -> Column:
    return F.transform(items, lambda i: F.struct(F.lit(modality).alias("modality"), i.alias("item")))


def extract_interactions(
    posts: DataFrame,
    row_col: str = "post_id",
    modalities: tuple[str, ...] = POST_MODALITIES,
    drop_empty_mentions: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Fan each post out to its pairs for every modality in one pass.

    ``posts`` needs ``body``, ``hashtags`` and ``mentions`` (and ``location``
    when that modality is asked for).  One ``inline`` of a concatenated
    array per post: the scan is read once and nothing shuffles.  ``distinct``
    gives each pair of a post once.
    """
    once = F.array_distinct if distinct else lambda items: items
    builders = {
        LOCATION: lambda: _tagged(LOCATION, once(location_items(F.col("location")))),
        WORD: lambda: _tagged(WORD, once(word_items(F.col("body")))),
        HASHTAG: lambda: _tagged(HASHTAG, once(hashtag_items(F.col("hashtags")))),
        MENTION: lambda: _tagged(MENTION, once(mention_items(F.col("mentions"), drop_empty=drop_empty_mentions))),
    }
    arrays = [builders[m]() for m in modalities]
    return posts.select(
        F.col(row_col).alias("row_id"), F.inline(F.concat(*arrays) if len(arrays) > 1 else arrays[0])
    ).select("modality", "row_id", "item")


def interaction_matrix(interactions: DataFrame) -> DataFrame:
    """Binarise: each (modality, row_id, item) once.

    A hash aggregate with map-side combine; a hot item or row is collapsed
    before the shuffle.
    """
    return interactions.select("modality", "row_id", "item").distinct()


def post_matrix(posts: DataFrame, modalities: tuple[str, ...] = POST_MODALITIES) -> DataFrame:
    """The binary interactions of posts that have a ``post_id`` each.

    No two posts share a row, so repeats are dropped inside each post: nothing
    shuffles and no task holds more than one post's items.
    """
    return extract_interactions(posts, modalities=modalities, distinct=True)


def drop_sentinel(interactions: DataFrame, keep_in: tuple[str, ...] = ()) -> DataFrame:
    """Remove the ``None`` sentinel, except in the modalities of ``keep_in``."""
    keep = F.col("item") != SENTINEL
    if keep_in:
        keep = keep | F.col("modality").isin(*keep_in)
    return interactions.filter(keep)


def features_from_interactions(
    matrix: DataFrame, modalities: tuple[str, ...] = TRAINED_MODALITIES
) -> DataFrame:
    """Query features of training rows: their distinct non-sentinel items."""
    return (
        matrix.filter(F.col("modality").isin(*modalities) & (F.col("item") != SENTINEL))
        .select(F.col("row_id").alias("query_id"), "modality", F.col("item").alias("feature"))
    )


def live_feature_array(profile: str = "live") -> Column:
    """Distinct ``struct(modality, feature)`` of one parsed live post.

    ``live`` keeps the serving job's own cleaning (raw-split words, only
    lower-cased hashtags, mention ids, missing values as ``''``); ``archive``
    cleans like the extractor so features line up with training items.
    """
    if profile == "live":
        words = live_tokens(F.col("body"))
        tags = F.transform(F.col("hashtags"), lambda h: F.lower(h))
        mentions = F.col("mentions")
    elif profile == "archive":
        words = word_items(F.col("body"))
        tags = hashtag_items(F.col("hashtags"), sentinel=False)
        mentions = mention_items(F.col("mentions"), sentinel=False)
    else:
        raise ValueError(f"unknown text profile {profile!r}")

    def tag(modality: str, items: Column) -> Column:
        # Strings are told apart by hashing, structs only by comparing each with all others.
        once = F.array_distinct(items)
        return F.transform(once, lambda i: F.struct(F.lit(modality).alias("modality"), i.alias("feature")))

    return F.concat(tag(WORD, words), tag(HASHTAG, tags), tag(MENTION, mentions))


def live_features(posts: DataFrame, profile: str = "live") -> DataFrame:
    """Distinct (query_id, modality, feature) of live posts, one post per query_id.

    De-duplication happens inside each post's array, so no shuffle is needed
    once posts are unique by ``query_id``.
    """
    return posts.select("query_id", F.inline(live_feature_array(profile))).select(
        "query_id", "modality", "feature"
    )


def live_interactions(posts: DataFrame) -> DataFrame:
    """Training pairs from live posts, cleaned like the archive (no location)."""
    return extract_interactions(
        posts, row_col="query_id", modalities=(WORD, HASHTAG, MENTION), drop_empty_mentions=True
    )


def dated_matrix(archive: DataFrame, posts: DataFrame) -> DataFrame:
    """Each pair of the archive or of live posts once, with the live post's ``week``; null if the archive has it.

    ``archive`` and each post hold a pair once, so only posts whose id the archive
    also has are compared with it, pair by pair.  All other pairs stay where they are.
    """
    ids = archive.select(F.col("row_id").alias("query_id")).distinct()
    known = posts.join(ids, "query_id", "left_semi")
    held = archive.join(known.select(F.col("query_id").alias("row_id")), "row_id", "left_semi")

    def pairs(posts: DataFrame) -> DataFrame:
        keyed = posts.withColumn("key", F.struct("query_id", "week"))
        found = extract_interactions(keyed, "key", (WORD, HASHTAG, MENTION), drop_empty_mentions=True, distinct=True)
        return found.select("modality", F.col("row_id.query_id").alias("row_id"), "item", F.col("row_id.week").alias("week"))

    return (
        archive.withColumn("week", F.lit(None).cast("date"))
        .unionByName(pairs(posts.join(ids, "query_id", "left_anti")))
        .unionByName(pairs(known).join(held, ["modality", "row_id", "item"], "left_anti"))
    )
