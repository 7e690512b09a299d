"""Live feed messages: validation and parsing of raw JSON strings.

A message is parsed inside an array that ends with the payload's own hash.
Only a payload that is exactly one complete JSON value leaves that array with
two elements, so text after the value is noticed.  A usable post is a JSON object with a string ``text`` and
an object ``entities`` holding arrays ``hashtags`` and ``user_mentions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"


def with_json_value(raw: DataFrame) -> DataFrame:
    """Add ``_v``: the payload as a variant; null unless it is exactly one complete JSON value.

    The parsed value comes out of generators, through which no filter or projection
    is moved, so each message is parsed once, however often its fields are read.
    """
    mark = F.sha2(F.col("payload"), 256)
    framed = F.concat(F.lit("["), F.col("payload"), F.lit(',"'), mark, F.lit('"]'))
    parsed = raw.select("*", F.explode(F.array(F.try_variant_get(F.try_parse_json(framed), "$", "array<variant>"))).alias("_framed"))
    whole = (F.size("_framed") == 2) & (F.try_variant_get(F.get("_framed", F.lit(1)), "$", "string") == mark)
    return parsed.select(*raw.columns, F.explode(F.array(F.when(whole, F.get("_framed", F.lit(0))))).alias("_v"))


def withdrawn_posts(raw: DataFrame) -> DataFrame:
    """Distinct ids (``row_id``) of the posts that delete notices name."""
    status = "$.delete.status.id_str"
    v = F.col("_v")
    named = F.schema_of_variant(F.try_variant_get(v, status, "variant")) == "STRING"
    return with_json_value(raw).select(F.when(named, F.try_variant_get(v, status, "string")).alias("row_id")).filter("row_id is not null").distinct()


def classify_messages(raw: DataFrame) -> DataFrame:
    """Add ``reason`` (null for usable posts) and the parsed post fields.

    Keeps every input column; adds query_id, body, hashtags, mentions, raw,
    reason and timestamp_ms (null unless a JSON string).  ``query_id`` is ``id_str`` when it is a JSON string, otherwise
    the SHA-256 of the payload.
    """
    v = F.col("_v")
    text_type = F.schema_of_variant(F.try_variant_get(v, "$.text", "variant"))
    entities = F.try_variant_get(v, "$.entities", "map<string,variant>")
    tags = F.try_variant_get(v, "$.entities.hashtags", "array<variant>")
    mentions = F.try_variant_get(v, "$.entities.user_mentions", "array<variant>")
    usable = (text_type == "STRING") & entities.isNotNull() & tags.isNotNull() & mentions.isNotNull()
    reason = (
        F.when(v.isNull(), F.lit(MALFORMED_JSON))
        .when(F.coalesce(usable, F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit(MISSING_FIELD))
    )
    id_str = F.when(
        F.schema_of_variant(F.try_variant_get(v, "$.id_str", "variant")) == "STRING",
        F.try_variant_get(v, "$.id_str", "string"),
    )
    sent = F.when(
        F.schema_of_variant(F.try_variant_get(v, "$.timestamp_ms", "variant")) == "STRING",
        F.try_variant_get(v, "$.timestamp_ms", "string"),
    )
    return with_json_value(raw).select(
        *raw.columns,
        reason.alias("reason"),
        sent.alias("timestamp_ms"),
        F.coalesce(id_str, F.sha2(F.col("payload"), 256)).alias("query_id"),
        F.try_variant_get(v, "$.text", "string").alias("body"),
        F.transform(tags, lambda h: F.coalesce(F.try_variant_get(h, "$.text", "string"), F.lit(""))).alias(
            "hashtags"
        ),
        F.transform(
            mentions, lambda m: F.coalesce(F.try_variant_get(m, "$.id_str", "string"), F.lit(""))
        ).alias("mentions"),
        F.col("payload").alias("raw"),
    )


def parse_live_posts(raw: DataFrame) -> DataFrame:
    """Usable messages, redelivered copies included."""
    return (
        classify_messages(raw)
        .filter(F.col("reason").isNull())
        .select("stream_seq", "query_id", "body", "hashtags", "mentions", "raw")
    )


def split_live_rejects(raw: DataFrame) -> DataFrame:
    """Messages that cannot be scored, with the reason and the raw payload."""
    return (
        classify_messages(raw)
        .filter(F.col("reason").isNotNull())
        .select("stream_seq", "reason", F.col("payload").alias("raw"))
    )


def first_live_posts(parsed: DataFrame) -> DataFrame:
    """One post per query_id: the copy with the smallest stream_seq.

    ``min_by`` of a whole message sorts its input, so the messages are
    partitioned first: a task sorts one shuffle partition, not all that it scans.
    """
    payload = F.struct("stream_seq", "body", "hashtags", "mentions", "raw")
    return (
        parsed.repartition("query_id")
        .groupBy("query_id")
        .agg(F.min_by(payload, F.col("stream_seq")).alias("p"))
        .select("query_id", "p.*")
    )
