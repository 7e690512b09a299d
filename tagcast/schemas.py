"""Declared schemas for every input and for the model tables.

Nothing is inferred: readers pass these schemas so scans prune columns and
never sample the data to guess types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_TS = T.TimestampType()

SEARCH_MESSAGE = T.StructType(
    [
        T.StructField("id", _STR),
        T.StructField("postedTime", _TS),
        T.StructField("body", _STR),
        T.StructField(
            "actor",
            T.StructType(
                [
                    T.StructField("id", _STR),
                    T.StructField("preferredUsername", _STR),
                    T.StructField("location", T.StructType([T.StructField("displayName", _STR)])),
                ]
            ),
        ),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", _STR)]))),
                    T.StructField(
                        "user_mentions",
                        T.ArrayType(
                            T.StructType([T.StructField("id", _STR), T.StructField("screen_name", _STR)])
                        ),
                    ),
                ]
            ),
        ),
    ]
)

SEARCH_POSTS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("fetched_at", _TS),
        T.StructField("message", SEARCH_MESSAGE),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("track_term", _STR),
        T.StructField("requested_at", _TS),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("next_href", _STR),
    ]
)

LIVE_POSTS = T.StructType(
    [
        T.StructField("stream_seq", T.LongType()),
        T.StructField("received_at", _TS),
        T.StructField("payload", _STR),
    ]
)

PAIR_LINES = T.StructType([T.StructField("file_name", _STR), T.StructField("line", _STR)])

TEXT_QUERIES = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", _TS),
        T.StructField("query_text", _STR),
    ]
)

TRACKED_TERMS = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", _STR),
        T.StructField("added_at", _TS),
        T.StructField("active", T.BooleanType()),
    ]
)

INTERACTIONS = T.StructType(
    [T.StructField("modality", _STR), T.StructField("row_id", _STR), T.StructField("item", _STR)]
)

INDICATORS = T.StructType(
    [
        T.StructField("modality", _STR),
        T.StructField("target", _STR),
        T.StructField("feature", _STR),
        T.StructField("k11", T.LongType()),
        T.StructField("llr_micro", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

VOCABULARY = T.StructType(
    [T.StructField("modality", _STR), T.StructField("item", _STR), T.StructField("item_index", T.LongType())]
)

MODEL_METADATA = T.StructType(
    [
        T.StructField("primary_modality", _STR),
        T.StructField("modalities", T.ArrayType(_STR)),
        T.StructField("n_rows", T.LongType()),
        T.StructField("max_interactions", T.IntegerType()),
        T.StructField("max_indicators", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("text_profile", _STR),
    ]
)

FEATURES = T.StructType(
    [T.StructField("query_id", _STR), T.StructField("modality", _STR), T.StructField("feature", _STR)]
)
