"""Column helpers used inside the jobs: text cleaning, tokenising and hashing."""

from tagcast.functions.text import (
    ARCHIVE_WS,
    LIVE_WS,
    SENTINEL,
    archive_tokens,
    archive_words,
    clean_token,
    id_suffix,
    live_tokens,
    query_words,
    trim_ws,
)
from tagcast.functions.hashing import sample_hash

__all__ = [
    "ARCHIVE_WS",
    "LIVE_WS",
    "SENTINEL",
    "archive_tokens",
    "archive_words",
    "clean_token",
    "id_suffix",
    "live_tokens",
    "query_words",
    "sample_hash",
    "trim_ws",
]
