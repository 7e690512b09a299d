"""Saved search responses: one row per stored post element."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_search_pages(search_posts: DataFrame, search_pages: DataFrame) -> DataFrame:
    """One row per stored post element whose page was recorded.

    Adds the page's search term (as sent) and whether a next page was
    offered.  Pages that returned nothing have no post rows and give none.
    The join is on ``page_id``; a page holds at most its page size of slots,
    so no key is hot.
    """
    pages = search_pages.select(
        "page_id", "track_term", F.col("next_href").isNotNull().alias("has_next")
    )
    return search_posts.select(
        "page_id", "slot", "fetched_at", F.col("message.id").alias("message_id")
    ).join(pages, "page_id").select(
        "page_id", "slot", "fetched_at", "track_term", "has_next", "message_id"
    )
