"""Check the recommender against posts that came after those it learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.operators import cco, evaluation as ev, interactions as ix
from tagcast.plans.archive import ARCHIVE_SETTINGS, archive_posts, fit

#: Posts from this time on are held out.
HELD_OUT_FROM = "2026-03-23T00:00:00Z"


def evaluate_recommendations(spark: SparkSession, folder: str, held_out_from: str = HELD_OUT_FROM) -> DataFrame:
    """Hit rates for hidden hashtags of later posts, per signal and by plain popularity.

    The model learns from posts before ``held_out_from`` and from those without
    a time.  Each hashtag of a later post is hidden from it once.
    """
    posts = archive_posts(spark, folder)
    later = F.coalesce(F.col("posted_at") >= F.to_timestamp(F.lit(held_out_from)), F.lit(False))
    known = cco.written_matrix(ix.post_matrix(posts.filter(~later)))
    features = ix.features_from_interactions(cco.written_matrix(ix.post_matrix(posts.filter(later))))
    model = fit(known, ARCHIVE_SETTINGS, matrix=known)
    ranks = ev.hidden_ranks(features, model.indicators).join(ev.popular_ranks(features, known), ["query_id", "hidden"])
    return ev.hit_rates(ranks, (*ev.SCORED, ev.POPULAR))
