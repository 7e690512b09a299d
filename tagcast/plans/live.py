"""Jobs over the live feed, scored against the model of the search archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.functions import live_tokens
from tagcast.operators import interactions as ix
from tagcast.operators import recommend as rc
from tagcast.operators.model import Model, load_model
from tagcast.plans.archive import archive_model, archive_vocabulary
from tagcast.session import run_folder
from tagcast.sources import live as lv
from tagcast.sources.reports import write_reports
from tagcast.sources.tables import read_table, stored


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "live_posts")


def parse_live_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Usable live messages parsed to id, text, hashtags and mentions."""
    return lv.parse_live_posts(_raw(spark, folder))


def split_live_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Live messages that cannot be scored, with the reason, as written to their own table."""
    return stored(lv.split_live_rejects(_raw(spark, folder)), out or run_folder(spark, "live_rejects"))


def live_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Usable live posts, one per query_id (its first arrival)."""
    return lv.first_live_posts(lv.parse_live_posts(_raw(spark, folder)))


def live_features(spark: SparkSession, folder: str) -> DataFrame:
    """Query features with the live text profile."""
    return ix.live_features(live_posts(spark, folder), "live")


def live_features_archive_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Query features cleaned like the training archive."""
    return ix.live_features(live_posts(spark, folder), "archive")


def extract_live_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Training pairs (hashtag, word, mention) of the live feed."""
    return ix.live_interactions(live_posts(spark, folder))


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Live features found in the archive model's vocabulary, with their index."""
    return rc.encode_features(live_features(spark, folder), archive_vocabulary(spark, folder))


def known_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per live post, its words that the archive model knows."""
    posts = live_posts(spark, folder)
    features = ix.live_features(posts, "live")
    return rc.known_words(posts, features, archive_vocabulary(spark, folder))


def _written(features: DataFrame) -> DataFrame:
    """Query features, written once, as scoring reads them several times."""
    return stored(features, run_folder(features.sparkSession, "features"))


def score_modality(spark: SparkSession, folder: str) -> DataFrame:
    """Per live post, modality and hashtag: the partial score."""
    return rc.score_modality(_written(live_features(spark, folder)), archive_model(spark, folder).indicators)


def combine_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per live post and hashtag: the unweighted sum of partial scores."""
    return rc.combine_scores(score_modality(spark, folder))


def exclude_used(spark: SparkSession, folder: str) -> DataFrame:
    """Combined scores without the hashtags the post already uses."""
    features = _written(live_features(spark, folder))
    scores = rc.combine_scores(rc.score_modality(features, archive_model(spark, folder).indicators))
    return rc.exclude_used(scores, rc.used_hashtags(features))


def recommend_posts(
    posts: DataFrame, model: Model, profile: str = "live", exclude: bool = True, k: int = rc.RESULTS_PER_POST
) -> DataFrame:
    """``k`` hashtags per live post (one row per query_id expected)."""
    features = _written(ix.live_features(posts, profile))
    used = rc.used_hashtags(features, model.settings.primary) if exclude else None
    return rc.recommend(features, model.indicators, used, k)


def recommend_live_posts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Batch-score the whole live feed against the archive model, saved at ``model_path`` or trained."""
    return recommend_posts(live_posts(spark, folder), archive_model(spark, folder, path=model_path))


def recommend_keep_used(spark: SparkSession, folder: str) -> DataFrame:
    """Live recommendations that keep hashtags the post already uses."""
    return recommend_posts(live_posts(spark, folder), archive_model(spark, folder), exclude=False)


def recommend_live_archive_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Live recommendations with text cleaned like the training archive."""
    return recommend_posts(live_posts(spark, folder), archive_model(spark, folder), profile="archive")


def report_fields(posts: DataFrame, model: Model, recommendations: DataFrame) -> DataFrame:
    """The fields of each post's text report, posts without suggestions included.

    ``recommended`` holds ``'target : score'`` strings in rank order, the
    score in units with six decimals.  A post has at most four suggestions,
    so the per-post collect is bounded.
    """
    features = ix.live_features(posts, "live")
    known = rc.known_words(posts, features, model.vocabulary)
    suggested = recommendations.groupBy("query_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "rank",
                    F.concat(F.col("target"), F.lit(" : "), rc.format_score("score_micro")).alias("line"),
                )
            )
        ).alias("_s")
    )
    return (
        posts.select(
            "query_id",
            "raw",
            F.array_join(live_tokens(F.col("body")), " ").alias("text"),
            F.transform("hashtags", lambda h: F.lower(h)).alias("hashtags_used"),
        )
        .join(known, "query_id", "left")
        .join(suggested, "query_id", "left")
        .select(
            "query_id",
            "raw",
            "text",
            F.coalesce("known_words", F.lit("")).alias("known_words"),
            "hashtags_used",
            F.coalesce(F.transform("_s", lambda s: s["line"]), F.array().cast("array<string>")).alias("recommended"),
        )
    )


def report_text(fields: DataFrame) -> DataFrame:
    """One text block per post: suggestions first, then one ``name = value`` line for each field."""
    suggested = F.when(F.size("recommended") == 0, F.lit("none")).otherwise(F.array_join("recommended", "; "))
    lines = {
        "post": F.col("query_id"),
        "suggest": suggested,
        "has": F.array_join("hashtags_used", ", "),
        "known": F.col("known_words"),
        "words": F.col("text"),
        "source": F.col("raw"),
    }
    block = F.concat_ws("\n", *[F.concat(F.lit(f"{name} = "), value) for name, value in lines.items()])
    return fields.select("query_id", block.alias("report"))


def render_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Report fields of every usable live post; the reports' text goes to ``out``/text."""
    out = out or run_folder(spark, "reports")
    posts = live_posts(spark, folder)
    model = archive_model(spark, folder)
    fields = stored(report_fields(posts, model, recommend_posts(posts, model)), f"{out}/fields")
    write_reports(report_text(fields), f"{out}/text")
    return fields


def serve_saved_model(spark: SparkSession, folder: str, model_path: str, out: str | None = None) -> DataFrame:
    """One text report per usable live post, from the model saved at ``model_path`` alone.

    Under ``out``: ``rejects`` holds unusable messages with their reason,
    ``text`` the reports; both replace an earlier run's.
    """
    out = out or run_folder(spark, "served_reports")
    split_live_rejects(spark, folder, f"{out}/rejects")
    posts, model = live_posts(spark, folder), load_model(spark, model_path)
    reports = stored(report_text(report_fields(posts, model, recommend_posts(posts, model))), f"{out}/reports")
    write_reports(reports, f"{out}/text")
    return reports
