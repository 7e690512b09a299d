"""Jobs over saved search results: scan, validate, extract, train, recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.functions import archive_tokens
from tagcast.operators import cco, interactions as ix, posts as po
from tagcast.operators.model import (
    Model,
    build_vocabulary,
    decode_indicators,
    has_model,
    index_indicators,
    indicator_rows as _indicator_rows,
    load_model,
    metadata_frame,
    save_model,
)
from tagcast.operators.ordering import with_positions
from tagcast.operators.recommend import RESULTS_PER_POST, RESULTS_PER_TEXT, recommend, used_hashtags
from tagcast.operators.topics import active_terms, track_terms
from tagcast.session import run_folder
from tagcast.sources.pairs import write_pairs
from tagcast.sources.search import scan_search_pages
from tagcast.sources.tables import read_table, stored
from tagcast.functions import query_words


def _posts_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_posts")


# --- scans and validation -------------------------------------------------


def read_search_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored post elements with their page's search term and paging flag."""
    return scan_search_pages(_posts_table(spark, folder), read_table(spark, folder, "search_pages"))


def parse_archive_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid stored rows flattened to post id, body, location, hashtags, mentions."""
    return po.parse_archive_posts(_posts_table(spark, folder))


def split_archive_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stored rows lacking a required field, once per (page_id, slot), as written to their own table."""
    out = out or run_folder(spark, "archive_rejects")
    return stored(po.split_archive_rejects(_posts_table(spark, folder)), out)


def dedupe_archive_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id: first copy and number of copies."""
    return po.dedupe_archive_posts(_posts_table(spark, folder))


def archive_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated valid posts with their content."""
    return po.archive_posts(_posts_table(spark, folder))


def track_terms_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated posts holding a tracked term as a whole token."""
    terms = active_terms(read_table(spark, folder, "tracked_terms"))
    return track_terms(archive_posts(spark, folder), "post_id", archive_tokens(F.col("body")), terms)


def limit_posts(spark: SparkSession, folder: str, n: int = 50000) -> DataFrame:
    """The first ``n`` distinct valid posts by post id."""
    return po.limit_posts(archive_posts(spark, folder), n)


def collection_progress(spark: SparkSession, folder: str, cap: int = 50000) -> DataFrame:
    """Per page, in request order: rows returned, posts new so far, running total.

    A post is new on the first page (by requested_at, then page_id) that
    holds it validly; that first page comes from a partial ``min`` per post.
    The running total uses range-partitioned positions, not a one-task
    window over all pages.
    """
    posts = _posts_table(spark, folder)
    pages = read_table(spark, folder, "search_pages").select("page_id", "requested_at", "next_href")
    n_rows = posts.groupBy("page_id").agg(F.count_distinct("slot").alias("n_rows"))
    valid = po.flatten_archive_posts(posts).filter("valid").select("page_id", "post_id")
    first_page = (
        valid.join(pages.select("page_id", "requested_at"), "page_id")
        .groupBy("post_id")
        .agg(F.min(F.struct("requested_at", "page_id")).alias("first"))
        .groupBy(F.col("first.page_id").alias("page_id"))
        .agg(F.count(F.lit(1)).alias("n_new"))
    )
    per_page = (
        pages.join(n_rows, "page_id", "left")
        .join(first_page, "page_id", "left")
        .select(
            "page_id",
            "requested_at",
            F.col("next_href").isNotNull().alias("has_next"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
        )
    )
    ordered = with_positions(per_page, [F.col("requested_at"), F.col("page_id")], value=F.col("n_new"))
    return ordered.select(
        "page_id",
        "n_rows",
        "n_new",
        F.col("running").cast("bigint").alias("cum_new"),
        (F.col("running") >= cap).alias("reached_cap"),
        "has_next",
    )


# --- pair extraction --------------------------------------------------------


def _pairs_of(spark: SparkSession, folder: str, modality: str) -> DataFrame:
    return ix.extract_interactions(archive_posts(spark, folder), modalities=(modality,)).select("row_id", "item")


def location_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned place name (or the sentinel) per deduplicated post."""
    return _pairs_of(spark, folder, ix.LOCATION)


def word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned body tokens per post, links and empty tokens dropped, repeats kept."""
    return _pairs_of(spark, folder, ix.WORD)


def hashtag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned hashtags per post, or the sentinel."""
    return _pairs_of(spark, folder, ix.HASHTAG)


def mention_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Mentioned account ids per post, or the sentinel."""
    return _pairs_of(spark, folder, ix.MENTION)


def archive_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """All four modalities' pairs of the deduplicated valid posts."""
    return ix.extract_interactions(archive_posts(spark, folder))


def archive_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Each of these pairs once, written for the several readers that follow."""
    return cco.written_matrix(_matrix(spark, folder))


def extract_archive_pairs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Extract pair files from saved search results.

    Writes the quarantine table and headerless ``row_id,item`` files (one
    folder per modality, replacing an earlier run) under ``out``.  The pairs
    are checkpointed once so the files and the returned rows come from the
    same computation.
    """
    out = out or run_folder(spark, "extract_archive_pairs")
    posts = _posts_table(spark, folder)
    po.split_archive_rejects(posts).write.mode("overwrite").parquet(f"{out}/rejects")
    pairs = ix.extract_interactions(po.archive_posts(posts)).checkpoint(eager=True)
    write_pairs(pairs, f"{out}/pairs", mode="overwrite")
    return pairs


# --- training -----------------------------------------------------------------

ARCHIVE_SETTINGS = cco.TrainSettings()


def _vocabulary(matrix: DataFrame, settings: cco.TrainSettings) -> DataFrame:
    trained = matrix.filter(F.col("modality").isin(*settings.modalities))
    return build_vocabulary(ix.drop_sentinel(trained, settings.keep_sentinel_in))


def fit(
    interactions: DataFrame,
    settings: cco.TrainSettings,
    out: str | None = None,
    matrix: DataFrame | None = None,
    version: str = "model",
    **hot_options,
) -> Model:
    """Train, save under ``out`` as ``version`` and return the model as loaded back.

    ``matrix`` may carry the already checkpointed binary interactions.
    """
    spark = interactions.sparkSession
    out = out or run_folder(spark, "model")
    trained = cco.train_cco(interactions, settings, matrix=matrix, **hot_options)
    model = Model(trained.indicators, _vocabulary(trained.matrix, settings), settings, trained.n_rows)
    save_model(model, out, version)
    return load_model(spark, out, version)


def _fit_archive(spark: SparkSession, folder: str, settings: cco.TrainSettings, out: str | None) -> Model:
    matrix = archive_matrix(spark, folder)
    return fit(matrix, settings, out=out, matrix=matrix)


def archive_model(
    spark: SparkSession, folder: str, settings: cco.TrainSettings = ARCHIVE_SETTINGS, path: str | None = None
) -> Model:
    """The model of a folder's saved search results.

    A model already saved at ``path`` is loaded as it is; otherwise one is
    trained and saved there.
    """
    if path and has_model(spark, path):
        return load_model(spark, path)
    return _fit_archive(spark, folder, settings, path)


def archive_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The archive model's vocabulary; it needs the interactions only, no training."""
    return _vocabulary(_matrix(spark, folder), ARCHIVE_SETTINGS)


def train_from_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Indicators of the archive model, as saved and read back; invalid posts go to ``out``/rejects."""
    out = out or run_folder(spark, "train_from_archive")
    split_archive_rejects(spark, folder, f"{out}/rejects")
    return _fit_archive(spark, folder, ARCHIVE_SETTINGS, f"{out}/model").indicators


def train_with_location(spark: SparkSession, folder: str) -> DataFrame:
    """Archive model with location as a fourth trained modality."""
    settings = cco.TrainSettings(modalities=("hashtag", "word", "mention", "location"))
    return archive_model(spark, folder, settings).indicators


def train_keep_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Archive model keeping the ``None`` sentinel as an ordinary item."""
    settings = cco.TrainSettings(keep_sentinel_in=("hashtag", "mention"))
    return archive_model(spark, folder, settings).indicators


def train_per_poster(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators with the poster, not the post, as the row."""
    posts = archive_posts(spark, folder)
    pairs = ix.extract_interactions(posts, row_col="poster_id", modalities=(ix.WORD, ix.HASHTAG, ix.MENTION))
    return fit(pairs, ARCHIVE_SETTINGS).indicators


def model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save the archive model twice to one place and load it back."""
    out = run_folder(spark, "model_save_load")
    model = archive_model(spark, folder)
    save_model(model, out)
    save_model(model, out)
    return load_model(spark, out).indicators


def model_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """The metadata row of the archive model."""
    n_rows = cco.universe_size(archive_interactions(spark, folder)).first()["n_rows"]
    return metadata_frame(spark, ARCHIVE_SETTINGS, n_rows)


def build_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense sorted indices of the archive's trained items."""
    return archive_vocabulary(spark, folder)


def indexed_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Archive indicators with vocabulary indices for target and feature."""
    model = archive_model(spark, folder)
    return index_indicators(model.indicators, model.vocabulary, model.settings.primary)


def decode_items(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed archive indicators mapped back to strings."""
    model = archive_model(spark, folder)
    indexed = index_indicators(model.indicators, model.vocabulary, model.settings.primary)
    return decode_indicators(indexed, model.vocabulary, model.settings.primary)


def indicator_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One sparse map of features to weights per (modality, target)."""
    return _indicator_rows(archive_model(spark, folder).indicators)


# --- training steps, each on its own -----------------------------------------


def _matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ix.post_matrix(archive_posts(spark, folder))


def interaction_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (modality, row_id, item) of the archive pairs."""
    return _matrix(spark, folder)


def universe_size(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct row ids over all modalities."""
    return cco.universe_size(_matrix(spark, folder))


def item_marginals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (modality, item), sentinel excluded."""
    return cco.item_marginals(ix.drop_sentinel(_matrix(spark, folder)))


def row_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Items per (modality, row_id), sentinel excluded."""
    return cco.row_lengths(ix.drop_sentinel(_matrix(spark, folder)))


def _sampled(spark: SparkSession, folder: str) -> DataFrame:
    matrix = ix.drop_sentinel(archive_matrix(spark, folder).filter(F.col("modality").isin(*ix.TRAINED_MODALITIES)))
    return stored(cco.downsample(matrix), run_folder(spark, "sampled"))


def downsample_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Archive pairs thinned with cap 500 and seed 1234."""
    return _sampled(spark, folder)


def cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """k11 of every ordered pair of different hashtags."""
    counts = cco.cooccurrence_counts(_sampled(spark, folder), ix.HASHTAG)
    return counts.filter(F.col("modality") == ix.HASHTAG).select("target", "feature", "k11")


def cross_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """k11 of each hashtag against each word and mention."""
    counts = cco.cooccurrence_counts(_sampled(spark, folder), ix.HASHTAG)
    return counts.filter(F.col("modality") != ix.HASHTAG)


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    matrix = archive_matrix(spark, folder)
    return cco.train_cco(matrix, ARCHIVE_SETTINGS, matrix=matrix).scored


def llr_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every co-occurring pair with its contingency table and LLR."""
    return _scored(spark, folder)


def top_indicators(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten strongest features per (modality, target)."""
    return cco.top_indicators(_scored(spark, folder), k)


# --- recommendations -----------------------------------------------------------


def recommend_from_own_model(interactions: DataFrame, settings: cco.TrainSettings) -> DataFrame:
    """Train on interactions, then recommend to each of their rows."""
    return recommend_to_rows(cco.binary_matrix(interactions), settings)


def recommend_to_rows(matrix: DataFrame, settings: cco.TrainSettings) -> DataFrame:
    """Train on a written binary matrix, then recommend to each of its rows.

    A row's features are its distinct non-sentinel items; its own primary
    items are excluded from its suggestions.
    """
    model = fit(matrix, settings, matrix=matrix)
    features = ix.features_from_interactions(matrix, settings.modalities)
    return recommend(features, model.indicators, used_hashtags(features, settings.primary), RESULTS_PER_POST)


def train_posts(posts: DataFrame, settings: cco.TrainSettings = ARCHIVE_SETTINGS) -> DataFrame:
    """Indicators trained on any posts table (post_id, body, location, hashtags, mentions)."""
    return fit(ix.extract_interactions(posts), settings).indicators


def recommend_posts_table(posts: DataFrame, settings: cco.TrainSettings = ARCHIVE_SETTINGS) -> DataFrame:
    """Four hashtags per post of any posts table, from the model of that table."""
    return recommend_from_own_model(ix.extract_interactions(posts), settings)


def _recommend_posts(spark: SparkSession, folder: str, settings: cco.TrainSettings) -> DataFrame:
    return recommend_to_rows(archive_matrix(spark, folder), settings)


def recommend_archive_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Four hashtags per archived post from the model of the same archive."""
    return _recommend_posts(spark, folder, ARCHIVE_SETTINGS)


def recommend_with_location(spark: SparkSession, folder: str) -> DataFrame:
    """Four hashtags per archived post, with location as a fourth signal."""
    settings = cco.TrainSettings(modalities=("hashtag", "word", "mention", "location"))
    return _recommend_posts(spark, folder, settings)


def text_features(texts: DataFrame) -> DataFrame:
    """Distinct words of each free-text query, as word features."""
    return (
        texts.filter(F.col("query_text").isNotNull())
        .select("query_id", F.explode(F.array_distinct(query_words(F.col("query_text")))).alias("feature"))
        .select("query_id", F.lit(ix.WORD).alias("modality"), "feature")
    )


def recommend_for_texts(texts: DataFrame, model: Model, k: int = RESULTS_PER_TEXT) -> DataFrame:
    """Top-``k`` hashtags for free text, from the word indicators only."""
    features = text_features(texts)
    words = model.indicators.filter(F.col("modality") == ix.WORD)
    used = features.select("query_id", F.col("feature").alias("target"))
    return recommend(features, words, used, k)


def recommend_query_texts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Ten hashtags per free-text query from the archive model, saved at ``model_path`` or trained."""
    texts = read_table(spark, folder, "text_queries").select("query_id", "query_text")
    return recommend_for_texts(texts, archive_model(spark, folder, path=model_path))
