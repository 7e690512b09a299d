"""How well suggestions find a hashtag that was hidden from its post.

Every hashtag of a post is hidden once.  Hiding one only takes its own
indicators out of the post's scores, so each post is scored once, whatever its
number of hashtags, and only targets that can still come before the hidden one
are compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagcast.operators.cco import item_marginals
from tagcast.operators.interactions import HASHTAG, MENTION, SENTINEL, WORD
from tagcast.operators.ordering import with_positions
from tagcast.operators.recommend import exclude_used, matches, model_fits_broadcast, used_hashtags
from tagcast.session import checkpoint_root

ALL, POPULAR = "all", "popular"
SCORED = (ALL, HASHTAG, WORD, MENTION)


def _signal_scores(found: DataFrame) -> DataFrame:
    """Per (query_id, target) the score from all features and from each modality alone."""
    parts = [F.sum(F.when(F.col("modality") == m, F.col("llr_micro")).otherwise(0)).alias(m) for m in SCORED[1:]]
    return found.groupBy("query_id", "target").agg(F.sum("llr_micro").alias(ALL), *parts)


def _without_hidden(scores: DataFrame, indicators: DataFrame, small: bool) -> DataFrame:
    """Take what the hidden hashtag adds, as hashtag and as word, out of the scores.

    With a ``small`` model the scores stay where they are.
    """
    amount = [F.sum(F.when(F.col("modality") == m, F.col("llr_micro"))).alias(f"lost_{m}") for m in (HASHTAG, WORD)]
    lost = indicators.groupBy(F.col("feature").alias("hidden"), "target").agg(*amount)
    lost = F.broadcast(lost) if small else lost
    as_tag = F.coalesce(f"lost_{HASHTAG}", F.lit(0))
    as_word = F.when(F.col("in_words"), F.coalesce(f"lost_{WORD}", F.lit(0))).otherwise(0)
    less = {ALL: as_tag + as_word, HASHTAG: as_tag, WORD: as_word}
    joined = scores.join(lost, ["hidden", "target"], "left")
    return joined.withColumns({s: F.col(s) - x for s, x in less.items()}).drop(f"lost_{HASHTAG}", f"lost_{WORD}")


def hidden_ranks(features: DataFrame, indicators: DataFrame) -> DataFrame:
    """Where each hidden hashtag ranks among the targets, by all features and by each modality.

    ``features`` holds distinct (query_id, modality, feature).  One row per
    query and hashtag (``hidden``), with a null rank where nothing points to it.
    The query's other hashtags take no rank.

    The hidden hashtags are scored first, by their own indicators alone.  They
    then go to the scores of all targets, which are compared where they are
    made and neither written nor shuffled.
    """
    checkpoint_root(features.sparkSession)
    small = model_fits_broadcast(indicators)
    used = used_hashtags(features)
    pointing = features.join(used, "query_id").join(indicators, ["modality", "feature", "target"])
    words = features.filter(F.col("modality") == WORD).select("query_id", F.col("feature").alias("target"), F.lit(True).alias("in_words"))
    own = (
        used.join(words, ["query_id", "target"], "left")
        .join(_signal_scores(pointing), ["query_id", "target"], "left")
        .withColumn("hidden", F.col("target"))
    )
    own = _without_hidden(own, indicators, small).select(
        "query_id", "hidden", F.coalesce("in_words", F.lit(False)).alias("in_words"), *[F.coalesce(s, F.lit(0)).alias(f"own_{s}") for s in SCORED]
    ).checkpoint()

    def ranked(signal: str) -> Column:
        return F.col(f"own_{signal}") > 0

    may_lead = F.lit(False)
    for s in SCORED:
        may_lead = may_lead | (ranked(s) & (F.col(s) >= F.col(f"own_{s}")))
    tagged = features.join(used.select("query_id"), "query_id", "left_semi")
    rivals = exclude_used(_signal_scores(matches(tagged, indicators, small=small)), used)
    compared = _without_hidden(rivals.join(own.hint("shuffle_hash"), "query_id").filter(may_lead), indicators, small)

    def leads(signal: str) -> Column:
        theirs, mine = F.col(signal), F.col(f"own_{signal}")
        return (theirs > mine) | ((theirs == mine) & (F.col("target") < F.col("hidden")))

    ahead = compared.groupBy("query_id", "hidden").agg(*[F.count_if(leads(s)).alias(s) for s in SCORED])
    return own.join(ahead, ["query_id", "hidden"], "left").select(
        "query_id", "hidden", *[F.when(ranked(s), F.coalesce(s, F.lit(0)) + 1).alias(s) for s in SCORED]
    )


def popular_ranks(features: DataFrame, matrix: DataFrame) -> DataFrame:
    """Where each hidden hashtag ranks when the hashtags most rows of ``matrix`` hold come first."""
    tags = item_marginals(matrix.filter((F.col("modality") == HASHTAG) & (F.col("item") != SENTINEL)))
    places = with_positions(tags.select("item", "n_rows"), [F.desc("n_rows"), F.asc("item")]).select(F.col("item").alias("target"), "position")
    others_before = F.row_number().over(Window.partitionBy("query_id").orderBy(F.asc_nulls_last("position"))) - 1
    return (
        used_hashtags(features)
        .join(places, "target", "left")
        .select("query_id", F.col("target").alias("hidden"), (F.col("position") + 1 - others_before).alias(POPULAR))
    )


def hit_rates(ranks: DataFrame, signals: tuple[str, ...]) -> DataFrame:
    """One row per signal: cases, ranked cases, and hits within 1, 4 and 10; also without any case."""
    n = F.count(F.lit(1))
    rows = [
        F.struct(
            F.lit(s).alias("signal"),
            n.alias("n_cases"),
            F.count(s).alias("n_ranked"),
            *[F.count_if(F.col(s) <= k).alias(f"hits_{k}") for k in (1, 4, 10)],
            F.try_divide(F.count_if(F.col(s) <= 4), n).alias("hit_rate"),
        )
        for s in signals
    ]
    return ranks.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
