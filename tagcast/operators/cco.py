"""Correlated cross-occurrence (CCO) training.

Given binary interactions ``(modality, row_id, item)`` and a *primary*
modality whose items are recommended (the *targets*), learn for each target
and each modality the features whose co-occurrence with the target is most
surprising by Dunning's log-likelihood ratio.

The rules:

1. Binarise: distinct (modality, row_id, item).
2. Universe: ``N`` = distinct row ids over all modalities, taken before the
   sentinel is dropped.
3. Sample: within a modality let ``m = max(items of the row, rows of the
   item)`` and ``h`` the first 8 hex digits of
   ``md5('seed|modality|row_id|item')``; keep when ``h * m < cap * 2^32``.
   Pairs with ``m <= cap`` always stay.
4. Count after sampling: ``a`` rows with the target, ``b`` rows with the
   feature, ``k11`` rows with both; ``k12 = a - k11``, ``k21 = b - k11``,
   ``k22 = N - a - b + k11``.  Target = feature is skipped in the primary
   modality only.
5. Score: ``LLR = 2 * sum(k * ln(k * N / (row margin * column margin)))``,
   empty cells adding 0; ``llr_micro = floor(max(LLR, 0) * 1e6 + 0.5)``.
6. Prune: keep the ``max_indicators`` best per (modality, target), ties by
   feature.

Integer weights make every later sum exact and independent of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagcast.functions import sample_hash
from tagcast.operators.interactions import drop_sentinel, interaction_matrix
from tagcast.operators.skew import salted_join, tasks_for
from tagcast.session import run_folder
from tagcast.sources.tables import stored

MAX_INTERACTIONS = 500
MAX_INDICATORS = 100
SEED = 1234
# Rows and items above the sampling cap that are broadcast; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
_TWO_32 = 1 << 32


def universe_size(matrix: DataFrame) -> DataFrame:
    """One row: ``n_rows`` = distinct row ids over all modalities."""
    return matrix.select("row_id").distinct().agg(F.count(F.lit(1)).alias("n_rows"))


def item_marginals(matrix: DataFrame) -> DataFrame:
    """Distinct rows holding each (modality, item); ``matrix`` must be binary."""
    return matrix.groupBy("modality", "item").agg(F.count(F.lit(1)).alias("n_rows"))


def row_lengths(matrix: DataFrame) -> DataFrame:
    """Distinct items of each (modality, row_id); ``matrix`` must be binary."""
    return matrix.groupBy("modality", "row_id").agg(F.count(F.lit(1)).alias("n_items"))


def _with_excess(
    pairs: DataFrame, counts: DataFrame, column: str, cap: int, spread: list[str], broadcast_keys: int, **hot_options
) -> DataFrame:
    """Add ``column`` of the keys above ``cap``; for all others it is null.

    At most one key for every ``cap`` pairs is above it, so these keys are
    broadcast, unless there are more than ``broadcast_keys``.
    """
    on = [c for c in counts.columns if c != column]
    excess = stored(counts.filter(F.col(column) > cap), run_folder(pairs.sparkSession, "excess"))
    if excess.count() <= broadcast_keys:
        return pairs.join(F.broadcast(excess), on, "left")
    return salted_join(pairs, excess, on, excess, column, spread=spread, how="left", hashed=True, **hot_options)


def downsample(
    matrix: DataFrame,
    max_interactions: int = MAX_INTERACTIONS,
    seed: int = SEED,
    broadcast_keys: int = BROADCAST_KEYS,
    **hot_options,
) -> DataFrame:
    """Thin long rows and frequent items with a repeatable hash test.

    ``h * m < cap * 2^32`` is evaluated as ``h <= (cap * 2^32 - 1) div m`` so
    the product never overflows, whatever ``m`` grows to.  Only lengths and
    counts above the cap can thin anything, so only those are looked up, and the
    pairs stay where they are.  Should they be too many to broadcast, they are
    joined with hot keys salted: a poster with a tenth of all posts, or an item
    in a third of all rows, is spread over tasks.
    """
    options = {"cap": max_interactions, "broadcast_keys": broadcast_keys, **hot_options}
    whole = matrix.dropna(subset=["modality", "row_id", "item"])
    with_rows = _with_excess(whole, row_lengths(matrix), "n_items", spread=["item"], **options)
    with_both = _with_excess(with_rows, item_marginals(matrix), "n_rows", spread=["row_id"], **options)
    m = F.greatest("n_items", "n_rows")
    bound = F.expr(f"{max_interactions * _TWO_32 - 1} div greatest(n_items, n_rows)")
    keep = sample_hash(seed, F.col("modality"), F.col("row_id"), F.col("item")) <= bound
    return with_both.filter(m.isNull() | keep).select("modality", "row_id", "item")


def cooccurrence_counts(sampled: DataFrame, primary: str) -> DataFrame:
    """k11 for every (modality, target, feature) sharing a sampled row.

    One join on ``row_id`` of the primary items against all items: the
    sampling cap bounds every row, so no row id is hot and the per-row
    product is bounded.  The count is a hash aggregate with map-side
    combine.  Equal strings are skipped in the primary modality only.
    """
    targets = sampled.filter(F.col("modality") == primary).select("row_id", F.col("item").alias("target"))
    features = sampled.select("modality", "row_id", F.col("item").alias("feature"))
    return (
        targets.join(features, "row_id")
        .filter((F.col("modality") != primary) | (F.col("target") != F.col("feature")))
        .groupBy("modality", "target", "feature")
        .agg(F.count(F.lit(1)).alias("k11"))
    )


def llr_micro(k11: Column, k12: Column, k21: Column, k22: Column) -> Column:
    """Dunning's G statistic in millionths, rounded half up, floored at 0."""
    d = [c.cast("double") for c in (k11, k12, k21, k22)]
    n = d[0] + d[1] + d[2] + d[3]
    r1, r2 = d[0] + d[1], d[2] + d[3]
    c1, c2 = d[0] + d[2], d[1] + d[3]

    def cell(k: Column, r: Column, c: Column) -> Column:
        return F.when(k > 0, k * F.ln((k * n) / (r * c))).otherwise(F.lit(0.0))

    g = F.lit(2.0) * (((cell(d[0], r1, c1) + cell(d[1], r1, c2)) + cell(d[2], r2, c1)) + cell(d[3], r2, c2))
    return F.floor(F.greatest(g, F.lit(0.0)) * F.lit(1e6) + F.lit(0.5)).cast("bigint")


def scored_pairs(sampled: DataFrame, n_rows: int, primary: str) -> DataFrame:
    """Count every co-occurring pair and score it, in one pass over the sampled rows.

    The items of a row are gathered once, each with the number of rows that hold it,
    and travel together to each of the row's targets.  There the
    pairs are made, counted, scored and, by ``top_indicators``, ranked without another
    shuffle.  Sampling has bounded both a row's items and a target's rows, so no list is
    long and no target is hot.  ``n_rows`` is the universe size ``N``.
    """
    items = sampled.join(item_marginals(sampled), ["modality", "item"])
    lists = (
        items.repartition("row_id")
        .groupBy("row_id", "modality")
        .agg(F.collect_list(F.struct("item", F.col("n_rows").alias("n"))).alias("held"))
        .groupBy("row_id")
        .agg(F.collect_list(F.struct("modality", F.col("held.item").alias("feature"), F.col("held.n").alias("b"))).alias("lists"))
    )
    own = F.get(F.filter("lists", lambda x: x["modality"] == primary), F.lit(0))
    targets = lists.select("lists", F.inline(F.arrays_zip(own["feature"], own["b"])).alias("target", "a"))
    pairs = (
        targets.select("target", "a", "lists")
        .repartition(tasks_for(sampled.sparkSession, _pair_rows(sampled, primary)), "target")
        .select("target", "a", F.inline("lists"))
        .select("modality", "target", "a", F.inline(F.arrays_zip("feature", "b")))
        .filter((F.col("modality") != primary) | (F.col("target") != F.col("feature")))
        .groupBy("modality", "target", "feature")
        .agg(F.count(F.lit(1)).alias("k11"), F.max("a").alias("a"), F.max("b").alias("b"))
    )
    return _with_llr(pairs, n_rows)


def _pair_rows(sampled: DataFrame, primary: str) -> int:
    """How many (row, target, item) there are."""
    per_row = sampled.groupBy("row_id").agg(F.count_if(F.col("modality") == primary).alias("t"), F.count(F.lit(1)).alias("n"))
    return per_row.agg(F.sum(F.col("t") * F.col("n"))).first()[0]


def score_counts(counts: DataFrame, marg: DataFrame, n_rows: int, primary: str) -> DataFrame:
    """Score counted pairs, given how many sampled rows hold each item (modality, item, n_rows)."""
    a = marg.filter(F.col("modality") == primary).select(F.col("item").alias("target"), F.col("n_rows").alias("a"))
    b = marg.select("modality", F.col("item").alias("feature"), F.col("n_rows").alias("b"))
    return _with_llr(counts.join(a, "target").join(b, ["modality", "feature"]), n_rows)


def _with_llr(pairs: DataFrame, n_rows: int) -> DataFrame:
    """The contingency table and LLR of pairs with ``k11`` and the rows of their target (``a``) and feature (``b``)."""
    cells = pairs.withColumn("_n", F.lit(int(n_rows)).cast("bigint")).select(
        "modality",
        "target",
        "feature",
        "k11",
        (F.col("a") - F.col("k11")).alias("k12"),
        (F.col("b") - F.col("k11")).alias("k21"),
        (F.col("_n") - F.col("a") - F.col("b") + F.col("k11")).alias("k22"),
    )
    return cells.withColumn("llr_micro", llr_micro(F.col("k11"), F.col("k12"), F.col("k21"), F.col("k22")))


def top_indicators(scored: DataFrame, k: int = MAX_INDICATORS) -> DataFrame:
    """The ``k`` strongest positive features per (modality, target).

    ``row_number() <= k`` over a window is planned as a window group limit:
    each map task keeps only its own top ``k`` per target before the
    shuffle, so a target co-occurring with millions of features never
    brings them all to one task.
    """
    w = Window.partitionBy("modality", "target").orderBy(F.desc("llr_micro"), F.asc("feature"))
    return (
        scored.filter(F.col("llr_micro") > 0)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("modality", "target", "feature", "k11", "llr_micro", "rank")
    )


@dataclass(frozen=True)
class TrainSettings:
    """What a model is trained with; saved beside it as one metadata row."""

    primary: str = "hashtag"
    modalities: tuple[str, ...] = ("hashtag", "word", "mention")
    max_interactions: int = MAX_INTERACTIONS
    max_indicators: int = MAX_INDICATORS
    seed: int = SEED
    keep_sentinel_in: tuple[str, ...] = ()
    text_profile: str = "archive"


@dataclass
class Trained:
    """Intermediate tables of one training run (all lazy DataFrames)."""

    matrix: DataFrame
    n_rows: int
    sampled: DataFrame
    counts: DataFrame
    scored: DataFrame
    indicators: DataFrame


def binary_matrix(interactions: DataFrame) -> DataFrame:
    """The binarised interactions, written once for the several readers that follow."""
    return written_matrix(interaction_matrix(interactions))


def written_matrix(matrix: DataFrame) -> DataFrame:
    """A binary matrix, written once for the several readers that follow."""
    return stored(matrix, run_folder(matrix.sparkSession, "matrix"))


def train_cco(
    interactions: DataFrame,
    settings: TrainSettings = TrainSettings(),
    matrix: DataFrame | None = None,
    **hot_options,
) -> Trained:
    """Full training from raw (possibly repeated) interactions.

    The binary matrix and the sampled matrix are each read by several
    branches (universe, row lengths, item counts, hot keys, the pair join,
    marginals), so each is written once under the session's checkpoint
    folder: later branches read the columns they need instead of recomputing
    extraction, and lineage is cut should an executor be lost.  ``N`` is one
    aggregate over the written matrix, carried as a literal.  A caller
    that already holds the output of ``binary_matrix`` passes it as
    ``matrix``.
    """
    matrix = matrix if matrix is not None else binary_matrix(interactions)
    n_rows = universe_size(matrix).first()["n_rows"]
    trainable = drop_sentinel(matrix.filter(F.col("modality").isin(*settings.modalities)), settings.keep_sentinel_in)
    sampled = downsample(trainable, settings.max_interactions, settings.seed, **hot_options)
    sampled = stored(sampled, run_folder(sampled.sparkSession, "sampled"))
    counts = cooccurrence_counts(sampled, settings.primary)
    scored = scored_pairs(sampled, n_rows, settings.primary)
    indicators = top_indicators(scored, settings.max_indicators)
    return Trained(matrix, n_rows, sampled, counts, scored, indicators)
