"""Scoring: sparse indicator matrices times query feature vectors.

A target's score for a query is the sum of ``llr_micro`` over the model's
indicators (modality, target, feature) whose (modality, feature) is among
the query's distinct features.  Scores are exact integer sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagcast.operators.ordering import with_positions
from tagcast.operators.skew import salted_join, tasks_for
from tagcast.session import run_folder
from tagcast.sources.tables import stored

RESULTS_PER_POST = 4
RESULTS_PER_TEXT = 10

# A model of at most this size is broadcast to every task; its size is summed up first.
BROADCAST_MODEL_BYTES = 256 << 20
# What a row takes beside its strings.
_ROW_BYTES = 64

# Indicators of one feature that travel together.
LIST_LENGTH = 128

# Indicators that a cell of the scoring product holds in memory, and matches that it adds up.
CELL_INDICATORS = 8_000_000
ROWS_PER_CELL = 200_000_000
# A model is copied to more cells than it must be as long as its copies hold at most this many indicators.
SPREAD_INDICATORS = 16_000_000


def model_fits_broadcast(indicators: DataFrame, limit: int = BROADCAST_MODEL_BYTES) -> bool:
    """True when the indicators take at most ``limit`` bytes in memory."""
    size = F.octet_length("target") + F.octet_length("feature") + _ROW_BYTES
    return (indicators.agg(F.sum(size)).first()[0] or 0) <= limit


def matches(
    features: DataFrame,
    indicators: DataFrame,
    query: str = "query_id",
    target: str = "target",
    small: bool | None = None,
    **hot_options,
) -> DataFrame:
    """(query_id, modality, target, llr_micro) for every matched indicator, partitioned by query.

    A ``small`` model (measured unless given) is broadcast, so only the features
    are shuffled.  In a larger one, a common feature (a frequent word) is held by
    many queries and predicts many targets.  Its queries are spread over salts,
    and its indicators go to each query as short lists.  The lists are only
    opened where the query's matches are added up: what is shuffled stays far
    smaller than the product.  Either way tasks are sized by the product's exact
    row count, and all sums by query follow without another shuffle.
    """
    features = features.select(query, "modality", "feature")
    shared = features.groupBy("modality", "feature").agg(F.count(F.lit(1)).alias("_n_queries"))
    held = indicators.groupBy("modality", "feature").agg(F.count(F.lit(1)).alias("_n_targets"))
    product = shared.join(held, ["modality", "feature"]).agg(F.sum(F.col("_n_queries") * F.col("_n_targets"))).first()[0]
    tasks = tasks_for(features.sparkSession, product)
    if model_fits_broadcast(indicators) if small is None else small:
        model = F.broadcast(indicators.select("modality", "feature", target, "llr_micro"))
        return features.repartition(tasks, query).join(model, ["modality", "feature"]).select(query, "modality", target, "llr_micro")
    list_id = F.pmod(F.xxhash64(target), F.ceil(F.col("_n_targets") / LIST_LENGTH))
    lists = (
        indicators.join(held, ["modality", "feature"])
        .groupBy("modality", "feature", list_id.alias("_list"))
        .agg(F.collect_list(F.struct(target, "llr_micro")).alias("_targets"))
        .drop("_list")
    )
    found = salted_join(features, lists, ["modality", "feature"], shared, "_n_queries", spread=[query], **hot_options)
    return found.repartition(tasks, query).select(query, "modality", F.inline("_targets"))


def score_modality(features: DataFrame, indicators: DataFrame, **hot_options) -> DataFrame:
    """Partial score per (query_id, modality, target)."""
    return (
        matches(features, indicators, **hot_options)
        .groupBy("query_id", "modality", "target")
        .agg(F.sum("llr_micro").alias("score_micro"))
    )


def combine_scores(partial: DataFrame) -> DataFrame:
    """Unweighted sum of the per-modality scores per (query_id, target)."""
    return partial.groupBy("query_id", "target").agg(F.sum("score_micro").alias("score_micro"))


def exclude_used(scores: DataFrame, used: DataFrame) -> DataFrame:
    """Drop scored targets that the query already uses (``used``: query_id, target).

    A query's used targets are one short list, so the scores stay where they are.
    """
    lists = used.groupBy("query_id").agg(F.collect_set("target").alias("_used")).hint("shuffle_hash")
    unused = F.col("_used").isNull() | ~F.coalesce(F.array_contains("_used", F.col("target")), F.lit(False))
    return scores.join(lists, "query_id", "left").filter(unused).drop("_used")


def top_k(scores: DataFrame, k: int, target: str = "target") -> DataFrame:
    """Best ``k`` targets per query: score descending, then target."""
    w = Window.partitionBy("query_id").orderBy(F.desc("score_micro"), F.asc(target))
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", target, "score_micro")
    )


def _best_of_cell(queries: pa.Table, lists: pa.Table, k: int) -> pa.Table:
    """The ``k`` best targets of each query among the targets of one cell; equal scores go by target id.

    A query's indicator lists are added into one array with a place for each target.
    """
    queries, lists = queries.combine_chunks(), lists.combine_chunks()

    def column(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
        found = table[name].combine_chunks()
        found = found.chunk(0) if isinstance(found, pa.ChunkedArray) else found
        return found.offsets.to_numpy(), found.values.to_numpy(zero_copy_only=False)

    rows, targets, scores = [], [], []
    if queries.num_rows and lists.num_rows:
        ids = lists["_f"].to_numpy()
        order = np.argsort(ids)
        ends, places = column(lists, "_ts")
        weights = column(lists, "_ws")[1]
        first = int(places.min())
        places = places - first
        sums = np.zeros(int(places.max()) + 1, np.int64)
        starts, wanted = column(queries, "_fs")
        at = np.minimum(np.searchsorted(ids, wanted, sorter=order), len(ids) - 1)
        at = np.where(ids[order[at]] == wanted, order[at], -1)
        used_starts, used = column(queries, "_used")
        used = used - first
        for row in range(queries.num_rows):
            spans = [slice(ends[i], ends[i + 1]) for i in at[starts[row] : starts[row + 1]] if i >= 0]
            if not spans:
                continue
            for span in spans:
                sums[places[span]] += weights[span]
            met = np.concatenate([places[span] for span in spans])
            own = used[used_starts[row] : used_starts[row + 1]]
            sums[own[(own >= 0) & (own < len(sums))]] = 0
            for _ in range(k):
                score = sums[met]
                best = score.max()
                if best <= 0:
                    break
                target = met[score == best].min()
                rows.append(row)
                targets.append(target + first)
                scores.append(best)
                sums[target] = 0
            sums[met] = 0
    return pa.table(
        {
            "query_id": queries["query_id"].take(pa.array(rows, pa.int64())),
            "_t": pa.array(targets, pa.int64()),
            "score_micro": pa.array(scores, pa.int64()),
        }
    )


def recommend(
    features: DataFrame,
    indicators: DataFrame,
    used: DataFrame | None = None,
    k: int = RESULTS_PER_POST,
    broadcast_bytes: int = BROADCAST_MODEL_BYTES,
    cell_indicators: int = CELL_INDICATORS,
    **hot_options,
) -> DataFrame:
    """Top-``k`` targets per query; ``used`` targets are removed before the cut.

    The product of queries and model is cut into cells: a range of targets, with
    at most about ``cell_indicators`` indicators, meets a part of the queries.  Each
    cell gets its part of either side once and gives only its best ``k`` targets
    per query, so no candidate is ever shuffled.  Weights are positive, and the
    model holds each (modality, target, feature) once.

    Target ids follow the order of names, which decides between equal scores.
    When the model takes at most ``broadcast_bytes``, its names are broadcast.
    """
    spark = features.sparkSession
    small = model_fits_broadcast(indicators, broadcast_bytes)
    sized = F.broadcast if small else (lambda df: df)
    key = ["modality", "feature"]
    features = features.select("query_id", *key).filter(F.col("query_id").isNotNull())
    targets = with_positions(indicators.select("target").distinct(), [F.col("target")]).withColumnRenamed("position", "_t")
    targets = stored(targets, run_folder(spark, "targets"))
    shared = features.groupBy(*key).agg(F.count(F.lit(1)).alias("_n_queries"))
    held = indicators.groupBy(*key).agg(F.count(F.lit(1)).alias("_n_targets"))
    # Written, as row ids must stay the same each time they are read.
    names = held.join(shared, key).withColumn("_f", F.monotonically_increasing_id())
    names = stored(names, run_folder(spark, "features_met"))
    sums = names.agg(F.sum("_n_targets"), F.sum("_n_queries"), F.sum(F.col("_n_queries") * F.col("_n_targets"))).first()
    n_held, n_asked, product = (n or 0 for n in sums)
    ranges = max(1, -(-n_held // cell_indicators))
    width = max(1, -(-targets.count() // ranges))
    parts = max(
        1,
        -(-product // (ranges * ROWS_PER_CELL)),
        -(-n_asked // cell_indicators),
        min(int(spark.conf.get("spark.sql.shuffle.partitions")), SPREAD_INDICATORS // max(1, n_held)),
    )
    ids = names.select(*key, "_f")
    if small:
        known = features.join(F.broadcast(ids), key)
    else:
        known = salted_join(features, ids, key, names, "_n_queries", spread=["query_id"], hashed=True, **hot_options)
    queries = known.groupBy("query_id").agg(F.collect_list("_f").alias("_fs"))
    none = F.array().cast("array<bigint>")
    if used is None:
        queries = queries.withColumn("_used", none)
    else:
        own = used.select("query_id", "target").join(sized(targets), "target")
        own = own.groupBy("query_id").agg(F.collect_set("_t").alias("_used"))
        queries = queries.join(own, "query_id", "left").withColumn("_used", F.coalesce("_used", none))
    part = F.pmod(F.xxhash64("query_id"), F.lit(parts))
    each_range = F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("_range")
    queries = queries.select("query_id", "_fs", "_used", each_range, part.alias("_part"))
    lists = (
        indicators.select(*key, "target", "llr_micro")
        .join(sized(ids), key)
        .join(sized(targets), "target")
        .groupBy("_f", F.floor(F.col("_t") / width).cast("int").alias("_range"))
        .agg(F.sort_array(F.collect_list(F.struct("_t", "llr_micro"))).alias("_l"))
        .select("_f", "_range", F.col("_l._t").alias("_ts"), F.col("_l.llr_micro").alias("_ws"))
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))
    )
    cell, tasks = ["_range", "_part"], 2 * ranges * parts
    kind = features.schema["query_id"].dataType.simpleString()
    found = (
        queries.repartition(tasks, *cell)
        .groupBy(*cell)
        .cogroup(lists.repartition(tasks, *cell).groupBy(*cell))
        .applyInArrow(lambda q, m: _best_of_cell(q, m, k), f"query_id {kind}, _t bigint, score_micro bigint")
    )
    return top_k(found, k, "_t").join(sized(targets), "_t").select("query_id", "rank", "target", "score_micro")


def used_hashtags(features: DataFrame, primary: str = "hashtag") -> DataFrame:
    """The query's own primary-modality features, as targets to exclude."""
    return features.filter(F.col("modality") == primary).select("query_id", F.col("feature").alias("target"))


def encode_features(features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Known features with their vocabulary index; unknown ones are dropped.

    The vocabulary has each feature once and is held as hash tables, so the features are not sorted.
    """
    known = vocabulary.withColumnRenamed("item", "feature").hint("shuffle_hash")
    return features.join(known, ["modality", "feature"]).select("query_id", "modality", "feature", "item_index")


def known_words(queries: DataFrame, features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Space-separated sorted distinct known words of each query ('' when none)."""
    words = features.filter(F.col("modality") == "word").select("query_id", "feature")
    vocab = vocabulary.filter(F.col("modality") == "word").select(F.col("item").alias("feature"))
    known = (
        words.join(vocab.hint("shuffle_hash"), "feature", "left_semi")
        .groupBy("query_id")
        .agg(F.array_join(F.array_sort(F.collect_set("feature")), " ").alias("known_words"))
    )
    return (
        queries.select("query_id")
        .join(known, "query_id", "left")
        .select("query_id", F.coalesce("known_words", F.lit("")).alias("known_words"))
    )


def format_score(score_micro) -> F.Column:
    """Exact decimal rendering of a millionths score with six decimals."""
    whole = F.expr(f"{score_micro} div 1000000").cast("string")
    frac = F.lpad(F.pmod(F.col(score_micro), F.lit(1000000)).cast("string"), 6, "0")
    return F.concat(whole, F.lit("."), frac)
