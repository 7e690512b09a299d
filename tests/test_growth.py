"""Large steps are laid out so that they grow no faster than their input."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tagcast import schemas
from tagcast.operators import cco, evaluation as ev, interactions as ix, posts as po, recommend as rc
from tagcast.sources import live as lv


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def posts(spark):
    rows = [
        (str(i), f"Soup, soup! w{i % 7} \u2003 w{i % 5}... -- http://t.example/{i}", "Town", ["Soup", "soup", f"T{i % 4}"], ["7", "7"])
        for i in range(40)
    ]
    return spark.createDataFrame(rows, "post_id string, body string, location string, hashtags array<string>, mentions array<string>")


def test_posts_give_their_binary_matrix_without_a_shuffle(spark):
    found = ix.post_matrix(posts(spark))
    assert "Exchange" not in plan_of(found)
    assert sorted(found.collect()) == sorted(ix.interaction_matrix(ix.extract_interactions(posts(spark))).collect())


def test_pairs_are_ranked_where_they_are_counted(spark):
    matrix = cco.written_matrix(ix.drop_sentinel(ix.post_matrix(posts(spark))))
    scored = cco.scored_pairs(matrix, 40, "hashtag")
    counted = cco.score_counts(cco.cooccurrence_counts(matrix, "hashtag"), cco.item_marginals(matrix), 40, "hashtag")
    assert sorted(scored.collect()) == sorted(counted.select(scored.columns).collect())
    assert "hashpartitioning(modality#" not in plan_of(cco.top_indicators(scored)).split("REPARTITION_BY_NUM")[0]


def test_scores_are_summed_and_sifted_where_they_are_made(spark):
    matrix = cco.written_matrix(ix.drop_sentinel(ix.post_matrix(posts(spark))))
    model = cco.top_indicators(cco.scored_pairs(matrix, 40, "hashtag")).localCheckpoint()
    features = ix.features_from_interactions(matrix).localCheckpoint()
    used = rc.used_hashtags(features)
    found = rc.exclude_used(rc.combine_scores(rc.score_modality(features, model)), used)
    assert "hashpartitioning(query_id" in plan_of(found)
    assert "target#" not in "".join(x for x in plan_of(found).split("REPARTITION_BY_NUM")[0].splitlines() if "Exchange" in x)
    plain = (
        features.join(model, ["modality", "feature"])
        .groupBy("query_id", "target")
        .agg(F.sum("llr_micro").alias("score_micro"))
        .join(used, ["query_id", "target"], "left_anti")
    )
    assert sorted(found.collect()) == sorted(plain.select(found.columns).collect())


def test_a_small_model_leaves_only_features_to_shuffle(spark):
    matrix = cco.written_matrix(ix.drop_sentinel(ix.post_matrix(posts(spark))))
    model = cco.top_indicators(cco.scored_pairs(matrix, 40, "hashtag")).localCheckpoint()
    features = ix.features_from_interactions(matrix).localCheckpoint()
    small = rc.combine_scores(rc.score_modality(features, model))
    large = rc.combine_scores(rc.score_modality(features, model, small=False))
    assert plan_of(small).count("Exchange hashpartitioning") == 1
    assert sorted(small.collect()) == sorted(large.collect()) != []


def test_hidden_hashtags_are_compared_where_scores_are_made(spark):
    matrix = cco.written_matrix(ix.drop_sentinel(ix.post_matrix(posts(spark))))
    model = cco.top_indicators(cco.scored_pairs(matrix, 40, "hashtag")).localCheckpoint()
    found = ev.hidden_ranks(ix.features_from_interactions(matrix), model)
    shuffles = [line for line in plan_of(found).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("target#" in line and "feature#" not in line for line in shuffles)


def test_first_copies_are_sorted_only_after_the_posts_are_spread(spark):
    empty = spark.createDataFrame([], schemas.SEARCH_POSTS)
    raw = spark.createDataFrame([], schemas.LIVE_POSTS)
    for found in (po.archive_posts(empty), lv.first_live_posts(lv.parse_live_posts(raw))):
        before_shuffle = plan_of(found).split("Exchange hashpartitioning")
        assert len(before_shuffle) == 2 and "Sort" not in before_shuffle[1]


def test_each_live_message_is_parsed_once(spark):
    raw = spark.createDataFrame([], schemas.LIVE_POSTS)
    for found in (lv.parse_live_posts(raw), lv.split_live_rejects(raw)):
        assert plan_of(found).count("parseJson(") == 1


def test_candidates_are_ranked_before_any_shuffle_however_the_product_is_cut(spark):
    matrix = cco.written_matrix(ix.drop_sentinel(ix.post_matrix(posts(spark))))
    model = cco.top_indicators(cco.scored_pairs(matrix, 40, "hashtag")).localCheckpoint()
    features = ix.features_from_interactions(matrix).localCheckpoint()
    used = rc.used_hashtags(features).filter("target <> 'soup'").localCheckpoint()
    scores = features.join(model, ["modality", "feature"]).groupBy("query_id", "target").agg(F.sum("llr_micro").alias("score_micro"))
    plain = sorted(rc.top_k(scores.join(used, ["query_id", "target"], "left_anti"), 3).collect())
    whole = rc.recommend(features, model, used, 3)
    in_cells = rc.recommend(features, model, used, 3, broadcast_bytes=0, cell_indicators=7)
    assert sorted(whole.collect()) == sorted(in_cells.collect()) == plain != []
    for found in (whole, in_cells):
        assert "sum(llr_micro" not in plan_of(found) and "inline(" not in plan_of(found)


def test_features_are_told_apart_as_strings(spark):
    live = posts(spark).withColumnRenamed("post_id", "query_id")
    found = ix.live_features(live)
    assert "array_distinct(concat(" not in plan_of(found)
    assert found.count() == found.distinct().count() > 0
