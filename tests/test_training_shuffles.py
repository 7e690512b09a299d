"""Training moves pairs between tasks only where it must."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagcast.operators import cco, interactions as ix, recommend as rc
from tests.test_growth import plan_of


def pairs(spark):
    rows = [("word", str(i), f"w{j}") for i in range(30) for j in range(i % 12)] + [("word", None, "w0"), ("word", "3", None)]
    return cco.written_matrix(spark.createDataFrame(rows, "modality string, row_id string, item string"))


def test_sampling_leaves_pairs_where_they_are(spark):
    matrix = pairs(spark)
    thinned = cco.downsample(matrix, max_interactions=4)
    assert "Exchange hashpartitioning" not in plan_of(thinned)
    m = F.greatest("n_items", "n_rows")
    plain = matrix.join(cco.row_lengths(matrix), ["modality", "row_id"]).join(cco.item_marginals(matrix), ["modality", "item"])
    drawn = cco.sample_hash(cco.SEED, F.col("modality"), F.col("row_id"), F.col("item"))
    expected = sorted(plain.filter(drawn * m < 4 * (1 << 32)).select(matrix.columns).collect())
    assert sorted(thinned.collect()) == expected and 0 < len(expected) < matrix.count()
    salted = cco.downsample(matrix, max_interactions=4, broadcast_keys=0, hot_rows=1, rows_per_salt=2)
    assert sorted(salted.collect()) == expected


def test_a_live_post_shares_the_row_of_an_archived_one(spark):
    week = dt.date(2026, 3, 9)
    archive = spark.createDataFrame([("word", "1", "soup"), ("hashtag", "1", "t")], "modality string, row_id string, item string")
    posts = spark.createDataFrame(
        [("1", "soup bread", ["T"], ["7"], week), ("2", "soup soup", ["t"], ["7"], week)],
        "query_id string, body string, hashtags array<string>, mentions array<string>, week date",
    )
    found = {tuple(r) for r in ix.dated_matrix(archive, posts).collect()}
    assert found == {
        ("word", "1", "soup", None), ("hashtag", "1", "t", None), ("word", "1", "bread", week), ("mention", "1", "7", week),
        ("word", "2", "soup", week), ("hashtag", "2", "t", week), ("mention", "2", "7", week),
    }
    assert ix.dated_matrix(archive, posts).count() == 7


def test_features_are_encoded_without_sorting_them(spark):
    features = spark.createDataFrame([("1", "word", "soup"), ("1", "word", "new")], "query_id string, modality string, feature string")
    vocabulary = spark.createDataFrame([("word", "soup", 4)], "modality string, item string, item_index bigint")
    found = rc.encode_features(features, vocabulary)
    assert "Sort" not in plan_of(found)
    assert [tuple(r) for r in found.collect()] == [("1", "word", "soup", 4)]
