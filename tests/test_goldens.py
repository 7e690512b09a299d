"""Golden values computed by hand from the CCO rules, on small invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagcast.functions import live_tokens, sample_hash
from tagcast.operators import cco, interactions as ix, recommend as rc
from tagcast.plans.archive import fit
from tagcast.sources import live as lv
from tagcast.sources.pairs import parse_pair_lines


def test_archive_word_cleaning(spark):
    # Invented post texts covering punctuation, accents, links, repeats and Unicode spaces.
    texts = ["Hot slice!", "Café_1!", "RT @Bob: #Pizza", "see http://t.co/x", "a !!! a", "a b", "x　y\tz"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "post_id string, body string")
    got = {r[0]: r[1] for r in df.select("post_id", ix.word_items(F.col("body"))).collect()}
    assert got == {
        "0": ["hot", "slice"],
        "1": ["caf_1"],
        "2": ["rt", "bob", "pizza"],
        "3": ["see"],
        "4": ["a", "a"],
        "5": ["a", "b"],
        "6": ["x", "y", "z"],
    }


def test_live_word_cleaning(spark):
    texts = ["Hot slice!", "Café_1!", "see http://t.co/x", "a !!! a", "a b", " lead", "trail  ", ""]
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    got = [r[0] for r in df.select(live_tokens(F.col("body"))).collect()]
    assert got == [["hot", "slice"], ["caf1"], ["see", "httptcox"], ["a", "", "a"], ["ab"], ["", "lead"], ["trail"], [""]]


def test_hashtag_location_and_mention_items(spark):
    rows = [("1", "New York, NY", ["Café", "!!"], ["7"]), ("2", "!!!", ["!!"], []), ("3", None, [], None)]
    df = spark.createDataFrame(rows, "post_id string, location string, hashtags array<string>, mentions array<string>")
    got = df.select(
        "post_id",
        ix.location_items(F.col("location")).alias("loc"),
        ix.hashtag_items(F.col("hashtags")).alias("tags"),
        ix.mention_items(F.col("mentions")).alias("ments"),
    ).collect()
    by_id = {r["post_id"]: (r["loc"], r["tags"], r["ments"]) for r in got}
    assert by_id["1"] == (["newyorkny"], ["caf"], ["7"])
    assert by_id["2"] == (["None"], ["None"], ["None"])
    assert by_id["3"] == (["None"], ["None"], ["None"])


def test_pair_line_parsing(spark):
    # Invented pair-file lines, malformed ones included.
    lines = ["1,a", "1,a,", ",a", "1,", "1,a,b", "1", "", "2,b\r"]
    df = spark.createDataFrame([("word.csv", line) for line in lines], "file_name string, line string")
    got = sorted((r["row_id"], r["item"]) for r in parse_pair_lines(df).collect())
    assert got == sorted([("1", "a"), ("1", "a"), ("", "a"), ("2", "b\r")])


def test_live_message_validation(spark):
    # Invented feed messages: broken JSON, notices, arrays and usable posts.
    payloads = [
        "{bad",
        "",
        "   ",
        '{"limit":{"track":3}}',
        "[1]",
        '{"text":5,"entities":{"hashtags":[],"user_mentions":[]}}',
        '{"id_str":"201","text":"Hot slice, zzz","entities":{"hashtags":[{"text":"Pizza"},{}],"user_mentions":[{"id_str":"7"}]}}',
        ' {"text":"K\\u00e9","entities":{"hashtags":[],"user_mentions":[]}} ',
    ]
    df = spark.createDataFrame(list(enumerate(payloads)), "stream_seq bigint, payload string").withColumn(
        "received_at", F.current_timestamp()
    )
    rejects = {r["stream_seq"]: r["reason"] for r in lv.split_live_rejects(df).collect()}
    assert rejects == {0: "malformed_json", 1: "malformed_json", 2: "malformed_json", 3: "missing_field", 4: "missing_field", 5: "missing_field"}
    posts = {r["stream_seq"]: r for r in lv.parse_live_posts(df).collect()}
    assert posts[6]["query_id"] == "201" and posts[6]["hashtags"] == ["Pizza", ""] and posts[6]["mentions"] == ["7"]
    assert posts[7]["body"] == "Ké" and len(posts[7]["query_id"]) == 64


@pytest.mark.parametrize(
    "cells,expected",
    [
        ((1, 0, 0, 1), 2772589),
        ((10, 0, 0, 10), 27725887),
        ((1, 1, 1, 1), 0),
        ((5, 0, 0, 0), 0),
        ((9, 1, 1, 9), 14722568),
        ((1, 9, 9, 1), 14722568),
        ((1000, 1000, 1000, 100000), 5734342525),
    ],
)
def test_llr_goldens(spark, cells, expected):
    df = spark.createDataFrame([cells], "k11 long, k12 long, k21 long, k22 long")
    got = df.select(cco.llr_micro(F.col("k11"), F.col("k12"), F.col("k21"), F.col("k22"))).first()[0]
    assert got == expected


def test_sampling_hash(spark):
    df = spark.range(1).select(
        sample_hash(1234, F.lit("hashtag"), F.lit("101"), F.lit("pizza")).alias("a"),
        sample_hash(1234, F.lit("hashtag"), F.lit("101"), F.lit("noodle")).alias("b"),
    )
    assert tuple(df.first()) == (4167746228, 276484855)


# Six invented posts: hashtags, body, mentions.
SIX_POSTS = [
    ("101", ["pizza", "cheese"], "hot slice", ["7"]),
    ("102", ["pizza", "cheese"], "hot oven", ["7"]),
    ("103", ["pizza", "beer"], "slice cold", ["8"]),
    ("104", ["beer"], "cold pint", ["8"]),
    ("105", ["beer"], "pint", []),
    ("106", [], "hot", []),
]

SIX_INDICATORS = {
    ("hashtag", "beer", "pizza"): (1, 679596),
    ("hashtag", "cheese", "pizza"): (2, 3819085),
    ("hashtag", "pizza", "beer"): (1, 679596),
    ("hashtag", "pizza", "cheese"): (2, 3819085),
    ("word", "beer", "cold"): (2, 3819085),
    ("word", "beer", "pint"): (2, 3819085),
    ("word", "cheese", "hot"): (2, 3819085),
    ("word", "cheese", "oven"): (1, 2634146),
    ("word", "cheese", "slice"): (1, 366900),
    ("word", "pizza", "hot"): (2, 679596),
    ("word", "pizza", "oven"): (1, 1587649),
    ("word", "pizza", "slice"): (2, 3819085),
    ("mention", "beer", "8"): (2, 3819085),
    ("mention", "cheese", "7"): (2, 7638170),
    ("mention", "pizza", "7"): (2, 3819085),
}


@pytest.fixture(scope="module")
def six_model(spark):
    posts = spark.createDataFrame(
        [(p, b, None, h, m) for p, h, b, m in SIX_POSTS],
        "post_id string, body string, location string, hashtags array<string>, mentions array<string>",
    )
    return fit(ix.extract_interactions(posts), cco.TrainSettings())


def test_six_post_model(six_model):
    got = {(r["modality"], r["target"], r["feature"]): (r["k11"], r["llr_micro"]) for r in six_model.indicators.collect()}
    assert got == SIX_INDICATORS
    assert six_model.n_rows == 6


def _live(spark, rows):
    df = spark.createDataFrame(rows, "query_id string, body string, hashtags array<string>, mentions array<string>")
    return ix.live_features(df, "live")


def test_six_post_recommendations(spark, six_model):
    features = _live(spark, [("201", "Hot slice, zzz", ["Pizza"], ["7"])])
    with_used = rc.recommend(features, six_model.indicators, rc.used_hashtags(features))
    assert [(r["target"], r["score_micro"]) for r in with_used.orderBy("rank").collect()] == [
        ("cheese", 15643240),
        ("beer", 679596),
    ]
    kept = rc.recommend(features, six_model.indicators, None)
    assert [(r["target"], r["score_micro"]) for r in kept.orderBy("rank").collect()] == [
        ("cheese", 15643240),
        ("pizza", 8317766),
        ("beer", 679596),
    ]


def test_six_post_text_queries(spark, six_model):
    from tagcast.plans.archive import recommend_for_texts

    texts = spark.createDataFrame([(1, "cold pint"), (2, "zzz"), (3, None)], "query_id long, query_text string")
    got = [(r["query_id"], r["target"], r["score_micro"]) for r in recommend_for_texts(texts, six_model).collect()]
    assert got == [(1, "beer", 7638170)]
    mixed = _live(spark, [("q", "slice", ["beer"], [])])
    top = rc.recommend(mixed, six_model.indicators, rc.used_hashtags(mixed))
    assert [(r["target"], r["score_micro"]) for r in top.orderBy("rank").collect()] == [
        ("pizza", 4498681),
        ("cheese", 366900),
    ]


def test_salted_paths_give_the_same_model_and_scores(spark, six_model):
    posts = spark.createDataFrame(
        [(p, b, None, h, m) for p, h, b, m in SIX_POSTS] * 3,
        "post_id string, body string, location string, hashtags array<string>, mentions array<string>",
    )
    trained = cco.train_cco(ix.extract_interactions(posts), cco.TrainSettings(), hot_rows=1, rows_per_salt=1)
    got = {(r["modality"], r["target"], r["feature"]): (r["k11"], r["llr_micro"]) for r in trained.indicators.collect()}
    assert got == SIX_INDICATORS
    features = _live(spark, [("201", "Hot slice, zzz", ["Pizza"], ["7"]), ("202", "cold pint", [], ["8"])])
    fast = rc.recommend(features, six_model.indicators, rc.used_hashtags(features))
    salted = rc.recommend(
        features, six_model.indicators, rc.used_hashtags(features), broadcast_bytes=0, hot_rows=1, rows_per_salt=1
    )
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, salted.collect()))
