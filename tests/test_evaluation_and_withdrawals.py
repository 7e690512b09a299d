"""Hidden hashtags against a plain ranking, withdrawn posts, and reports from a saved model."""

from __future__ import annotations

import json
import random

from tagcast.operators import evaluation as ev
from tagcast.operators import interactions as ix
from tagcast.plans import live, pairfiles, withdrawals
from tagcast.sources.live import withdrawn_posts
from tagcast.sources.pairs import write_pairs
from tests.conftest import assert_same_rows, data_dir, rows_of


def plain_ranks(features: set[tuple], indicators: list[tuple]) -> dict[tuple, tuple]:
    """Score every case anew, with the hidden hashtag taken out of the post's features."""
    out = {}
    for query, modality, hidden in features:
        if modality != "hashtag":
            continue
        left = {(m, f) for q, m, f in features if q == query and not (f == hidden and m in ("hashtag", "word"))}
        others = {f for m, f in left if m == "hashtag"}
        ranks = []
        for signal in ev.SCORED:
            scores: dict[str, int] = {}
            for m, target, feature, weight in indicators:
                if (m, feature) in left and signal in ("all", m) and target not in others:
                    scores[target] = scores.get(target, 0) + weight
            order = sorted(scores, key=lambda t: (-scores[t], t))
            ranks.append(order.index(hidden) + 1 if hidden in scores else None)
        out[query, hidden] = tuple(ranks)
    return out


def test_hidden_hashtags_rank_as_in_a_plain_ranking(spark):
    rng = random.Random(3)
    names = [f"t{i}" for i in range(8)]
    features = {(f"q{rng.randrange(12)}", rng.choice(["hashtag", "word", "mention"]), rng.choice(names)) for _ in range(120)}
    pairs = {(rng.choice(["hashtag", "word", "mention"]), rng.choice(names), rng.choice(names)) for _ in range(90)}
    indicators = [(m, t, f, rng.randint(1, 4)) for m, t, f in sorted(pairs) if m != "hashtag" or t != f]
    found = ev.hidden_ranks(
        spark.createDataFrame(sorted(features), "query_id string, modality string, feature string"),
        spark.createDataFrame(indicators, "modality string, target string, feature string, llr_micro long"),
    ).collect()
    expected = plain_ranks(features, indicators)
    assert len(found) == len(expected)
    assert {(r.query_id, r.hidden): tuple(r[s] for s in ev.SCORED) for r in found} == expected


def test_popular_hashtags_and_rates(spark):
    rows = [("hashtag", r, t) for r, t in [("1", "a"), ("2", "a"), ("1", "b"), ("3", "c"), ("4", "None"), ("5", "None"), ("6", "None")]]
    features = spark.createDataFrame([("q", "hashtag", t) for t in "acx"], "query_id string, modality string, feature string")
    ranks = ev.popular_ranks(features, spark.createDataFrame(rows, "modality string, row_id string, item string"))
    assert {r.hidden: r.popular for r in ranks.collect()} == {"a": 1, "c": 2, "x": None}
    assert [tuple(r) for r in ev.hit_rates(ranks, ("popular",)).collect()] == [("popular", 3, 2, 1, 2, 2, 2 / 3)]
    assert [tuple(r) for r in ev.hit_rates(ranks.limit(0), ("popular",)).collect()] == [("popular", 0, 0, 0, 0, 0, None)]


def test_only_whole_delete_notices_withdraw_posts(spark):
    # Made-up messages.
    notice = json.dumps({"delete": {"status": {"id_str": "7"}}})
    other = [notice + " x", json.dumps({"delete": {"status": {"id_str": 8}}}), f"[{notice}]", "", json.dumps({"id_str": "9"})]
    raw = spark.createDataFrame([(p,) for p in [notice, notice, *other]], "payload string")
    assert [r.row_id for r in withdrawn_posts(raw).collect()] == ["7"]


def test_withdrawn_posts_leave_every_collection(spark, tmp_path):
    folder = data_dir("sf0.001")
    before = pairfiles.read_pair_files(spark, folder)
    gone = before.first().row_id
    for name in ("search_posts", "pair_lines", "live_posts"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    notice = json.dumps({"delete": {"status": {"id_str": gone}}})
    made = spark.createDataFrame([(10**12, notice)], "stream_seq long, payload string").selectExpr("stream_seq", "current_timestamp() received_at", "payload")
    made.write.mode("append").parquet(f"{tmp_path}/live_posts.parquet")
    kept = withdrawals.purge_deleted_posts(spark, str(tmp_path), out=f"{tmp_path}/out")
    named = {r.row_id for r in withdrawn_posts(spark.read.parquet(f"{tmp_path}/live_posts.parquet")).collect()}
    expected = before.filter(~before.row_id.isin(*named))
    assert_same_rows(rows_of(kept.filter("collection = 'pair_files'").select(*before.columns)), rows_of(expected))
    assert ("pair_files", gone) in {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/removed").collect()}


def test_reports_come_from_the_saved_model_alone(spark, tmp_path):
    folder = data_dir("sf0.001")
    write_pairs(pairfiles.read_pair_files(spark, folder), f"{tmp_path}/pairs")
    pairfiles.train_from_text(spark, f"{tmp_path}/pairs", f"{tmp_path}/model")
    spark.read.parquet(f"{folder}/live_posts.parquet").write.parquet(f"{tmp_path}/live_posts.parquet")
    first = live.serve_saved_model(spark, str(tmp_path), f"{tmp_path}/model", f"{tmp_path}/one")
    again = live.serve_saved_model(spark, str(tmp_path), f"{tmp_path}/model", f"{tmp_path}/two")
    assert_same_rows(rows_of(again), rows_of(first))
    assert first.count() == live.live_posts(spark, folder).count()
    assert spark.read.text(f"{tmp_path}/one/text").filter("value like 'post = %'").count() == first.count()


def test_an_empty_text_is_one_empty_word(spark):
    posts = spark.createDataFrame([("a", "", [], []), ("b", " \n", [], []), ("c", "x ", [], [])], "query_id string, body string, hashtags array<string>, mentions array<string>")
    assert {(r.query_id, r.feature) for r in ix.live_features(posts).collect()} == {("a", ""), ("c", "x")}
