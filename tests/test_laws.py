"""Laws the jobs must keep, and the shape of their plans."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tagcast.operators import cco, interactions as ix, recommend as rc
from tagcast.operators.model import build_vocabulary, explode_rows, indicator_rows
from tagcast.plans import archive, incremental, live
from tagcast.sources.pairs import read_pairs, write_pairs
from tagcast.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, rows_of


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def pairs(spark, small):
    return archive.archive_interactions(spark, small)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cooccurrence_is_symmetric(spark, small):
    counts = {(r["target"], r["feature"]): r["k11"] for r in archive.cooccurrence(spark, small).collect()}
    assert counts and all(counts[(b, a)] == k for (a, b), k in counts.items())
    assert all(a != b for a, b in counts)


def test_llr_cells_sum_to_universe(spark, small):
    n = archive.universe_size(spark, small).first()["n_rows"]
    bad = archive.llr_scores(spark, small).filter(F.col("k11") + F.col("k12") + F.col("k21") + F.col("k22") != n)
    assert bad.count() == 0


def test_repeats_and_partitioning_change_nothing(spark, pairs):
    base = cco.train_cco(pairs).indicators
    noisy = pairs.unionByName(pairs).repartition(13, "item")
    assert_same_rows(rows_of(cco.train_cco(noisy).indicators), rows_of(base), "repeated input")


def test_sampling_under_the_cap_changes_nothing(spark, pairs):
    matrix = ix.drop_sentinel(ix.interaction_matrix(pairs))
    assert_same_rows(rows_of(cco.downsample(matrix, max_interactions=10**9)), rows_of(matrix), "no sampling")
    thinned = cco.downsample(matrix, max_interactions=5)
    assert thinned.count() < matrix.count()


def test_vocabulary_is_dense_and_sorted(spark, pairs):
    vocab = build_vocabulary(ix.drop_sentinel(ix.interaction_matrix(pairs)), partitions=5).collect()
    by_modality = {}
    for r in vocab:
        by_modality.setdefault(r["modality"], []).append((r["item"].encode("utf-8"), r["item_index"]))
    for entries in by_modality.values():
        entries.sort()
        assert [i for _, i in entries] == list(range(len(entries)))


def test_indicator_rows_round_trip(spark, small):
    model = archive.archive_model(spark, small)
    back = explode_rows(indicator_rows(model.indicators))
    assert_same_rows(rows_of(back), rows_of(model.indicators.select("modality", "target", "feature", "llr_micro")), "rows")


def test_no_used_hashtag_is_recommended(spark, small):
    recs = live.recommend_live_posts(spark, small)
    used = live.live_features(spark, small).filter("modality = 'hashtag'").select("query_id", F.col("feature").alias("target"))
    assert recs.join(used, ["query_id", "target"]).count() == 0
    assert recs.filter("score_micro <= 0").count() == 0


def test_model_save_twice_replaces_and_reloads_the_same(spark, small):
    again = archive.model_save_load(spark, small)
    assert_same_rows(rows_of(again), rows_of(archive.train_from_archive(spark, small)), "save twice")


def test_pair_files_overwrite_and_append(spark, pairs):
    out = tempfile.mkdtemp(prefix="tagcast-pairs-")
    write_pairs(pairs, out, mode="overwrite")
    write_pairs(pairs, out, mode="overwrite")
    assert_same_rows(rows_of(read_pairs(spark, out)), rows_of(pairs), "overwrite")
    write_pairs(pairs, out, mode="append")
    assert read_pairs(spark, out).count() == 2 * pairs.count()


def test_incremental_extraction_resumes_without_repeats(spark, small):
    out = tempfile.mkdtemp(prefix="tagcast-incremental-")
    posts = read_table(spark, small, "search_posts")
    assert incremental.extract_incrementally(posts, out, pages_per_batch=1, max_batches=2) == 2
    incremental.extract_incrementally(posts, out, pages_per_batch=1, max_batches=1)
    incremental.extract_incrementally(posts, out, pages_per_batch=1)
    got = rows_of(incremental.read_extracted_pairs(spark, out))
    assert_same_rows(got, rows_of(archive.archive_interactions(spark, small)), "incremental")


def test_plans_have_no_python_udf_or_cartesian_product(spark, small, pairs):
    trained = cco.train_cco(pairs)
    features = ix.features_from_interactions(trained.matrix)
    shuffled = rc.recommend(features, trained.indicators, rc.used_hashtags(features), broadcast_bytes=0)
    broadcast = rc.recommend(features, trained.indicators, rc.used_hashtags(features))
    for df in (trained.indicators, shuffled, broadcast, live.live_features(spark, small)):
        plan = _plan(df)
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert banned not in plan
    assert "WindowGroupLimit" in _plan(trained.indicators)
    assert "WindowGroupLimit" in _plan(broadcast)


def test_shuffle_and_broadcast_scoring_agree(spark, small):
    model = archive.archive_model(spark, small)
    features = ix.features_from_interactions(ix.interaction_matrix(archive.archive_interactions(spark, small)))
    used = rc.used_hashtags(features)
    fast = rc.recommend(features, model.indicators, used)
    salted = rc.recommend(features, model.indicators, used, broadcast_bytes=0, hot_rows=20, rows_per_salt=10)
    assert_same_rows(rows_of(salted), rows_of(fast), "salted scoring")
