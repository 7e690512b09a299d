"""Archives that grow between runs, and live messages with something after their JSON value."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tagcast.operators import posts as po
from tagcast.plans import archive, live
from tagcast.plans.incremental import extract_incrementally, read_extracted_pairs
from tagcast.sources.live import classify_messages
from tagcast.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, rows_of


def test_pages_added_between_runs_are_extracted(spark, tmp_path):
    folder = data_dir("sf0.001")
    posts = read_table(spark, folder, "search_posts")
    extract_incrementally(posts.filter(F.col("page_id") % 2 == 0), str(tmp_path), pages_per_batch=100)
    extract_incrementally(posts, str(tmp_path), pages_per_batch=100)
    assert_same_rows(rows_of(read_extracted_pairs(spark, str(tmp_path))), rows_of(archive.extract_archive_pairs(spark, folder)))


def test_only_one_whole_json_value_is_a_message(spark):
    # Made-up messages.
    good = json.dumps({"id_str": "1", "text": "a", "entities": {"hashtags": [], "user_mentions": []}})
    payloads = {good: None, f" {good}\n": None, good + " more": "malformed_json", good + '{"x":1}': "malformed_json", good + "]": "malformed_json", good + "," + good: "malformed_json", "": "malformed_json", "[1, 2]": "missing_field"}
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "stream_seq long, payload string")
    assert {r.payload: r.reason for r in classify_messages(rows).collect()} == payloads


def test_limit_keeps_the_lowest_ids(spark):
    ids = ["9", "10", "2", "1", "33"]
    posts = spark.createDataFrame([(i, "x", None, [], []) for i in ids], "post_id string, body string, location string, hashtags array<string>, mentions array<string>")
    for n in (0, 1, 3, 5, 9):
        assert sorted(r.post_id for r in po.limit_posts(posts, n).collect()) == sorted(ids)[:n]


def test_a_saved_model_is_loaded_and_reports_are_written(spark, tmp_path):
    folder = data_dir("sf0.001")
    first = archive.archive_model(spark, folder, path=f"{tmp_path}/model")
    again = archive.archive_model(spark, f"{tmp_path}/no such tables", path=f"{tmp_path}/model")
    assert_same_rows(rows_of(again.indicators), rows_of(first.indicators))
    assert_same_rows(rows_of(archive.build_vocabulary_job(spark, folder)), rows_of(first.vocabulary))
    fields = live.render_reports(spark, folder, out=f"{tmp_path}/reports")
    text = spark.read.text(f"{tmp_path}/reports/text")
    assert text.filter("value like 'post = %'").count() == fields.count()
