"""Saved models as versions, and a stream whose model changes every week of the feed."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagcast.operators import cco, model as md
from tagcast.plans import archive
from tagcast.plans.reference_sql import model_refresh_sql
from tagcast.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of, rows_of_sql

PAIRS = [("hashtag", str(r), t) for r in range(8) for t in (f"t{r % 3}", f"t{r % 2}")]
PAIRS += [("word", str(r), f"w{r % 3}") for r in range(8)]


def test_a_stopped_save_leaves_the_version_before_it(spark, tmp_path, monkeypatch):
    frame = spark.createDataFrame(PAIRS, "modality string, row_id string, item string")
    path = str(tmp_path / "model")
    assert not md.has_model(spark, path)
    first = rows_of(archive.fit(frame, cco.TrainSettings(), out=path, version="one").indicators)
    vocabulary = rows_of(md.load_model(spark, path).vocabulary)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(md, "metadata_frame", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        archive.fit(frame.filter("row_id < '5'"), cco.TrainSettings(), out=path, version="two")
    assert not md.has_model(spark, path, "two")
    assert_same_rows(rows_of(md.load_model(spark, path).indicators), first)
    assert_same_rows(rows_of(md.load_model(spark, path).vocabulary), vocabulary)
    second = rows_of(archive.fit(frame.filter("row_id < '5'"), cco.TrainSettings(), out=path, version="two").indicators)
    assert second != first
    assert_same_rows(rows_of(md.load_model(spark, path).indicators), second)
    assert_same_rows(rows_of(md.load_model(spark, path, "one").indicators), first)


def expected_refresh(folder: str) -> Counter:
    """Every week's suggestions, each week stated by a query of its own."""
    con = duck_for(folder)
    weeks = con.sql("select distinct cast(date_trunc('week', received_at) as date) from live_posts").fetchall()
    rows: Counter = Counter()
    for (week,) in weeks:
        rows += rows_of_sql(con, model_refresh_sql(str(week)))
    return rows


@pytest.fixture(scope="module")
def feed_in_parts(spark):
    """The small tables with the live feed in three files, of which the last arrives later."""
    source, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="tagcast-refresh-")
    for name in ("search_posts", "tracked_terms"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    cut = read_table(spark, source, "live_posts").withColumn("part", F.ntile(3).over(Window.orderBy("stream_seq")))
    os.makedirs(f"{folder}/live_posts.parquet")
    pieces = []
    for i in (1, 2, 3):
        piece = tempfile.mkdtemp(prefix="tagcast-piece-")
        cut.filter(F.col("part") == i).drop("part").coalesce(1).write.mode("overwrite").parquet(piece)
        pieces.append(next(f"{piece}/{n}" for n in os.listdir(piece) if n.endswith(".parquet")))
    for i in (0, 1):
        os.link(pieces[i], f"{folder}/live_posts.parquet/piece-{i}.parquet")
    return source, folder, pieces[2]
