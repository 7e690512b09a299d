"""Training on additions equals training on everything, also where new rows push old pairs out of the sample."""

from __future__ import annotations

from collections import Counter

import pytest

from tagcast.operators.cco import TrainSettings, train_cco
from tagcast.operators.incremental import add_rows, indicators
from tagcast.plans import archive, weekly
from tagcast.plans.reference_sql import model_until_sql
from tagcast.session import list_names
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of, rows_of_sql


def expected_changes(folder: str, cap: int) -> Counter:
    """Differences between the models of successive weeks, each model trained anew in SQL."""
    con = duck_for(folder)
    weeks = con.sql("select distinct cast(date_trunc('week', fetched_at) as date) as w from search_posts where message is not null order by w")
    rows, before = Counter(), {}
    for (week,) in weeks.fetchall():
        now = {row[:3]: row for row in rows_of_sql(con, model_until_sql(str(week), cap))}
        rows.update((week, "added", *row) for key, row in now.items() if key not in before)
        rows.update((week, "removed", *row) for key, row in before.items() if key not in now)
        before = now
    return rows


@pytest.mark.parametrize("cap", [500, 8])
def test_weekly_changes_match_models_trained_anew(spark, cap):
    folder = data_dir("sf0.001")
    found = rows_of(weekly.train_incrementally(spark, folder, settings=TrainSettings(max_interactions=cap)))
    assert len({row[0] for row in found}) > 1
    assert cap == 500 or any(row[1] == "removed" for row in found)
    assert_same_rows(found, expected_changes(folder, cap), f"cap {cap}")


def test_a_stopped_run_goes_on_with_the_first_open_week(spark, tmp_path, monkeypatch):
    folder, out = data_dir("sf0.001"), str(tmp_path / "weekly")
    saved, save = [], weekly.save_model

    def stopping(model, path, week):
        if saved:
            raise RuntimeError("stopped")
        saved.append(week)
        save(model, path, week)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(weekly, "save_model", stopping)
        weekly.train_incrementally(spark, folder, out=out)
    assert len(list_names(spark, f"{out}/models/published")) == 1
    found = weekly.train_incrementally(spark, folder, out=out)
    assert_same_rows(rows_of(found), expected_changes(folder, 500))
    latest: dict = {}
    for row in sorted(rows_of(found)):
        latest[row[2:5]] = row[1]
    held = {row[:3] for row in rows_of(archive.train_from_archive(spark, folder))}
    assert {key for key, change in latest.items() if change == "added"} == held


def test_additions_to_a_small_made_up_table(spark, tmp_path):
    rows = [(m, str(r), f"{m[0]}{r * k % 5}") for r in range(40) for m in ("hashtag", "word") for k in (1, 2, 3)]
    rows += [("word", str(r), "common") for r in range(40)] + [("mention", str(r), "None") for r in range(40)]
    frame = spark.createDataFrame(rows, "modality string, row_id string, item string")
    settings = TrainSettings(max_interactions=6)
    counted = None
    for i, part in enumerate(("row_id < '2'", "row_id >= '2' and row_id < '3'", "row_id >= '3'")):
        counted = add_rows(counted, frame.filter(part), settings, str(tmp_path / str(i)))
    assert counted.n_rows == 40
    assert_same_rows(rows_of(indicators(counted, settings)), rows_of(train_cco(frame, settings).indicators))
