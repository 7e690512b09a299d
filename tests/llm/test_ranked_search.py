"""Ranked search against its SQL, on the input tables and on odd rows."""

from __future__ import annotations

import random

import duckdb
import pytest

from tagcast.llm import ranked_search
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of, rows_of_sql


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_matches_sql(spark, name):
    found = rows_of(ranked_search.benchmark_search(spark, data_dir(name)))
    assert_same_rows(found, rows_of_sql(duck_for(data_dir(name)), ranked_search.BENCHMARK_SEARCH_SQL), name)


def test_odd_rows_ties_and_turns(spark):
    rng = random.Random(6)
    pool = ["Straße", "x1", "ÀB", "cd", "e", "F", "g'h", "i-j", "42", "longer", "word"]
    large = (1 << 60) + 1  # beyond what a double holds
    texts = [" ".join(rng.choices(pool, k=rng.randrange(1, 30))) for _ in range(60)] + [None, "", "--- !", "e e e e", "e e e e", "word " * 50_000]
    docs = [(large + i, t, 0) for i, t in enumerate(texts)]
    items = [(1, "e word"), (2, "STRASSE straße"), (3, None), (4, "unheard of"), (5, "àB Àb g h 42 e"), (6, " ".join(pool)), (None, "e")]
    documents = spark.createDataFrame(docs, "doc_id long, text string, score int").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    con = duckdb.connect()
    con.register("documents", documents.toPandas())
    con.register("benchmark", spark.createDataFrame(items[:-1], "item_id long, text string").toPandas())
    expected = rows_of_sql(con, ranked_search.BENCHMARK_SEARCH_SQL)
    for terms_at_once in (ranked_search.TERMS_AT_ONCE, 5):
        assert_same_rows(rows_of(ranked_search.search(documents, benchmark, terms_at_once=terms_at_once)), expected)


def test_empty_tables_and_null_ids(spark):
    schema = "doc_id long, text string"
    items = spark.createDataFrame([(7, "word")], "item_id long, text string")
    assert ranked_search.search(spark.createDataFrame([], schema), items).count() == 0
    docs = spark.createDataFrame([(5, "word"), (None, "word"), (5, "word"), (6, "other other")], schema)
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    found = ranked_search.search(docs, items).orderBy("rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(7, 1, None), (7, 2, 5), (7, 3, 5)]
