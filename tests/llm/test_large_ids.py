"""Large ids stay exact in a table that also holds a null id."""

from __future__ import annotations

import os

import pytest

from tagcast.llm import bpe, contamination, lines, token_files

FIRST, SECOND = (1 << 60) + 1, (1 << 60) + 3
LINE = "the same line stands in both of these texts"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(FIRST, f"one\n{LINE}"), (None, "without a name"), (SECOND, f"two\n{LINE}")]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)


def ids(df) -> set:
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_encoding(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert ids(bpe.encode_and_decode(docs, path)) == {FIRST, SECOND, None}


def test_token_files(spark, docs, tmp_path):
    token_files.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "tokens"))
    assert ids(token_files.read_tokens(spark, str(tmp_path / "tokens"))) == {FIRST, SECOND, None}


def test_benchmark_copies(spark, docs):
    benchmark = spark.createDataFrame([(5, LINE)], "item_id long, text string")
    assert ids(contamination.contaminated(docs, benchmark)) == {FIRST, SECOND}


def test_repeated_lines(docs):
    found = {row.doc_id: row.text for row in lines.without_similar_lines(docs).collect()}
    assert found == {FIRST: f"one\n{LINE}", SECOND: "two", None: "without a name"}
