"""Single stages from documents to token ids, on small made-up tables."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def prose(seed: int) -> str:
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(400)], k=60))


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three = prose(1), prose(2), prose(3)
    rows = [*[(1, one, "en")] * 5, (2, one, "en"), (None, one, "en"), (1, two, "en"), (7, two, "en"), *[(None, three, None)] * 3]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, SCHEMA).repartition(4), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one, "en"), (1, two, "en"), (None, three, None)], key=str)
    assert corpus_pipeline.drop_copies(spark, spark.createDataFrame([], SCHEMA), "").count() == 0


def test_token_ids_spell_the_text(spark):
    texts = [prose(1), "é  ü\n漢字 ", ""]
    coded = corpus_pipeline.encode(spark, spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], SCHEMA), "").collect()
    assert {r.doc_id: r.decoded_sha256 for r in coded} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts)}
    assert all(bool(r.tokens) == bool(texts[r.doc_id]) for r in coded)
