"""Token ids against the tokenizer library, and exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagcast.llm import bpe, token_files

# Made-up texts with odd white space, signs, special tokens and long runs.
TEXTS = [None, "", "  a  b ", "\n\nx \n y\t\tz", "it's we'll 123abc    x", "a  <|endoftext|>  b", "é ü 漢字 😀 \x00", "a, b.c d's 'S", "x" * 3000 + " " * 40 + "y", "the of and " * 9000, "a\x1cb\x85c \x1f d"]
ROWS = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x")]


def expected(name: str) -> tuple[str, dict[int, list[int]]]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    return path, {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_byte_pairs_match_the_library(spark):
    path, ids = expected("byte_bpe_50k.json")
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, tokens string")
    rows = bpe.encode_and_decode(docs, path).collect()
    assert len(rows) == len(ROWS)
    assert all(r.tokens == ids[r.doc_id] and r.decoded == (TEXTS[r.doc_id] or "") for r in rows)
    assert {r.doc_id: r.tokens for r in bpe.encode_documents(docs, path).collect()} == ids


def test_written_tokens_come_back(spark, tmp_path):
    path, ids = expected("word_bpe_49k.json")
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, part string").repartition(3)
    token_files.write_tokens(docs, path, f"{tmp_path}/t", segment_ids=1000)
    rows = sorted(token_files.read_tokens(spark, f"{tmp_path}/t").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r[0] for r in ROWS)
    start = 0
    for r in rows:
        assert r.start == start and np.frombuffer(r.tokens, "<u4").tolist() == [*ids[r.doc_id], 1]
        start += len(r.tokens) // 4


@pytest.mark.parametrize("n", [0, 1, 4095, 4096, 4097, 600_000])
def test_codes_expand_to_the_same_ids(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 60_000).astype(np.uint32)
    coded = token_files.compress(ids)
    assert zlib.crc32(token_files.expand(coded, n).tobytes()) == zlib.crc32(ids.tobytes())
