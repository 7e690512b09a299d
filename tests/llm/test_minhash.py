"""MinHash groups against a plain all-pairs comparison of whole shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np

from tagcast.llm import minhash

SCHEMA = "doc_id long, text string, shingles string, band long"


def plain_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def plain_groups(sets: dict[int, frozenset]) -> dict[int, int]:
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if group[b] > group[a] and x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[b], changed = group[a], True
    return group


def made_texts() -> list[str | None]:
    """Invented texts: families of copies with few or many edits, some of which only others connect, and odd ones."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghé", k=6))
    texts: list[str | None] = [None, "", " \n\t ", "One", "one ", "two words", "TWO  words", "a b c", "é É"]
    for edits in (1, 2, 4, 6):
        base = [word() for _ in range(100)]
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.randrange(edits + 1)):
                copy[rng.randrange(100)] = word()
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else "\n".join(copy))
    chain = [word() for _ in range(80)]
    for i in range(0, 40, 3):  # each resembles the one before, the last ones not the first
        texts.append(" ".join(chain[i : i + 60]))
    texts += [" ".join(word() for _ in range(n)) for n in (1, 2, 3, 7, 50, 50)]
    texts.append(" ".join(f"w{i}" for i in range(60_000)))
    return texts


def test_groups_match_all_pairs(spark):
    rows = [(i * 5 + 2, t, "x", 1) for i, t in enumerate(made_texts())]
    random.Random(2).shuffle(rows)
    found = {r.doc_id: r for r in minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    sets = {r[0]: plain_set(r[1]) for r in rows}
    assert {d: r.n_shingles for d, r in found.items()} == {d: len(s) for d, s in sets.items()}
    expected = plain_groups(sets)
    assert len(set(expected.values())) < len(expected) - 30
    assert {d: r.component_id for d, r in found.items()} == expected


def test_sketches_are_full_and_estimate_similarity():
    rng = np.random.default_rng(4)
    pool = rng.integers(0, 1 << 63, 1300, dtype=np.uint64)
    sets = [pool[:1], pool[:3], pool[:1000], pool[300:1300]]
    sketch = minhash.sketches(np.concatenate(sets), np.array([len(s) for s in sets]))
    assert (sketch != np.uint64((1 << 64) - 1)).all()
    assert abs((sketch[2] == sketch[3]).mean() - 700 / 1300) < 0.12
    assert abs((sketch[0] == sketch[1]).mean() - 1 / 3) < 0.12


def test_empty_null_and_repeated_rows(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    large = (1 << 60) + 1  # beyond what a double holds
    rows = [(None, "x y", "", 1), (large, "x y", "", 1), (large, "x y", "", 1), (None, None, None, None), (large + 2, "z", "", 0)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 0, 0), (0, 1, large), (large, 1, large), (large, 1, large), (large + 2, 1, large + 2)
    ]
