"""Periodic runs against a plain search over every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tagcast.llm import periodic

SCHEMA = "doc_id long, text string, runs int, start string"


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period) and j > i:
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda run: (run[0], run[2]))


def made_words(rng: random.Random) -> list[int]:
    """Invented word numbers, often periodic from some place on."""
    size, kinds = rng.choice([0, 1, 5, 6, 7, 30, 100, 400]), rng.choice([1, 2, 3, 50])
    words = [rng.randrange(kinds) for _ in range(size)]
    if size > 6 and rng.random() < 0.7:
        begin = rng.randrange(size)
        period = 1 + rng.randrange(max(1, (size - begin) // 3))
        words = [words[i] if i < begin else words[begin + (i - begin) % period] for i in range(size)]
    return words


@pytest.mark.parametrize("longest", [1 << 15, 16, 1])
def test_runs_match_a_plain_search(longest):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(50)]
    for _ in range(80):
        texts = [made_words(rng) for _ in range(rng.randrange(1, 8))]
        words = np.array([values[w] for text in texts for w in text], np.uint64)
        found = periodic.find_runs(words, np.array([len(t) for t in texts]), longest)
        assert found == [plain_runs(t) for t in texts]


def test_long_periods_use_the_split_transform():
    rng = np.random.default_rng(8)
    part = rng.integers(0, 1 << 63, 1500, dtype=np.uint64)
    words = np.concatenate([rng.integers(0, 1 << 63, 777, dtype=np.uint64), np.tile(part, 5)[:6400]])
    assert periodic.find_runs(words, np.array([len(words)])) == [[(777, 6400, 1500)]]


def plain_report(text: str | None) -> tuple:
    words = (text or "").split()
    runs = plain_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    strongest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
    return len(runs), *strongest, digest("".join("%d,%d,%d\n" % r for r in runs)), digest(kept)


def test_report_on_texts(spark):
    large = (1 << 60) + 1  # beyond what a double holds
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "x é É é É é É é É\ty", "to be to be to be to be or la la la la la la la la", "A a A a A a A a", "again and " * 70_000]
    rows = [(large + i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "b b b b b b b", None, None), (large, None, 1, "")]
    found = sorted((tuple(r) for r in periodic.run_report(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()), key=str)
    expected = [(r[0], *plain_report(r[1])) for r in rows[:9] + rows[10:]]
    words = "again and"
    whole = (large + 9, 1, 0, 140_000, 2, 70_000_000, hashlib.sha256(b"0,140000,2\n").hexdigest(), hashlib.sha256(words.encode()).hexdigest())
    assert found == sorted([*expected, whole], key=str)
    assert periodic.run_report(spark.createDataFrame([], SCHEMA)).count() == 0
