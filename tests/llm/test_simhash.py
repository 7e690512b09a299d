"""SimHash groups against a plain all-pairs search over the same fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tagcast.llm import simhash

SCHEMA = "doc_id long, text string, code int, node string"


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(codes: dict[int, int], distance: int) -> dict[int, int]:
    group = {d: d for d in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= distance and group[b] > group[a]:
                    group[b], changed = group[a], True
    return group


def made_texts() -> list[str | None]:
    """Invented texts: three families of edited copies, unrelated ones and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghé", k=5))
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "two words", "a b c d e f", "İ I i"]
    for _ in range(3):
        base = [word() for _ in range(120)]
        for _ in range(12):
            copy = list(base)
            copy[rng.randrange(120)] = word()
            texts.append("  ".join(copy).upper() if rng.random() < 0.5 else "\n".join(copy))
    texts += [" ".join(word() for _ in range(60)) for _ in range(20)]
    texts.append(" ".join(["again and"] * 70_000))
    return texts


@pytest.mark.parametrize("bucket_rows", [simhash.BUCKET_ROWS, 3])
def test_groups_match_all_pairs(spark, bucket_rows):
    texts = made_texts()
    rows = [(i * 7 + 3, t, 1, "x") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), bucket_rows=bucket_rows).collect()}
    codes = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {d: r.fingerprint for d, r in found.items()} == {d: f"{c:016x}" for d, c in codes.items()}
    expected = plain_components(codes, 4)
    assert len(set(expected.values())) < len(expected) - 10
    assert {d: r.component_id for d, r in found.items()} == expected


def test_index_finds_every_link():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([centres ^ (np.uint64(1) << np.uint64(i)) ^ (np.uint64(1) << np.uint64(i * 5 % 61)) for i in range(30)]))
    a, b = simhash.linked_codes(codes, 0, 4)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    reach = np.arange(len(codes))
    for _ in range(len(codes)):
        reach = np.where(near, reach[None, :], len(codes)).min(axis=1)
    groups = {int(c): int(c) for c in codes}
    groups |= dict(zip(a.tolist(), b.tolist(), strict=True))
    assert len(set(groups.values())) == len(set(reach.tolist()))
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        assert reach[codes == x] == reach[codes == y]


def test_empty_null_and_repeated_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "x y", 1, ""), (4, "x y", 1, ""), (4, "x y", 1, ""), (None, None, None, None)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 4), (4, 4), (4, 4)]
