"""SimHash near-duplicates, found with a Gray-order hierarchical index.

Two 64-bit fingerprints that differ in at most ``d`` bits agree on at least
one of ``d + 1`` blocks of bits.  Each distinct fingerprint therefore goes to
``d + 1`` buckets, one per block, and Spark deals the buckets out.  A bucket
that holds too many fingerprints is split again by blocks of its other bits,
which loses no pair.  After two splits its fingerprints share at least 22 bits.

Inside a task the fingerprints are sorted by Gray rank, so neighbours share
most bits.  Upper nodes hold the bits that all fingerprints below them share.
Two nodes whose shared bits already differ too often are dropped with
everything below them; only the rest is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.llm.components import components
from tagcast.session import checkpoint_root, table_path

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: A bucket with more fingerprints than this is split by further bits, at most so often.
BUCKET_ROWS = 500_000
SPLITS = 2

_ALL = (1 << 64) - 1
_HASHES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 17


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of few differing bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the least
    ``doc_id`` that can be reached.  A null, empty or blank text has the
    fingerprint zero and is linked like any other.  Repeated rows stay, each
    with the same result.  A null ``doc_id`` is never a component's id unless
    the component has no other.  An empty table gives an empty one.
    """
    checkpoint_root(docs.sparkSession)
    printed = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("code")).checkpoint()
    codes = printed.groupBy("code").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = components(_links(codes.select("code"), max_distance, bucket_rows))
    rooted = codes.join(groups, codes.code == groups.node, "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return printed.join(rooted.join(least, "root").select("code", "component_id"), "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed bigint."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(F.coalesce(text, F.lit("")).cast("binary"))


def _fingerprint(text: bytes, size: int) -> int:
    words = text.lower().split()  # of bytes: both know ASCII alone
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(size, len(words)) - 1
    starts, ends = starts[: len(words) - last], ends[last:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(ends), _HASHES_AT_ONCE):
        spans = zip(starts[i : i + _HASHES_AT_ONCE].tolist(), ends[i : i + _HASHES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.int64)[0])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _split(mask: int, distance: int) -> list[int]:
    """``mask`` with one more block of bits each, so that few differences spare a block."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    blocks = [sum(free[i * len(free) // (distance + 1) : (i + 1) * len(free) // (distance + 1)]) for i in range(distance + 1)]
    return [mask | block for block in blocks]


def _links(codes: DataFrame, distance: int, bucket_rows: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits, through others or directly."""
    masks = _split(0, distance)
    waiting = codes.select("code", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    waiting = waiting.withColumn("bucket", F.col("code").bitwiseAND(F.col("mask")))
    ready = None
    for _ in range(SPLITS):
        large = waiting.groupBy("mask", "bucket").count().filter(F.col("count") > bucket_rows).drop("count").checkpoint()
        if large.isEmpty():
            break
        fits = waiting.join(large, ["mask", "bucket"], "left_anti")
        ready = fits if ready is None else ready.unionByName(fits)
        finer = {m: _split(m, distance) for m in masks}
        options = F.create_map(*[x for m, own in finer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(s)) for s in own]))])
        waiting = waiting.join(large, ["mask", "bucket"], "left_semi").select("code", F.explode(options[F.col("mask")]).alias("mask"))
        waiting = waiting.withColumn("bucket", F.col("code").bitwiseAND(F.col("mask")))
        masks = [s for own in finer.values() for s in own]
    ready = waiting if ready is None else ready.unionByName(waiting)

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for mask, found in _whole_buckets(batches, bucket_rows):
            a, b = linked_codes(found, mask, distance)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        ready.repartition("mask", "bucket")
        .sortWithinPartitions("mask", "bucket")
        .mapInPandas(linked, "a long, b long")
    )


def _whole_buckets(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[tuple[int, np.ndarray]]:
    """Runs of whole buckets that share a mask: (mask, codes), at most about twice ``rows`` each."""
    held = np.empty((0, 3), np.int64)
    for batch in batches:
        held = np.concatenate([held, batch[["mask", "bucket", "code"]].to_numpy(np.int64)])
        if len(held) > rows:
            cut = int(np.argmax((held[:, :2] == held[-1, :2]).all(axis=1)))  # the last bucket may go on
            yield from _by_mask(held[:cut])
            held = held[cut:]
    yield from _by_mask(held)


def _by_mask(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for mask in np.unique(rows[:, 0]):
        yield int(mask) & _ALL, rows[rows[:, 0] == mask, 2].copy().view(np.uint64)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Where each code stands in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_codes(codes: np.ndarray, mask: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect codes that agree on ``mask`` and differ in at most ``distance`` bits: each with its group's first."""
    if len(codes) < 2:
        return codes[:0], codes[:0]
    mask = np.uint64(mask)
    codes = codes[np.lexsort((gray_rank(codes), codes & mask))]
    size = 1 << (len(codes) - 1).bit_length()
    ones = [np.concatenate([codes, np.full(size - len(codes), codes[-1])])]
    zeros = [~ones[0]]
    while len(ones[-1]) > 1:  # an upper node keeps what the two below it share
        ones.append(ones[-1][::2] & ones[-1][1::2])
        zeros.append(zeros[-1][::2] & zeros[-1][1::2])

    buckets = ones[0] & mask
    groups = np.arange(size)
    top = len(ones) - 1
    waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > _PAIRS_AT_ONCE:
            waiting.append((level, a[_PAIRS_AT_ONCE:], b[_PAIRS_AT_ONCE:]))
            a, b = a[:_PAIRS_AT_ONCE], b[:_PAIRS_AT_ONCE]
        joint = (buckets[b << level] <= buckets[(a + 1 << level) - 1]) & (b << level < len(codes))  # others share no bucket
        a, b = a[joint], b[joint]
        apart = (ones[level][a] & zeros[level][b]) | (zeros[level][a] & ones[level][b])
        near = (np.bitwise_count(apart) <= distance) & (apart & mask == 0)
        a, b = a[near], b[near]
        if level == 0:
            _unite(groups, a, b)
        elif len(a):
            a, b = (np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1]))
            once = a <= b if level > 1 else a < b
            waiting.append((level - 1, a[once], b[once]))
    groups = groups[: len(codes)]
    linked = np.flatnonzero(codes[groups] != codes)
    return codes[linked], codes[groups[linked]]


def _unite(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each a and b in place; a group is named by its least member."""
    while len(a):
        x, y = groups[a], groups[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(groups, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (groups[groups] != groups).any():
            groups[:] = groups[groups]


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: one row each with its fingerprint and component."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
