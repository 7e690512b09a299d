"""MinHash near-duplicates: fast similarity sketches, banding and exact verification.

A document is its set of distinct word shingles.  Its sketch is filled in
rounds: each round throws every shingle into one hashed bin, and the least value
of the earliest round stays.  Bins still empty after as many rounds as there are
bins are then served one by one, so every coordinate is filled, also for tiny
sets.  Two sets agree in a coordinate with a probability equal to their Jaccard
similarity.

Sets that agree in a whole band of coordinates share a bucket.  In a bucket the
most connected set is the pivot, and all others are compared with it in full.
That links most of a family of copies without pairing its members.  Sets that no
link connects yet are told apart by what each has more and less than their common
pivot: these counts, and the additions that two sets share, bound how similar they
can be.  Only the few pairs that may still be linked are compared.

With the default bands a link at the threshold is missed with a chance of about
2e-9.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.llm.components import components
from tagcast.llm.pieces import blocks, run_hashes
from tagcast.llm.rewriting import document_key
from tagcast.session import run_folder, table_path
from tagcast.sources.tables import stored

SHINGLE_WORDS = 3
#: Similarity from which documents are linked, in hundredths.
PERCENT = 85

_BINS = 256
_BANDS, _ROWS = 42, 6

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_EMPTY = np.uint64((1 << 64) - 1)
_MIX, _STEP = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return values ^ values >> np.uint64(29)


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of all texts, one text after the other, and how many each has.

    A text with fewer than ``size`` words is one shingle, one without words has none.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts).lower() + b"\n", np.uint8)
    blank = _BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    words = run_hashes(data, starts, np.flatnonzero(~blank[:-1] & blank[1:]) + 1)
    bounds = np.searchsorted(starts, np.cumsum([1, *[len(t) + 1 for t in texts]]))
    counts = np.diff(bounds)
    kept = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), kept)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(kept) - kept, kept) + bounds[owner]
    padded = np.append(words, np.zeros(size, np.uint64))
    hashes = np.zeros(len(owner), np.uint64)
    for i in range(size):
        hashes = _mixed(hashes * _STEP + np.where(at + i < bounds[owner + 1], padded[at + i], np.uint64(i)))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sketch of each set: one row of ``_BINS`` values, all filled unless the set is empty."""
    found = np.full(len(sizes) * _BINS, _EMPTY)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for turn in range(2 * _BINS):
        thrown = _mixed((hashes + np.uint64(turn + 1)) * _STEP)
        place = thrown >> np.uint64(56) if turn < _BINS else np.uint64(turn - _BINS)
        value = np.uint64(turn) << np.uint64(54) | thrown << np.uint64(8) >> np.uint64(10)
        np.minimum.at(found, owner * _BINS + np.asarray(place).astype(np.int64), value)
        open_sets = (found.reshape(-1, _BINS) == _EMPTY).any(axis=1)
        going_on = open_sets[owner]
        hashes, owner = hashes[going_on], owner[going_on]
        if not len(hashes):
            break
    return found.reshape(-1, _BINS)


def _bands(sketch: np.ndarray) -> np.ndarray:
    """One hash for each band of coordinates."""
    parts = sketch[:, : _BANDS * _ROWS].reshape(-1, _BANDS, _ROWS)
    found = np.broadcast_to(np.arange(1, _BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(_ROWS):
        found = _mixed(found * _STEP + parts[:, :, i])
    return found


def _names(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit names of each set, which together tell all sets apart."""
    upto = np.concatenate([[0], np.cumsum(sizes)])
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(hashes * factor))]) for factor in (_STEP, _MIX)]
    first, second = ((s[upto[1:]] - s[upto[:-1]]).view(np.int64) for s in sums)
    return first, second


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1).view(np.int64)))


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """One row for each document: its set's size, names and band hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in blocks(texts):
                hashes, sizes = shingle_sets(texts[a:b], size)
                first, second = _names(hashes, sizes)
                bands = _bands(sketches(hashes, sizes))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(a, b - a) for c in ("key_id", "key_text")), pa.array(sizes.astype(np.int64)),
                     pa.array(first), pa.array(second), _lists(bands, np.full(b - a, _BANDS))],
                    ["key_id", "key_text", "n_shingles", "name", "name2", "bands"],
                )

    texts = docs.select(*document_key(), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    schema = "key_id long, key_text long, n_shingles long, name long, name2 long, bands array<long>"
    return texts.mapInArrow(sketch, schema)


def _whole_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The full shingle sets (set_id, shingles) of the ``wanted`` sets (set_id, key_id, key_text), read from one text each."""

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in blocks(texts):
                hashes, sizes = shingle_sets(texts[a:b], size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set_id").slice(a, b - a), _lists(hashes, sizes)], ["set_id", "shingles"]
                )

    texts = docs.select(*document_key(), F.col("text").cast("binary").alias("text"))
    same = texts.key_id.eqNullSafe(wanted.key_id) & (texts.key_text == wanted.key_text)
    read = texts.join(wanted, same).select("set_id", "text").mapInArrow(fetched, "set_id long, shingles array<long>")
    return read.groupBy("set_id").agg(F.any_value("shingles").alias("shingles"))


def _compared(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with the shingles that only one of both has, and whether they are similar enough.

    ``more`` and ``less`` count the shingles that only ``a`` and only ``b`` has.
    ``own`` lists the first ones that only ``a`` has: so many that any set which is
    similar to ``a`` must hold one of them, if it holds any but a few of them.
    """
    left = whole.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = whole.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    own = pairs.join(left, "a").join(right, "b").withColumn("own", F.array_except("of_a", "of_b"))
    counted = own.select("a", "b", "own", F.size("own").alias("more"), F.size("of_a").alias("size"), F.size("of_b").alias("other"))
    shared = F.col("size") - F.col("more")
    return counted.select(
        "a",
        "b",
        F.slice("own", F.lit(1), F.expr(f"size * {100 - percent} div 100 + 1").cast("int")).alias("own"),
        "more",
        (F.col("other") - shared).alias("less"),
        "size",
        (100 * shared >= percent * (F.col("other") + F.col("more"))).alias("similar"),
    )


def _links(sets: DataFrame, docs: DataFrame, size: int, percent: int, path: str) -> DataFrame:
    """Links (a, b) that connect all sets whose similarity reaches ``percent``, directly or through others."""
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    crowds = banded.groupBy("band").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    shared = stored(banded.join(stored(crowds, f"{path}/crowds"), "band"), f"{path}/shared")
    ranked = stored(shared.groupBy("set_id").agg(F.sum("crowd").alias("met")), f"{path}/ranked")
    whole = stored(_whole_sets(docs, sets.join(ranked, "set_id").select("set_id", "key_id", "key_text"), size), f"{path}/whole")
    first = shared.join(ranked, "set_id").groupBy("band").agg(F.max(F.struct("met", "set_id")).alias("pivot"))
    pivots = stored(first.select("band", F.col("pivot.set_id").alias("b")), f"{path}/pivots")
    pairs = shared.join(pivots, "band").filter("set_id != b").select(F.col("set_id").alias("a"), "b").distinct()
    near = stored(_compared(pairs, whole, percent), f"{path}/near")
    links = near.filter("similar").select("a", "b")
    groups = stored(components(links), f"{path}/groups")

    # What is left: sets around one pivot that no link connects yet.
    placed = near.join(groups.withColumnRenamed("node", "a"), "a", "left").withColumn("root", F.coalesce("root", "a"))
    split = placed.groupBy("b").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    apart = stored(placed.join(split.select("b"), "b", "left_semi"), f"{path}/apart")
    rest = stored(_unlike_pivot(apart, percent), f"{path}/rest")
    more = _compared(rest, whole, percent).filter("similar").select("a", "b")
    return links.unionByName(stored(more, f"{path}/more"))


def _unlike_pivot(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets around one pivot that may be similar although no link connects them.

    Two sets differ at least in the additions that they do not share and by the
    difference of what they lack.  Similar sets without a common addition are found
    by these counts alone; all others share one of the listed additions.
    """
    facts = F.struct("a", "root", "more", "less", "size", (F.col("more") - F.size("own")).alias("unlisted"))
    one, two = (apart.select("b", facts.alias(side), F.col("own").alias(f"own_{side}")) for side in ("x", "y"))
    differing = F.expr("x.more + y.more + abs(x.less - y.less)")
    allowed = F.expr(f"{100 - percent} * (x.size + y.size)")
    apart_yet = F.expr(f"x.root < y.root and 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)")
    ends = [F.col("x.a").alias("a"), F.col("y.a").alias("b")]
    by_counts = one.drop("own_x").join(two.drop("own_y"), "b").filter(apart_yet & ((100 + percent) * differing <= allowed))
    by_additions = (
        one.select("b", "x", F.explode("own_x").alias("shingle"))
        .join(two.select("b", "y", F.explode("own_y").alias("shingle")), ["b", "shingle"])
        .filter(apart_yet)
        .groupBy("b", "x", "y")
        .agg(F.count("*").alias("common"))
        .filter((100 + percent) * (differing - 2 * (F.col("common") + F.expr("x.unlisted + y.unlisted"))) <= allowed)
    )
    return by_counts.select(*ends).unionByName(by_additions.select(*ends)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by steps of a Jaccard similarity of ``percent`` hundredths or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` that can
    be reached, once for each row.  A text without words, or none, has an empty
    set and is linked with nothing.  Rows that repeat are linked like any copies.
    A null ``doc_id`` is a component's id only if the component has no other.  An
    empty table gives an empty one.
    """
    path = run_folder(docs.sparkSession, "minhash")
    sketched = stored(_sketched(docs, shingle_words), f"{path}/sketched")
    distinct = sketched.filter("n_shingles > 0").groupBy("name", "name2").agg(
        F.min("key_id").alias("first_id"),
        F.any_value(F.struct("key_id", "key_text", "n_shingles", "bands")).alias("one"),
    )
    sets = stored(
        distinct.select("name", "name2", "first_id", "one.*", F.monotonically_increasing_id().alias("set_id")), f"{path}/sets"
    )
    groups = components(_links(sets, docs, shingle_words, percent, path))
    rooted = sets.join(groups, sets.set_id == groups.node, "left").select(
        "name", "name2", "first_id", F.coalesce("root", "set_id").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = stored(rooted.join(least, "root").select("name", "name2", "component_id"), f"{path}/labelled")
    named = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key_id"))
    return sketched.join(labelled, ["name", "name2"], "left").select(
        F.col("key_id").alias("doc_id"), "n_shingles", named.alias("component_id")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, and which document of each group is kept: its first."""
    found = near_duplicates(spark.read.parquet(table_path(folder, "documents")))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
