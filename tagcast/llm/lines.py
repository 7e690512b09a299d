"""Remove lines that resemble an earlier one, by an exact set-similarity join.

A line is the set of its words.  Two sets with a Jaccard similarity of ``t``
must share one of their rarest words, so each line is looked up by those alone
(its prefix).  Sizes, places in the prefix and a 64-bit sketch of the set rule
out most pairs before words are compared.  That leaves few lines; their whole
sets are then fetched and compared exactly.  Joins only ask whether an earlier
match exists, so a family of similar lines never yields all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.llm.pieces import blocks, run_hashes
from tagcast.llm.rewriting import document_key, without_pieces, written
from tagcast.session import run_folder, table_path

SIMILARITY = 0.8
#: Words are counted in so many cells, and suspected lines marked in so many bits: fixed sizes, so both can go to every task.
_CELLS, _SLICE = 1 << 18, 1 << 12
_MARKS = 1 << 23

#: The sketch is one parity word; sets beyond so many words need the three further ones it is the sum of.
_LONG = 100
_SKETCH = ("sketch", "part1", "part2", "part3")

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` starts, and its hash."""
    blank = _BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    return starts, run_hashes(data, starts, np.flatnonzero(~blank[:-1] & blank[1:]) + 1)


def _joined(texts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)


def _cell(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(40)).astype(np.int64) % _CELLS


class LineSets:
    """The distinct word hashes of every line of some texts, line by line in order."""

    def __init__(self, texts: list[bytes]) -> None:
        data = _joined(texts)
        breaks = np.flatnonzero(data == 10)
        starts, hashes = _word_hashes(data)
        line = np.searchsorted(breaks, starts) - 1
        # One sort by line and word: the line's number takes the place of the hash's lowest bits.
        room = np.uint64(max(1, len(breaks).bit_length()))
        order = np.argsort(line.astype(np.uint64) << np.uint64(64) - room | hashes >> room)
        hashes, line = hashes[order], line[order]
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
        self.words, line = hashes[new], line[new]
        self.lines, self.begins, self.sizes = np.unique(line, return_index=True, return_counts=True)
        text_starts = np.cumsum([0, *[len(t) + 1 for t in texts]])[:-1]
        first = np.searchsorted(breaks, text_starts)
        self.text = np.searchsorted(first, self.lines, side="right") - 1
        self.place = self.lines - first[self.text]
        self.raw = run_hashes(data, breaks[self.lines] + 1, breaks[self.lines + 1]).view(np.int64)
        if len(self.lines):
            mixed = self.words * np.uint64(0x9E3779B97F4A7C15)
            sums = np.add.reduceat(mixed ^ mixed >> np.uint64(29), self.begins)
            self.names = (sums * np.uint64(0xD6E8FEB86659FD93) + self.sizes.astype(np.uint64)).view(np.int64)
        else:
            self.names = np.empty(0, np.int64)


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in blocks(texts):
            yield batch[a:b], texts[a:b]


def _cell_ranks(texts: DataFrame) -> np.ndarray:
    """The place of each cell when ordered by how often its words occur: cells, not words, so the result has a fixed size."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(_CELLS, np.int64)
        for _, some in _parts(batches):
            counts += np.bincount(_cell(_word_hashes(_joined(some))[1]), minlength=_CELLS)
        if counts.any():
            yield pd.DataFrame({"part": np.arange(_CELLS // _SLICE), "counts": list(counts.reshape(-1, _SLICE))})

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].tolist(), batch["counts"], strict=True):
                sums[part] = sums.get(part, 0) + np.asarray(counts)
        if sums:
            yield pd.DataFrame({"part": list(sums), "counts": list(sums.values())})

    schema = "part int, counts array<long>"
    total = np.zeros((_CELLS // _SLICE, _SLICE), np.int64)
    for row in texts.mapInPandas(counted, schema).repartition("part").mapInPandas(added, schema).toLocalIterator():
        total[row.part] = row.counts
    ranks = np.empty(_CELLS, np.int64)
    ranks[np.argsort(total.reshape(-1), kind="stable")] = np.arange(_CELLS)
    return ranks


def _prefixes(texts: DataFrame, ranks: Broadcast, similarity: float) -> DataFrame:
    """One row for each line: its set's name, size, sketch and rarest words."""

    def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, some in _parts(batches):
            found = LineSets(some)
            if not len(found.lines):
                continue
            owner = np.repeat(np.arange(len(found.lines)), found.sizes)
            # A line's words are sorted already, so a stable sort leaves those of one cell in order.
            order = np.argsort(owner * _CELLS + ranks.value[_cell(found.words)], kind="stable")
            rank = np.arange(len(owner)) - np.repeat(found.begins, found.sizes)
            length = found.sizes - np.ceil(similarity * found.sizes - 1e-9).astype(np.int64) + 1
            rare = order[rank < length[owner]]
            bits = np.uint64(1) << (found.words >> np.uint64(20) & np.uint64(63))
            part = found.words >> np.uint64(26) & np.uint64(3)
            parts = {
                f"part{i}": np.where(found.sizes > _LONG, np.bitwise_xor.reduceat(np.where(part == i, bits, 0), found.begins).view(np.int64), 0)
                for i in (1, 2, 3)
            }
            yield pd.DataFrame(
                {
                    "key_id": batch["key_id"].array[found.text],
                    "key_text": batch["key_text"].array[found.text],
                    "piece": found.place,
                    "name": found.names,
                    "raw": found.raw,
                    "size": found.sizes,
                    "sketch": np.bitwise_xor.reduceat(bits, found.begins).view(np.int64),
                    **parts,
                    "prefix": np.split((found.words[rare] >> np.uint64(32)).astype(np.uint32).view(np.int32), np.cumsum(length)[:-1]),
                }
            )

    # Ids pass as text, since pandas rounds large ids beside a null.
    found = texts.withColumn("key_id", F.col("key_id").cast("string")).mapInPandas(
        looked_up,
        "key_id string, key_text long, piece int, name long, raw long, size int, "
        "sketch long, part1 long, part2 long, part3 long, prefix array<int>",
    )
    return found.withColumn("key_id", F.col("key_id").cast("long"))


def _marked(lines: DataFrame) -> np.ndarray:
    """A bit for each line's hash, in a map of fixed size."""
    bit = F.pmod("raw", F.lit(_MARKS))
    words = lines.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(raw, {_MARKS}) & 63 as int))").alias("bit"))
    marks = np.zeros(_MARKS // 64, np.int64)
    for row in words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        marks[row.word] = row.bits
    return marks


def _whole_sets(texts: DataFrame, marks: Broadcast) -> DataFrame:
    """The whole word sets of the marked lines, each word as 32 bits of its hash."""

    def fetched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, some in _parts(batches):
            data = _joined(some)
            breaks = np.flatnonzero(data == 10)
            bit = run_hashes(data, breaks[:-1] + 1, breaks[1:]).view(np.int64) % _MARKS
            hit = np.flatnonzero(marks.value[bit >> 6] >> (bit & 63) & 1)
            found = LineSets([data[breaks[i] + 1 : breaks[i + 1]].tobytes() for i in hit])
            words = (found.words >> np.uint64(32)).astype(np.uint32).view(np.int32)
            if len(found.lines):
                yield pd.DataFrame({"name": found.names, "words": np.split(words, found.begins[1:])})

    return texts.mapInPandas(fetched, "name long, words array<int>")


def _may_match(a: str, b: str, similarity: float) -> Column:
    """Whether sizes, places in the prefix and sketches allow the similarity."""
    both = F.col(f"{a}.size") + F.col(f"{b}.size")
    least = F.ceil(both * (similarity / (1 + similarity)) - 1e-9)
    rest = F.least(F.col(f"{a}.size") - F.col(f"{a}.rank"), F.col(f"{b}.size") - F.col(f"{b}.rank"))
    shared_before = F.least(f"{a}.rank", f"{b}.rank")
    whole, *parts = [F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")) for c in _SKETCH]
    first = whole.bitwiseXOR(parts[0]).bitwiseXOR(parts[1]).bitwiseXOR(parts[2])
    apart_in_parts = sum((F.bit_count(x) for x in parts), F.bit_count(first))
    return (
        (F.least(f"{a}.size", f"{b}.size") >= similarity * F.greatest(f"{a}.size", f"{b}.size") - 1e-9)
        & (F.bit_count(whole) <= both - 2 * least)
        & ((F.least(f"{a}.size", f"{b}.size") <= _LONG) | (apart_in_parts <= both - 2 * least))
        & (rest + shared_before >= least)
    )


def without_similar_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of ``similarity`` or more with an earlier line's.

    ``docs`` needs ``doc_id`` and ``text``; all its columns and rows stay.  A
    line is earlier if its document's ``doc_id`` is less (null comes first), or
    if it stands before in the same text.  Blank lines stay.
    Null and empty texts stay as they are; rows equal in id and text are one
    document and end alike.
    """
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    texts = docs.select(*document_key(), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    path = run_folder(spark, "lines")
    lines = written(_prefixes(texts, share(_cell_ranks(texts)), similarity), f"{path}/lines")
    place = F.struct("key_id", "key_text", "piece")
    named = lines.groupBy("name").agg(
        F.min(place).alias("first"),
        (F.count("*") > 1).alias("repeated"),
        *[F.any_value(c).alias(c) for c in ("raw", "size", *_SKETCH, "prefix")],
    )
    sets = written(named, f"{path}/sets")
    # A smaller set resembles only its equals, which share its name: one word more or less is too much.
    resembling = sets.filter(F.col("size") >= similarity * (F.col("size") + 1) - 1e-9)
    looked_up = resembling.select("name", "size", *_SKETCH, F.posexplode("prefix").alias("rank", "word"))
    near = looked_up.alias("a").join(
        looked_up.alias("b"),
        (F.col("a.word") == F.col("b.word")) & (F.col("a.name") != F.col("b.name")) & _may_match("a", "b", similarity),
        "left_semi",
    )
    suspects = written(near.select("name", "size", *_SKETCH, "rank", "word"), f"{path}/suspects")
    marked = _marked(sets.join(suspects, "name", "left_semi"))
    whole = _whole_sets(texts, share(marked)).groupBy("name").agg(F.any_value("words").alias("words"))
    compared = written(sets.select("name", "first").join(whole, "name"), f"{path}/whole").join(suspects, "name")
    shared = F.size(F.array_intersect("a.words", "b.words"))
    same = shared >= similarity * (F.col("a.size") + F.col("b.size") - shared) - 1e-9
    # Both sides read the same columns in the same order, so Spark shuffles the word sets once.
    earlier = (F.col("a.word") == F.col("b.word")) & (F.col("a.name") != F.col("b.name")) & (F.col("b.first") < F.col("a.first"))
    matched = compared.alias("a").join(compared.alias("b"), earlier & _may_match("a", "b", similarity) & same, "left_semi")
    later = written(matched.select("name").distinct(), f"{path}/later").withColumn("matched", F.lit(True))
    judged = (
        sets.select("name", "first", "repeated")
        .join(later, "name", "left")
        .filter("matched or repeated")
        .select("name", F.when(F.col("matched").isNull(), F.col("first")).alias("kept"))
    )
    dropped = (
        lines.select("name", "key_id", "key_text", "piece")
        .join(judged, "name")
        .filter(F.col("kept").isNull() | (place != F.col("kept")))
        .select("key_id", "key_text", "piece")
    )
    return without_pieces(docs, dropped, lambda text: F.split(text, "\n"), "\n")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that resemble an earlier one."""
    return without_similar_lines(spark.read.parquet(table_path(folder, "documents"))).select("doc_id", "text")
