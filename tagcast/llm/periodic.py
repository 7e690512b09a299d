"""Find passages that repeat themselves at a fixed distance, and keep one period of each.

A run is a stretch of words with a smallest period q, at least four periods and
six words long, that cannot be made longer.  At each dyadic scale the words are
cut into blocks.  A run whose period lies between one and two block lengths holds
a whole block that occurs again one period later.  The sum of squared differences
between a block and every place of the window after it is a convolution, computed
in integers by a number-theoretic transform.  Where it is zero, the distance seeds
a stretch, which is then extended word by word.

The transform works modulo 65537 and is written as matrix products of doubles,
which are exact at this size.  A sum that is a multiple of the modulus without
being zero costs one more extension and changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcast.llm.pieces import blocks, run_hashes

#: A run has at least so many periods and words.
PERIODS, WORDS = 4, 6

_PRIME, _GENERATOR = 65537, 3
#: Longest block; its transform is twice as long, and 65536 is the longest this prime has.
_LONGEST = 1 << 15
_DENSE = 256
_VALUES_AT_ONCE = 1 << 21

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _rest(values: np.ndarray) -> np.ndarray:
    """``values`` modulo the prime, in place; a multiple of it may come out as the prime itself."""
    values -= np.floor(values * (1 / _PRIME)) * _PRIME
    return values


def _roots(order: int, inverse: bool) -> np.ndarray:
    """The powers of a root of unity of this order."""
    root = pow(_GENERATOR, (_PRIME - 1) // order * (-1 if inverse else 1), _PRIME)
    powers = [1]
    while len(powers) < order:
        powers.append(powers[-1] * root % _PRIME)
    return np.array(powers, np.float64)


@lru_cache
def _tables(size: int, inverse: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two small transforms and the factors between them, which together make the one of ``size``."""
    rows = size if size <= _DENSE else 1 << (size.bit_length() // 2)
    columns = size // rows
    power = lambda order, a, b: _roots(order, inverse)[np.outer(np.arange(a), np.arange(b)) % order]
    return power(rows, rows, rows), power(size, rows, columns), power(columns, columns, columns)


@lru_cache
def _mirrored(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the opposite frequency of each value stands, and the sign that a shift by half the size gives it."""
    rows, columns = _tables(size, False)[1].shape
    frequency = (np.arange(rows)[:, None] + rows * np.arange(columns)).reshape(-1)
    opposite = -frequency % size
    return opposite % rows * columns + opposite // rows, np.where(frequency % 2, -1.0, 1.0)


def _transform(pieces: np.ndarray) -> np.ndarray:
    """The spectrum of each piece, followed by as many zeros."""
    count, length = pieces.shape
    first, between, second = _tables(2 * length, False)
    rows, columns = between.shape
    if columns == 1:
        return _rest(pieces @ first[:length])
    found = _rest(first[:, : rows // 2] @ pieces.reshape(count, rows // 2, columns))
    return _rest(_rest(found * between) @ second).reshape(count, -1)


def _restored(spectra: np.ndarray) -> np.ndarray:
    """The first half of the values behind each spectrum, times its size."""
    count, size = spectra.shape
    first, between, second = _tables(size, True)
    rows, columns = between.shape
    if columns == 1:
        return _rest(spectra @ first[:, : size // 2])
    found = _rest(spectra.reshape(count, rows, columns) @ second)
    return _rest(first[: rows // 2] @ _rest(found * between)).reshape(count, -1)


def _seeds(values: np.ndarray, length: int, ahead: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where blocks of ``length`` values begin that occur again, and how far away.

    The distances looked at are those from ``ahead`` block lengths up to one more.
    """
    count = len(values) // length
    padded = np.concatenate([values, np.zeros((ahead + 2) * length)])
    sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(padded.astype(np.int64) ** 2)])
    opposite, sign = _mirrored(2 * length)
    at_once = max(1, _VALUES_AT_ONCE // (2 * length))
    for begin in range(0, count, at_once):
        end = min(count, begin + at_once)
        cut = lambda a, b: padded[a * length : b * length].reshape(-1, length)
        if ahead == 1:
            later = _transform(cut(begin, end + 2))
            own, later = later[:-2], later[1:]
        else:
            own, later = _transform(cut(begin, end)), _transform(cut(begin + ahead, end + ahead + 1))
        product = _restored(_rest(own[:, opposite] * (later[:-1] + sign * later[1:])))
        starts = np.arange(begin, end) * length
        places = starts[:, None] + ahead * length + np.arange(length)
        squares = (sums[starts + length] - sums[starts])[:, None] + sums[places + length] - sums[places]
        size = 2 * length
        differences = (squares % _PRIME * size).astype(np.float64) - 2 * product
        block, distance = np.nonzero(_rest(differences) % _PRIME == 0)
        yield starts[block], distance + ahead * length


def _alike_until(words: np.ndarray, at: int, distance: int, end: int) -> int:
    """The first place from ``at`` on where the word ``distance`` later differs or the text has ended."""
    step = 64
    while at + distance < end:
        stop = min(at + step, end - distance)
        unlike = words[at:stop] != words[at + distance : stop + distance]
        first = int(unlike.argmax())
        if unlike[first]:
            return at + first
        at, step = stop, 4 * step
    return at


def _alike_from(words: np.ndarray, at: int, distance: int, begin: int) -> int:
    """The first place of the stretch before ``at`` in which every word recurs ``distance`` later."""
    step = 64
    while at > begin:
        start = max(begin, at - step)
        unlike = (words[start:at] != words[start + distance : at + distance])[::-1]
        first = int(unlike.argmax())
        if unlike[first]:
            return at - first
        at, step = start, 4 * step
    return at


def find_runs(words: np.ndarray, sizes: np.ndarray, longest: int = _LONGEST) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, by start and period.

    ``words`` holds a 64-bit value for each word, text after text, and ``sizes``
    how many words each text has.
    """
    order = np.argsort(-sizes, kind="stable")  # long texts first, so each scale reads a beginning
    begins = np.cumsum(sizes) - sizes
    words = np.concatenate([words[begins[i] : begins[i] + sizes[i]] for i in order] or [words])
    sizes = sizes[order]
    ends = np.cumsum(sizes)
    values = (words >> np.uint64(24)) % np.uint64(_PRIME)
    values = values.astype(np.float64)
    found: dict[tuple[int, int], int] = {}
    length = 1
    while (fitting := int(np.count_nonzero(sizes >= max(WORDS, PERIODS * length)))) and length <= longest:
        upto, widest = int(ends[fitting - 1]), int(sizes[0]) // PERIODS
        known = np.array(sorted(found), np.int64).reshape(-1, 2)
        reach = np.maximum.accumulate(known[:, 1])
        for ahead in range(1, 2 if length < longest else widest // length + 1):
            for start, distance in _seeds(values[:upto], length, ahead):
                text = np.searchsorted(ends, start, side="right")
                begin, end = ends[text] - sizes[text], ends[text]
                fits = start + distance + length <= end
                start, distance, begin, end = (x[fits] for x in (start, distance, begin, end))
                # A run goes on past its block to at least one side.
                before, after = np.maximum(start - 1, 0), np.minimum(start + length, len(words) - 1)
                goes_on = (start > begin) & (words[before] == words[before + distance])
                more = start + length + distance < end
                goes_on |= more & (words[after] == words[np.minimum(after + distance, len(words) - 1)])
                if len(known):  # inside a run of a shorter period there is nothing new
                    holder = np.searchsorted(known[:, 0], start, side="right") - 1
                    goes_on &= (holder < 0) | (reach[holder] < start + distance + length)
                rows = np.flatnonzero(goes_on)
                rows = rows[np.lexsort((start[rows], distance[rows]))]
                last_distance = stop = -1
                for s, d, low, high in zip(*(x[rows].tolist() for x in (start, distance, begin, end)), strict=True):
                    if d == last_distance and s < stop:
                        continue
                    last_distance, stop = d, _alike_until(words, s, d, high)
                    first = _alike_from(words, s, d, low)
                    if stop > s and stop + d - first >= max(WORDS, PERIODS * d):
                        found.setdefault((first, stop + d), d)
        length *= 2
    runs: list[list[tuple[int, int, int]]] = [[] for _ in sizes]
    for (first, stop), period in sorted(found.items(), key=lambda run: (run[0][0], run[1])):
        text = int(np.searchsorted(ends, first, side="right"))
        runs[order[text]].append((first - int(ends[text] - sizes[text]), stop - first, period))
    return runs


def _one_period(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that only repeat."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = compress(words, kept.tolist())
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and collapse each to its first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns,
    once for each row, ``doc_id``, ``runs`` (word number where it starts, length
    and period in words; by start, then period) and ``text``, the remaining words
    joined by single spaces.  Words are what stands between ASCII white space.  A
    text without words, or none, has no runs and an empty text.  Rows that repeat
    and null ids stay as they are; an empty table gives an empty one.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in blocks(texts):
                data = np.frombuffer(b"\n" + b"\n".join(texts[a:b]) + b"\n", np.uint8)
                blank = _BLANK[data]
                starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
                words = run_hashes(data, starts, np.flatnonzero(~blank[:-1] & blank[1:]) + 1)
                sizes = np.diff(np.searchsorted(starts, np.cumsum([1, *[len(t) + 1 for t in texts[a:b]]])))
                runs = find_runs(words, sizes)
                collapsed = [_one_period(text.split(), own) for text, own in zip(texts[a:b], runs, strict=True)]
                rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(rows, kind), pa.array(collapsed, pa.binary())],
                    ["doc_id", "runs", "text"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = texts.mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text binary"
    )
    return found.withColumn("text", F.col("text").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """How periodic each text is: its number of runs, the one with most periods, and digests of all runs and the collapsed text.

    Equally strong runs go by start, then period; without a run the four columns
    that describe the strongest are null.
    """
    stronger = (
        "array_sort(runs, (a, b) -> case when a.length * b.period > b.length * a.period then -1 "
        "when a.length * b.period < b.length * a.period then 1 "
        "when a.start != b.start then cast(sign(a.start - b.start) as int) else cast(sign(a.period - b.period) as int) end)"
    )
    line = lambda run: F.concat(F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    return collapse_runs(docs).withColumn("best", F.get(F.expr(stronger), 0)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
