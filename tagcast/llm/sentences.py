"""Take repeated passages out of texts: runs of consecutive sentences that occurred before.

Long sentences are cut further, at places that the words just before them
choose.  Equal passages so get equal cuts, whatever stands before them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.llm.pieces import blocks, run_hashes
from tagcast.llm.rewriting import document_key, without_pieces
from tagcast.session import table_path

#: Sentences in a run.
RUN = 3
#: Sentences with more words are cut, and no piece has more.
LONGEST = 16
#: One in so many places of a long sentence is a cut, chosen by the hash of the words before it.
_ONE_IN = 5
_CONTEXT = 3

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STOP = np.isin(np.arange(256), list(b".!?"))


def _pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sentences of some texts: the joined texts, where each sentence's words begin and end, and its text."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    blank = _BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    breaks = np.cumsum(data == 10)
    last = _STOP[data[ends - 1]]
    last[:-1] |= breaks[starts[1:]] > breaks[ends[:-1] - 1]
    last[-1:] = True
    place, size = _places(last)
    words, context = run_hashes(data, starts, ends), np.zeros(len(starts), np.uint64)
    for i in range(min(_CONTEXT, len(words))):
        context[i:] = context[i:] * np.uint64(0x9E3779B97F4A7C15) + words[: len(words) - i]
    context ^= context >> np.uint64(32)
    chosen = (context % np.uint64(_ONE_IN) == 0) & (place >= _CONTEXT - 1) & (size > LONGEST)
    last |= chosen & ~np.concatenate([[False], chosen])[:-1]  # neighbours would leave single words
    last |= _places(last)[0] % LONGEST == LONGEST - 1
    final = np.flatnonzero(last)
    first = np.concatenate([[0], final[:-1] + 1])[: len(final)]
    begins = np.cumsum([1, *[len(t) + 1 for t in texts]])
    return data, starts[first], ends[final], np.searchsorted(begins, starts[first], side="right") - 1


def _places(last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in its sentence, and the sentence's number of words."""
    ends = np.flatnonzero(last) + 1
    sizes = np.diff(ends, prepend=0)
    return np.arange(len(last)) - np.repeat(ends - sizes, sizes), np.repeat(sizes, sizes)


def split_sentences(text: Column) -> Column:
    """The sentences of a text with the white space around them; joined, they give the text again."""

    @F.pandas_udf("array<binary>")
    def split(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, found = batch.tolist(), []
            for a, b in blocks(texts):
                _, starts, _, owner = _pieces(texts[a:b])
                bounds, begin = np.searchsorted(owner, np.arange(b - a + 1)), 1
                for i, own in enumerate(texts[a:b]):
                    cuts = (starts[bounds[i] : bounds[i + 1]] - begin).tolist()
                    found.append([own[x:y] for x, y in zip([0, *cuts[1:]], [*cuts[1:], len(own)], strict=True)] if cuts else [])
                    begin += len(own) + 1
            yield pd.Series(found, dtype=object)

    return F.transform(split(F.coalesce(text, F.lit("")).cast("binary")), lambda x: x.cast("string"))


def _sentence_hashes(text: Column) -> Column:
    """A hash of each sentence without the white space around it; all white space counts as equal."""

    @F.pandas_udf("array<long>")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, found = batch.tolist(), []
            for a, b in blocks(texts):
                data, starts, ends, owner = _pieces(texts[a:b])
                hashes = run_hashes(np.where(_BLANK[data], np.uint8(32), data), starts, ends).view(np.int64)
                found += np.split(hashes, np.searchsorted(owner, np.arange(1, b - a)))
            yield pd.Series(found, dtype=object)

    return hashed(F.coalesce(text, F.lit("")).cast("binary"))


def without_repeated_passages(docs: DataFrame, run: int = RUN) -> DataFrame:
    """Remove every sentence that a repeated run of ``run`` sentences covers, but for the run's first place.

    ``docs`` needs ``doc_id`` and ``text``; all its columns and rows stay.  The
    first place is that of the least ``doc_id`` (null comes first), then the
    earliest in the text.  Null, empty and shorter texts stay as they are; rows
    equal in id and text are one document and end alike.
    """
    hashes = docs.select(*document_key(), _sentence_hashes(F.col("text")).alias("h"))
    whole = F.greatest(F.size("h") - run + 1, F.lit(0))
    zipped = F.arrays_zip(*[F.slice("h", i + 1, whole) for i in range(run)])
    runs = hashes.select("key_id", "key_text", F.posexplode(F.transform(zipped, lambda x: F.xxhash64(x))).alias("at", "run"))
    place = F.struct("key_id", "key_text", "at")
    repeated = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    later = runs.join(repeated.select("run", "first"), "run").filter(place != F.col("first"))
    covered = later.select("key_id", "key_text", F.explode(F.sequence("at", F.col("at") + run - 1)).alias("piece"))
    return without_pieces(docs, covered, split_sentences, "")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with later copies of repeated passages removed."""
    return without_repeated_passages(spark.read.parquet(table_path(folder, "documents"))).select("doc_id", "text")
