"""Find copies of benchmark items in documents, also edited ones.

Seeds of four words from the items are looked up in every document.  A phrase
that many different items share says nothing about one of them, so it seeds
only items without a rarer one.  How often documents hold a seed does not
matter, so a much-copied text stays visible.  Each seed found marks a window of
the document.  Windows that hold enough of the item's words are aligned with it
word by word (Smith-Waterman).  The score is the alignment's part of what the
whole item would reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagcast.llm.pieces import blocks, run_hashes
from tagcast.llm.rewriting import document_key
from tagcast.session import checkpoint_root, run_folder, table_path

#: Places of a seed's words: in a row, or with a gap, so that a copy with every fourth word replaced still holds one.
SEEDS = ((0, 1, 2, 3), (0, 1, 2, 4))
#: Different items that may share a seed before it counts as a stock phrase.
SHARED_BY = 100
#: Part of an item's full score from which a document counts as holding it.
SCORE = 0.5
#: The items' runs are marked in so many bits, a fixed size that can go to every task.
_MARKS = 1 << 23
_CELLS_AT_ONCE = 1 << 22

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _runs(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: its place, its words' hashes, and where its seeds begin with their hashes."""
    for a, b in blocks(texts):
        data = np.frombuffer(b"\n" + b"\n".join(texts[a:b]).lower() + b"\n", np.uint8)
        blank = _BLANK[data]
        starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        words = run_hashes(data, starts, np.flatnonzero(~blank[:-1] & blank[1:]) + 1)
        seeds = []
        for shape in SEEDS:
            count = max(0, len(words) - shape[-1])
            runs = np.full(count, shape[-1], np.uint64)
            for place in shape:
                runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[place : place + count]
            seeds.append(runs ^ runs >> np.uint64(31))
        first = np.searchsorted(starts, np.cumsum([1, *[len(t) + 1 for t in texts[a:b]]]))
        for i in range(b - a):
            begin, end = first[i], first[i + 1]
            own = [runs[begin : max(begin, end - shape[-1])] for runs, shape in zip(seeds, SEEDS, strict=True)]
            yield a + i, words[begin:end], np.concatenate([np.arange(len(x), dtype=np.int32) for x in own]), np.concatenate(own)


def _words32(words: np.ndarray) -> bytes:
    return (words >> np.uint64(32)).astype("<u4").tobytes()


def _items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i, words, at, runs in _runs(batch["text"].tolist()):
            if len(runs):
                item = {"item_id": int(batch["item_id"].iloc[i]), "item": _words32(words), "n_item": len(words)}
                yield pd.DataFrame([item | {"at": at, "runs": runs.view(np.int64)}])


def _seeds(items: DataFrame) -> DataFrame:
    """Each item's seeds (item_id, n_item, item_at, run) without stock phrases, unless it has nothing rarer."""
    found = items.select("item_id", "n_item", F.xxhash64("item").alias("wording"), F.explode(F.arrays_zip("at", "runs")).alias("seed")).select(
        "item_id", "n_item", "wording", F.col("seed.at").alias("item_at"), F.col("seed.runs").alias("run")
    )
    sharing = found.select("run", "wording").distinct().groupBy("run").agg(F.count("*").alias("held_by"))
    rarest = F.min("held_by").over(Window.partitionBy("item_id", "wording"))
    ranked = found.join(sharing, "run").withColumn("rarest", rarest)
    return ranked.filter(F.col("held_by") <= F.greatest(F.lit(SHARED_BY), "rarest")).select("item_id", "n_item", "item_at", "run")


def contaminated(docs: DataFrame, benchmark: DataFrame, score: float = SCORE) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of it.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``score`` (1 for a whole copy) and ``first_word``, where the best window
    begins, once for each document and item, and the document's ``key_text``.
    Null and empty texts, null item ids and items under four words match
    nothing.  Neither does a document that shares only stock phrases with an
    item that has words of its own.  Rows equal in id and text are one document.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = benchmark.filter("item_id is not null and text is not null").select(
        F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")
    )
    items = texts.mapInPandas(_items, "item_id long, item binary, n_item int, at array<int>, runs array<long>").checkpoint()
    seeds = _seeds(items).checkpoint()
    bit = F.pmod("run", F.lit(_MARKS))
    words = seeds.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(run, {_MARKS}) & 63 as int))").alias("bit"))
    marks = np.zeros(_MARKS // 64, np.int64)
    for row in words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        marks[row.word] = row.bits
    shared = spark.sparkContext.broadcast(marks)

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for i, words, at, runs in _runs(batch["text"].tolist()):
                bit = runs.view(np.int64) % _MARKS
                hit = np.flatnonzero(shared.value[bit >> 6] >> (bit & 63) & 1)
                if len(hit):
                    found.append((i, _words32(words), at[hit], runs[hit].view(np.int64)))
            if found:
                rows, own, at, runs = zip(*found, strict=True)
                yield batch[["key_id", "key_text"]].iloc[list(rows)].assign(words=own, at=list(at), runs=list(runs))

    path = run_folder(spark, "benchmark-words")
    keyed = docs.select(*document_key(), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Ids pass as text, since pandas rounds large ids beside a null.
    keyed.withColumn("key_id", F.col("key_id").cast("string")).mapInPandas(hits, "key_id string, key_text long, words binary, at array<int>, runs array<long>").write.parquet(path)
    suspects = spark.read.parquet(path)
    found = suspects.select("key_id", "key_text", F.explode(F.arrays_zip("at", "runs")).alias("hit")).select(
        "key_id", "key_text", F.col("hit.at").alias("at"), F.col("hit.runs").alias("run")
    )
    windows = (
        found.join(seeds, "run")
        .select("key_id", "key_text", "item_id", F.floor((F.col("at") - F.col("item_at")) / F.col("n_item")).alias("window"))
        .distinct()
    )
    same = F.col("s.key_id").eqNullSafe(F.col("w.key_id")) & (F.col("s.key_text") == F.col("w.key_text"))
    pairs = suspects.alias("s").join(windows.alias("w"), same).select("s.key_id", "s.key_text", "words", "item_id", "window")
    begin = F.greatest(F.lit(0), F.col("window") * F.col("n_item") - F.expr("n_item div 4")).cast("int")
    cut = pairs.join(items.select("item_id", "item", "n_item"), "item_id").select(
        "key_id",
        "key_text",
        "item_id",
        "item",
        begin.alias("first_word"),
        F.substring("words", 4 * begin + 1, F.expr("4 * (2 * n_item + n_item div 2)")).alias("words"),
    )

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")) for a, b in zip(batch["item"], batch["words"], strict=True)]
            # An alignment gains at most 1 for each of the item's words that the window has.
            able = [i for i, (item, window) in enumerate(pairs) if np.isin(item, window).sum() >= score * len(item)]
            scores = align([pairs[i][0] for i in able], [pairs[i][1] for i in able])
            yield batch[["key_id", "key_text", "item_id", "first_word"]].iloc[able].assign(score=scores)

    best = F.struct("score", -F.col("first_word"))
    return (
        cut.mapInPandas(aligned, "key_id string, key_text long, item_id long, first_word int, score double")
        .filter(F.col("score") >= score)
        .groupBy("key_id", "key_text", "item_id")
        .agg(F.max("score").alias("score"), F.max_by("first_word", best).alias("first_word"))
        .select(F.col("key_id").cast("long").alias("doc_id"), "item_id", "score", "first_word", "key_text")
    )


def align(items: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each item within its window, as a part of the item's length.

    A shared word gives 1; a replaced, missing or added one takes 1.
    """
    scores = np.zeros(len(items))
    order = np.argsort([len(x) for x in items], kind="stable")
    begin = 0
    while begin < len(order):
        width = max(map(len, (windows[i] for i in order[begin:])))
        some = order[begin : begin + max(1, _CELLS_AT_ONCE // max(1, width))]
        begin += len(some)
        width, height = max(len(windows[i]) for i in some), max(len(items[i]) for i in some)
        across, down = np.full((len(some), width), -1, np.int64), np.full((len(some), height), -2, np.int64)
        for row, i in enumerate(some):
            across[row, : len(windows[i])], down[row, : len(items[i])] = windows[i], items[i]
        steps = np.arange(width + 1, dtype=np.int32)
        above, best = np.zeros((len(some), width + 1), np.int32), np.zeros(len(some), np.int32)
        for k in range(height):
            now = np.maximum(above - 1, 0)
            np.maximum(now[:, 1:], above[:, :-1] + np.where(across == down[:, k : k + 1], 1, -1), out=now[:, 1:])
            above = np.maximum.accumulate(now + steps, axis=1) - steps  # words added in the window
            np.maximum(best, above.max(axis=1), out=best)
        scores[some] = best / np.array([max(1, len(items[i])) for i in some])
    return scores


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    read = lambda name: spark.read.parquet(table_path(folder, name))
    return contaminated(read("documents"), read("benchmark")).drop("key_text")
