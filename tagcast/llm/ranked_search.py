"""Ranked lexical search of many queries at once, pruned by the length of impact vectors.

A document is a vector with one impact for each term that it shares with the
queries, and its score is the sum of the impacts at a query's terms.  Vectors are
stored in order of their length, so a batch of them is a bucket of similar
lengths.  The longest ones are searched first, which gives every query a score to
beat.  By the Cauchy-Schwarz inequality a score is at most the vector's length
times the root of the query's number of terms; documents and whole buckets below
that are never looked at.  Inside a bucket a query first adds up its rarest terms,
and what the others may still add is bounded by the rest of the length and by the
largest impact of each term.  What survives is scored again in integers.

A term weighs ``floor(1000 * ln((2 N + 2) / (2 df + 1)))``, with N documents that
have any term and df that have this one.  Repeats count for less and less, and
more in shorter documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagcast.llm.pieces import blocks, run_hashes
from tagcast.session import run_folder, table_path
from tagcast.sources.tables import stored

RESULTS = 10
#: Query terms that go to every task at once; more queries are searched in several turns.
TERMS_AT_ONCE = 2_000_000

#: Terms of the queries are marked in so many bits, a fixed size that can go to every task.
_MARKS = 1 << 23
#: Part of the vectors that is searched first, and query terms added up before the bound.
_LONGEST, _RAREST = 0.02, 8

_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms, text after text, and how many each text has."""
    data = np.frombuffer(b"\n" + b"\n".join(texts).lower() + b"\n", np.uint8)
    inside = _TERM[data]
    starts = np.flatnonzero(~inside[:-1] & inside[1:]) + 1
    hashes = run_hashes(data, starts, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1)
    return hashes.view(np.int64), np.diff(np.searchsorted(starts, np.cumsum([1, *[len(t) + 1 for t in texts]])))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def _counted(texts: DataFrame, key: str, marks: np.ndarray | None = None) -> DataFrame:
    """Each text's number of terms (``n``), and its distinct terms with their counts; only marked ones if there are marks."""
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("text").to_pylist()
            for a, b in blocks(own):
                terms, sizes = _terms(own[a:b])
                text = np.repeat(np.arange(b - a), sizes)
                if shared.value is not None:
                    bit = terms % _MARKS
                    wanted = (shared.value[bit >> 6] >> (bit & 63) & 1).astype(bool)
                    terms, text = terms[wanted], text[wanted]
                order = np.lexsort((terms, text))
                terms, text = terms[order], text[order]
                new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (terms[1:] != terms[:-1]))[: len(terms)])
                kept = np.bincount(text[new], minlength=b - a)
                counts = np.diff(np.append(new, len(terms))).astype(np.int32)
                columns = [batch.column(key).slice(a, b - a), pa.array(sizes.astype(np.int64)), _lists(terms[new], kept), _lists(counts, kept)]
                yield pa.RecordBatch.from_arrays(columns, [key, "n", "terms", "counts"])

    return texts.mapInArrow(count, f"{key} long, n long, terms array<long>, counts array<int>")


def _marked(terms: DataFrame) -> np.ndarray:
    """A bit for each term, in a map of fixed size."""
    bit = F.pmod("term", F.lit(_MARKS))
    words = terms.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(term, {_MARKS}) & 63 as int))").alias("bit"))
    marks = np.zeros(_MARKS // 64, np.int64)
    for row in words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        marks[row.word] = row.bits
    return marks


class Queries:
    """Some queries as lists of places in the sorted array of all their terms, rarest first."""

    def __init__(self, rows: pa.Table) -> None:
        item, term, weight = (rows.column(c).to_numpy() for c in ("item_id", "term", "weight"))
        self.terms, first = np.unique(term, return_index=True)
        self.weights = weight[first]
        order = np.lexsort((term, -weight, item))
        self.ids, begins = np.unique(item[order], return_index=True)
        self.lists = np.split(np.searchsorted(self.terms, term[order]), begins[1:])
        self.lengths = np.sqrt([len(x) for x in self.lists])


def _vectors(docs: DataFrame, queries: Queries, n_docs: int, n_terms: int) -> DataFrame:
    """The impact vector of each document that shares a term with the queries, and its length."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            terms, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            owner = np.repeat(np.arange(len(batch)), np.diff(batch.column("terms").offsets.to_numpy()))
            place = np.minimum(np.searchsorted(known.terms, terms), len(known.terms) - 1)
            hit = known.terms[place] == terms
            place, counts, owner = place[hit], counts[hit].astype(np.int64), owner[hit]
            spread = np.array([10 + 90 * n * n_docs // n_terms for n in batch.column("n").to_pylist()], np.int64)
            impacts = known.weights[place] * (1_000_000_000 * counts // (1000 * counts + 8 * spread[owner]))
            length = np.sqrt(np.bincount(owner, impacts.astype(np.float64) ** 2, len(batch)))
            columns = [batch.column("doc_id"), pa.array(length), *(_lists(x, np.bincount(owner, minlength=len(batch))) for x in (place.astype(np.int32), impacts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "places", "impacts"])

    return docs.mapInArrow(weigh, "doc_id long, length double, places array<int>, impacts array<long>").filter("length > 0")


class Bucket:
    """Vectors of similar length, with the postings of each term."""

    def __init__(self, batch: pa.RecordBatch, n_places: int) -> None:
        self.places, self.impacts = (batch.column(c).flatten().to_numpy() for c in ("places", "impacts"))
        self.offsets = batch.column("places").offsets.to_numpy()
        self.offsets = self.offsets - self.offsets[0]
        self.lengths = batch.column("length").to_numpy()
        order = np.argsort(self.places, kind="stable")
        self.owners = np.repeat(np.arange(len(batch)), np.diff(self.offsets))[order]
        self.postings = self.impacts[order].astype(np.float64)
        self.bounds = np.searchsorted(self.places[order], np.arange(n_places + 1))
        self.largest = np.zeros(n_places)
        held = np.flatnonzero(np.diff(self.bounds))
        self.largest[held] = np.maximum.reduceat(self.postings, self.bounds[held])
        self.asked = np.zeros(n_places, bool)

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """The vectors whose score may reach ``least``."""
        rare, others = query[:_RAREST], query[_RAREST:]
        spans = [slice(self.bounds[t], self.bounds[t + 1]) for t in rare]
        owners = np.concatenate([self.owners[s] for s in spans])
        impacts = np.concatenate([self.postings[s] for s in spans])
        sums = np.bincount(owners, impacts, len(self.lengths))
        left = np.maximum(self.lengths**2 * (1 + 1e-9) - np.bincount(owners, impacts**2, len(self.lengths)), 0)
        rest = np.minimum(np.sqrt(len(others) * left), self.largest[others].sum())
        return np.flatnonzero((sums + rest) * (1 + 1e-9) + 1 >= least)

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The exact scores of some vectors."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        begins = np.cumsum(sizes) - sizes
        at = np.repeat(self.offsets[rows] - begins, sizes) + np.arange(sizes.sum())
        self.asked[query] = True
        found = np.where(self.asked[self.places[at]], self.impacts[at], 0)
        self.asked[query] = False
        return np.add.reduceat(found, begins) if len(rows) else found


def _best(vectors: DataFrame, queries: Queries, least: np.ndarray, k: int) -> DataFrame:
    """Documents (item_id, doc_id, score) that may be among the best ``k`` of a query; ``least`` has the scores to reach."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, least = shared.value
        top = np.zeros((len(known.ids), k), np.int64)
        top[:, 0] = least
        for batch in batches:
            if not len(batch):
                continue
            bucket = Bucket(batch, len(known.terms))
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            items, rows, scores = [], [], []
            for q in np.flatnonzero(known.lengths * bucket.lengths.max() * (1 + 1e-9) + 1 >= top[:, 0]):
                near = bucket.candidates(known.lists[q], top[q, 0])
                found = bucket.scores(known.lists[q], near)
                good = np.flatnonzero(found >= max(1, top[q, 0]))
                good = good[np.lexsort((ids[near[good]], -found[good]))[:k]]
                items.append(np.full(len(good), known.ids[q]))
                rows.append(near[good])
                scores.append(found[good])
                top[q] = np.sort(np.concatenate([top[q], found[good]]))[-k:]
                top[q, 0] = max(top[q, 0], least[q])
            if rows:
                columns = [pa.array(np.concatenate(items)), batch.column("doc_id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(scores))]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, "item_id long, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns are ignored.  Terms are runs of ASCII letters, digits and all
    characters beyond ASCII; only A-Z are lower-cased.  Equal scores go by
    ascending ``doc_id``, null first.  Documents and items without terms, or
    without text, match nothing, and scores of zero are left out.  Repeated
    documents are ranked one by one.  Items with equal ids are one item with all
    their terms, and items with a null id are ignored.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "search")
    texts = lambda df, key: df.select(F.col(key).cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    asked = _counted(texts(items.filter("item_id is not null"), "item_id"), "item_id")
    asked = stored(asked.select("item_id", F.explode("terms").alias("term")).distinct(), f"{path}/asked")
    wanted = asked.select("term").distinct()
    counted = stored(_counted(texts(docs, "doc_id"), "doc_id", _marked(wanted)).filter("n > 0"), f"{path}/counted")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1))).cast("long")
    weighed = stored(asked.join(held.withColumn("weight", weight), "term").select("item_id", "term", "weight"), f"{path}/weighed")
    turns = -(-weighed.count() // terms_at_once)
    results = []
    for turn in range(turns):
        own = weighed.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn)
        queries = Queries(own.toArrow())
        if len(queries.ids):
            results.append(_searched(counted, queries, n_docs, n_terms, k, f"{path}/{turn}"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return _ranked(found, k).select("item_id", "rank", "doc_id", "score")


def _searched(counted: DataFrame, queries: Queries, n_docs: int, n_terms: int, k: int, path: str) -> DataFrame:
    """The best documents of some queries: from the longest vectors, then from all others that can beat them."""
    vectors = _vectors(counted, queries, n_docs, n_terms)
    vectors = stored(vectors.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")), f"{path}/vectors")
    cut = vectors.agg(F.percentile_approx("length", F.lit(1 - _LONGEST))).first()[0] or 0.0
    nothing = np.zeros(len(queries.ids), np.int64)
    first = stored(_best(vectors.filter(F.col("length") >= cut), queries, nothing, k), f"{path}/first")
    least = nothing.copy()
    for row in _ranked(first, k).filter(F.col("rank") == k).toLocalIterator():
        least[np.searchsorted(queries.ids, row.item_id)] = row.score
    reach = float((least / queries.lengths).min()) * (1 - 1e-9) - 1
    others = vectors.filter((F.col("length") < cut) & (F.col("length") >= reach))
    return first.unionByName(_best(others, queries, least, k))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    read = lambda name: spark.read.parquet(table_path(folder, name))
    return search(read("documents"), read("benchmark"))


BENCHMARK_SEARCH_SQL = r"""
with words as (
    select doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
),
counts as (select doc_id, term, count(*) as tf from words group by all),
lengths as (select doc_id, sum(tf)::bigint as n from counts group by all),
totals as (select count(*)::bigint as docs, sum(n)::bigint as terms from lengths),
weights as (
    select term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::bigint as w
    from counts, totals group by term, docs
),
items as (
    select distinct item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark
),
scores as (
    select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::bigint as score
    from items join weights using (term) join counts using (term) join lengths using (doc_id), totals
    group by item_id, doc_id
),
ranked as (
    select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
    from scores where score > 0
)
select item_id, rank, doc_id, score from ranked where rank <= 10
"""
