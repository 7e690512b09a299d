"""Token ids in compressed binary segments, coded by range asymmetric numeral systems.

Documents are written in order of ``doc_id``.  A segment holds whole documents
with some millions of ids and one table of frequencies for all of them.  Its
ids are coded in blocks of 4,096 that do not depend on each other, each by 32
interleaved coders.  A block's checkpoint (where its code begins, and the
states to begin with) lets it be decoded alone, or all of them side by side;
a checksum of the ids guards the segment.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagcast.llm.pieces import PieceMemory
from tagcast.session import run_folder, table_path

END_ID = 1
#: Ids from which on a segment is closed.
SEGMENT_IDS = 1 << 21
_LANES, _STEPS = 32, 128
_BLOCK = _LANES * _STEPS
_BLOCKS_AT_ONCE = 128
_BITS = 20  # frequencies add up to 2 ** 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)

SEGMENTS = (
    "part int, segment int, n_ids long, doc_ids array<long>, sizes array<long>, symbols binary, frequencies binary,"
    " states binary, checkpoints binary, code binary, checksum long"
)


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> PieceMemory:
    """Encodes UTF-8 texts with a tokenizer (its file's text), each distinct piece once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    library = Tokenizer.from_str(tokenizer)
    library.no_truncation()
    library.no_padding()

    def encode(pieces: list[bytes]) -> list[list[int]]:
        found = library.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
        return [own.ids for own in found]

    return PieceMemory(encode, [t.content.encode() for t in library.get_added_tokens_decoder().values()])


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that add up to ``2 ** _BITS``, in the proportions of ``counts``."""
    room = (1 << _BITS) - len(counts)
    shares = 1 + counts * room // max(1, counts.sum())
    shares[np.argmax(counts)] += (1 << _BITS) - shares.sum()
    return shares


def compress(ids: np.ndarray) -> dict[str, bytes]:
    """Code a segment's ids (unsigned 32-bit)."""
    if not len(ids):
        return dict.fromkeys(("symbols", "frequencies", "states", "checkpoints", "code"), b"")
    symbols, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    shares = scaled(counts)
    begins = (np.cumsum(shares) - shares).astype(np.uint64)
    shares = shares.astype(np.uint64)
    places = np.concatenate([places, np.zeros(-len(ids) % _BLOCK, places.dtype)]).reshape(-1, _STEPS, _LANES)
    states, sizes, code = [], [], []
    for i in range(0, len(places), _BLOCKS_AT_ONCE):
        now = places[i : i + _BLOCKS_AT_ONCE]
        state = np.full((len(now), _LANES), _LOW)
        words, sent = np.zeros(now.shape, np.uint32), np.zeros(now.shape, bool)
        for step in reversed(range(_STEPS)):  # the decoder goes forwards
            share, begin = shares[now[:, step]], begins[now[:, step]]
            full = state >= share << np.uint64(63 - _BITS)
            words[:, step], sent[:, step] = state, full
            state = np.where(full, state >> _WORD, state)
            whole = state // share
            state = (whole << np.uint64(_BITS)) + (state - whole * share) + begin
        states.append(state)
        sizes.append(sent.sum(axis=(1, 2)))
        code.append(words[sent])
    ends = np.cumsum(np.concatenate(sizes))
    return {
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": shares.astype("<u4").tobytes(),
        "states": np.concatenate(states).astype("<u8").tobytes(),
        "checkpoints": np.concatenate([[0], ends[:-1]]).astype("<u8").tobytes(),
        "code": np.concatenate(code).astype("<u4").tobytes(),
    }


def expand(coded: dict[str, bytes], n_ids: int) -> np.ndarray:
    """The ids that ``compress`` was given."""
    if not n_ids:
        return np.empty(0, np.uint32)
    symbols, shares = np.frombuffer(coded["symbols"], "<u4"), np.frombuffer(coded["frequencies"], "<u4").astype(np.int64)
    begins, owner = (np.cumsum(shares) - shares).astype(np.uint64), np.repeat(np.arange(len(shares)), shares)
    shares = shares.astype(np.uint64)
    states = np.frombuffer(coded["states"], "<u8").reshape(-1, _LANES)
    checkpoints = np.frombuffer(coded["checkpoints"], "<u8").astype(np.int64)
    code = np.concatenate([np.frombuffer(coded["code"], "<u4"), np.zeros(_LANES, "<u4")])
    out = np.empty((len(states), _STEPS, _LANES), np.uint32)
    for i in range(0, len(states), _BLOCKS_AT_ONCE):
        state, at = states[i : i + _BLOCKS_AT_ONCE], checkpoints[i : i + _BLOCKS_AT_ONCE, None]
        for step in range(_STEPS):
            slot = state & np.uint64((1 << _BITS) - 1)
            place = owner[slot]
            out[i : i + _BLOCKS_AT_ONCE, step] = symbols[place]
            state = shares[place] * (state >> np.uint64(_BITS)) + slot - begins[place]
            short = state < _LOW
            read = np.cumsum(short, axis=1)
            state = np.where(short, state << _WORD | code[np.minimum(at + read - short, len(code) - 1)], state)
            at = at + read[:, -1:]
    return out.reshape(-1)[:n_ids]


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID, segment_ids: int = SEGMENT_IDS) -> None:
    """Write every document's ids, each closed by ``end_id``, to ``path`` in order of ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty and has the end id alone.  Rows without a ``doc_id``
    come first; rows that repeat one stand side by side.  An empty table gives
    an empty file.  The table of segments has the columns of ``SEGMENTS``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file has a fixed size

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory, part = encoder(shared.value), TaskContext.get().partitionId()
        doc_ids, ids, n, segment = [], [], 0, 0
        for batch in batches:
            for doc_id, own in zip(batch["doc_id"].tolist(), memory.encode(batch["text"].tolist()), strict=True):
                doc_ids.append(None if doc_id is None else int(doc_id))
                ids.append(np.append(own, end_id).astype(np.uint32))
                n += len(own) + 1
                if n >= segment_ids:
                    yield _segment(part, segment, doc_ids, ids)
                    doc_ids, ids, n, segment = [], [], 0, segment + 1
        if ids:
            yield _segment(part, segment, doc_ids, ids)

    order = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    # Ids pass as text, since pandas rounds large ids beside a null.
    ordered.select(F.col("doc_id").cast("string"), "text").mapInPandas(segments, SEGMENTS).write.parquet(path)


def _segment(part: int, segment: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> pd.DataFrame:
    whole = np.concatenate(ids)
    row = {"part": part, "segment": segment, "n_ids": len(whole), "doc_ids": doc_ids, "sizes": [len(x) for x in ids]}
    return pd.DataFrame([row | compress(whole) | {"checksum": zlib.crc32(whole.astype("<u4").tobytes())}])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the written ids back: ``doc_id``, ``start`` (ids of all documents before it) and ``tokens`` (little-endian unsigned 32-bit ids)."""
    stored = spark.read.schema(SEGMENTS).parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each written file
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    starts = (
        stored.select("part", "segment", "n_ids")
        .join(offsets, "part")
        .select("part", "segment", (F.col("before") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).alias("start"))
    )

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                ids = expand(row, row["n_ids"]).astype("<u4").tobytes()
                if zlib.crc32(ids) != row["checksum"]:
                    raise ValueError(f"segment {row['segment']} of part {row['part']} is damaged")
                ends = np.cumsum(row["sizes"])
                begins = ends - row["sizes"]
                tokens = [ids[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                doc_ids = pd.array([None if x is None else int(x) for x in row["doc_ids"]], dtype="Int64")
                place = {"part": row["part"], "segment": row["segment"]}
                yield pd.DataFrame({"doc_id": doc_ids, "begin": begins, "tokens": tokens}).assign(**place)

    named = stored.withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    read = named.mapInPandas(documents, "part int, segment int, doc_id long, begin long, tokens binary")
    return read.join(starts, ["part", "segment"]).select("doc_id", (F.col("start") + F.col("begin")).alias("start"), "tokens")


def document_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to binary segments and read them back: place, length and checksum of each."""
    path = run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.read.parquet(table_path(folder, "documents")), tokenizer, path)
    return read_tokens(spark, path).select(
        "doc_id",
        "start",
        F.expr("octet_length(tokens) div 4").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )
