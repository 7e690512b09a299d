"""Byte-pair encoding by speculation: guess with longest matches, check, merge only where needed.

A split of a word into tokens is what the merges would give exactly when each
pair of neighbours is: merging the two tokens' letters again must give the same
two tokens.  So every new word of a batch is first cut greedily into longest
matches, all neighbours are then checked at once against the pairs known to be
right or wrong, and only words that hold a wrong pair go through the merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.llm.pieces import PieceMemory, blocks
from tagcast.session import table_path

#: How byte-level vocabularies cut a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pairs of tokens that a worker remembers as checked.
_PAIRS_REMEMBERED = 600_000


def _byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    return letters | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


class Codec:
    """Encoder and decoder for one vocabulary file of the byte-level kind."""

    def __init__(self, vocabulary: str) -> None:
        stored = json.loads(vocabulary)
        letters = _byte_letters()
        ids = stored["model"]["vocab"]
        self.ids = {bytes(map(letters.__getitem__, token)): i for token, i in ids.items()}
        self.special = {t["content"].encode(): t["id"] for t in stored["added_tokens"]}
        self.spelling = {i: token for token, i in [*self.ids.items(), *self.special.items()]}
        self.size = max(self.spelling) + 1
        self.ranks: dict[int, int] = {}  # by both tokens as one number
        self.merged: list[int] = []  # by rank
        for pair in stored["model"]["merges"]:
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[ids[a] * self.size + ids[b]] = len(self.merged)
            self.merged.append(ids[a + b])
        self.letters = [self.ids[bytes([b])] for b in range(256)]
        self.fits: dict[int, bool] = {}
        self.memory = PieceMemory(self._encode_pieces, list(self.special))

    def encode(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """The token ids of each UTF-8 text; special tokens spelled out in a text count as such."""
        return self.memory.encode(texts)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")

    def _encode_pieces(self, pieces: list[bytes]) -> list[Sequence[int]]:
        words = [[] if p in self.special else [w.encode() for w in WORDS.findall(p.decode())] for p in pieces]
        guesses = {w: self._longest_matches(w) for w in set(chain.from_iterable(words))}
        wrong = self._wrong(list(guesses.values()))
        tokens = {w: self._merge(w) if bad else guess for (w, guess), bad in zip(guesses.items(), wrong, strict=True)}
        return [
            [t for w in own for t in tokens[w]] if own else [self.special[piece]]
            for piece, own in zip(pieces, words, strict=True)
        ]

    def _longest_matches(self, word: bytes) -> list[int]:
        ids, at, out = self.ids, 0, []
        while at < len(word):
            end = len(word)
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at = end
        return out

    def _wrong(self, guesses: list[list[int]]) -> np.ndarray:
        """Which guesses hold two neighbours that the merges would not leave so."""
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        tokens = np.fromiter(chain.from_iterable(guesses), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(guesses)), sizes)
        inside = owner[1:] == owner[:-1]
        pairs, owner = (tokens[:-1] * self.size + tokens[1:])[inside], owner[1:][inside]
        seen, place = np.unique(pairs, return_inverse=True)
        if len(self.fits) > _PAIRS_REMEMBERED:
            self.fits = {}
        fits = np.fromiter(map(self._fit, seen.tolist()), bool, len(seen))
        return np.bincount(owner[~fits[place]], minlength=len(guesses)) > 0

    def _fit(self, pair: int) -> bool:
        """Whether merging two tokens' letters again gives the same two tokens."""
        fits = self.fits.get(pair)
        if fits is None:
            a, b = divmod(pair, self.size)
            fits = self.fits[pair] = self._merge(self.spelling[a] + self.spelling[b]) == [a, b]
        return fits

    def _merge(self, word: bytes) -> list[int]:
        """The exact merges: always the pair of lowest rank, from the left."""
        tokens = [self.letters[b] for b in word]
        rank, size, none = self.ranks.get, self.size, len(self.merged)
        ranks = [rank(a * size + b, none) for a, b in pairwise(tokens)]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            tokens[i : i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(tokens[i - 1] * size + tokens[i], none)
            if i < len(ranks):
                ranks[i] = rank(tokens[i] * size + tokens[i + 1], none)
        return tokens


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)  # kept while the worker process lives


def read_vocabulary(path: str) -> str:
    """A tokenizer file's text: of fixed size, so that it can go to every task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, path: str) -> Column:
    """The token ids of a text (array of int) under the byte-level vocabulary file at ``path``; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(read_vocabulary(path))

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_codec(shared.value).encode(texts.tolist())), dtype=object)

    return encoded(F.coalesce(text, F.lit("")).cast("binary"))


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``tokens`` and ``decoded``, the text that they spell, for every document; few texts are held at once."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in blocks(texts):
                tokens = list(codec.encode(texts[a:b]))
                decoded = [codec.decode(t.tolist()) for t in tokens]
                yield batch[["doc_id"]][a:b].assign(tokens=tokens, decoded=decoded)

    # Ids pass as text, since pandas rounds large ids beside a null.
    raw = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = raw.mapInPandas(both, "doc_id string, tokens array<int>, decoded string")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Add ``tokens`` to ``doc_id`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text has no tokens.  Repeated rows stay; an empty table gives an
    empty one.
    """
    return docs.select("doc_id", encode(F.col("text"), path).alias("tokens"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: its token count, and digests of the ids and of the text they spell."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_and_decode(spark.read.parquet(table_path(folder, "documents")), path).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
