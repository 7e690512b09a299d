"""Text quality from passages: multiple-instance learning with gated attention.

A text is a bag of passages and only the bag has a label.  Every passage is
encoded, a gated attention decides how much each one counts, and the weighted
sum is scored.  So one bad part can condemn a long text, and the passages that
speak for it can outweigh boilerplate.

A passage is encoded from its kinds of characters, its repeats and the letter pairs
of its words.  To learn what words look like, the model also sees some good texts
with every letter replaced at random, as examples of bad ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.llm.pieces import blocks, run_hashes
from tagcast.session import table_path

PASSAGE_WORDS = 64
#: Labelled documents that a model is fitted on, at most, and passages of each, evenly spaced.
TRAINING_DOCS = 4000
TRAINING_PASSAGES = 32
#: One in so many good texts is also shown with random letters.
SCRAMBLED = 4
THRESHOLD = 0.3
_HIDDEN, _ROUNDS, _RATE = 16, 400, 0.02

_CODES = np.arange(256)
_BLANK = np.isin(_CODES, [9, 10, 11, 12, 13, 32])
#: Byte classes whose shares describe a passage.
_CLASSES = np.stack(
    [
        (_CODES >= 65) & (_CODES <= 90),
        (_CODES >= 48) & (_CODES <= 57),
        _CODES >= 128,
        np.isin(_CODES, list(b".,;:'\"?-")),
        np.isin(_CODES, list(b"!")),
        np.isin(_CODES, list(b"#*$%&<>=+@^~\\/_")),
        np.isin(_CODES, list(b"|{}[]()`")),
        _CODES == 10,
    ]
)
#: Letter pairs, whatever their case, are hashed to this many shares.
_PAIRS = 64
#: Scale of these shares.  They vary by chance in a short passage, so only wide differences should count.
_PAIR_SCALE = 0.15
_LETTER = (((_CODES | 32) >= 97) & ((_CODES | 32) <= 122)) & (_CODES < 128) | (_CODES >= 128)
_FOLDED = np.where(_CODES < 128, _CODES | 32, _CODES).astype(np.uint32)
FEATURES = len(_CLASSES) + 4 + _PAIRS


def _pair_shares(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each passage, which begins at a place in ``data``, how its letter pairs spread over the hash values."""
    marks = np.zeros(len(data), np.int32)
    marks[begins] = 1
    letter = _LETTER[data]
    at = np.flatnonzero(letter[:-1] & letter[1:])
    pair = (_FOLDED[data[at]] * np.uint32(256) + _FOLDED[data[at + 1]]) * np.uint32(2654435761) >> np.uint32(26)
    owner = np.cumsum(marks)[at] - 1
    found = np.bincount(owner * _PAIRS + pair.astype(np.int64), minlength=len(begins) * _PAIRS).reshape(-1, _PAIRS)
    return found / np.maximum(1, found.sum(axis=1, keepdims=True))


def scramble(text: bytes) -> bytes:
    """The text with every letter from a to z replaced at random, always in the same way."""
    data = np.frombuffer(text, np.uint8).copy()
    letters = np.flatnonzero(_LETTER[data] & (data < 128))
    drawn = np.random.default_rng(zlib.crc32(text)).integers(97, 123, len(letters)).astype(np.uint8)
    data[letters] = drawn - (data[letters] < 97) * np.uint8(32)
    return data.tobytes()


def passages(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each text the features of its passages of ``PASSAGE_WORDS`` words; an empty text has one of zeros."""
    for a, b in blocks(texts):
        data = np.frombuffer(b"\n" + b"\n".join(texts[a:b]) + b"\n", np.uint8)
        blank = _BLANK[data]
        starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
        bounds = np.cumsum([1, *[len(t) + 1 for t in texts[a:b]]])
        first = np.searchsorted(starts, bounds)
        if not len(starts):
            yield from (np.zeros((1, FEATURES), np.float32) for _ in range(b - a))
            continue
        text = np.repeat(np.arange(b - a), np.diff(first))
        inside = np.arange(len(starts)) - first[text]
        begins = np.flatnonzero(inside % PASSAGE_WORDS == 0)
        sizes = np.diff(np.append(begins, len(starts)))
        owner = np.repeat(np.arange(len(begins)), sizes)
        hashes = run_hashes(data, starts, ends)
        order = np.lexsort((hashes, owner))
        same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        repeated = np.bincount(owner[order][1:][same], minlength=len(begins))
        follows = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        stuttered = np.bincount(owner[1:][follows], minlength=len(begins))
        lengths = np.add.reduceat((ends - starts).astype(np.float64), begins)
        spans = ends[np.append(begins[1:], len(starts)) - 1] - starts[begins]
        limits = np.stack([starts[begins], ends[np.append(begins[1:], len(starts)) - 1]], axis=1).reshape(-1)
        shares = [np.add.reduceat(np.append(row[data], False).astype(np.int32), limits)[::2] / np.maximum(1, spans) for row in _CLASSES]
        rates = [lengths / sizes / 10, repeated / sizes, stuttered / sizes, sizes / PASSAGE_WORDS]
        pairs = _PAIR_SCALE * np.sqrt(_pair_shares(data, starts[begins]))
        found = np.column_stack([*np.sqrt(shares), *rates, pairs]).astype(np.float32)
        count = np.bincount(text[begins], minlength=b - a)
        for own in np.split(found, np.cumsum(count)[:-1]):
            yield own if len(own) else np.zeros((1, FEATURES), np.float32)


class AttentionModel:
    """Passage encoder, gated attention and score, fitted by gradient steps on whole bags."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        shape = {"encode": (FEATURES + 1, _HIDDEN), "value": (_HIDDEN, _HIDDEN), "gate": (_HIDDEN, _HIDDEN), "weigh": (_HIDDEN,), "score": (_HIDDEN + 1,)}
        self.w = {name: rng.normal(0, 0.3, s) for name, s in shape.items()}
        self.mean, self.spread = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> dict[str, np.ndarray]:
        w = self.w
        scaled = np.clip((x - self.mean) / self.spread, -8, 8)
        v = {"x": np.column_stack([scaled, np.ones(len(x))])}
        v["h"] = np.tanh(v["x"] @ w["encode"])
        v["t"] = np.tanh(v["h"] @ w["value"])
        v["g"] = 1 / (1 + np.exp(-(v["h"] @ w["gate"])))
        logits = (v["t"] * v["g"]) @ w["weigh"]
        weights = np.exp(logits - np.maximum.reduceat(logits, starts)[bag])
        v["a"] = weights / np.add.reduceat(weights, starts)[bag]
        v["z"] = np.add.reduceat(v["a"][:, None] * v["h"], starts)
        v["p"] = 1 / (1 + np.exp(-np.clip(v["z"] @ w["score"][:-1] + w["score"][-1], -30, 30)))
        return v

    def fit(self, bags: list[np.ndarray], labels: np.ndarray) -> AttentionModel:
        """Fit to labels of 0 and 1; without any, every text scores one half."""
        if not bags:
            self.w["score"][:] = 0
            return self
        x, starts, bag = _stacked(bags)
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 0.02
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.w.items()}
        for step in range(1, _ROUNDS + 1):
            v, w = self._forward(x, starts, bag), self.w
            error = (v["p"] - labels) / len(labels)
            dz = error[:, None] * w["score"][None, :-1]
            da = (dz[bag] * v["h"]).sum(axis=1)
            dl = v["a"] * (da - np.add.reduceat(v["a"] * da, starts)[bag])
            dt = dl[:, None] * w["weigh"] * v["g"] * (1 - v["t"] ** 2)
            dg = dl[:, None] * w["weigh"] * v["t"] * v["g"] * (1 - v["g"])
            dh = v["a"][:, None] * dz[bag] + dt @ w["value"].T + dg @ w["gate"].T
            gradients = {
                "encode": v["x"].T @ (dh * (1 - v["h"] ** 2)),
                "value": v["h"].T @ dt,
                "gate": v["h"].T @ dg,
                "weigh": (v["t"] * v["g"]).T @ dl,
                "score": np.append(v["z"].T @ error, error.sum()),
            }
            for name, gradient in gradients.items():
                gradient = gradient + 1e-4 * w[name]
                first, second = moments[name]
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient**2 - second)
                w[name] -= _RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        return self._forward(*_stacked(bags))["p"] if bags else np.empty(0)


def _stacked(bags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(b) for b in bags])
    return np.concatenate(bags).astype(np.float64), np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)


def _held_out(doc_id: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> AttentionModel:
    """Learn ``labels`` (doc_id, quality) from the texts of at most ``most`` documents that are not held out.

    Null ids and labels are left out.  Of rows that repeat a labelled ``doc_id`` one
    is used.  Without any usable label the model scores every text one half.
    """
    usable = labels.filter("doc_id is not null and quality is not null").filter(~_held_out())
    distinct = usable.groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = distinct.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, labelled = batch["text"].tolist(), batch["quality"].tolist()
            wrecked = [scramble(t) for t, good in zip(texts, labelled) if good and zlib.crc32(t) % SCRAMBLED == 0]
            bags = [_spaced(own).tobytes() for own in passages([*texts, *wrecked])]
            yield pd.DataFrame({"quality": [*labelled, *[0] * len(wrecked)], "passages": bags})

    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = (
        docs.select("doc_id", text.alias("text"))
        .join(F.broadcast(chosen), "doc_id")  # at most `most` rows
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"), F.min("text").alias("text"))
        .select("quality", "text")
        .mapInPandas(described, "quality int, passages binary")
        .collect()
    )
    rows.sort(key=lambda r: (r.passages, r.quality))
    bags = [np.frombuffer(r.passages, np.float32).reshape(-1, FEATURES) for r in rows]
    return AttentionModel().fit(bags, np.array([r.quality for r in rows], np.float64))


def _spaced(own: np.ndarray) -> np.ndarray:
    """At most ``TRAINING_PASSAGES`` of a text's passages, from its first to its last."""
    if len(own) <= TRAINING_PASSAGES:
        return own
    return own[np.linspace(0, len(own) - 1, TRAINING_PASSAGES).astype(int)]


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Score every document's whole text from 0 to 1.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of
    0.3).  A null or blank text is one passage of zeros.  Repeated rows stay;
    an empty table gives an empty one.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        raw = texts.tolist()
        parts = [model.score(list(passages(raw[a:b]))) for a, b in blocks(raw)]
        return pd.Series(np.concatenate([np.empty(0), *parts]))

    rows = docs.select("doc_id", scored(F.coalesce("text", F.lit("")).cast("binary")).alias("score"))
    return rows.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the quality labels and score all documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return score_quality(docs, fit_quality(docs, spark.read.parquet(table_path(folder, "labels"))))
