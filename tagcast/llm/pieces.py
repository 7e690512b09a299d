"""Cut many texts into small pieces at once and remember the tokens of each distinct piece.

Tokenizers cut a text into words before they merge letters, and natural text
repeats its words.  Here array operations find places where every such
tokenizer cuts, so only pieces not met before need the tokenizer itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

_BYTES_AT_ONCE = 1 << 20
#: Tokens that one memory holds before it starts anew.
_REMEMBERED = 6_000_000
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_SIGN = np.array([32 < b < 127 and not chr(b).isalnum() and chr(b) != "'" for b in range(256)])
#: Bytes with which a white-space character beyond ASCII may begin.
_MAYBE_BLANK = _BLANK | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def _powers(n: int, base: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP, _DOWN = _powers(_BYTES_AT_ONCE, _BASE), _powers(_BYTES_AT_ONCE, pow(_BASE, -1, 1 << 64))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs ``data[start:end]``."""
    global _UP, _DOWN
    if len(data) >= len(_UP):
        _UP, _DOWN = _powers(2 * len(data), _BASE), _powers(2 * len(data), pow(_BASE, -1, 1 << 64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _UP[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def blocks(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that have about a megabyte together; a longer text stands alone."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _BYTES_AT_ONCE:
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)


class PieceMemory:
    """Token ids of whole texts, from a function that encodes a list of pieces."""

    def __init__(self, encode: Callable[[list[bytes]], list[Sequence[int]]], special: Sequence[bytes]) -> None:
        self.encode_pieces, self.special = encode, list(special)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.begins, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)
        self.tokens = np.empty(0, np.int32)

    def encode(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        for a, b in blocks(texts):
            yield from self._block(texts[a:b])

    def _block(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        parts, owners, whole = [], [], []
        for i, text in enumerate(texts):
            for part, is_special in self._parts(text):
                parts.append(part)
                owners.append(i)
                whole.append(is_special)
        data = np.frombuffer(b"".join(parts), np.uint8)
        if not len(data):
            yield from (np.empty(0, np.int32) for _ in texts)
            return
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        part_ends = np.cumsum(lengths)
        starts = np.flatnonzero(self._cuts(data, part_ends - lengths, part_ends, np.array(whole, bool)))
        ends = np.append(starts[1:], len(data))
        hashes, first, place = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = self._places(hashes, [data[starts[i] : ends[i]].tobytes() for i in self._new(hashes, first)])[place]
        sizes = self.sizes[at]
        upto = np.cumsum(sizes)
        tokens = self.tokens[np.repeat(self.begins[at] - upto + sizes, sizes) + np.arange(upto[-1])]
        text_ends = np.zeros(len(texts), np.int64)
        np.maximum.at(text_ends, np.array(owners), part_ends)
        bounds = np.concatenate([[0], upto])[np.searchsorted(starts, np.maximum.accumulate(text_ends))]
        yield from np.split(tokens, bounds[:-1])

    def _parts(self, text: bytes) -> list[tuple[bytes, bool]]:
        """The text cut at special tokens, which come first in every tokenizer."""
        parts = [(text, False)]
        for mark in self.special:
            if mark in text:
                parts = [
                    own
                    for part, done in parts
                    for own in ([(part, done)] if done else [x for p in part.split(mark) for x in ((mark, True), (p, False))][1:])
                ]
        return [(part, done) for part, done in parts if part]

    @staticmethod
    def _cuts(data: np.ndarray, part_starts: np.ndarray, part_ends: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Where a piece begins: before white space that follows ASCII text, before the last space of a run, and between letters and signs."""
        blank, letter, sign = _BLANK[data], _LETTER[data], _SIGN[data]
        cuts = np.zeros(len(data), bool)
        cuts[1:] = blank[1:] & ~blank[:-1] & (data[:-1] < 128) | letter[1:] & sign[:-1] | sign[1:] & letter[:-1]
        text_next = np.append(~_MAYBE_BLANK[data[1:]], False)
        text_next[part_ends - 1] = False
        cuts |= (data == 32) & text_next
        for a, b in zip(part_starts[whole], part_ends[whole], strict=True):
            cuts[a:b] = False
        cuts[part_starts] = True
        return cuts

    def _new(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        if len(self.tokens) > _REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        self.fresh = hashes[~known]
        return first[~known]

    def _places(self, hashes: np.ndarray, new: list[bytes]) -> np.ndarray:
        if new:
            found = self.encode_pieces(new)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            begins = len(self.tokens) + np.cumsum(sizes) - sizes
            self.tokens = np.concatenate([self.tokens, *[np.fromiter((t for own in found for t in own), np.int32, int(sizes.sum()))]])
            into = np.searchsorted(self.hashes, self.fresh)
            self.hashes = np.insert(self.hashes, into, self.fresh)
            self.begins, self.sizes = np.insert(self.begins, into, begins), np.insert(self.sizes, into, sizes)
        return np.searchsorted(self.hashes, hashes)
