"""Word hashes of whole texts, computed on Arrow string buffers in numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Its 64-bit hash depends on its bytes alone, so equal words have equal hashes in
every document, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Documents are hashed in blocks of about this many bytes, which keeps numpy's arrays in cache.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, BLOCK_BYTES), "down": _powers(_INVERSE, BLOCK_BYTES)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= BLOCK_BYTES:
        return _POWERS["up"], _POWERS["down"]
    return _powers(_BASE, n), _powers(_INVERSE, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every part of the result can serve as a hash."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@dataclass
class WordBlock:
    """Words of consecutive documents: document i of the block has words first[i]:first[i + 1]."""

    row: int  # of the first document in its batch
    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray  # byte positions in `data`
    ends: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of k words, and where each run starts; no run crosses documents."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        inside = np.ones(len(self.hashes), bool)
        for back in range(1, k):  # the last k - 1 words of a document start no run
            at = self.first[1:] - back
            inside[at[at >= self.first[:-1]]] = False
        at = np.flatnonzero(inside[:n])
        return gram_hashes(self.hashes, k)[at], at

    def documents(self, at: np.ndarray) -> np.ndarray:
        """The document, counted from the block's first, that holds each word position."""
        return np.searchsorted(self.first, at, "right") - 1


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of k consecutive word hashes."""
    n = len(hashes) - k + 1
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total *= np.uint64(_BASE)
        total += hashes[j : j + n]
    return mix(total)


def word_blocks(texts: pa.Array, lower: bool = False) -> Iterator[WordBlock]:
    """Hash the words of a string array; a null text has no words. `lower` folds A-Z to a-z."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(edges, edges[row] + BLOCK_BYTES, "right")) - 1)
        yield _hash(row, edges[row : end + 1] - edges[row], data[edges[row] : edges[end]], lower)
        row = end


def _hash(row: int, edges: np.ndarray, data: np.ndarray, lower: bool) -> WordBlock:
    if not len(data):
        none = np.zeros(0, np.int64)
        return WordBlock(row, np.zeros(len(edges), np.int64), none.astype(np.uint64), none, none, data)
    word = (data != 32) & ((data < 9) | (data > 13))
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    cuts = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(data))]
    begins[cuts] |= word[cuts]
    ends[cuts - 1] |= word[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _power_tables(len(data))
    symbols = data * word  # no UTF-8 text has a zero byte inside a word but U+0000, whose words stay apart by their length
    if lower:
        symbols = symbols + np.uint8(32) * ((data >= 65) & (data <= 90))
    values = symbols * up[: len(data)]
    sums = np.add.reduceat(values, starts) if len(starts) else np.zeros(0, np.uint64)
    return WordBlock(row, np.searchsorted(starts, edges), mix(sums * down[starts] + (stops - starts).astype(np.uint64)), starts, stops, data)
