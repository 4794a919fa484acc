"""Vectorised word hashing of whole batches of texts, shared by the text operators.

A batch's UTF-8 bytes are hashed in one pass with numpy: a running polynomial
sum over the bytes gives the hash of any span from two of its values, so the
cost per byte is a few nanoseconds and no Python loop runs over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 20


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SpanHasher:
    """Hashes byte spans; bytes that ``fold`` maps to one value hash alike (lower-casing, for example)."""

    def __init__(self, fold: np.ndarray | None = None):
        values = mix64(np.arange(1, 257, dtype=np.uint64))
        self._values = values if fold is None else values[fold]
        self._grow(_SLICE)

    def _grow(self, n: int) -> None:
        self._up = _powers(_BASE, n)
        self._down = _powers(pow(_BASE, -1, 1 << 64), n)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each ``data[start:end]``; spans are in ascending order and do not overlap."""
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            low = int(starts[i])
            j = max(i + 1, int(np.searchsorted(ends, low + _SLICE, "right")))
            part = data[low : int(ends[j - 1])]
            if len(part) > len(self._up):
                self._grow(len(part))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self._values[part] * self._up[: len(part)], out=sums[1:])
            s, e = starts[i:j] - low, ends[i:j] - low
            out[i:j] = (sums[e] - sums[s]) * self._down[np.minimum(s, len(part) - 1)]
            i = j
        return mix64(out)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow string column as one byte array and the offsets of each text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    bytes_ = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return bytes_[offsets[0] : offsets[-1]] if len(offsets) else bytes_, offsets - offsets[0]


def fold_ascii_case() -> np.ndarray:
    """A byte table that maps A-Z to a-z and keeps all else."""
    table = np.arange(256)
    table[65:91] += 32
    return table


def word_table(separators: bytes) -> np.ndarray:
    """Which byte values belong to words, given those that separate them."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (one more entry at the end)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a word never reaches into the next text
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | first))
    ends = np.flatnonzero(before & (~inside | first))
    return starts, ends, np.searchsorted(starts, offsets)


def text_slices(offsets: np.ndarray, size: int = 4 * _SLICE):
    """Ranges of consecutive texts of about ``size`` bytes, at least one text each; they bound working memory."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = j
