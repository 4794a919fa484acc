"""Encode whole texts with a byte-level BPE tokenizer, encoding each distinct word once.

The tokenizer's split rule never lets a token reach from a non-space character
into following white space, nor from an ASCII letter or digit into following
punctuation.  A text may therefore be cut at such places and its pieces encoded
one by one: the ids are the same.  A special token in the text is a piece of its
own, as it is for the tokenizer.  Text repeats its words, so encoding only the
distinct pieces is several times faster than encoding every text as one string.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from namelink.llm.texts import SpanHasher, text_bytes, text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

_SPACE_SYMBOL = "\u0120"  # how the byte-level vocabulary writes a space

_LETTER, _SPACE, _PUNCTUATION = 1, 2, 3


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_classes() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for b in range(128):
        c = chr(b)
        table[b] = _LETTER if c.isalnum() else _SPACE if c.isspace() else _PUNCTUATION if c.isprintable() else 0
    return table


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is a white-space character outside ASCII."""
    b1, b2, b3 = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    two = (b2 == 0xC2) & ((b1 == 0x85) | (b1 == 0xA0))
    general = (b3 == 0xE2) & (b2 == 0x80) & ((b1 <= 0x8A) | (b1 == 0xA8) | (b1 == 0xA9) | (b1 == 0xAF))
    rest = [(0xE2, 0x81, 0x9F), (0xE1, 0x9A, 0x80), (0xE3, 0x80, 0x80)]
    return two | general | np.logical_or.reduce([(b3 == x) & (b2 == y) & (b1 == z) for x, y, z in rest])


class TokenEncoder:
    """Texts to token ids.  ``cache_pieces`` bounds the memory of the cache and has no effect on the ids."""

    def __init__(self, path: str, cache_pieces: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._limit = cache_pieces
        self._classes = _byte_classes()
        self._hash = SpanHasher()
        self._clear()

    def _clear(self) -> None:
        self._known: dict[int, int] = {}
        self._starts = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _add(self, hashes: list[int], pieces: list[str]) -> None:
        encoded = self._encode_pieces(pieces)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self._known.update(zip(hashes, range(len(self._starts) - 1, len(self._starts) - 1 + len(pieces))))
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))
        self._ids = np.concatenate([self._ids, flat])

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece.  A plain word is one unit of the split rule, so it goes straight to the BPE model."""
        tokenize, out = self._tokenizer.model.tokenize, [None] * len(pieces)
        for k, piece in enumerate(pieces):
            if piece.isascii() and piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
                out[k] = [t.id for t in tokenize(piece.replace(" ", _SPACE_SYMBOL))]
        rest = [k for k, ids in enumerate(out) if ids is None]
        found = self._tokenizer.encode_batch_fast([pieces[k] for k in rest], add_special_tokens=False)
        for k, e in zip(rest, found):
            out[k] = e.ids
        return out

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (unsigned 32-bit) and the number of ids of each; null counts as empty."""
        data, offsets = text_bytes(column)
        parts = [self._encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                 for i, j in text_slices(offsets)]
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*parts))

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        kind = self._classes[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = ((kind[1:] == _SPACE) & (kind[:-1] != _SPACE)) | ((kind[1:] == _PUNCTUATION) & (kind[:-1] == _LETTER))
        wide = np.flatnonzero(cut & (kind == _SPACE) & (np.roll(data, 1) >= 0x80))
        cut[wide[_after_wide_space(data, wide)]] = False
        raw = data.tobytes()
        for token in self._special:
            at = raw.find(token)
            while at >= 0:
                end = at + len(token)
                if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, end - 1, "right"):  # within one text
                    cut[at + 1 : end] = False
                    cut[at] = True
                    cut[end : end + 1] = True
                at = raw.find(token, end)
        cut[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        distinct, first, inverse = np.unique(self._hash(data, starts, ends), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [k for k, h in enumerate(keys) if h not in self._known]
        if new:
            if len(self._known) + len(new) > self._limit:
                self._clear()
                new = range(len(keys))
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._add([keys[k] for k in new], [raw[s:e].decode() for s, e in spans])
        slot = np.fromiter(map(self._known.__getitem__, keys), np.int64, len(keys))[inverse]
        begin, lengths = self._starts[slot], self._starts[slot + 1] - self._starts[slot]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(begin - total[:-1], lengths) + np.arange(total[-1])]
        return ids.astype(np.uint32), np.diff(total[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder per worker process and tokenizer file."""
    return TokenEncoder(path)


def with_end_ids(ids: np.ndarray, lengths: np.ndarray, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the ids of every text."""
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
