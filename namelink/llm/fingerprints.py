"""Document fingerprints by consistent weighted sampling.

A text is a set of word pairs weighted by how often they occur.  Each of
``SAMPLES`` samples picks one pair and a level of its weight by fixed gamma and
uniform variates, so two texts pick alike with a probability equal to the
generalised Jaccard similarity of their weights.  A fingerprint keeps one byte
of every pick.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from namelink.llm.texts import SpanHasher, fold_ascii_case, mix64, text_bytes, word_table, words

SAMPLES = 64
_ROWS_1, _ROWS_2 = 1 << 12, 1 << 14
_CHUNK = 8192


@lru_cache(maxsize=1)
def _variates(samples: int, seed: int = 20240101) -> tuple[np.ndarray, ...]:
    """Variates by table row; separate bits of a term's hash choose its row in the first three and in the last."""
    random = np.random.Generator(np.random.PCG64(seed))
    r = random.gamma(2, 1, (_ROWS_1, samples)).astype(np.float32)
    beta = random.random((_ROWS_1, samples)).astype(np.float32)
    log_c = np.log(random.gamma(2, 1, (_ROWS_2, samples))).astype(np.float32)
    return r, beta, r * (1 - beta), log_c


@lru_cache(maxsize=1)
def _hasher() -> tuple[SpanHasher, np.ndarray]:
    return SpanHasher(fold_ascii_case()), word_table(b" \t\n\r\x0b\x0c")


def weighted_samples(terms: np.ndarray, weights: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """One byte for each sample of a set of hashed terms with weights of 1 or more."""
    r, beta, one, log_c = _variates(samples)
    best, pick = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64)
    order = np.argsort(weights != 1, kind="stable")
    terms, weights = terms[order], weights[order]
    single = int((weights == 1).sum())
    columns = np.arange(samples)
    for low, high in [(i, min(i + _CHUNK, end)) for start, end in ((0, single), (single, len(terms)))
                      for i in range(start, end, _CHUNK)]:
        part = terms[low:high]
        row = (part & np.uint64(_ROWS_1 - 1)).astype(np.int64)
        score = log_c[((part >> np.uint64(12)) & np.uint64(_ROWS_2 - 1)).astype(np.int64)]
        if high <= single:  # the level of weight 1 is 0
            level = None
            score -= one[row]
        else:
            level = np.floor(np.log(weights[low:high, None]).astype(np.float32) / r[row] + beta[row])
            score -= r[row] * (level - beta[row] + 1)
        at = score.argmin(axis=0)
        value = score[at, columns]
        chosen = part[at] if level is None else part[at] + mix64(level[at, columns].astype(np.int64).astype(np.uint64))
        better = value < best
        best[better], pick[better] = value[better], chosen[better]
    return (mix64(pick + columns.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)


def fingerprints(texts: pa.Array, samples: int = SAMPLES) -> list[bytes]:
    """A fingerprint of each whole text.  Null and wordless texts share one; letter case A-Z and spacing don't count."""
    hasher, is_word = _hasher()
    data, offsets = text_bytes(texts)
    starts, ends, first = words(data, offsets, is_word)
    hashes = hasher(data, starts, ends)
    pairs = mix64(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(hashes) else hashes
    out = []
    for i, j in zip(first[:-1].tolist(), first[1:].tolist()):
        terms, counts = np.unique(pairs[i : j - 1] if j - i > 1 else hashes[i:j], return_counts=True)
        out.append(weighted_samples(terms, counts, samples).tobytes())
    return out


def likeness(a: bytes, b: bytes) -> float:
    """Estimated similarity (0 to 1) from two fingerprints, less the share of bytes that agree by chance."""
    same = (np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)).mean()
    return max(0.0, float((same - 1 / 256) / (1 - 1 / 256)))
