"""Toxicity scores from compression distance.

Two zstandard dictionaries are built from labelled text: one from ordinary
documents, and one that also holds the word beginnings that toxic documents use
far more often.  A window of words that the second dictionary compresses better
than the first resembles toxic text.  How many windows pass how large a margin
is turned into a probability by a logistic fit.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.session import ship_package

WINDOW_WORDS = 8
ORDINARY_BYTES = 2048
THRESHOLD = 0.3

_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")


def _windows(text: str, size: int = WINDOW_WORDS) -> list[bytes]:
    words = text.lower().encode("utf-8", "replace").split()
    return [b" " + b" ".join(words[i : i + size]) + b" " for i in range(0, len(words), size)]


def _words(text: str) -> set[bytes]:
    """A text's distinct words, each with the spaces around it."""
    return {b" " + w + b" " for w in _WORD.findall(text.lower().encode("utf-8", "replace"))}


def _frequent_beginnings(texts: list[str], least: float) -> dict[bytes, list[int]]:
    """Beginnings of 4 to 12 bytes of words that ``least`` texts hold, with the numbers of those texts.

    They grow byte by byte, since one that is rare has no frequent continuation.
    """
    known: dict[bytes, bytes] = {}  # texts share their words, so each is kept once
    words = [[known.setdefault(w, w) for w in _words(t)] for t in texts]
    found: dict[bytes, list[int]] = {}
    for size in range(4, 13):
        where = defaultdict(list)
        for i, own in enumerate(words):
            for s in {w[:size] for w in own if len(w) >= size and (size == 4 or w[: size - 1] in found)}:
                where[s].append(i)
        found |= {s: at for s, at in where.items() if len(at) >= least}
    return found


def marker_strings(toxic: list[str], ordinary: list[str], lift: float = 5, cover: int = 4) -> list[bytes]:
    """Word beginnings that tell toxic texts from ordinary ones, best first.

    Each choice must occur ``lift`` times as often in toxic texts, and help to
    give at least 2 % of them (3 at least) their first ``cover`` markers.
    """
    least = max(3, 0.02 * len(toxic))
    where = _frequent_beginnings(toxic, least)
    outside = Counter(s for t in ordinary for s in {w[:n] for w in _words(t) for n in range(4, min(12, len(w)) + 1)} if s in where)
    rate = {s: len(at) / len(toxic) / ((outside[s] + 1) / max(1, len(ordinary))) for s, at in where.items()}
    where = {s: at for s, at in where.items() if rate[s] >= lift}
    missing, chosen = np.full(len(toxic), cover), []
    while where:
        helps = {s: int((missing[at] > 0).sum()) for s, at in where.items()}
        best = max(helps, key=lambda s: (helps[s] * math.log(rate[s]), len(s), s))
        if helps[best] < least:
            break
        chosen.append(best)
        missing[where[best]] -= 1
        where = {s: at for s, at in where.items() if not (s.startswith(best) or best.startswith(s))}
    return chosen


@lru_cache(maxsize=4)
def _compressors(ordinary: bytes, markers: bytes) -> list[zstandard.ZstdCompressor]:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=15, chain_log=12, hash_log=13, search_log=4, min_match=4, target_length=16,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False, write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    raw = zstandard.DICT_TYPE_RAWCONTENT
    return [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=raw), compression_params=parameters)
            for d in (ordinary, markers + ordinary)]


def margin_features(text: str, ordinary: bytes, markers: bytes) -> list[float]:
    """Largest and mean margin of a text's windows, and the logarithmic number and the share above each threshold."""
    plain, toxic = _compressors(ordinary, markers)
    margins = np.array([len(plain.compress(w)) - len(toxic.compress(w)) for w in _windows(text)] or [0])
    counts = [int((margins >= t).sum()) for t in (2, 4)]
    return [min(margins.max(), 12), margins.mean(), *np.log1p(counts), *np.sqrt(np.array(counts) / len(margins))]


def fit_logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray,
                 penalty: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ridge logistic regression by Newton steps: centre, scale and weights (the first is the constant).

    Each row counts in proportion to its entry in ``counts``.
    """
    counts = counts / counts.mean()
    centre = np.average(x, axis=0, weights=counts)
    scale = np.sqrt(np.average((x - centre) ** 2, axis=0, weights=counts)) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - centre) / scale])
    w, ridge = np.zeros(z.shape[1]), np.diag([1e-6] + [penalty] * x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w = w - np.linalg.solve((z * (counts * p * (1 - p))[:, None]).T @ z + ridge, z.T @ (counts * (p - y)) + ridge @ w)
    return centre, scale, w


class ToxicityModel:
    """Scores texts; built by ``fit`` from ``(text, label, weight)`` rows with label 1 for toxic."""

    def __init__(self, ordinary: bytes, markers: bytes, centre: np.ndarray, scale: np.ndarray, weights: np.ndarray):
        self.ordinary, self.markers = ordinary, markers
        self.centre, self.scale, self.weights = centre, scale, weights

    @classmethod
    def fit(cls, sample: DataFrame) -> ToxicityModel:
        """Learn from a bounded sample, which is brought to Spark's driver.

        Markers come from one half of the sample and the logistic weights from
        the other, whose margins are as honest as those of unseen text.  Rows
        count by their weights there, so scores follow the classes' true shares.
        With no rows of one class, every text gets the share of label 1.
        """
        rows = sorted((r["text"], r["label"], r["weight"]) for r in sample.collect())
        y = np.array([label for _, label, _ in rows], float)
        if len(set(y.tolist())) < 2:
            share = y.mean() if len(y) else 0.0
            constant = math.log((share + 1e-6) / (1 - share + 1e-6))
            return cls(b" " * 8, b" " * 8, np.zeros(6), np.ones(6), np.array([constant] + [0.0] * 6))
        texts = {k: [t for t, label, _ in rows if label == k] for k in (0, 1)}
        counts = {k: [n for _, label, n in rows if label == k] for k in (0, 1)}
        ordinary = cls._ordinary_dictionary(texts[0])
        held = {k: t[1::2] for k, t in texts.items()}
        markers = b"".join(reversed(marker_strings(texts[1][::2] or texts[1], texts[0][::2])))
        x = np.array([margin_features(t, ordinary, markers or b" " * 8) for k in (0, 1) for t in held[k]])
        fitted = fit_logistic(x, np.array([k for k in (0, 1) for _ in held[k]], float),
                              np.array([n for k in (0, 1) for n in counts[k][1::2]], float))
        return cls(ordinary, b"".join(reversed(marker_strings(texts[1], texts[0]))) or b" " * 8, *fitted)

    @staticmethod
    def _ordinary_dictionary(texts: list[str]) -> bytes:
        windows = [w for t in texts for w in _windows(t, 2 * WINDOW_WORDS)]
        try:
            return zstandard.train_dictionary(ORDINARY_BYTES, windows, k=48, d=6).as_bytes()
        except zstandard.ZstdError:  # too little text to train on: the text itself will do
            return b"".join(windows)[-ORDINARY_BYTES:].ljust(8)

    def score_text(self, text: str | None) -> float:
        """Probability of label 1; a null text counts as empty."""
        x = (np.array(margin_features(text or "", self.ordinary, self.markers)) - self.centre) / self.scale
        return float(1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30))))

    def score(self, text: Column) -> Column:
        """The score as a Spark column; whole texts are scored, in Arrow batches."""

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score_text(t) for t in texts], dtype="float64")

        return scores(text)


def score_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``docs`` with a ``toxicity`` column (any column of that name is replaced), fitted on ``sample``."""
    ship_package(docs.sparkSession)
    return docs.withColumn("toxicity", ToxicityModel.fit(sample).score(F.col("text")))
