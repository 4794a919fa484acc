"""Find passages that repeat themselves, word by word, at any period.

A run is a longest stretch of words in which every word equals the one a period
later, for two periods or more.  So of the places that are multiples of a period
at least one lies in each of its runs, one period before another: that harmonic
grid is all that is looked at.  How far the words agree there, forwards and
backwards, takes constant time: suffixes are sorted only at the places of a
difference cover, a few words lead from any two places to two of those, and a
sparse table over the sorted suffixes knows how much any two of them share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.texts import text_bytes, text_slices
from namelink.session import ship_package

# Every difference of two places modulo PERIOD is one of two members of COVER.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
SHORTEST = 12
_HELD_PAIRS = 1 << 20


def _shifts() -> np.ndarray:
    """For each two remainders the smallest step that leads both into the cover."""
    inside = np.isin(np.arange(PERIOD), COVER)
    step = np.arange(PERIOD)
    both = inside[(step[:, None, None] + step) % PERIOD] & inside[(step[None, :, None] + step) % PERIOD]
    return both.argmax(axis=2)


_SHIFT = _shifts()


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """The rank of each place by ``keys``, the first one counting most; equal places share theirs."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(new, dtype=np.int32)
    return ranks


class CommonExtensions:
    """How many words from two places on are equal.

    ``ids`` numbers the words from 0.  One that occurs nowhere else must end every
    text, so that no agreement reaches into the next.
    """

    def __init__(self, ids: np.ndarray):
        self._ids = np.concatenate([ids, np.full(PERIOD, -1, ids.dtype)]).astype(np.int64)
        places = np.arange(len(ids))
        places = places[np.isin(places % PERIOD, COVER)]
        self._slot = np.full(len(ids) + PERIOD, -1, np.int32)
        self._slot[places] = np.arange(len(places))

        # Three numbers fit in one key, so the first PERIOD words are seven keys; then what is known doubles each time.
        shift = np.int64(21 if len(ids) < 1 << 20 else 0)
        if shift:
            threes = [sum((self._ids[places + k + i] + 1) << (shift * (2 - i)) for i in range(3)) for k in range(0, PERIOD, 3)]
        else:
            threes = [self._ids[places + k] for k in range(PERIOD)]
        levels, reach = [_ranks(*threes)], PERIOD
        while len(places) and levels[-1].max() < len(places) - 1:
            onward = self._next(places, reach)
            levels.append(_ranks(levels[-1], np.where(onward < 0, -1, levels[-1][onward])))
            reach *= 2
        self._rank = levels[-1]

        # What neighbours in sorted order share, from the longest stretch down to single words.
        order = np.argsort(self._rank)
        a, b = places[order[:-1]], places[order[1:]]
        shared = np.zeros(max(0, len(places) - 1), np.int32)
        for level, ranks in reversed(list(enumerate(levels))):
            x, y = self._at(a + shared), self._at(b + shared)
            same = (x >= 0) & (y >= 0) & (ranks[x] == ranks[y])
            shared[same] += PERIOD << level
        self._table = [shared + self._agree(a + shared, b + shared, np.full(len(a), PERIOD))]
        while len(self._table[-1]) > 1 << (len(self._table) - 1):
            last, half = self._table[-1], 1 << (len(self._table) - 1)
            self._table.append(np.minimum(last[:-half], last[half:]))

    def _at(self, places: np.ndarray) -> np.ndarray:
        return self._slot[np.minimum(places, len(self._slot) - 1)]

    def _next(self, places: np.ndarray, reach: int) -> np.ndarray:
        return self._at(places + reach)

    def _agree(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, counted up to ``most``, which is small."""
        count, left = np.zeros(len(a), np.int32), np.flatnonzero(most > 0)
        for step in range(PERIOD):
            left = left[(most[left] > step)]
            left = left[self._ids[a[left] + step] == self._ids[b[left] + step]]
            if not len(left):
                break
            count[left] += 1
        return count

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from each ``a`` and ``b`` on; the two places differ."""
        few = _SHIFT[a % PERIOD, b % PERIOD]
        count = self._agree(a, b, few)
        on = np.flatnonzero(count == few)
        x, y = self._at(a[on] + few[on]), self._at(b[on] + few[on])
        on, x, y = on[inside := (x >= 0) & (y >= 0)], x[inside], y[inside]
        low, high = np.minimum(self._rank[x], self._rank[y]), np.maximum(self._rank[x], self._rank[y])
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level).tolist():
            at = level == k
            table = self._table[k]
            count[on[at]] += np.minimum(table[low[at]], table[high[at] - (1 << k)])
        return count


def find_runs(ids: np.ndarray, longest: int, shortest: int = SHORTEST) -> np.ndarray:
    """``start, length, period`` of every run of at least ``shortest`` words, in this order, one row each.

    ``ids`` is as for ``CommonExtensions``; no text has more than ``longest`` words.
    """
    forward = CommonExtensions(ids)
    # In reverse, each text begins with its end mark; the last text's moves to the end.
    back = CommonExtensions(np.concatenate([ids[:-1][::-1], ids[-1:]]))
    found, held = [np.zeros((0, 3), np.int64)], []

    def extend() -> None:
        if not held:
            return
        at, period = (np.concatenate(x) for x in zip(*held))
        held.clear()
        before = np.zeros(len(at), np.int64)
        inner = np.flatnonzero(at > 0)
        turned = len(ids) - 1 - at[inner]
        before[inner] = back(turned, turned - period[inner])
        length = before + forward(at, at + period) + period
        runs = np.column_stack([at - before, length, period])[(length >= 2 * period) & (length >= shortest)]
        found.append(_smallest_periods(np.concatenate([found.pop(), runs])))

    waiting = 0
    for period in range(1, longest // 2 + 1):
        grid = ids[::period]
        at = np.flatnonzero(grid[1:] == grid[:-1]) * period
        if len(at):
            held.append((at, np.full(len(at), period)))
            waiting += len(at)
            if waiting >= _HELD_PAIRS:
                extend()
                waiting = 0
    extend()
    return found[0]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row per stretch of words: a run is also found at multiples of its period, and at several places."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs


def collapse_runs(texts: list[bytes], shortest: int = SHORTEST) -> list[tuple[np.ndarray, bytes]]:
    """The runs of each text, by start and then period, and its words without the repeats, joined by single spaces."""
    split = [t.split() for t in texts]  # bytes are split at ASCII white space
    sizes = np.array([len(w) for w in split])
    ends = np.cumsum(sizes + 1) - 1
    known = pa.array([w for part in split for w in part], pa.binary()).dictionary_encode()
    ids = np.empty(int(sizes.sum()) + len(texts), np.int64)
    marks = np.zeros(len(ids), bool)
    marks[ends] = True
    ids[~marks] = known.indices.to_numpy()
    ids[marks] = len(known.dictionary) + np.arange(len(texts))
    runs = find_runs(ids, int(sizes.max(initial=0)), shortest)

    gone = np.zeros(len(ids) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    gone = np.cumsum(gone) > 0
    starts = ends - sizes
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], [*starts, len(ids)])
    out = []
    for words, start, a, b in zip(split, starts.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
        kept = words if a == b else [w for w, drop in zip(words, gone[start : start + len(words)].tolist()) if not drop]
        out.append((runs[a:b] - [start, 0, 0], b" ".join(kept)))
    return out


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs (doc_id, text)``.

    ``runs`` is an array of ``(start, length, period)``, counted in words, of all
    runs with ``shortest`` words or more, by start and then period.  ``collapsed``
    is the text with single spaces between its words and without those that only
    repeat a run's first period.  Words are split at ASCII white space and
    compared exactly, over whole texts.  Null and empty texts have no words.
    Repeated rows and ids are handled one by one, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in text_slices(offsets):
                found = collapse_runs([data[a:b].tobytes() for a, b in zip(offsets[i:j].tolist(), offsets[i + 1 : j + 1].tolist())], shortest)
                rows = np.concatenate([runs for runs, _ in found])
                offset = np.cumsum([0, *(len(runs) for runs, _ in found)])
                runs = pa.ListArray.from_arrays(pa.array(offset, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(rows[:, k])) for k in range(3)], fields=list(run)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), runs, pa.array([text.decode() for _, text in found], pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
