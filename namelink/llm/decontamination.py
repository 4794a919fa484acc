"""Find benchmark items in documents, allowing for edits.

An item with at most k edits, cut into k + 1 pieces, keeps one piece intact.  So
exact hits of the pieces give every place where the item can be, and a
bit-parallel edit distance decides each.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.session import ship_package

ERROR_SHARE = 0.08
BLOCK_CHARACTERS = 1_000_000
GRAM = 6

# ASCII characters other than letters and digits separate words.
_GAPS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def normal_text(text: str | None) -> str:
    """Lower-case words with single spaces between and around them; punctuation doesn't count."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_GAPS).split()
    return f" {b' '.join(words).decode()} "


def best_end(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """Least edit distance of ``pattern`` to any stretch of ``text`` and where that ends, if at most ``most``.

    Myers' algorithm: a whole column of the distance matrix is two bit vectors.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score, best = full, 0, len(pattern), None
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        across = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        right_up = (right_up << 1) & full
        up = ((right_down << 1) & full) | (full & ~(across | right_up))
        down = right_up & across
        if score <= most and (best is None or score < best[0]):
            best = score, end
    return best


def may_match(grams: list[str], text: str, most: int) -> bool:
    """Whether ``text`` can hold an item within ``most`` edits: each edit spoils at most ``GRAM`` of the item's grams."""
    spare = most * GRAM
    for gram in grams:
        if gram not in text:
            spare -= 1
            if spare < 0:
                return False
    return True


class ItemMatcher:
    """Searches texts for a block of items given as ``(item_id, text)``."""

    def __init__(self, items: tuple[tuple[int, str], ...], error_share: float):
        self._items = [(item_id, t, int(len(t) * error_share)) for item_id, t in items]
        self._grams = [[t[i : i + GRAM] for i in range(len(t) - GRAM + 1)] for _, t in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, most) in enumerate(self._items):
            cuts = [len(text) * i // (most + 1) for i in range(most + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((number, start))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, (len(piece), places))
        self._pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(item_id, distance, start, end)`` of each item's best match in a normalised text."""
        spans: dict[int, list[list[int]]] = {}
        for end, (size, places) in self._pieces.iter(text):
            for number, offset in places:
                _, item, most = self._items[number]
                low = max(0, end + 1 - size - offset - most)
                high = end + 1 - size - offset + len(item) + most
                known = spans.setdefault(number, [])
                if known and low <= known[-1][1] and low >= known[-1][0]:
                    known[-1][1] = max(known[-1][1], high)
                else:
                    known.append([low, high])
        found = []
        for number, places in spans.items():
            item_id, item, most = self._items[number]
            near = [(low, text[low:high]) for low, high in places if may_match(self._grams[number], text[low:high], most)]
            hits = [(hit[0], low + hit[1]) for low, part in near if (hit := best_end(item, part, most))]
            if hits:
                distance, end = min(hits)
                back = best_end(item[::-1], text[max(0, end - len(item) - most) : end][::-1], most)
                found.append((item_id, distance, end - back[1], end))
        return found


@lru_cache(maxsize=2)
def _matcher(items: tuple[tuple[int, str], ...], error_share: float) -> ItemMatcher:
    return ItemMatcher(items, error_share)


def find_items(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE,
               block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """``(doc_id, item_id, distance, start, end)`` of every benchmark item found in each whole text.

    ``distance`` counts edited characters, at most ``error_share`` of the item,
    after ``normal_text``; ``start`` and ``end`` are places in the normalised
    document.  Items without words, null texts and empty tables match nothing.
    Items with equal texts each match; rows that repeat an id are searched one
    by one.  Other columns are ignored.  The benchmark is read in blocks of
    bounded size, and the documents are scanned once for each.
    """
    ship_package(docs.sparkSession)
    kinds = "doc_id long, item_id long, distance int, start long, end long"

    def scan(block: tuple[tuple[int, str], ...]) -> DataFrame:
        def matches(batches):
            for batch in batches:
                found = [(doc.as_py(), *hit) for doc, text in zip(*batch.columns)
                         for hit in _matcher(block, error_share).find(normal_text(text.as_py()))]
                columns = list(zip(*found)) or [[]] * 5
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 names=["doc_id", "item_id", "distance", "start", "end"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(matches, kinds)

    scans, block, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        text = normal_text(row["text"])
        if not text.strip():
            continue
        if size + len(text) > block_characters and block:
            scans.append(scan(tuple(block)))
            block, size = [], 0
        block.append((row["item_id"], text))
        size += len(text)
    scans.append(scan(tuple(block)) if block else docs.sparkSession.createDataFrame([], kinds))
    out = scans[0]
    for more in scans[1:]:
        out = out.unionByName(more)
    return out
