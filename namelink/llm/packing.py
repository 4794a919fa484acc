"""Pack documents into training sequences of a fixed length by best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned on the
number of pieces of each length: at most ``capacity`` numbers, whatever the size
of the corpus.  The plan is exactly what best-fit decreasing over all single
pieces gives.  Spark then looks up each piece's place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.llm.texts import text_slices
from namelink.llm.token_ids import encoder, with_end_ids
from namelink.session import ship_package, write_stage

CAPACITY = 2048


class OpenBins:
    """A segment tree over remaining capacities: finds the tightest open bin in logarithmic time.

    Bins with the same room are kept as ranges ``(first bin, number of bins)``.
    """

    def __init__(self, capacity: int):
        self._size = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._size)
        self._ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _update(self, room: int) -> None:
        node = room + self._size
        self._any[node] = bool(self._ranges[room])
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self._ranges[room].append((first, count))
            self._update(room)

    def take(self, room: int) -> tuple[int, int]:
        found = self._ranges[room].pop()
        self._update(room)
        return found

    def tightest(self, length: int) -> int | None:
        """The least room of any open bin that holds ``length``, or None."""
        node = length + self._size
        while not self._any[node]:
            while node & 1:  # a right child: all larger rooms lie beyond the parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self._size:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        return node - self._size


def plan_best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    A row ``(length, first, n, bin, per_bin, offset)`` places the pieces of that
    length with ranks ``first`` to ``first + n - 1``, ``per_bin`` to each bin from
    ``bin`` on, side by side from ``offset``.  A range of bins is used again only
    after it lost over half its room, so there are at most about
    ``2 * capacity * log2(capacity)`` rows.
    """
    bins, rows, opened = OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            if room is None:
                room = capacity
                first, count = opened, -(-left // (capacity // length))
                opened += count
            else:
                first, count = bins.take(room)
            per_bin = room // length
            full = min(count, left // per_bin)
            if not full:  # the last few pieces share one bin
                full, per_bin = 1, left
            rows.append((length, rank, full * per_bin, first, per_bin, capacity - room))
            bins.add(room - per_bin * length, first, full)
            bins.add(room, first + full, count - full)
            rank, left = rank + full * per_bin, left - full * per_bin
    return rows


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document of ``docs (doc_id, text)``: ``(doc_id, piece, start, length, ids)``.

    A document's ids end with id 0; a null text counts as empty and has that id
    alone.  Only documents over ``capacity`` ids are cut, into full pieces after
    a first one that takes the rest.  ``start`` counts the document's ids before
    the piece, ``ids`` are little-endian 32-bit integers.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def pieces(batches):
        for batch in batches:
            ids_of, texts = batch.column(0), batch.column(1)
            offsets = np.concatenate([[0], np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy())])
            for i, j in text_slices(offsets):
                ids, lengths = with_end_ids(*encoder(tokenizer).encode(texts[i:j]))
                number = -(-lengths // capacity)
                of = np.repeat(np.arange(j - i), number)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
                ends = lengths[of] - (number[of] - 1 - piece) * capacity
                starts = np.maximum(ends - capacity, 0)
                begin = (np.cumsum(lengths) - lengths)[of]
                raw = ids.astype("<u4").tobytes()
                cut = [raw[4 * s : 4 * e] for s, e in zip((begin + starts).tolist(), (begin + ends).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [ids_of[i:j].take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(starts),
                     pa.array(ends - starts), pa.array(cut, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``; all columns are kept.

    Equal rows get places of their own.  Sequences are filled without gaps from
    offset 0.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    own = pieces.columns
    rows = write_stage(
        pieces.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "pieces"
    )
    counts = rows.groupBy("_part", "length").agg(F.count("*").alias("_n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_best_fit(totals, capacity),
        "length long, _first long, _count long, _bin long, _per_bin long, _offset long",
    )
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_part", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_part", "length").orderBy("_row")
    ranked = rows.withColumn("_rank", F.row_number().over(within) - 1).join(bases, ["_part", "length"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_base"))
    # The plan has a bounded number of rows, set by the capacity alone.
    placed = ranked.join(F.broadcast(plan), "length").where("_rank >= _first and _rank < _first + _count")
    return placed.select(
        *own,
        F.expr("_bin + (_rank - _first) div _per_bin").alias("sequence_id"),
        F.expr("_offset + (_rank - _first) % _per_bin * length").alias("offset"),
    )
