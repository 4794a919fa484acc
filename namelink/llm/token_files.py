"""Token files: the ids of all documents in ascending document order, packed in patched frame-of-reference blocks.

A file is a Parquet table of segments.  Each segment holds whole documents and
one payload of blocks of ``BLOCK`` ids.  In a block the smallest id is
subtracted, the differences are packed at the width that the ``percentile``-th
of them needs, and the few wider ones are kept in an exception list.  The
payload starts with an index of its blocks, so a reader can decode any part
without the rest.  ``shards`` beside it has the first position of every shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from namelink.llm.texts import text_slices
from namelink.llm.token_ids import encoder, with_end_ids
from namelink.session import ship_package

BLOCK = 1024
_INDEX = np.dtype([("low", "<u4"), ("width", "u1"), ("exceptions", "<u2"), ("start", "<u8"), ("exception_start", "<u8")])
_EXCEPTION = np.dtype([("place", "<u2"), ("value", "<u4")])


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` values below 2**width to rows of 32-bit words."""
    lanes = values.reshape(-1, 32).T.astype(np.uint64)
    out = np.zeros((width, lanes.shape[1]), np.uint64)
    for i in range(32 if width else 0):
        word, shift = divmod(i * width, 32)
        moved = lanes[i] << np.uint64(shift)
        out[word] |= moved & np.uint64(0xFFFFFFFF)
        if shift + width > 32:
            out[word + 1] |= moved >> np.uint64(32)
    return out.T.astype("<u4").reshape(len(values), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``_pack``."""
    lanes = packed.reshape(-1, width).T.astype(np.uint64) if width else None
    out = np.zeros((32, len(packed) * BLOCK // 32), np.uint32)
    for i in range(32 if width else 0):
        word, shift = divmod(i * width, 32)
        value = lanes[word] >> np.uint64(shift)
        if shift + width > 32:
            value |= lanes[word + 1] << np.uint64(32 - shift)
        out[i] = value & np.uint64((1 << width) - 1)
    return out.T.reshape(len(packed), BLOCK)


def pack_ids(ids: np.ndarray, percentile: float = 90) -> bytes:
    """Encode unsigned 32-bit ids; ``unpack_ids`` gives them back."""
    n_blocks = -(-len(ids) // BLOCK)
    values = np.zeros(n_blocks * BLOCK, np.uint32)
    values[: len(ids)] = ids
    values[len(ids) :] = ids[-1] if len(ids) else 0
    values = values.reshape(n_blocks, BLOCK)
    index = np.zeros(n_blocks, _INDEX)
    if n_blocks:
        index["low"] = values.min(axis=1)
        values = values - index["low"][:, None]
        place = min(BLOCK - 1, int(BLOCK * percentile / 100))
        limit = np.partition(values, place, axis=1)[:, place]
        index["width"] = np.ceil(np.log2(limit.astype(np.float64) + 1)).astype(np.uint8)
    wide = values >> index["width"][:, None].astype(np.uint32) if n_blocks else values
    wide[index["width"] == 32] = 0
    rows, places = np.nonzero(wide)
    exceptions = np.zeros(len(rows), _EXCEPTION)
    exceptions["place"], exceptions["value"] = places, values[rows, places]
    index["exceptions"] = np.bincount(rows, minlength=n_blocks)
    index["exception_start"] = np.cumsum(index["exceptions"], dtype=np.uint64) - index["exceptions"]
    sizes = index["width"].astype(np.uint64) * (BLOCK // 32)
    index["start"] = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), "<u4")
    for width in np.unique(index["width"]):
        at = np.flatnonzero(index["width"] == width)
        packed = _pack(values[at] & np.uint32((1 << int(width)) - 1), int(width))
        words[(index["start"][at].astype(np.int64)[:, None] + np.arange(packed.shape[1])).ravel()] = packed.ravel()
    head = np.array([len(ids), len(exceptions)], "<u8")
    return head.tobytes() + index.tobytes() + exceptions.tobytes() + words.tobytes()


def unpack_ids(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a payload; only the blocks that hold them are decoded."""
    n, n_exceptions = (int(x) for x in np.frombuffer(payload, "<u8", 2))
    n_blocks = -(-n // BLOCK)
    index = np.frombuffer(payload, _INDEX, n_blocks, 16)
    at = 16 + index.nbytes
    exceptions = np.frombuffer(payload, _EXCEPTION, n_exceptions, at)
    words = np.frombuffer(payload, "<u4", -1, at + exceptions.nbytes)
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint32)
    low, high = first // BLOCK, -(-last // BLOCK)
    index = index[low:high]
    out = np.zeros((high - low, BLOCK), np.uint32)
    for width in np.unique(index["width"]):
        rows = np.flatnonzero(index["width"] == width)
        places = index["start"][rows].astype(np.int64)[:, None] + np.arange(int(width) * BLOCK // 32)
        out[rows] = _unpack(words[places], int(width))
    begin = int(index["exception_start"][0])
    part = exceptions[begin : begin + int(index["exceptions"].sum(dtype=np.int64))]
    out[np.repeat(np.arange(high - low), index["exceptions"]), part["place"]] = part["value"]
    out += index["low"][:, None]
    return out.reshape(-1)[first - low * BLOCK : last - low * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of every text of ``docs (doc_id, text)``, each text's ids ended by id 0, below ``path``.

    Documents are in ascending ``doc_id`` order over all shards, those without
    an id first.  A null text counts as empty and has the end id alone; rows
    that repeat an id stand side by side; an empty table makes an empty file.
    Other columns are ignored.  Spark's writer commits each shard once, so a
    lost executor's shards are written anew.
    """
    ship_package(docs.sparkSession)

    def segments(batches):
        first = 0
        for batch in batches:
            ids_of, texts, shard = batch.column(0), batch.column(1), batch.column(2)
            offsets = np.concatenate([[0], np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy())])
            for i, j in text_slices(offsets):
                ids, lengths = with_end_ids(*encoder(tokenizer).encode(texts[i:j]))
                yield pa.RecordBatch.from_arrays(
                    [shard[i : i + 1], pa.array([first]), pa.array([ids_of[i:j].to_pylist()], pa.list_(pa.int64())),
                     pa.array([lengths], pa.list_(pa.int64())), pa.array([pack_ids(ids)], pa.binary())],
                    names=["shard", "first", "doc_ids", "lengths", "payload"])
                first += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc()).sortWithinPartitions("doc_id")
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(
        segments, "shard int, first long, doc_ids array<long>, lengths array<long>, payload binary"
    ).write.parquet(f"{path}/segments")
    totals = docs.sparkSession.read.parquet(f"{path}/segments").groupBy("shard").agg(
        F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("n")
    )
    # One row per shard, which is a partition of the input: a few bytes for every hundred megabytes.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document: ids before it, and its own as little-endian 32-bit integers."""
    ship_package(spark)

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                raw = unpack_ids(row["payload"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"] + row["first"]),
                     pa.array([raw[4 * s : 4 * e] for s, e in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    segments = spark.read.parquet(f"{path}/segments").join(spark.read.parquet(f"{path}/shards"), "shard")
    return segments.mapInArrow(documents, "doc_id long, start long, ids binary")
