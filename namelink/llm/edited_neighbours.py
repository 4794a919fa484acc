"""Fingerprints of every document and of a copy whose second half comes from the next document."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.llm.fingerprints import fingerprints, likeness
from namelink.session import ship_package, write_stage

_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
_ROWS = 500


def _compare(ids: list, texts: list[str], following: list[str], own: list[bytes], next_: list[bytes]) -> dict[str, list]:
    """The result columns of texts and the texts that follow them."""
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
    prints = fingerprints(pa.array(edited, pa.string()))
    return {
        "doc_id": ids, "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": [p.hex() for p in own], "edited_fingerprint": [p.hex() for p in prints],
        "near_edited": [likeness(a, b) for a, b in zip(own, prints)],
        "near_next": [likeness(a, b) for a, b in zip(own, next_)],
    }


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Compare each of ``docs (doc_id, text)`` with an edited copy and with the next document.

    Documents are in descending ``doc_id`` order, those without an id last, and
    the first follows the last.  In the edited copy, the last half of the
    characters gives way to as many from the next document's start.  A null text
    counts as empty.  Rows that repeat an id stand side by side in any order.
    Other columns are ignored.

    Texts are shuffled once, into ranges of ids.  Each range's last document
    waits for the first text of the next range, which only those rows carry on.
    """
    ship_package(docs.sparkSession)
    kinds = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(c, pa.string()) for c in (
        "edited_sha256", "fingerprint", "edited_fingerprint")], ("near_edited", pa.float64()), ("near_next", pa.float64()),
        ("range", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string())])

    def within(batches):
        held, first = None, None
        for batch in batches:
            for i in range(0, batch.num_rows, _ROWS):
                part = batch.slice(i, _ROWS)
                ids, texts = part.column(0).to_pylist(), [t or "" for t in part.column(1).to_pylist()]
                prints = fingerprints(part.column(1))
                number = part.column(2)[0].as_py()
                first = texts[0] if first is None else first
                if held:
                    ids, texts, prints = [held[0], *ids], [held[1], *texts], [held[2], *prints]
                held = ids[-1], texts[-1], prints[-1]
                if len(ids) > 1:
                    found = _compare(ids[:-1], texts[:-1], texts[1:], prints[:-1], prints[1:])
                    yield from pa.table(found | {c: [None] * (len(ids) - 1) for c in kinds.names[7:]}, kinds).to_batches()
        if held:
            ends = {"doc_id": [held[0]], "range": [number], "first_text": [first], "last_text": [held[1]]}
            yield from pa.table({c: ends.get(c, [None]) for c in kinds.names}, kinds).to_batches()

    def across(batches):
        for batch in batches:
            ids, texts, following = (c.to_pylist() for c in batch.columns)
            if ids:
                prints = [fingerprints(pa.array(t, pa.string())) for t in (texts, following)]
                yield from pa.table(_compare(ids, texts, following, *prints), pa.schema(list(kinds)[:7])).to_batches()

    order = F.col("doc_id").desc()
    ranges = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(order).sortWithinPartitions(order)
    found = write_stage(
        ranges.withColumn("range", F.spark_partition_id()).mapInArrow(
            within, f"{_RESULT}, range int, first_text string, last_text string"
        ), "neighbours")
    # One row per range of ids, without its texts.
    ends = found.where("range is not null")
    numbers = ends.select("range")
    follows = numbers.select("range", F.coalesce(
        F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy())).alias("next"))
    last = (
        ends.select("doc_id", "last_text", "range").join(follows, "range")
        .join(ends.select(F.col("range").alias("next"), "first_text"), "next")
        .select("doc_id", "last_text", "first_text").mapInArrow(across, _RESULT)
    )
    return found.where("range is null").drop("range", "first_text", "last_text").unionByName(last)
