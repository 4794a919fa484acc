"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 4000
SAMPLE_BYTES = 65_536


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that its id's checksum names."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "UTF-8")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS,
                   max_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """``(text, label, weight)`` of at most ``rows / 2`` documents of each class, chosen by a hash of their ids.

    ``weight`` is the number of labels that a row stands for, so that weighted
    rows keep the classes' shares in all of ``labels``, whatever its size.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; rows without either
    are left out.  Texts that are null or over ``max_bytes`` are not learned
    from, which bounds the sample's size; they are scored like any other.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    order = F.xxhash64("doc_id")
    total = known.groupBy("label").agg((F.greatest(F.count("*"), F.lit(rows // 2)) / (rows // 2)).alias("weight"))
    chosen = [known.where(F.col("label") == y).orderBy(order, "doc_id").limit(rows // 2) for y in (0, 1)]
    # At most ``rows`` ids, so the side that is broadcast is bounded.
    picked = F.broadcast(chosen[0].unionByName(chosen[1]).dropDuplicates(["doc_id"]).join(F.broadcast(total), "label"))
    return docs.select("doc_id", "text").where(F.octet_length("text") <= max_bytes).join(picked, "doc_id").select(
        "text", "label", "weight"
    )
