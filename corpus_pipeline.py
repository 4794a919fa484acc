"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes ``(spark, docs, folder)`` and returns a table; all but the last
keep the columns of ``documents``.  ``run`` writes every stage as Parquet in the
shared folder and reads it back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from namelink.llm.labelled import labelled_texts
from namelink.llm.token_ids import tokenizer_path
from namelink.session import write_stage
from namelink.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below the threshold, learned from all labels."""
    sample = labelled_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), "toxic")
    scored = toxicity.score_documents(docs, sample)
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of long line runs; those with nothing else left go."""
    cleaned = line_dedup.remove_repeated_runs(docs)
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    kept = cleaned.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", length).select(*docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a column ``_row`` that tells all rows apart, also those without an id or with a repeated one.

    They are written once, so that every later read sees the same keys.
    """
    return write_stage(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: one with the smallest id, or any if none has an id."""
    keyed = with_row_keys(docs)
    groups = jaccard_join.similar_documents(keyed.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    groups = write_stage(groups.join(keyed.select("_row", "doc_id"), "_row"), "near-copies")
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("kept"), F.count("*").alias("n"))
    spare = groups.join(first.where("n > 1"), "component_id").where("_row <> kept").select("_row")
    return keyed.join(spare, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rows that hold no benchmark item, whole or slightly edited; others with the same id don't matter."""
    keyed = with_row_keys(docs)
    found = decontamination.find_items(keyed.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return keyed.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Which token pieces of the remaining documents stand where in the training sequences."""
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer_path()).drop("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
