"""Complete jobs over the tables of one folder: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm import (
    decontamination,
    edited_neighbours,
    jaccard_join,
    licenses,
    line_dedup,
    packing,
    quality,
    secret_scan,
    sharding,
    token_files,
    toxicity,
)
from namelink.llm.labelled import in_fold, labelled_texts
from namelink.llm.token_ids import tokenizer_path
from namelink.session import work_dir
from namelink.sources.tables import read_table


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences of 2048 ids."""
    pieces = packing.cut_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), tokenizer_path())
    # The digest replaces the ids before packing, which needs only the lengths.
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, then read each document's place, length and checksum back from them."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents", ["doc_id", "text"]), path, tokenizer_path())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 16 shuffled shards, then read each document's shard and place back from them."""
    shards = sharding.write_shards(read_table(spark, folder, "documents"), work_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labels."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = in_fold(F.col("doc_id"), 4, 2)
    sample = labelled_texts(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out), "toxic")
    return toxicity.score_documents(docs, sample).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = in_fold(F.col("doc_id"), 5, 0)
    sample = labelled_texts(docs, read_table(spark, folder, "labels", ["doc_id", "quality"]).where(~held_out), "quality")
    return quality.score_documents(docs, sample).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents", ["doc_id", "text"]))
    base = F.transform("places", lambda p: p["label"])
    places = F.transform("places", lambda p: p["word"])
    both = F.concat(base, F.transform("notices", lambda n: n["label"]))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(base).alias("base_labels"), joined(both).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0))
        .otherwise(F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0))).alias("score"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each common kind, and all their places."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents", ["doc_id", "text"]))
    common = [rule.kind for rule in secret_scan.COMMON_RULES]

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in common],
        F.sha2(places(of_kinds(*common)), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return edited_neighbours.compare_neighbours(read_table(spark, folder, "documents", ["doc_id", "text"]))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in any document, with its distance and place."""
    return decontamination.find_items(read_table(spark, folder, "documents", ["doc_id", "text"]),
                                      read_table(spark, folder, "benchmark"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 of their three-word sequences."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), 3, 90)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of repeated line runs of 50 words or more."""
    return line_dedup.remove_repeated_runs(read_table(spark, folder, "documents"))
