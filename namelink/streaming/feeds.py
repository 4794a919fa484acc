"""Structured Streaming jobs over the carrier record feed and the mapping edit queue.

Every job reads a folder of Parquet files as a file stream, keeps its
progress in a checkpoint folder, and writes its result so that a restart
from the checkpoint neither loses nor repeats input:

* the deduplicated feed uses a stateful ``dropDuplicates`` on ``record_id``
  and the exactly-once file sink;
* per-day counts use deduplication, a stream-static join and a complete-mode
  aggregation whose whole result replaces the output table in each batch;
* name links and mapping edits use ``foreachBatch`` writing one table
  version per batch id, derived only from the version before it, so a
  replayed batch rewrites the same version.

State grows with the number of distinct record ids (copies may arrive
arbitrarily late, so there is no watermark to expire them); use the RocksDB
state store provider for large feeds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from namelink.operators import mappings as MP
from namelink.operators import tiers as T
from namelink.operators.carriers import RECORD_COLUMNS, utc_day
from namelink.operators.joins import DEFAULT_SALTS, salt_of
from namelink.sources.sinks import is_file, list_versions, read_version, version_path


def read_feed(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of ``source_dir``, or over that one file (oldest files first)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if is_file(spark, source_dir):  # streams read folders, so a single file is picked by its name
        source_dir, name = source_dir.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source_dir)


def _run(query_builder, available_now: bool) -> StreamingQuery:
    q = query_builder.trigger(availableNow=True).start() if available_now else query_builder.start()
    return q


def dedupe_feed(spark: SparkSession, source_dir: str, schema: StructType, sink: str, checkpoint: str,
                files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each new ``record_id`` once to the Parquet table at ``sink``."""
    feed = read_feed(spark, source_dir, schema, files_per_batch).select(*RECORD_COLUMNS)
    out = feed.dropDuplicates(["record_id"])
    w = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode(
        "append"
    )
    return _run(w, available_now)


def unlinked_by_day(spark: SparkSession, source_dir: str, schema: StructType, mapped_names: DataFrame, sink: str,
                    checkpoint: str, files_per_batch: int | None = None, available_now: bool = True,
                    salts: int = DEFAULT_SALTS) -> StreamingQuery:
    """Per recorded UTC day: distinct records and those whose name has no mapping.

    Late records fall into their recorded day whenever they arrive (there is
    no watermark).  The join to the static mapping is salted by record id so
    a hot carrier name does not land in one task.
    """
    feed = read_feed(spark, source_dir, schema, files_per_batch).select("record_id", "carrier_name", "recorded_at")
    recs = feed.dropDuplicates(["record_id"]).withColumn("_salt", salt_of(F.col("record_id"), salts=salts))
    flags = (
        mapped_names.select(F.col("source_name").alias("carrier_name")).distinct()
        .withColumn("_linked", F.lit(1))
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    joined = recs.join(flags, ["carrier_name", "_salt"], "left")
    counts = joined.groupBy(utc_day(F.col("recorded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.when(F.col("_linked").isNull(), 1).otherwise(0)).alias("n_unlinked"),
    )

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.select("day", F.col("n_records").cast("bigint"), F.col("n_unlinked").cast("bigint")).write.mode(
            "overwrite"
        ).parquet(sink)

    w = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    return _run(w, available_now)


def _previous(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    older = [v for v in list_versions(spark, root) if v < batch_id]
    return read_version(spark, root, older[-1]) if older else None


def carrier_links(spark: SparkSession, source_dir: str, schema: StructType, links_root: str, checkpoint: str,
                  match_names: Callable[[DataFrame], DataFrame], files_per_batch: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Keep ``(name, final match, record count)`` current as records arrive.

    ``match_names`` maps a table of new ``source_name`` values to their final
    matches ``(source_name, registry_name, score, method)``; it runs only for
    names not seen before, since a name's match depends on the name alone.
    Version ``b`` of the links table at ``links_root`` is written by batch
    ``b`` from the latest earlier version.
    """
    feed = read_feed(spark, source_dir, schema, files_per_batch).select("record_id", "carrier_name")
    counts = (
        feed.dropDuplicates(["record_id"])
        .where(F.col("carrier_name").isNotNull())
        .groupBy(F.col("carrier_name").alias("source_name"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sess = batch.sparkSession
        updated = batch.select("source_name", F.col("n_records").cast("bigint"))
        prev = _previous(sess, links_root, batch_id)
        schema_cols = ["source_name", "registry_name", "score", "method", "matched"]
        if prev is None:
            known = None
            new_names = updated.select("source_name")
        else:
            known = prev.select(*schema_cols)
            new_names = updated.select("source_name").join(known.select("source_name"), "source_name", "left_anti")
        fresh = match_names(new_names).select("source_name", "registry_name", "score", "method")
        fresh_all = new_names.join(fresh.withColumn("matched", F.lit(True)), "source_name", "left").select(
            "source_name", "registry_name", "score", "method",
            F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
        )
        info = fresh_all if known is None else known.join(updated.select("source_name"), "source_name").unionByName(
            fresh_all
        )
        changed = updated.join(info, "source_name").select(*schema_cols, "n_records")
        nxt = changed if prev is None else prev.join(updated.select("source_name"), "source_name", "left_anti").select(
            *schema_cols, "n_records"
        ).unionByName(changed)
        nxt.write.mode("overwrite").parquet(version_path(links_root, batch_id))

    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _run(w, available_now)


def current_links(spark: SparkSession, links_root: str) -> DataFrame:
    """Names with a final match and their record counts, from the latest links version."""
    return read_version(spark, links_root).where(F.col("matched")).select(
        "source_name", "registry_name", "score", F.col("method"), F.col("n_records").cast("bigint")
    )


def mapping_edits(spark: SparkSession, source_dir: str, schema: StructType, base: DataFrame, root: str,
                  checkpoint: str, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Apply edits as they arrive; the table always equals the batch application of all edits so far.

    Each batch logs its valid edits (and quarantines the others) under its
    batch id, then recomputes only the names it touches, from ``base`` and
    every logged edit for those names, so an edit that arrives late still
    takes effect in ``(edited_at, edit_id)`` order and a re-delivered edit
    applies once.
    """
    log_root = f"{root}/edit_log"
    quarantine_root = f"{root}/quarantine"
    table_root = f"{root}/table"
    feed = read_feed(spark, source_dir, schema, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        sess = batch.sparkSession
        queue = MP.prepare_edits(batch)
        queue.quarantine.write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")
        valid = queue.valid.drop("op_norm")
        valid.write.mode("overwrite").parquet(f"{log_root}/batch={batch_id}")
        log_schema = StructType(valid.schema.fields).add("batch", IntegerType())
        logged = sess.read.schema(log_schema).parquet(log_root).where(F.col("batch") <= batch_id).drop("batch")
        touched = (
            sess.read.schema(valid.schema).parquet(f"{log_root}/batch={batch_id}").select("source_name").distinct()
        )
        edits = logged.join(touched, "source_name").dropDuplicates(["edit_id"])
        prev = _previous(sess, table_root, batch_id)
        current = base.select(*MP.MAPPING_COLUMNS) if prev is None else prev
        redone = MP.apply_edits(base.select(*MP.MAPPING_COLUMNS).join(touched, "source_name"), edits)
        nxt = current.join(touched, "source_name", "left_anti").unionByName(redone)
        nxt.write.mode("overwrite").parquet(version_path(table_root, batch_id))

    w = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _run(w, available_now)


def current_mappings(spark: SparkSession, root: str, base: DataFrame) -> DataFrame:
    """The latest version of the streamed mapping table (``base`` before any batch)."""
    versions = list_versions(spark, f"{root}/table")
    if not versions:
        return base.select(*MP.MAPPING_COLUMNS)
    return read_version(spark, f"{root}/table", versions[-1])


def final_match_fn(ctx_factory: Callable[[DataFrame], object]) -> Callable[[DataFrame], DataFrame]:
    """Wrap a factory of per-batch match contexts into a ``match_names`` function."""

    def match(names: DataFrame) -> DataFrame:
        return ctx_factory(names).final.select(*T.PAIR_COLUMNS)

    return match
