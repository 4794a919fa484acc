"""Curated inputs: stopword merging and override validation."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.functions.text import normalize_name

OVERRIDE_COLUMNS = ("source_name", "source_key", "registry_id", "registry_name", "note", "locked", "updated_at")


def merge_stopwords(current: DataFrame, proposal: DataFrame, new_batch: int = 2) -> DataFrame:
    """Current ``(term, batch)`` rows plus each new, non-empty proposed term, compared exactly.

    One row per term; NULL terms are dropped.  Idempotent: merging the same proposal into the result adds nothing.
    """
    cur = current.where(F.col("term").isNotNull()).groupBy("term").agg(F.min(F.col("batch").cast("int")).alias("batch"))
    new = (
        proposal.select("term")
        .where(F.col("term").isNotNull() & (F.col("term") != ""))
        .distinct()
        .join(cur.select("term"), "term", "left_anti")
        .withColumn("batch", F.lit(new_batch).cast("int"))
    )
    return cur.unionByName(new)


def confirmed_overrides(decisions: DataFrame, existing: DataFrame, stopwords: Iterable[str | None], run_time: str) -> DataFrame:
    """The ``existing`` overrides plus one for every key that reviewers have confirmed a company for.

    Of several decisions on a key and company the latest counts, and of several
    confirmed companies the one decided last.  An existing override beats
    reviews, so running again on the result adds nothing.
    """
    latest = F.struct("decided_at", "decision_id", "accepted", "source_name", "registry_name")
    keyed = decisions.withColumn("source_key", normalize_name(F.col("source_name"), stopwords)).where("source_key is not null")
    per_pair = keyed.groupBy("source_key", "registry_name").agg(F.max(latest).alias("last")).where("last.accepted")
    confirmed = per_pair.groupBy("source_key").agg(F.max("last").alias("last")).join(existing, "source_key", "left_anti")
    nothing = F.lit(None).cast("string")
    return existing.select(*OVERRIDE_COLUMNS).unionByName(confirmed.select(
        "last.source_name", "source_key", nothing.alias("registry_id"), "last.registry_name", nothing.alias("note"),
        F.lit(True).alias("locked"), F.lit(run_time).cast("timestamp").alias("updated_at")))


@dataclass
class PreparedOverrides:
    valid: DataFrame
    quarantine: DataFrame


def prepare_overrides(staged: DataFrame, run_time: str) -> PreparedOverrides:
    """Valid overrides (non-NULL name and a key no other row has) with defaults filled.

    ``run_time`` is an ISO timestamp with its zone, such as ``2026-01-05T00:00:00Z``.

    ``locked`` defaults to true and ``updated_at`` to ``run_time`` (UTC).  Rows
    with a NULL key or a repeated key go to quarantine with their reason.
    """
    df = staged.select(*OVERRIDE_COLUMNS)
    key_counts = df.where(F.col("source_key").isNotNull()).groupBy("source_key").agg(F.count(F.lit(1)).alias("_n"))
    tagged = df.join(key_counts, "source_key", "left").withColumn(
        "reason",
        F.when(F.col("source_key").isNull(), F.lit("null_key"))
        .when(F.col("_n") > 1, F.lit("duplicate_key"))
        .when(F.col("source_name").isNull(), F.lit("null_name")),
    )
    valid = tagged.where(F.col("reason").isNull()).select(
        "source_name", "source_key", "registry_id", "registry_name", "note",
        F.coalesce(F.col("locked"), F.lit(True)).alias("locked"),
        F.coalesce(F.col("updated_at"), F.lit(run_time).cast("timestamp")).alias("updated_at"),
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*OVERRIDE_COLUMNS, "reason")
    return PreparedOverrides(valid, quarantine)
