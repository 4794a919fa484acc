"""Operators on the carrier record feed: copies, distinct names and their keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.text import normalize_name

RECORD_COLUMNS = (
    "record_id", "carrier_name", "policy_number", "policy_state",
    "source_system", "recorded_at", "loaded_at",
)


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per ``record_id``; re-delivered copies are identical, so any copy may stay."""
    return records.select(*RECORD_COLUMNS).dropDuplicates(["record_id"])


def distinct_names(records: DataFrame) -> DataFrame:
    """Distinct non-NULL carrier names as ``source_name``."""
    return (
        records.select(F.col("carrier_name").alias("source_name"))
        .where(F.col("source_name").isNotNull())
        .distinct()
    )


def keyed_names(names: DataFrame, stopwords: Iterable[str | None], name_col: str = "source_name") -> DataFrame:
    """Add ``name_key`` to a table of distinct names (the key is computed once per name)."""
    return names.withColumn("name_key", normalize_name(F.col(name_col), stopwords))


def name_record_counts(records: DataFrame) -> DataFrame:
    """``(source_name, n_records)``: distinct record ids per non-NULL carrier name.

    Records are first made distinct on ``(carrier_name, record_id)``; that shuffle
    spreads a hot name over many tasks, and the count per name is then combined
    map-side before the second shuffle.
    """
    pairs = (
        records.select(F.col("carrier_name").alias("source_name"), "record_id")
        .where(F.col("source_name").isNotNull())
        .distinct()
    )
    return pairs.groupBy("source_name").agg(F.count(F.lit(1)).alias("n_records"))


def source_names(records: DataFrame) -> DataFrame:
    """Distinct names with record counts and first and last ``recorded_at``."""
    pairs = (
        records.select(F.col("carrier_name").alias("source_name"), "record_id", "recorded_at")
        .where(F.col("source_name").isNotNull())
        .dropDuplicates(["source_name", "record_id"])
    )
    return pairs.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def carrier_key_groups(records: DataFrame, stopwords: Iterable[str | None]) -> DataFrame:
    """Per non-NULL key: distinct names and distinct records carrying it.

    A record id always has the same name (copies are identical), so summing
    per-name distinct counts gives the distinct count per key.
    """
    per_name = keyed_names(name_record_counts(records), stopwords).where(F.col("name_key").isNotNull())
    return per_name.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.sum("n_records").cast("bigint").alias("n_records"),
    )


def split_key_tokens(keys: DataFrame, key_col: str = "name_key") -> DataFrame:
    """One row per token occurrence: ``(name_key, pos, token)`` with 1-based ``pos``."""
    return keys.where(F.col(key_col).isNotNull()).select(
        F.col(key_col).alias("name_key"),
        F.posexplode(F.array_remove(F.split(F.col(key_col), " "), "")).alias("pos", "token"),
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))
