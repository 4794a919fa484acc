"""Two-pass mapping: at most one registry row and address per source name.

Pass 1 joins the unmodified name to the registry company text.  Names that
miss pass 1 are rewritten by the alias rules and joined on the key of the
rewritten name.  Within a pass the earliest registry row ``(file_id, row_idx)``
wins; pass 1 beats pass 2.

Because every name equal to a company (pass 1), or whose target has a key
(pass 2), picks the same earliest row, the registry is first reduced to one
row per company and one row per key.  The joins then see at most one
registry row per key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from namelink.functions.cleaning import conform_schema
from namelink.functions.text import normalize_name
from namelink.operators.aliases import alias_targets, matches_any_pattern, pattern_rules

CONTACT = ("address", "city", "state", "zip", "phone")
MAPPING_SCHEMA = StructType([StructField(c, StringType()) for c in ("source_name", "registry_name", *CONTACT)]
                            + [StructField("update_dt", DateType())])


def _earliest_by(registry: DataFrame, key: F.Column, key_name: str) -> DataFrame:
    """One row per key: the registry row with the lowest ``(file_id, row_idx)``."""
    payload = F.struct("file_id", "row_idx", "company", *CONTACT)
    return (
        registry.where(key.isNotNull())
        .select(key.alias(key_name), payload.alias("r"))
        .groupBy(key_name)
        .agg(F.min("r").alias("r"))
    )


def pass_one(names: DataFrame, registry: DataFrame) -> DataFrame:
    """Names equal to a company text, with that company's earliest row."""
    by_company = _earliest_by(registry, F.col("company"), "_join")
    n = names.select("source_name").withColumn("_join", F.col("source_name"))
    return n.join(by_company, "_join").select(
        "source_name", F.lit(1).alias("pass"), "r"
    )


def pass_two(names: DataFrame, registry: DataFrame, aliases: DataFrame, stopwords: Iterable[str | None]) -> DataFrame:
    """Alias-rewritten names whose target key equals a registry key, with that key's earliest row."""
    terms = list(stopwords)
    by_key = _earliest_by(registry, normalize_name(F.col("company"), terms), "_join")
    targets = alias_targets(names.select("source_name"), aliases)
    keyed = targets.withColumn("_join", normalize_name(F.col("match_target"), terms)).where(
        F.col("_join").isNotNull()
    )
    return keyed.select("source_name", "_join").join(by_key, "_join").select(
        "source_name", F.lit(2).alias("pass"), "r"
    )


def two_pass_mapping(names: DataFrame, registry: DataFrame, aliases: DataFrame, stopwords: Iterable[str | None],
                     run_date: str) -> DataFrame:
    """The published mapping: one row per source name that found a registry row.

    ``names`` holds distinct ``source_name``; ``registry`` holds cleaned rows
    already filtered by company type.  A name matching any pattern rule shows
    itself as ``registry_name`` but keeps the matched row's contact fields.
    """
    terms = list(stopwords)
    p1 = pass_one(names, registry)
    rest = names.select("source_name").join(p1.select("source_name"), "source_name", "left_anti")
    p2 = pass_two(rest, registry, aliases, terms)
    both = p1.unionByName(p2)
    rules = pattern_rules(aliases)
    shown = F.when(matches_any_pattern(F.col("source_name"), rules), F.col("source_name")).otherwise(
        F.col("r.company")
    )
    return both.select(
        "source_name",
        shown.alias("registry_name"),
        *[F.col(f"r.{c}").alias(c) for c in CONTACT],
        F.to_date(F.lit(run_date)).alias("update_dt"),
        "pass",
        F.col("r.file_id").alias("file_id"),
        F.col("r.row_idx").alias("row_idx"),
    )


def publishable(mapping: DataFrame) -> DataFrame:
    """The mapping with the columns and types of the published table."""
    return conform_schema(mapping, MAPPING_SCHEMA)
