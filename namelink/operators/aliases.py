"""Curated alias rules: rewrite a source name into the name it should be matched as.

Exact rules are looked up with an equi-join on the name.  Pattern rules are a
small curated list; they are brought to the driver and
become one ``CASE WHEN name RLIKE ..`` expression, so applying them needs no
join at all and runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.text import normalize_name


def pattern_rules(aliases: DataFrame) -> list[tuple[int, str, str]]:
    """``(rule_id, regex, target_name)`` of the pattern rules, lowest id first."""
    pats = aliases.where(F.col("is_pattern")).select("rule_id", "source_name", "target_name")
    rows = pats.collect()  # a small curated table
    rows.sort(key=lambda r: r["rule_id"])
    return [(r["rule_id"], r["source_name"], r["target_name"]) for r in rows]


def _ci(regex: str) -> str:
    """Case-insensitive form of a rule's regex (Unicode-aware case folding)."""
    return "(?iu)" + regex


def pattern_rule_id(name: Column, rules: list[tuple[int, str, str]]) -> Column:
    """Lowest id of a pattern rule whose regex matches part of ``name`` (ignoring case), else NULL."""
    expr = F.lit(None).cast("int")
    for rule_id, regex, _ in reversed(rules):
        expr = F.when(name.rlike(_ci(regex)), F.lit(rule_id)).otherwise(expr)
    return expr


def matches_any_pattern(name: Column, rules: list[tuple[int, str, str]]) -> Column:
    """True when some pattern rule matches part of ``name`` (ignoring case)."""
    if not rules:
        return F.lit(False)
    cond = F.lit(False)
    for _, regex, _ in rules:
        cond = cond | F.coalesce(name.rlike(_ci(regex)), F.lit(False))
    return cond


def exact_rules(aliases: DataFrame) -> DataFrame:
    """Per exact source name its lowest-id rule: ``(_alias_name, _exact_id, _exact_target)``."""
    ex = aliases.where(~F.col("is_pattern")).select("rule_id", "source_name", "target_name")
    best = ex.groupBy("source_name").agg(F.min(F.struct("rule_id", "target_name")).alias("r"))
    return best.select(
        F.col("source_name").alias("_alias_name"),
        F.col("r.rule_id").alias("_exact_id"),
        F.col("r.target_name").alias("_exact_target"),
    )


def alias_targets(names: DataFrame, aliases: DataFrame, name_col: str = "source_name") -> DataFrame:
    """Add ``rule_id`` and ``match_target`` to a table of distinct names.

    Exact rules beat pattern rules; the lowest id wins within each kind; a
    name no rule decides targets itself.  Targets are not rewritten again.
    """
    rules = pattern_rules(aliases)
    ex = exact_rules(aliases)
    joined = names.join(ex, F.col(name_col) == F.col("_alias_name"), "left")
    pat_id = pattern_rule_id(F.col(name_col), rules)
    pat_target = F.lit(None).cast("string")
    for rule_id, regex, target in reversed(rules):
        pat_target = F.when(F.col(name_col).rlike(_ci(regex)), F.lit(target)).otherwise(pat_target)
    out = joined.withColumn("_pat_id", pat_id).withColumn("_pat_target", pat_target)
    out = out.withColumn("rule_id", F.coalesce(F.col("_exact_id"), F.col("_pat_id")).cast("int")).withColumn(
        "match_target",
        F.when(F.col("_exact_id").isNotNull(), F.col("_exact_target"))
        .when(F.col("_pat_id").isNotNull(), F.col("_pat_target"))
        .otherwise(F.col(name_col)),
    )
    return out.drop("_alias_name", "_exact_id", "_exact_target", "_pat_id", "_pat_target")


def alias_hits(targets: DataFrame, name_counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per rule: names it decides and distinct records carrying them (zeros for idle rules)."""
    per_rule = (
        targets.where(F.col("rule_id").isNotNull())
        .join(name_counts, "source_name")
        .groupBy("rule_id")
        .agg(F.count(F.lit(1)).alias("n_names"), F.sum("n_records").alias("n_records"))
    )
    all_rules = aliases.select("rule_id").distinct()
    out = all_rules.join(per_rule, "rule_id", "left")
    return out.select(
        F.col("rule_id").cast("int").alias("rule_id"),
        F.coalesce(F.col("n_names"), F.lit(0)).cast("bigint").alias("n_names"),
        F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
    )


def dangling_aliases(aliases: DataFrame, registry_keys: DataFrame, stopwords) -> DataFrame:
    """Rules whose target has a NULL key or a key no registry company has."""
    t = aliases.select("rule_id", "target_name").withColumn("_tkey", normalize_name(F.col("target_name"), stopwords))
    keys = registry_keys.select(F.col("name_key").alias("_tkey")).where(F.col("_tkey").isNotNull()).distinct()
    missing = t.join(keys, "_tkey", "left_anti")
    return missing.select(F.col("rule_id").cast("int").alias("rule_id"), "target_name")
