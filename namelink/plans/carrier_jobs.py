"""Jobs over the carrier record feed: copies, distinct names, keys and aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.functions.text import register_sql_functions
from namelink.operators import aliases as AL
from namelink.operators import carriers as CR
from namelink.plans import duck_sql
from namelink.plans.context import MatchContext
from namelink.session import output_root
from namelink.sources.sinks import publish


def dedupe_carrier_records(spark: SparkSession, folder: str) -> DataFrame:
    """The record feed without re-delivered copies, written as a table and read back."""
    ctx = MatchContext(spark, folder)
    path = f"{output_root(spark)}/carrier_records_dedup"
    return publish(CR.dedupe_records(ctx.records), path)


def source_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct carrier names with record counts and first/last recorded times."""
    ctx = MatchContext(spark, folder)
    return CR.source_names(ctx.records)


def normalize_name(spark: SparkSession, folder: str) -> DataFrame:
    """The matching key of every distinct carrier name."""
    ctx = MatchContext(spark, folder)
    return ctx.source_keyed.select("source_name", F.col("source_key").alias("name_key"))


def split_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct carrier key split into ordered tokens."""
    ctx = MatchContext(spark, folder)
    keys = ctx.source_keyed.select(F.col("source_key").alias("name_key")).where(F.col("name_key").isNotNull()).distinct()
    return CR.split_key_tokens(keys)


def carrier_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How raw name variants collapse onto keys, with records per key."""
    ctx = MatchContext(spark, folder)
    return CR.carrier_key_groups(ctx.records.select("carrier_name", "record_id"), ctx.stopwords)


def alias_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The name each carrier name is matched as after the alias rules."""
    ctx = MatchContext(spark, folder)
    return AL.alias_targets(ctx.names, ctx.aliases).select("source_name", "rule_id", "match_target")


def alias_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Names and records each alias rule rewrites."""
    ctx = MatchContext(spark, folder)
    targets = AL.alias_targets(ctx.names, ctx.aliases).select("source_name", "rule_id")
    return AL.alias_hits(targets, ctx.name_counts, ctx.aliases)


def sql_name_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the SQL name functions and applies them to the distinct carrier names.

    One row per token of each name's key, with the name, its key, the token and
    the edit distance from the key to that token.
    """
    ctx = MatchContext(spark, folder)
    register_sql_functions(spark, ctx.stopwords)
    ctx.names.createOrReplaceTempView("namelink_carrier_names")
    return spark.sql(
        """
        WITH k AS (
            SELECT source_name, normalize_ins_name(source_name) AS name_key
            FROM namelink_carrier_names
        )
        SELECT k.source_name,
               k.name_key,
               t.pos,
               t.token,
               name_edit_distance(k.name_key, t.token) AS distance_to_token
        FROM k, LATERAL name_tokens(k.name_key) t
        """
    )


# Reference SQL (DuckDB, input tables registered as views) stating what each job returns.
_D = duck_sql
DEDUPE_CARRIER_RECORDS_SQL = (
    "SELECT DISTINCT ON (record_id) record_id, carrier_name, policy_number, policy_state, source_system, "
    "recorded_at, loaded_at FROM carrier_records"
)
SOURCE_NAMES_SQL = """
SELECT carrier_name AS source_name, count(DISTINCT record_id)::BIGINT AS n_records,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM carrier_records WHERE carrier_name IS NOT NULL GROUP BY carrier_name
"""
NORMALIZE_NAME_SQL = f"SELECT source_name, source_key AS name_key FROM {_D.SOURCE_KEYS}"
SPLIT_TOKENS_SQL = f"""
WITH k AS (SELECT DISTINCT source_key AS name_key FROM {_D.SOURCE_KEYS} WHERE source_key IS NOT NULL),
p AS (SELECT name_key, unnest(generate_series(1, len(string_split(name_key, ' ')))) AS pos FROM k)
SELECT name_key, pos::INTEGER AS pos, string_split(name_key, ' ')[pos] AS token FROM p
"""
CARRIER_KEY_GROUPS_SQL = f"""
SELECT k.source_key AS name_key, count(DISTINCT r.carrier_name)::BIGINT AS n_names,
       count(DISTINCT r.record_id)::BIGINT AS n_records
FROM carrier_records r JOIN {_D.SOURCE_KEYS} k ON r.carrier_name = k.source_name
WHERE k.source_key IS NOT NULL GROUP BY k.source_key
"""
_ALIAS_TARGETS_CTE = """
names AS (SELECT DISTINCT carrier_name AS source_name FROM carrier_records WHERE carrier_name IS NOT NULL),
ex AS (
  SELECT n.source_name, min(a.rule_id) AS rule_id FROM names n
  JOIN carrier_aliases a ON NOT a.is_pattern AND a.source_name = n.source_name GROUP BY 1),
pat AS (
  SELECT n.source_name, min(a.rule_id) AS rule_id FROM names n
  JOIN carrier_aliases a ON a.is_pattern AND regexp_matches(n.source_name, '(?i)' || a.source_name) GROUP BY 1),
targets AS (
  SELECT n.source_name, coalesce(ex.rule_id, pat.rule_id)::INTEGER AS rule_id,
         coalesce(a.target_name, n.source_name) AS match_target
  FROM names n LEFT JOIN ex USING (source_name) LEFT JOIN pat USING (source_name)
  LEFT JOIN carrier_aliases a ON a.rule_id = coalesce(ex.rule_id, pat.rule_id))
"""
ALIAS_TARGETS_SQL = f"WITH {_ALIAS_TARGETS_CTE} SELECT source_name, rule_id, match_target FROM targets"
ALIAS_HITS_SQL = f"""
WITH {_ALIAS_TARGETS_CTE},
hits AS (
  SELECT t.rule_id, count(DISTINCT t.source_name) AS n_names, count(DISTINCT r.record_id) AS n_records
  FROM targets t JOIN carrier_records r ON r.carrier_name = t.source_name
  WHERE t.rule_id IS NOT NULL GROUP BY t.rule_id)
SELECT a.rule_id::INTEGER AS rule_id, coalesce(h.n_names, 0)::BIGINT AS n_names,
       coalesce(h.n_records, 0)::BIGINT AS n_records
FROM carrier_aliases a LEFT JOIN hits h ON a.rule_id = h.rule_id
"""
