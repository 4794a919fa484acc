"""Jobs of the tiered matcher: exact, prefix and fuzzy tiers, overrides, enrichment, review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.functions.text import normalize_name
from namelink.operators import tiers as T
from namelink.operators.curation import OVERRIDE_COLUMNS, confirmed_overrides
from namelink.operators.registry import registry_names
from namelink.plans import duck_sql
from namelink.plans.context import MatchContext
from namelink.session import output_root, write_stage
from namelink.sources.sinks import publish, write_table

_PAIR = list(T.PAIR_COLUMNS)


def match_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier and registry names with equal keys."""
    return MatchContext(spark, folder).tiers.exact.select(*_PAIR)


def match_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Still-unmatched names whose key starts with a registry key or the reverse."""
    return MatchContext(spark, folder).tiers.prefix.select(
        "source_name", "registry_name", "source_key", "registry_key", "score", "method"
    )


def limit_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tier capped at 100,000 pairs in name order.

    They are cut on the executors and written, so that collecting the result
    doesn't bring every task's first 100,000 pairs to the driver.
    """
    return write_stage(T.limit_pairs(match_prefix(spark, folder)), "first-pairs", "none")


def block_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-tier candidate pairs: same first key character, key lengths within ten."""
    return MatchContext(spark, folder).tiers.candidates


def score_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs sharing a token, scored by token Jaccard and edit distance."""
    return MatchContext(spark, folder).tiers.fuzzy


def all_tier_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Exact, prefix and fuzzy pairs together."""
    return MatchContext(spark, folder).tiers.all_pairs()


def best_match(spark: SparkSession, folder: str) -> DataFrame:
    """The single best automatic pair of every name."""
    return MatchContext(spark, folder).best


def top_scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 100,000 highest-scoring fuzzy pairs, ranked."""
    return T.top_scored_pairs(MatchContext(spark, folder).tiers.highest_fuzzy(T.PAIR_CAP))


def accept_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Best matches at or above the acceptance threshold."""
    return MatchContext(spark, folder).accepted


def prepare_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Validated overrides with defaults filled; violations are written to quarantine.

    Valid rows are written as the override table and read back.
    """
    ctx = MatchContext(spark, folder)
    root = output_root(spark)
    write_table(ctx.overrides.quarantine, f"{root}/override_quarantine")
    return publish(ctx.overrides.valid, f"{root}/overrides").select(*OVERRIDE_COLUMNS)


def overrides_from_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The override table filled from review decisions, so that names confirmed once stay matched."""
    ctx = MatchContext(spark, folder)
    filled = confirmed_overrides(ctx.table("review_decisions"), ctx.overrides.valid, ctx.stopwords, ctx.run_time)
    return publish(filled, f"{output_root(spark)}/overrides")


def match_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier names taken over by locked overrides."""
    return MatchContext(spark, folder).overridden


def final_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Overrides layered over accepted automatic matches."""
    return MatchContext(spark, folder).final


def _enriched(ctx: MatchContext) -> DataFrame:
    final = ctx.final.withColumn("target_key", normalize_name(F.col("registry_name"), ctx.stopwords))
    reg = ctx.registry_equals.withColumn("name_key", normalize_name(F.col("company"), ctx.stopwords))
    return T.enrich_matches(final, reg, "name_key")


def tiered_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Final tiered matches enriched with the registry company's address, phone and state.

    The review queue of the same run is written beside it, from the same best
    matches.
    """
    ctx = MatchContext(spark, folder)
    write_table(T.review_queue(ctx.best, ctx.final), f"{output_root(spark)}/tiered_review_queue")
    return _enriched(ctx)


def tiered_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Best automatic matches neither accepted nor overridden, sorted by name."""
    ctx = MatchContext(spark, folder)
    return T.review_queue(ctx.best, ctx.final)


def unmatched_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names that no tier and no override paired with anything."""
    ctx = MatchContext(spark, folder)
    rest = T.unmatched(ctx.tiers.unpaired(), ctx.overridden)
    return rest.join(ctx.name_counts, "source_name").select(
        "source_name", F.col("source_key").alias("name_key"), F.col("n_records").cast("bigint")
    )


def dangling_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Locked overrides whose target is missing from the tiered registry."""
    ctx = MatchContext(spark, folder)
    locked = ctx.overrides.valid.where(F.col("locked")).select("source_key", "registry_name")
    keys = registry_names(ctx.registry_equals, ctx.stopwords).select(F.col("name_key").alias("_tkey")).where(
        F.col("_tkey").isNotNull()
    ).distinct()
    tagged = locked.withColumn("_tkey", normalize_name(F.col("registry_name"), ctx.stopwords))
    known = tagged.join(keys.withColumn("_known", F.lit(True)), "_tkey", "left")
    return known.select(
        "source_key", "registry_name",
        F.when(F.col("registry_name").isNull(), F.lit("null_target"))
        .when(F.col("_known").isNull(), F.lit("unknown_target")).alias("reason"),
    ).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB, input tables registered as views) stating what each job returns.
_T = f"WITH RECURSIVE {duck_sql.TIERS_CTE}"
MATCH_NORMALIZED_SQL = f"{_T} SELECT source_name, registry_name, score, method FROM exact"
MATCH_PREFIX_SQL = f"{_T} SELECT * FROM prefix"
LIMIT_PAIRS_SQL = f"{_T} SELECT * FROM prefix ORDER BY source_name, registry_name LIMIT 100000"
BLOCK_CANDIDATES_SQL = f"{_T} SELECT * FROM cand"
SCORE_CANDIDATES_SQL = f"{_T} SELECT * FROM fuzzy"
ALL_TIER_PAIRS_SQL = f"{_T} SELECT * FROM pairs"
BEST_MATCH_SQL = f"{_T} SELECT * FROM best"
TOP_SCORED_PAIRS_SQL = f"""{_T}
SELECT source_name, registry_name, score,
       row_number() OVER (ORDER BY score DESC, source_name, registry_name)::BIGINT AS rank
FROM fuzzy QUALIFY rank <= 100000
"""
ACCEPT_THRESHOLD_SQL = f"{_T} SELECT * FROM best WHERE score >= 0.78"
PREPARE_OVERRIDES_SQL = f"{_T} SELECT * FROM ov"
MATCH_OVERRIDES_SQL = f"{_T} SELECT * FROM overridden"
FINAL_MATCHES_SQL = f"{_T} SELECT * FROM final"
TIERED_MAPPING_SQL = f"""{_T},
fk AS (SELECT * FROM {duck_sql.keyed('final', 'registry_name', 'tkey')}),
rk AS (SELECT * FROM {duck_sql.keyed(duck_sql.PC_EQUALS, 'company', 'rkey')} WHERE rkey IS NOT NULL)
SELECT f.source_name, rk.company AS registry_name, rk.address, rk.phone, rk.state, f.score, f.method
FROM fk f LEFT JOIN rk ON f.tkey = rk.rkey
"""
TIERED_REVIEW_QUEUE_SQL = (
    f"{_T} SELECT * FROM best WHERE source_name NOT IN (SELECT source_name FROM final) ORDER BY source_name"
)
UNMATCHED_NAMES_SQL = f"""{_T}
SELECT k.source_name, k.source_key AS name_key, count(DISTINCT c.record_id)::BIGINT AS n_records
FROM {duck_sql.SOURCE_KEYS} k JOIN carrier_records c ON c.carrier_name = k.source_name
WHERE k.source_name NOT IN (SELECT source_name FROM best)
  AND k.source_name NOT IN (SELECT source_name FROM overridden)
GROUP BY k.source_name, k.source_key
"""
DANGLING_OVERRIDES_SQL = f"""{_T},
lk AS (SELECT * FROM {duck_sql.keyed('(SELECT * FROM ov WHERE locked)', 'registry_name', 'tkey')})
SELECT source_key, registry_name,
       CASE WHEN registry_name IS NULL THEN 'null_target' ELSE 'unknown_target' END AS reason
FROM lk WHERE registry_name IS NULL OR tkey IS NULL OR tkey NOT IN (SELECT registry_key FROM r)
"""
