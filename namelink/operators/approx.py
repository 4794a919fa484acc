"""Approximate summaries and candidate generation for the name feed.

* distinct names per day: one HyperLogLog sketch per day;
* score deciles: Greenwald-Khanna (``percentile_approx``);
* token-set similarity without first-character blocking: a join on each
  name's rarest tokens, verified by the exact Jaccard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.functions.text import split_tokens
from namelink.operators.carriers import utc_day
from namelink.operators.joins import join_expanded

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))

# Token count from which keys are no longer told apart by it when they are paired.
LARGE_KEY = 16


def approx_distinct_names_by_day(records: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Per UTC day of ``recorded_at``: the estimated number of distinct non-NULL carrier names.

    A HyperLogLog sketch per day with ``2 ** lg_buckets`` buckets: one scan, and
    only sketches are shuffled.  With 14 the standard error is below 1%, and
    small counts are exact.  Copies of a record change nothing.
    """
    # A sketch leaves out empty texts, so every name gets a character in front.
    name = F.concat(F.lit("="), "carrier_name")
    names = F.hll_sketch_estimate(F.hll_sketch_agg(name, lg_buckets)).cast("double")
    return records.groupBy(utc_day(F.col("recorded_at")).alias("day")).agg(
        F.coalesce(names, F.lit(0.0)).alias("approx_names"))


def top_carriers(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Names carrying at least ``min_share`` of all distinct records, with their record counts.

    Records are made distinct on ``record_id`` (a uniform shuffle), then
    counted per name with map-side combining, so a name holding a third of
    all rows costs no more than any other.  The counts are exact.
    """
    recs = records.select("record_id", "carrier_name").dropDuplicates(["record_id"])
    per_name = recs.where(F.col("carrier_name").isNotNull()).groupBy("carrier_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = recs.agg(F.count(F.lit(1))).scalar()
    return per_name.where(F.col("n") >= F.lit(min_share) * total).select(
        "carrier_name", F.col("n").cast("double").alias("est_records")
    )


def score_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(q, score)`` for the deciles of ``score``; rank error at most ``1/accuracy`` of the rows."""
    qs = F.array(*[F.lit(q) for q in DECILES])
    agg = scores.agg(F.percentile_approx("score", qs, accuracy).alias("v"))
    return agg.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("score"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.score").cast("double").alias("score")
    )


def exact_jaccard(a: F.Column, b: F.Column) -> F.Column:
    ta = F.array_distinct(split_tokens(a))
    tb = F.array_distinct(split_tokens(b))
    shared = F.size(F.array_intersect(ta, tb))
    return F.try_divide(shared.cast("double"), (F.size(ta) + F.size(tb) - shared).cast("double"))


def _rare_tokens(keys: DataFrame, side: str, other: str, counts: DataFrame, min_jaccard: float) -> DataFrame:
    """The rarest tokens of each key, so many that a similar enough key must have one of them among its own.

    That number depends on how many tokens the other key has, so there is a row
    for each size of the ``other`` side's keys that can be similar enough.  Sizes
    from ``LARGE_KEY`` on count as one.
    """
    name, key, others = f"{side}_name", f"{side}_key", f"{other}_size"
    tokens = keys.where(F.col(key).isNotNull()).select(name, key, F.explode(F.array_distinct(split_tokens(key))).alias("token"))
    ordered = tokens.join(counts, "token", "left").groupBy(name, key).agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))).alias("t"))
    # Slightly lower than needed, which keeps the bounds safe against rounding.
    least, size = min_jaccard - 1e-9, F.size("t")
    low, high = F.ceil(F.lit(least) * size).cast("int"), F.floor(size / F.lit(least)).cast("int")
    sized = ordered.withColumn(others, F.explode(F.sequence(F.least(low, F.lit(LARGE_KEY)), F.least(high, F.lit(LARGE_KEY)))))
    shared = F.ceil(F.lit(least / (1 + least)) * (size + F.greatest(others, low)) - 1e-9).cast("int")
    rare = F.slice(F.col("t.token"), F.lit(1), size - F.greatest(shared, F.lit(1)) + 1)
    return sized.select(name, key, F.least(size, F.lit(LARGE_KEY)).alias(f"{side}_size"), others, rare.alias(f"{side}_rare")).withColumn(
        "token", F.explode(f"{side}_rare"))


def similar_keys(source: DataFrame, registry: DataFrame, min_jaccard: float) -> DataFrame:
    """All pairs whose keys' token sets have a Jaccard similarity of at least ``min_jaccard`` (above 0), with their keys.

    Names meet on their rarest tokens only, which loses no such pair; a pair
    that meets on several is kept where it meets on the smallest of them.
    """
    counts = registry.select(F.explode(F.array_distinct(split_tokens("registry_key"))).alias("token")).groupBy("token").agg(
        F.count("*").alias("n"))
    s = _rare_tokens(source, "source", "registry", counts, min_jaccard)
    r = _rare_tokens(registry, "registry", "source", counts, min_jaccard)
    met = join_expanded(s, r, ["token", "source_size", "registry_size"]).where(
        F.col("token") == F.array_min(F.array_intersect("source_rare", "registry_rare")))
    scored = met.withColumn("jaccard", exact_jaccard(F.col("source_key"), F.col("registry_key")))
    return scored.where(F.col("jaccard") >= F.lit(min_jaccard - 1e-9)).select(
        "source_name", "registry_name", "source_key", "registry_key", "jaccard")


def similar_token_sets(source: DataFrame, registry: DataFrame, min_jaccard: float = 0.5) -> DataFrame:
    """``(source_name, registry_name, jaccard)`` of all pairs with a Jaccard similarity of at least ``min_jaccard`` (above 0)."""
    pairs = similar_keys(source, registry, min_jaccard)
    return pairs.where(F.col("jaccard") >= F.lit(min_jaccard)).select("source_name", "registry_name", "jaccard")
