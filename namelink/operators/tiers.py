"""Tiered matching: exact key, key prefix, blocked fuzzy score, best match, overrides.

Inputs are keyed name tables: source ``(source_name, source_key)`` and
registry ``(registry_name, registry_key)``, both distinct on the name.  Each
tier only takes source names that found no pair in an earlier tier.

Every join here is an equi-join, so the planner never falls back to a
nested loop or cartesian product:

* the prefix tier expands each key into hashes of its prefixes and joins them to
  whole keys of the other side (work grows with total key length plus output);
* the fuzzy tier's candidate blocks are ``(first character, length bucket)``
  where a bucket is ``floor(length / 11)`` and each registry key is copied to
  its own and both neighbouring buckets, so two keys whose lengths differ by
  at most 10 always meet;
* scoring only needs block pairs that share a token, so those are found by
  joining on ``(token, first character)`` instead of listing whole blocks.

There is one plan for every size: Spark broadcasts a side whose known size is
small, but never expanded keys, whose size it can't know, and splits partitions
that a hot key fills (adaptive skew joins).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.text import ACCEPT_THRESHOLD, blend_score, first_char, pair_features, split_tokens, token_jaccard
from namelink.operators.approx import similar_keys
from namelink.operators.clusters import min_jaccard_for
from namelink.operators.joins import join_expanded
from namelink.session import write_stage

PAIR_COLUMNS = ("source_name", "registry_name", "score", "method")
LENGTH_WINDOW = 10
PAIR_CAP = 100_000
HIGH_SCORE = 0.6


@dataclass(frozen=True)
class TierConfig:
    """Parameters of the tiered matcher."""

    length_window: int = LENGTH_WINDOW
    threshold: float = ACCEPT_THRESHOLD
    min_shared_tokens: int = 1


def match_normalized(source: DataFrame, registry: DataFrame) -> DataFrame:
    """Pairs with equal non-NULL keys; score 1.0, method ``EXACT_NORM``."""
    s = source.where(F.col("source_key").isNotNull())
    r = registry.where(F.col("registry_key").isNotNull())
    pairs = s.join(r, s.source_key == r.registry_key)
    return pairs.select(
        "source_name", "registry_name", "source_key", "registry_key",
        F.lit(1.0).alias("score"), F.lit("EXACT_NORM").alias("method"),
    )


def _prefix_keys(longer: DataFrame, long_key: str, shorter: DataFrame, short_key: str) -> DataFrame:
    """``(long_key, short_key)`` where the second key starts the first or equals it.

    A long key has many prefixes, so only hashes of them and of the key are
    moved, and what meets is compared as text.
    """
    keys = longer.select(long_key, F.xxhash64(long_key).alias("_id")).where(F.length(long_key) >= 1).distinct()
    prefixes = keys.select("_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.length(long_key)), lambda i: F.xxhash64(F.left(F.col(long_key), i)))).alias("_prefix"))
    whole = shorter.select(short_key, F.xxhash64(short_key).alias("_prefix")).distinct()
    met = join_expanded(prefixes, whole, "_prefix").select("_id", short_key)
    return join_expanded(met, keys, "_id").where(F.startswith(long_key, short_key)).select(long_key, short_key)


def match_prefix(source: DataFrame, registry: DataFrame) -> DataFrame:
    """Pairs where one key is a literal character prefix of the other; score 0.85, ``STARTS_WITH``.

    Registry keys that start a source key and source keys that start a registry
    key are found by equi-joins of the distinct keys, which then get their names.
    """
    s = source.where(F.col("source_key").isNotNull())
    r = registry.where(F.col("registry_key").isNotNull())
    keys = _prefix_keys(s, "source_key", r, "registry_key").unionByName(
        _prefix_keys(r, "registry_key", s, "source_key")).distinct()
    return keys.join(s, "source_key").join(r, "registry_key").select(
        "source_name", "registry_name", "source_key", "registry_key",
        F.lit(0.85).alias("score"), F.lit("STARTS_WITH").alias("method"))


def unmatched(source: DataFrame, *tiers: DataFrame) -> DataFrame:
    """Source rows whose name has no pair in any of ``tiers``."""
    out = source
    for t in tiers:
        out = join_expanded(out, t.select("source_name").distinct(), "source_name", "left_anti")
    return out


def block_candidates(source: DataFrame, registry: DataFrame, cfg: TierConfig = TierConfig()) -> DataFrame:
    """All pairs with the same first key character and key lengths within ``length_window``."""
    width = cfg.length_window + 1
    s = (
        source.where(F.col("source_key").isNotNull())
        .withColumn("_first", first_char("source_key"))
        .withColumn("_len", F.length("source_key"))
        .withColumn("_bucket", F.floor(F.col("_len") / width))
    )
    r = (
        registry.where(F.col("registry_key").isNotNull())
        .withColumn("_rfirst", first_char("registry_key"))
        .withColumn("_rlen", F.length("registry_key"))
        .withColumn(
            "_rbucket",
            F.explode(F.array(*[F.floor(F.col("_rlen") / width) + d for d in (-1, 0, 1)])),
        )
    )
    joined = join_expanded(
        s, r,
        (s._first == r._rfirst) & (s._bucket == r._rbucket)
        & (F.abs(s._len - r._rlen) <= cfg.length_window),
    )
    return joined.select("source_name", "registry_name", "source_key", "registry_key")


def _token_pairs(source: DataFrame, registry: DataFrame, cfg: TierConfig) -> DataFrame:
    """``token_candidates`` with all columns of both tables and the keys' distinct tokens, which are split once per name."""
    def tokens(df: DataFrame, key: str, prefix: str) -> DataFrame:
        split = df.where(F.col(key).isNotNull()).withColumns({
            f"{prefix}tokens": F.array_distinct(split_tokens(key)), f"{prefix}first": first_char(key), f"{prefix}len": F.length(key)})
        return split.withColumn(f"{prefix}tok", F.explode(f"{prefix}tokens"))

    s, r = tokens(source, "source_key", "_s"), tokens(registry, "registry_key", "_r")
    joined = join_expanded(
        s, r,
        (s._stok == r._rtok) & (s._sfirst == r._rfirst)
        & (F.abs(s._slen - r._rlen) <= cfg.length_window),
    )
    return joined.where(F.col("_stok") == F.array_intersect("_stokens", "_rtokens")[0])


def token_candidates(source: DataFrame, registry: DataFrame, cfg: TierConfig = TierConfig(), keep: tuple[str, ...] = ()) -> DataFrame:
    """The block pairs that share at least one token, found without listing the whole blocks.

    Each key is exploded into its distinct tokens; keys meet on ``(token, first
    character)`` and the length window is checked on the pair.  A pair sharing
    several tokens is kept only where it meets on the first of them.  The result equals
    ``block_candidates`` restricted to pairs sharing a token, which are the
    only pairs the fuzzy tier scores, while the work grows with the pairs that
    share a token rather than with the square of a first-character block.  Columns
    named by ``keep`` come along from either table.
    """
    return _token_pairs(source, registry, cfg).select("source_name", "registry_name", "source_key", "registry_key", *keep)


def without_candidates(source: DataFrame, registry: DataFrame, cfg: TierConfig = TierConfig()) -> DataFrame:
    """The source rows that ``token_candidates`` pairs with nothing, found without listing the pairs of the others."""
    held = registry.where(F.col("registry_key").isNotNull()).select(
        F.explode(split_tokens("registry_key")).alias("token"), first_char("registry_key").alias("first"),
        F.length("registry_key").alias("length")).distinct()
    near = F.sequence(F.col("length") - cfg.length_window, F.col("length") + cfg.length_window)
    blocks = held.select("token", "first", F.explode(near).alias("length")).distinct()
    tokens = source.where(F.col("source_key").isNotNull()).select(
        "source_name", F.explode(split_tokens("source_key")).alias("token"), first_char("source_key").alias("first"),
        F.length("source_key").alias("length"))
    return unmatched(source, join_expanded(tokens, blocks, ["token", "first", "length"]))


def score_candidates(candidates: DataFrame, cfg: TierConfig = TierConfig()) -> DataFrame:
    """Token counts, Jaccard, edit distance and blended score; pairs sharing too few tokens are dropped."""
    split = [F.col(c) for c in ("_stokens", "_rtokens") if c in candidates.columns]
    feats = pair_features(F.col("source_key"), F.col("registry_key"), *split)
    scored = candidates.withColumns(feats).where(F.col("shared_tokens") >= cfg.min_shared_tokens)
    return scored.select(
        "source_name", "registry_name", "source_key", "registry_key",
        "source_tokens", "registry_tokens", "shared_tokens", "jaccard", "distance", "score",
        F.lit("FUZZY").alias("method"),
    )


class TierResult:
    """Every intermediate table of one tiered run, planned when it is first asked for.

    The names that a tier leaves are written once, so later tiers don't plan it again.
    """

    def __init__(self, source: DataFrame, registry: DataFrame, cfg: TierConfig):
        self._source, self._registry, self._cfg = source, registry, cfg

    @cached_property
    def exact(self) -> DataFrame:
        return match_normalized(self._source, self._registry)

    @cached_property
    def _after_exact(self) -> DataFrame:
        return write_stage(unmatched(self._source, self.exact), "names-after-exact", "none")

    @cached_property
    def prefix(self) -> DataFrame:
        return match_prefix(self._after_exact, self._registry)

    @cached_property
    def after_prefix(self) -> DataFrame:
        """The names that neither the exact nor the prefix tier paired."""
        return write_stage(unmatched(self._after_exact, self.prefix), "names-after-prefix", "none")

    @cached_property
    def candidates(self) -> DataFrame:
        return block_candidates(self.after_prefix, self._registry, self._cfg)

    @cached_property
    def fuzzy(self) -> DataFrame:
        if self._cfg.min_shared_tokens < 1:
            return score_candidates(self.candidates, self._cfg)
        return score_candidates(_token_pairs(self.after_prefix, self._registry, self._cfg), self._cfg)

    def best(self) -> DataFrame:
        """The best pair of every name over all tiers.

        A maximum of numbers is kept in memory while the fuzzy pairs are scored,
        but one of pairs with their names would need all pairs sorted.  So the
        first pass finds each name's best score, and the second the companies that
        reach it; it compares only pairs whose tokens and lengths allow that score.
        """
        cols = list(PAIR_COLUMNS)
        sure = self.exact.select(*cols).unionByName(self.prefix.select(*cols))
        if self._cfg.min_shared_tokens < 1:
            return best_match(sure.unionByName(self.fuzzy.select(*cols)))
        highest = write_stage(self.fuzzy.groupBy("source_name").agg(F.max("score").alias("_highest")), "highest-scores", "none")
        names = join_expanded(self.after_prefix, highest, "source_name")
        pairs = _token_pairs(names, self._registry, self._cfg).where(
            blend_score(
                token_jaccard(F.size(F.array_intersect("_stokens", "_rtokens")), F.size("_stokens"), F.size("_rtokens")),
                F.abs(F.col("_slen") - F.col("_rlen")), F.col("_slen"), F.col("_rlen")) >= F.col("_highest") - 1e-9)
        feats = pair_features(F.col("source_key"), F.col("registry_key"), F.col("_stokens"), F.col("_rtokens"))
        reached = pairs.where((feats["score"] == F.col("_highest")) & (feats["shared_tokens"] >= self._cfg.min_shared_tokens))
        fuzzy = reached.select("source_name", "registry_name", F.col("_highest").alias("score"), F.lit("FUZZY").alias("method"))
        return best_match(sure.unionByName(fuzzy))

    def fuzzy_from(self, threshold: float) -> DataFrame:
        """The fuzzy pairs that score at least ``threshold``; those with too different tokens to reach it are never listed."""
        least = min_jaccard_for(threshold)
        if least <= 0:
            return self.fuzzy.where(F.col("score") >= F.lit(threshold))
        near = similar_keys(self.after_prefix, self._registry, least).where(
            (first_char("source_key") == first_char("registry_key"))
            & (F.abs(F.length("source_key") - F.length("registry_key")) <= self._cfg.length_window))
        return score_candidates(near, self._cfg).where(F.col("score") >= F.lit(threshold))

    def pairs_from(self, threshold: float) -> DataFrame:
        """The pairs of all tiers that score at least ``threshold``."""
        cols = list(PAIR_COLUMNS)
        sure = self.exact.select(*cols).unionByName(self.prefix.select(*cols)).where(F.col("score") >= F.lit(threshold))
        return sure.unionByName(self.fuzzy_from(threshold).select(*cols))

    def unpaired(self) -> DataFrame:
        """The names that no tier pairs with anything."""
        if self._cfg.min_shared_tokens != 1:
            return unmatched(self.after_prefix, self.fuzzy)
        return without_candidates(self.after_prefix, self._registry, self._cfg)

    def highest_fuzzy(self, k: int) -> DataFrame:
        """Fuzzy pairs among which are the ``k`` best; all of them unless ``k`` pairs score at least ``HIGH_SCORE``."""
        high = write_stage(self.fuzzy_from(HIGH_SCORE), "high-scores")
        return high if high.count() >= k else self.fuzzy

    def all_pairs(self) -> DataFrame:
        cols = list(PAIR_COLUMNS)
        return (
            self.exact.select(*cols)
            .unionByName(self.prefix.select(*cols))
            .unionByName(self.fuzzy.select(*cols))
        )


def run_tiers(source: DataFrame, registry: DataFrame, cfg: TierConfig = TierConfig()) -> TierResult:
    """Exact, then prefix for the rest, then blocked fuzzy scoring for what is left."""
    return TierResult(source, registry, cfg)


def best_match(pairs: DataFrame) -> DataFrame:
    """Per source name the highest score, ties to the smallest registry name (binary order).

    A grouped ``min`` over ``(-score, registry_name, method)`` combines
    map-side, so a name with many pairs never lands whole in one task.
    """
    best = pairs.groupBy("source_name").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("registry_name"), F.col("method"))).alias("b")
    )
    return best.select(
        "source_name",
        F.col("b.registry_name").alias("registry_name"),
        (-F.col("b.neg")).alias("score"),
        F.col("b.method").alias("method"),
    )


def accept_threshold(best: DataFrame, threshold: float = ACCEPT_THRESHOLD) -> DataFrame:
    return best.where(F.col("score") >= F.lit(threshold))


def top_scored_pairs(fuzzy: DataFrame, k: int = PAIR_CAP) -> DataFrame:
    """The ``k`` best scored pairs in a total order, with their 1-based rank.

    ``orderBy(...).limit(k)`` plans as a top-k per partition followed by a
    merge of ``k`` rows per partition, so the pair table is never sorted whole.
    """
    ordered = fuzzy.select("source_name", "registry_name", "score").orderBy(
        F.col("score").desc(), F.col("source_name").asc(), F.col("registry_name").asc()
    ).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("source_name").asc(), F.col("registry_name").asc())
    return ordered.withColumn("rank", F.row_number().over(w).cast("bigint"))


def limit_pairs(pairs: DataFrame, k: int = PAIR_CAP) -> DataFrame:
    """The first ``k`` pairs in ``(source_name, registry_name)`` order."""
    return pairs.orderBy("source_name", "registry_name").limit(k)


def match_overrides(source: DataFrame, overrides: DataFrame) -> DataFrame:
    """Source names whose key equals a locked override's key; score 1.0, ``OVERRIDE``.

    ``overrides`` are validated rows: ``source_key`` is unique, so each name
    gets at most one row.
    """
    locked = overrides.where(F.col("locked")).select(
        F.col("source_key").alias("_okey"), F.col("registry_name").alias("registry_name")
    )
    s = source.where(F.col("source_key").isNotNull()).select("source_name", "source_key")
    joined = s.join(locked, s.source_key == locked._okey)
    return joined.select(
        "source_name", "registry_name", F.lit(1.0).alias("score"), F.lit("OVERRIDE").alias("method")
    )


def final_matches(overridden: DataFrame, accepted: DataFrame) -> DataFrame:
    """All overrides, plus accepted automatic matches for names without an override."""
    cols = list(PAIR_COLUMNS)
    rest = accepted.select(*cols).join(overridden.select("source_name"), "source_name", "left_anti")
    return overridden.select(*cols).unionByName(rest)


def enrich_matches(final: DataFrame, registry_rows: DataFrame, registry_key_col: str = "name_key",
                   one_per_name: bool = False) -> DataFrame:
    """Join each final match to every registry row sharing the key of its registry name.

    ``final`` carries ``target_key`` (key of its ``registry_name``).  Rows
    without a registry row keep NULL contact fields.  With
    ``one_per_name`` the registry is first reduced to its earliest row
    ``(file_id, row_idx)`` per key, so every name gets exactly one row.
    """
    if one_per_name:
        payload = F.struct("file_id", "row_idx", "company", "address", "phone", "state")
        registry_rows = (
            registry_rows.where(F.col(registry_key_col).isNotNull())
            .groupBy(registry_key_col).agg(F.min(payload).alias("_r"))
            .select(registry_key_col, "_r.*")
        )
    r = (
        registry_rows.where(F.col(registry_key_col).isNotNull())
        .select(
            F.col(registry_key_col).alias("_rkey"),
            F.col("company").alias("_company"),
            F.col("address").alias("_address"),
            F.col("phone").alias("_phone"),
            F.col("state").alias("_state"),
        )
    )
    joined = final.join(r, final.target_key == r._rkey, "left")
    return joined.select(
        "source_name",
        F.col("_company").alias("registry_name"),
        F.col("_address").alias("address"),
        F.col("_phone").alias("phone"),
        F.col("_state").alias("state"),
        "score",
        "method",
    )


def review_queue(best: DataFrame, final: DataFrame) -> DataFrame:
    """Best matches whose name is not in the final set, by ascending source name."""
    return unmatched(best, final).orderBy("source_name")
