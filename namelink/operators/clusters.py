"""Clusters of name-key variants: connected components of accepted fuzzy links.

Two keys are linked when they start with the same character, their lengths
differ by at most 10, they share a token and their blended score reaches
the acceptance threshold.  The score needs token Jaccard of at least
``(threshold - edit_weight) / jaccard_weight`` (0.686 for 0.78), so
candidate pairs come from prefix filtering: tokens are ordered by how many
keys hold them (rarest first), and two keys reaching that Jaccard must share
a token within the first ``|x| - ceil(t * |x|) + 1`` tokens of each.  This
is exact, and it avoids comparing every pair of a first-character block.

A cluster is a connected component of the links, named by its smallest key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.text import ACCEPT_THRESHOLD, EDIT_WEIGHT, JACCARD_WEIGHT, first_char, pair_features
from namelink.operators.components import connected_components
from namelink.session import write_stage


def min_jaccard_for(threshold: float, jaccard_weight: float = JACCARD_WEIGHT, edit_weight: float = EDIT_WEIGHT) -> float:
    """Least token Jaccard that can still reach ``threshold`` (the edit term is at most ``edit_weight``)."""
    return max(0.0, (threshold - edit_weight) / jaccard_weight)


def candidate_pairs(keys: DataFrame, min_jaccard: float, length_window: int = 10) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, with the same first character sharing a token in their rare-token prefixes.

    Their lengths and token counts are near enough for a link, which is checked
    before repeated pairs are dropped, since that moves all pairs.
    """
    toks = keys.select("name_key", F.explode(F.array_distinct(F.split("name_key", " "))).alias("token"))
    freq = toks.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    ranked = toks.join(freq, "token")
    w = Window.partitionBy("name_key").orderBy("df", "token")
    ranked = ranked.withColumn("_rank", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("name_key"))
    )
    # Slightly lower bound than needed keeps the filter safe against rounding.
    t = max(0.0, min_jaccard - 1e-9)
    prefix_len = F.col("_n") - F.ceil(F.lit(t) * F.col("_n")) + 1
    prefixes = ranked.where(F.col("_rank") <= prefix_len).select(
        "name_key", "token", first_char("name_key").alias("_first"), "_n"
    )
    # Linked keys also share their first character, so it joins the token in the key.
    a = prefixes.select(F.col("name_key").alias("a"), "token", "_first", F.col("_n").alias("_na"))
    b = prefixes.select(F.col("name_key").alias("b"), "token", "_first", F.col("_n").alias("_nb"))
    near = (F.abs(F.length("a") - F.length("b")) <= length_window) & (F.least("_na", "_nb") >= F.lit(t) * F.greatest("_na", "_nb"))
    return a.join(b, ["token", "_first"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def links(keys: DataFrame, threshold: float = ACCEPT_THRESHOLD, length_window: int = 10) -> DataFrame:
    """Accepted links ``(a, b)`` between distinct non-NULL keys."""
    least = min_jaccard_for(threshold)
    pairs = candidate_pairs(keys, least, length_window)
    feats = pair_features(F.col("a"), F.col("b"))
    ok = (
        (first_char("a") == first_char("b"))
        & (F.abs(F.length("a") - F.length("b")) <= length_window)
        & (feats["shared_tokens"] >= 1)
        & (feats["jaccard"] >= F.lit(least - 1e-9))  # spares most pairs the edit distance
        & (feats["score"] >= F.lit(threshold))
    )
    return pairs.where(ok).select("a", "b")


def name_variant_clusters(keys: DataFrame, threshold: float = ACCEPT_THRESHOLD) -> DataFrame:
    """``(name_key, cluster_key, cluster_size)`` for every distinct non-NULL key."""
    nodes = keys.where(F.col("name_key").isNotNull()).select("name_key").distinct()
    linked = connected_components(links(nodes, threshold)).withColumnRenamed("id", "name_key")
    comp = write_stage(nodes.join(linked, "name_key", "left").select(
        F.col("name_key").alias("node"), F.coalesce("component", "name_key").alias("label")
    ), "cluster-labels")
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "label").select(
        F.col("node").alias("name_key"), F.col("label").alias("cluster_key"),
        F.col("cluster_size").cast("bigint"),
    )

