"""Approximate summaries, similar pairs, clusters and the review classifier against exact answers."""

import bisect

import pytest


def _jac(a, b):
    x, y = set(a.split(" ")), set(b.split(" "))
    return len(x & y) / len(x | y)


def test_names_do_not_meet_on_one_common_word(spark):
    from namelink.operators import approx as AP
    source = spark.createDataFrame([(f"s{i}", f"S{i} HERITAGE") for i in range(5)], "source_name string, source_key string")
    counts = spark.createDataFrame([("HERITAGE", 5)], "token string, n long")
    rows = AP._rare_tokens(source, "source", "registry", counts, 0.5).where("registry_size = 2")
    assert sorted(r["token"] for r in rows.collect()) == [f"S{i}" for i in range(5)]


def test_similar_token_sets_of_long_keys(spark):
    from namelink.operators import approx as AP
    keys = [" ".join(f"W{i}" for i in range(a, b)) for a in (0, 1, 5) for b in (6, 9, 15, 16, 17, 24, 40)]
    source = spark.createDataFrame([(k, k) for k in keys], "source_name string, source_key string")
    registry = source.toDF("registry_name", "registry_key")
    for least in (0.5, 0.7, 1.0):
        got = sorted((r[0], r[1]) for r in AP.similar_token_sets(source, registry, least).collect())
        assert got == sorted((a, b) for a in keys for b in keys if _jac(a, b) >= least)


def test_cluster_candidates_are_near_enough_in_length(spark):
    from namelink.operators.clusters import candidate_pairs

    names = [f"{a} {b}" for a in ("ACORN", "BIRCH", "CEDAR") for b in ("HOME", "MOTOR", "MOTOR" * 5)]
    pairs = candidate_pairs(spark.createDataFrame([(n,) for n in names], "name_key string"), 0.3)
    assert sorted(map(tuple, pairs.collect())) == [(f"{a} HOME", f"{a} MOTOR") for a in ("ACORN", "BIRCH", "CEDAR")]
