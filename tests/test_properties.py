"""Invariants of the jobs over the given tables."""

from pyspark.sql import functions as F

from namelink.operators.curation import merge_stopwords
from namelink.plans import tier_jobs
from namelink.plans.context import MatchContext


def test_accepted_and_review_are_disjoint(spark, medium):
    final = {r[0] for r in tier_jobs.final_matches(spark, medium).select("source_name").collect()}
    review = {r[0] for r in tier_jobs.tiered_review_queue(spark, medium).select("source_name").collect()}
    unmatched = {r[0] for r in tier_jobs.unmatched_names(spark, medium).select("source_name").collect()}
    assert final and review and unmatched
    assert not (final & review) and not (final & unmatched) and not (review & unmatched)


def test_merge_stopwords_is_idempotent(spark, medium):
    terms = spark.read.parquet(f"{medium}/stopword_terms.parquet")
    proposal = terms.where(F.col("batch") == 2)
    once = merge_stopwords(terms.where(F.col("batch") == 1), proposal)
    twice = merge_stopwords(once, proposal)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_best_match_does_not_depend_on_partitioning(spark, medium):
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(sorted(tuple(r) for r in MatchContext(spark, medium).best.collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
