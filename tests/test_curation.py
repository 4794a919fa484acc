"""Stopword merging and override validation."""

import datetime as dt

from pyspark.sql import functions as F

from namelink.operators.curation import merge_stopwords, prepare_overrides

OV_SCHEMA = ("source_name string, source_key string, registry_id string, registry_name string, note string, "
             "locked boolean, updated_at timestamp")


def test_merge_compares_exactly(spark):
    cur = spark.createDataFrame([("INS", 1), ("CO", 1)], "term string, batch int")
    prop = spark.createDataFrame([("INS", 2), ("ins", 2), (" LTD ", 2), ("LTD", 2), ("LTD", 2), ("", 2), (None, 2)],
                                 "term string, batch int")
    got = sorted((r["term"], r["batch"]) for r in merge_stopwords(cur, prop).collect())
    assert got == [(" LTD ", 2), ("CO", 1), ("INS", 1), ("LTD", 2), ("ins", 2)]


def test_overrides_defaults_and_quarantine(spark):
    t0 = dt.datetime(2025, 1, 1)
    staged = spark.createDataFrame([
        ("A", "ACORN", None, "Acorn Co", None, None, None),
        ("B", "BEACON", None, "Beacon Co", None, False, t0),
        ("C", "CEDAR", None, "Cedar Co", None, True, t0),
        ("C2", "CEDAR", None, "Other", None, True, t0),
        ("D", None, None, "Delta", None, True, t0),
    ], OV_SCHEMA)
    prep = prepare_overrides(staged, "2026-01-05T00:00:00Z")
    valid = {r["source_key"]: (r["locked"], r["updated_at"]) for r in prep.valid.collect()}
    assert valid == {"ACORN": (True, dt.datetime(2026, 1, 5)), "BEACON": (False, t0)}
    bad = sorted((r["source_name"], r["reason"]) for r in prep.quarantine.collect())
    assert bad == [("C", "duplicate_key"), ("C2", "duplicate_key"), ("D", "null_key")]
    assert prep.valid.where(F.col("source_key") == "ACORN").count() == 1


def test_merged_stopwords_have_one_row_per_term(spark):
    current = spark.createDataFrame([("CO", 1), ("CO", 1), (None, 1)], "term string, batch int")
    proposal = spark.createDataFrame([("CO",), ("LTD",), ("LTD",), ("",)], "term string")
    from namelink.operators.curation import merge_stopwords

    assert sorted(tuple(r) for r in merge_stopwords(current, proposal).collect()) == [("CO", 1), ("LTD", 2)]
