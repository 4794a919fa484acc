"""Name keys, token scores and the SQL functions."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from namelink.functions import text as T

STOP = list(T.STANDARD_STOPWORDS)


def python_key(s, stopwords=STOP):
    """Plain-Python statement of the key, used as a brute-force check."""
    if s is None or s == "":
        return None
    x = s.upper().replace("&", " AND ")
    for ch in T.PUNCTUATION:
        x = x.replace(ch, " ")
    x = " ".join(x.split())
    if x.startswith("THE "):
        x = x[4:]
    toks = x.split(" ") if x else []
    while toks and toks[-1] in set(stopwords):
        toks.pop()
    out = " ".join(toks)
    return out or None


def keys_of(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    return [r[0] for r in df.select(T.normalize_name(F.col("name"), STOP)).collect()]


GOLDEN = [
    ("The Acorn Insurance Company, Inc.", "ACORN"),
    ("Acorn Fire & Marine Insurance Co.", "ACORN FIRE AND"),
    ("Acorn P&C", "ACORN P AND C"),
    ("Acorn L.L.C.", "ACORN L L C"),
    ("Acorn-Beacon Group", "ACORN BEACON"),
    ("Acorn Zinc", "ACORN ZINC"),
    ("Mutual of Acorn", "MUTUAL OF ACORN"),
    ("The The Acorn", "THE ACORN"),
    ("Acorn Insurance Company (Agency)", "ACORN INSURANCE COMPANY AGENCY"),
    ("Insurance Company", None),
    ("The", None),
    ("", None),
    (None, None),
    (" Acorn\tMutual  Insurance Co. ", "ACORN"),
    ("Höme; #1 % _x", "HÖME; #1 % _X"),
]


def test_golden_keys(spark):
    assert keys_of(spark, [g[0] for g in GOLDEN]) == [g[1] for g in GOLDEN]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab Tthe&.,-()INCOco\t é")), max_size=24), min_size=1,
                max_size=20))
def test_key_matches_plain_python(spark, names):
    assert keys_of(spark, names) == [python_key(n) for n in names]


def test_stopwords_are_literal(spark):
    # A term with regex characters must match only itself.
    df = spark.createDataFrame([("ACORN P&C",), ("ACORN PXC",), ("ACORN L.L.C",)], "name string")
    got = [r[0] for r in df.select(T.normalize_name(F.col("name"), ["P&C", "L.L.C", "PXC"])).collect()]
    assert got == ["ACORN P AND C", "ACORN", "ACORN L L C"]


SCORES = [
    ("ACORN MOTOR VALLEY NORTH", "ACORN VALLEY MOTOR NORTH", 1.0, 12, 0.85),
    ("ACORN OF VALLEY MOTOR", "ACORN VALLEY MOTOR", 0.75, 3, 0.778846),
    ("ACORN VALLEYX MOTOR NORTH", "ACORN VALLEY MOTOR NORTH", 0.6, 1, 0.707755),
    ("ACORN OF VALLEY", "ACORN VALLEY", 2 / 3, 3, 0.7),
]


@pytest.mark.parametrize("a,b,jac,dist,score", SCORES)
def test_golden_scores(spark, a, b, jac, dist, score):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    feats = T.pair_features(F.col("a"), F.col("b"))
    r = df.select(feats["jaccard"], feats["distance"], feats["score"]).first()
    assert r[0] == pytest.approx(jac)
    assert r[1] == dist
    assert r[2] == pytest.approx(score, abs=1e-6)


def test_unrounded_threshold(spark):
    df = spark.createDataFrame([("ACORN OF VALLEY MOTOR", "ACORN VALLEY MOTOR")], "a string, b string")
    s = df.select(T.pair_features(F.col("a"), F.col("b"))["score"]).first()[0]
    assert s < T.ACCEPT_THRESHOLD


def test_edit_distance_counts_characters(spark):
    df = spark.createDataFrame([("HÖME", "HOME")], "a string, b string")
    assert df.select(F.levenshtein("a", "b")).first()[0] == 1


def test_sql_functions(spark):
    T.register_sql_functions(spark, STOP)
    r = spark.sql(
        "SELECT normalize_ins_name('The Acorn Insurance Company, Inc.'), name_edit_distance('kitten', 'sitting')"
    ).first()
    assert tuple(r) == ("ACORN", 3)
    toks = spark.sql(
        "SELECT t.pos, t.token FROM (SELECT 'A B A' AS k) s, LATERAL name_tokens(s.k) t ORDER BY t.pos"
    ).collect()
    assert [tuple(x) for x in toks] == [(1, "A"), (2, "B"), (3, "A")]


def test_sql_key_equals_column_key(spark):
    names = [g[0] for g in GOLDEN if g[0] is not None]
    T.register_sql_functions(spark, STOP)
    df = spark.createDataFrame([(n,) for n in names], "name string")
    df.createOrReplaceTempView("key_names")
    sql_keys = [r[0] for r in spark.sql("SELECT normalize_ins_name(name) FROM key_names").collect()]
    assert sql_keys == keys_of(spark, names)


def test_pattern_has_no_unescaped_terms():
    pat = T.trailing_stopword_pattern(["P&C", "L.L.C"])
    assert re.search(r"L\\\.L\\\.C", pat)
