"""Both matchers on small hand-made tables, rewritten joins against brute force, and plan shape."""

import random

import pytest
from pyspark.sql import functions as F

from namelink.functions.text import STANDARD_STOPWORDS, normalize_name
from namelink.operators import registry as RG
from namelink.operators import tiers as T
from namelink.operators.curation import prepare_overrides
from namelink.operators.two_pass import publishable, two_pass_mapping
from namelink.plans import tier_jobs

STOP = list(STANDARD_STOPWORDS)
REG_SCHEMA = ("file_id long, row_idx long, company_type string, naic string, company string, address string, "
              "city string, state string, zip string, phone string, update_dt date")
COMPANIES = [
    (0, "Property & Casualty", "Acorn Insurance Company"),
    (1, "Property & Casualty", "Acorn Mutual Insurance Co."),
    (2, "Property & Casualty", "Beacon Valley Motor North Assurance Corp"),
    (3, "Foreign PROPERTY & CASUALTY", "Cedar Indemnity Company"),
    (4, "Life", "Delta Life Company"),
    (5, "Property & Casualty", "Harbor Insurance Company"),
]
SOURCES = [
    "Acorn Mutual Insurance Co.", "The ACORN, Inc.", "Beacon Val", "Beacon Motor Valley North",
    "Beacon Valleyx Motor North", "Acron Insurance", "Cedar Indemnity Company", "Delta Life Company",
    "Summit Auto (Harbor)", "Old Timber Insurance", "Harbor Group", "Insurance Company",
]


@pytest.fixture(scope="module")
def registry(spark):
    rows = [(1, i, t, None, c, f"addr {i}", "Quincy", "MA", "02169", None, None) for i, t, c in COMPANIES]
    return RG.clean_registry(spark.createDataFrame(rows, REG_SCHEMA))


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame([(s,) for s in SOURCES], "source_name string")


def test_two_pass(spark, registry, names):
    aliases = spark.createDataFrame(
        [(1, r"\(Harbor\)", "Harbor Insurance Company", True),
         (2, "Old Timber Insurance", "Harbor Insurance Company", False)],
        "rule_id int, source_name string, target_name string, is_pattern boolean",
    )
    out = two_pass_mapping(names, RG.filter_type_contains(registry), aliases, STOP, "2026-01-05")
    got = {r["source_name"]: (r["registry_name"], r["address"], r["pass"]) for r in out.collect()}
    assert got == {
        "Acorn Mutual Insurance Co.": ("Acorn Mutual Insurance Co.", "addr 1", 1),
        "The ACORN, Inc.": ("Acorn Insurance Company", "addr 0", 2),
        "Cedar Indemnity Company": ("Cedar Indemnity Company", "addr 3", 1),
        "Summit Auto (Harbor)": ("Summit Auto (Harbor)", "addr 5", 2),
        "Old Timber Insurance": ("Harbor Insurance Company", "addr 5", 2),
        "Harbor Group": ("Harbor Insurance Company", "addr 5", 2),
    }
    assert publishable(out).columns == ["source_name", "registry_name", "address", "city", "state", "zip", "phone",
                                        "update_dt"]


def _tiers(spark, registry, names):
    source = names.withColumn("source_key", normalize_name(F.col("source_name"), STOP))
    reg = RG.registry_names(RG.filter_type_equals(registry), STOP).select(
        F.col("company").alias("registry_name"), F.col("name_key").alias("registry_key"))
    return source, reg, T.run_tiers(source, reg)


def test_tiered(spark, registry, names):
    source, reg, tiers = _tiers(spark, registry, names)
    best = T.best_match(tiers.all_pairs())
    got = {r["source_name"]: (r["registry_name"], r["method"], round(r["score"], 6)) for r in best.collect()}
    assert got["Acorn Mutual Insurance Co."] == ("Acorn Insurance Company", "EXACT_NORM", 1.0)
    assert got["The ACORN, Inc."] == ("Acorn Insurance Company", "EXACT_NORM", 1.0)
    assert got["Beacon Val"] == ("Beacon Valley Motor North Assurance Corp", "STARTS_WITH", 0.85)
    assert got["Beacon Motor Valley North"][1:] == ("FUZZY", 0.856)
    assert got["Beacon Valleyx Motor North"][1:] == ("FUZZY", 0.708235)
    assert got["Harbor Group"] == ("Harbor Insurance Company", "EXACT_NORM", 1.0)
    for missing in ("Acron Insurance", "Cedar Indemnity Company", "Delta Life Company", "Insurance Company"):
        assert missing not in got

    overrides = spark.createDataFrame(
        [("Old Timber", "OLD TIMBER", None, "Harbor Insurance Company", None, True, None),
         ("Harbor", "HARBOR", None, "Acorn Insurance Company", None, False, None)],
        "source_name string, source_key string, registry_id string, registry_name string, note string, "
        "locked boolean, updated_at timestamp",
    )
    valid = prepare_overrides(overrides, "2026-01-05T00:00:00Z").valid
    over = T.match_overrides(source, valid)
    final = T.final_matches(over, T.accept_threshold(best))
    fin = {r["source_name"]: (r["registry_name"], r["method"]) for r in final.collect()}
    assert fin["Old Timber Insurance"] == ("Harbor Insurance Company", "OVERRIDE")
    assert fin["Harbor Group"] == ("Harbor Insurance Company", "EXACT_NORM")
    assert "Beacon Valleyx Motor North" not in fin
    review = [r["source_name"] for r in T.review_queue(best, final).collect()]
    assert review == sorted(review) and "Beacon Valleyx Motor North" in review

    enriched = T.enrich_matches(
        final.withColumn("target_key", normalize_name(F.col("registry_name"), STOP)),
        RG.filter_type_equals(registry).withColumn("name_key", normalize_name(F.col("company"), STOP)),
        "name_key")
    acorn = sorted(r["address"] for r in enriched.where(F.col("source_name") == "The ACORN, Inc.").collect())
    assert acorn == ["addr 0", "addr 1"]


def test_length_window(spark):
    source = spark.createDataFrame([("s", "ACORN X")], "source_name string, source_key string")
    reg = spark.createDataFrame([("a", "ACORN " + "Y" * 11), ("b", "ACORN " + "Y" * 12)],
                                "registry_name string, registry_key string")
    got = [r["registry_name"] for r in T.block_candidates(source, reg).collect()]
    assert got == ["a"]


def _random_keys(rng, n, alphabet="AB %_", max_len=7):
    return sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, max_len))).strip() or "A"
                   for _ in range(n)})


def test_prefix_join_equals_brute_force(spark):
    rng = random.Random(7)
    src, reg = _random_keys(rng, 60), _random_keys(rng, 40)
    s = spark.createDataFrame([(f"s{k}", k) for k in src], "source_name string, source_key string")
    r = spark.createDataFrame([(f"r{k}", k) for k in reg], "registry_name string, registry_key string")
    got = {(x[0], x[1]) for x in T.match_prefix(s, r).select("source_name", "registry_name").collect()}
    want = {(f"s{a}", f"r{b}") for a in src for b in reg if a.startswith(b) or b.startswith(a)}
    assert got == want


def test_blocking_equals_brute_force(spark):
    rng = random.Random(11)
    src = _random_keys(rng, 50, "AB C", 25)
    reg = _random_keys(rng, 50, "AB C", 25)
    s = spark.createDataFrame([(f"s{k}", k) for k in src], "source_name string, source_key string")
    r = spark.createDataFrame([(f"r{k}", k) for k in reg], "registry_name string, registry_key string")
    got = {(x[0], x[1]) for x in T.block_candidates(s, r).collect()}
    want = {(f"s{a}", f"r{b}") for a in src for b in reg if a[0] == b[0] and abs(len(a) - len(b)) <= 10}
    assert got == want


def test_best_match_tie_breaks_on_name(spark):
    pairs = spark.createDataFrame(
        [("x", "b", 0.9, "FUZZY"), ("x", "a", 0.9, "FUZZY"), ("x", "c", 0.5, "FUZZY")],
        "source_name string, registry_name string, score double, method string")
    assert T.best_match(pairs).first()["registry_name"] == "a"


def test_matching_plan_has_no_nested_loops_or_python(spark, registry, names):
    _, _, tiers = _tiers(spark, registry, names)
    plan = T.best_match(tiers.all_pairs())._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_enrich_one_per_name(spark, registry):
    final = spark.createDataFrame([("n", "Acorn Insurance Company", 1.0, "EXACT_NORM")],
                                  "source_name string, registry_name string, score double, method string")
    final = final.withColumn("target_key", normalize_name(F.col("registry_name"), STOP))
    reg = RG.filter_type_equals(registry).withColumn("name_key", normalize_name(F.col("company"), STOP))
    rows = T.enrich_matches(final, reg, "name_key", one_per_name=True).collect()
    assert [r["address"] for r in rows] == ["addr 0"]


def test_token_candidates_equal_sharing_block_pairs(spark):
    rng = random.Random(5)
    words = ["AB", "CD", "A", "B", "ABC", "CA"]
    make = lambda n: sorted({" ".join(rng.choice(words) for _ in range(rng.randint(1, 5))) for _ in range(n)})
    src, reg = make(60), make(60)
    s = spark.createDataFrame([(f"s{k}", k) for k in src], "source_name string, source_key string")
    r = spark.createDataFrame([(f"r{k}", k) for k in reg], "registry_name string, registry_key string")
    got = sorted((x[0], x[1]) for x in T.token_candidates(s, r).collect())
    want = sorted((f"s{a}", f"r{b}") for a in src for b in reg
                  if a[0] == b[0] and abs(len(a) - len(b)) <= 10 and set(a.split()) & set(b.split()))
    assert got == want


def test_pairs_from_a_threshold_equal_filtered_pairs(spark):
    rng = random.Random(5)
    words = ["ALDER", "ASH", "APPLE", "BIRCH", "HOME", "UNION", "VALLEY"]
    names = [" ".join(rng.sample(words, rng.randint(2, 5))) for _ in range(150)] + [" ".join(f"A{i}" for i in range(n)) for n in (15, 17, 20)]
    source = spark.createDataFrame([(f"s{i}", k) for i, k in enumerate(names[::2])] + [("none", None)], "source_name string, source_key string")
    registry = spark.createDataFrame([(f"r{i}", k) for i, k in enumerate(names[1::2])], "registry_name string, registry_key string")
    tiers = T.run_tiers(source, registry)
    for threshold in (0.2, 0.5, 0.78):
        got = sorted(map(tuple, tiers.pairs_from(threshold).collect()))
        assert got == sorted(map(tuple, tiers.all_pairs().where(F.col("score") >= threshold).collect())) and got
    assert sorted(tiers.unpaired().collect()) == sorted(T.unmatched(source, tiers.all_pairs()).collect())
    best = [tuple(r) for r in T.top_scored_pairs(tiers.highest_fuzzy(5), 5).collect()]
    assert best == [tuple(r) for r in T.top_scored_pairs(tiers.fuzzy, 5).collect()] and len(best) == 5


def test_best_equals_best_of_all_pairs(spark):
    rng = random.Random(7)
    words = ["ALDER", "ASH", "APPLE", "BIRCH", "HOME", "UNION", "VALLEY"]
    names = [" ".join(rng.sample(words, rng.randint(2, 5))) for _ in range(120)]
    source = spark.createDataFrame([(f"s{i}", k) for i, k in enumerate(names[::2])] + [("none", None)], "source_name string, source_key string")
    # Every company has a twin with the same key, so each best score is reached at least twice.
    registry = spark.createDataFrame([(f"{twin}{i}", k) for i, k in enumerate(names[1::2]) for twin in "zr"], "registry_name string, registry_key string")
    for cfg in (T.TierConfig(), T.TierConfig(min_shared_tokens=2), T.TierConfig(min_shared_tokens=0)):
        tiers = T.run_tiers(source, registry, cfg)
        got = sorted(map(tuple, tiers.best().collect()))
        assert got == sorted(map(tuple, T.best_match(tiers.all_pairs()).collect())) and {r[3] for r in got} >= {"EXACT_NORM", "FUZZY"}


def test_matched_names_are_not_broadcast(spark, names):
    plan = T.unmatched(names, names)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_capped_pairs_are_cut_before_they_are_collected(spark, small):
    plan = tier_jobs.limit_pairs(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrdered" not in plan and "Sort" not in plan


def test_final_matches_are_written_once(spark, small):
    plan = tier_jobs.final_matches(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and "Join" not in plan
