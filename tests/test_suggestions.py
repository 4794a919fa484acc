"""Suggestions for curators, and curated rows in the published tables, against plain Python on made-up rows."""

import datetime as dt
import random
from collections import Counter

from namelink.functions.text import normalize_name
from namelink.operators import curation, mappings
from namelink.operators import suggestions as S
from namelink.operators.registry import consolidate_companies


def one_typing_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) + 1 == len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    other = [i for i, (x, y) in enumerate(zip(a, b)) if x != y] if len(a) == len(b) else []
    return len(other) == 1 or len(other) == 2 and other[1] == other[0] + 1 and a[other[0]] == b[other[1]] and a[other[1]] == b[other[0]]


def test_typing_errors_equal_comparing_all_keys(spark):
    rng = random.Random(2)
    keys = ["".join(rng.choice("AÖ B") for _ in range(rng.randint(1, 6))) for _ in range(400)] + [None]
    source, registry = ([(f"{side}{i}", k) for i, k in enumerate(part)] for side, part in (("s", keys[:200]), ("r", keys[200:])))
    found = S.typing_errors(spark.createDataFrame(source, "source_name string, source_key string"),
                            spark.createDataFrame(registry, "registry_name string, registry_key string"))
    expected = {(s, r, a, b) for s, a in source for r, b in registry if a and b and one_typing_error(a, b)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_word_changes_count_the_latest_decisions(spark):
    rows = [("Acorn Motor Agency", "Acorn Motor", True, 1), ("Oak Life Agency", "Oak Life", True, 1), ("Elm Agency", "Elm", False, 2),
            ("Elm Agency", "Elm", True, 1), ("Nat Oak", "National Oak", True, 1), ("Nat Elm Life", "National Elm Life", True, 1),
            ("Oak", "Oak", True, 3), (None, "Oak", True, 3), ("A A", "A", True, 1), ("B A A", "B A", True, 1)]
    decisions = spark.createDataFrame([(i, *r[:3], dt.datetime(2024, 1, r[3])) for i, r in enumerate(rows)],
                                      "decision_id long, source_name string, registry_name string, accepted boolean, decided_at timestamp")
    found = S.word_changes(decisions.unionByName(decisions), ["INC"])
    assert {tuple(r) for r in found.collect()} == {("AGENCY", "", 2, 1), ("NAT", "NATIONAL", 2, 0), ("A", "", 2, 0)}


def test_stopword_effects_equal_normalizing_again(spark):
    rng = random.Random(6)
    words = ["Oak", "Elm", "Inc", "Fire", "Agency", "Co", "1"]
    names = sorted({" ".join(rng.choice(words) for _ in range(rng.randint(1, 4))) for _ in range(250)})
    source, registry = names[::2], names[1::2]
    stopwords, terms = ["INC", "CO", None], [w.upper() for w in words]
    keys = {r[0]: tuple(r)[1:] for r in spark.createDataFrame([(n,) for n in names], "name string").select(
        "name", normalize_name("name", stopwords), *[normalize_name("name", [*stopwords, t]) for t in terms]).collect()}
    expected = set()
    for i, term in enumerate(terms, 1):
        old, new = {keys[r][0] for r in registry} - {None}, {keys[r][i] for r in registry} - {None}
        gained = sum(keys[s][0] not in old and keys[s][i] in new for s in source)
        later = Counter(n for _, n in {(keys[r][0], keys[r][i]) for r in registry} if n)
        if gained and term not in stopwords:
            expected.add((term, gained, sum(n for n in later.values() if n > 1)))
    found = S.stopword_effects(spark.createDataFrame([(s, keys[s][0]) for s in source], "source_name string, source_key string"),
                               spark.createDataFrame([(keys[r][0],) for r in registry], "registry_key string"), stopwords)
    assert len(expected) > 2 and {tuple(r) for r in found.collect()} == expected


def test_reviews_fill_overrides_once(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    decisions = spark.createDataFrame([
        (1, "Acorn Inc", "Acorn Motor", True, day[1]), (2, "ACORN", "Acorn Life", True, day[2]), (3, "Acorn", "Acorn Fire", True, day[3]),
        (4, "Acorn", "Acorn Fire", False, day[4]), (5, "Oak", "Oak Life", True, day[1]), (6, "Inc", "Oak", True, day[1]),
        (7, "Elm", "Elm Life", False, day[1])],
        "decision_id long, source_name string, registry_name string, accepted boolean, decided_at timestamp")
    staged = spark.createDataFrame([("Oak", "OAK", None, "Oak Mutual", None, False, None)],
                                   "source_name string, source_key string, registry_id string, registry_name string, note string, "
                                   "locked boolean, updated_at timestamp")
    time = "2026-01-05T00:00:00Z"
    existing = curation.prepare_overrides(staged, time).valid
    filled = curation.confirmed_overrides(decisions, existing, ["INC"], time)
    assert {(r.source_key, r.source_name, r.registry_name, r.locked) for r in filled.collect()} == {
        ("OAK", "Oak", "Oak Mutual", False), ("ACORN", "ACORN", "Acorn Life", True)}
    again = curation.confirmed_overrides(decisions, curation.prepare_overrides(filled, time).valid, ["INC"], time)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in filled.collect()}


def test_manual_rows_replace_automatic_ones_whole(spark):
    columns = "source_name string, registry_name string, address string, city string, state string, zip string, phone string"
    new, old = dt.datetime(2024, 5, 1), dt.datetime(2024, 4, 1)
    manual = spark.createDataFrame([
        ("A", "A Life", "1 Elm St", None, None, None, None, old), ("A", "B", None, None, None, None, None, new),
        ("A", None, "2 Elm St", None, None, None, None, new), ("unused", "C", None, None, None, None, None, old)], f"{columns}, add_dt timestamp")
    automatic = spark.createDataFrame([("A", "A Fire", "9 Oak St", "X", None, None, None), ("a", "A Fire", *[None] * 5)], columns)
    found = mappings.with_manual(manual, automatic, "2026-01-05")
    assert {(r.source_name, r.registry_name, r.address, r.city, r.origin) for r in found.collect()} == {
        ("A", None, "2 Elm St", None, "manual"), ("unused", "C", None, None, "manual"), ("a", "A Fire", None, None, "auto")}


def test_companies_merge_field_by_field(spark):
    new, old = dt.date(2024, 5, 1), dt.date(2024, 4, 1)
    rows = [(1, 1, "Acorn Inc", None, "1 Elm St", None, "MA", None, "x", old), (2, 5, "ACORN", "12345", None, "Salem", None, None, None, new),
            (2, 4, "Acorn", None, "2 Elm St", "Lynn", None, None, None, new), (3, 1, "Acorn", "99999", None, None, None, None, "y", None),
            (4, 1, "Inc", *[None] * 6, None)]
    registry = spark.createDataFrame([*rows, rows[1]], "file_id long, row_idx long, company string, naic string, address string, city string, "
                                                       "state string, zip string, phone string, update_dt date")
    assert [tuple(r) for r in consolidate_companies(registry, ["INC"]).collect()] == [
        ("ACORN", "Acorn", "12345", "2 Elm St", "Lynn", None, None, "x", new, 3)]
