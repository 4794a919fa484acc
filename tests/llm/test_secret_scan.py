"""Secrets against plain regular expressions; all keys and tokens here are made up for the tests."""

import hashlib
import random

import pyarrow as pa
import pytest

from namelink.llm.jobs import document_secrets
from namelink.llm.secret_scan import COMMON_RULES, FORMAT_RULES, Rule, SecretFinder, find_secrets, trigram_query

RULES = (*COMMON_RULES, *FORMAT_RULES)


def plain_search(text, rules):
    return sorted((m.start(), n, m.end()) for n, rule in enumerate(rules) for m in rule.compile().finditer(text or "")
                  if not rule.shortest or len(m[m.re.groups]) >= rule.shortest)


def some_text(rng):
    parts = ["PassWord", "passwd", "secret", "token", "api_key", "APIKEY", "AKIA", "ghp_", "eyJabcdefgh", ".eyJabcdefgh", ".abcdefgh", "xoxb-", "://", ":", "=", '"', " ",
             "@", "é", "ſecret", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "ab12" * 6, "ABCD1234" * 3, "x",
             "0f" * 15, "\n"]
    return "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))


def test_finds_what_plain_searches_find():
    rng = random.Random(5)
    texts = [None, "", "ab", *(some_text(rng) for _ in range(3000)), "x" * 100_000 + " token=abcdefgh"]
    found = SecretFinder(RULES)(pa.array(texts))
    assert found == [plain_search(t, RULES) for t in texts]
    assert {n for spans in found for _, n, _ in spans} == set(range(len(RULES)))


@pytest.mark.parametrize("pattern, query", [
    ("AbcD", [{"abc bcd"}]),
    ("ab", []),
    ("abc|xyz1", [{"abc", "xyz yz1"}]),
    ("abc|[0-9]+", []),
    ("(?:abc)+[0-9]*xyz", [{"abc"}, {"xyz"}]),
    ("abx?cd", [{"abc bcd", "abx bxc xcd"}]),
    ("[0-9a-f]{24,}", []),
    ("(?:abcd)?.*", []),
])
def test_queries_hold_the_mandatory_trigrams(pattern, query):
    found = [{" ".join(sorted(g.decode() for g in choice)) for choice in clause} for clause in trigram_query(Rule("x", pattern))]
    assert found == query


def test_every_row_is_searched(spark):
    rows = [(None, None), (1, ""), (2, 'é token = "abcdef"'), (2, 'é token = "abcdef"'), (3, "token=abc"), (None, "AKIA" + "Z" * 16)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    found = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in find_secrets(docs).collect())
    assert found == [(0, []), (0, [("access", 0, 20)]), (1, []), (2, [("assign", 2, 17)]), (2, [("assign", 2, 17)]), (3, [])]
    assert find_secrets(docs.limit(0)).count() == 0


def test_job_counts_and_digests_the_common_kinds(spark, medium):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    found = document_secrets(spark, medium).collect()
    assert len(found) == len(texts) and any(r.n_assign for r in found)
    for r in found:
        spans = plain_search(texts[r.doc_id], COMMON_RULES)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(n == k for _, n, _ in spans) for k in range(3)]
        digest = ",".join(f"{COMMON_RULES[n].kind}:{a}:{b}" for a, n, b in spans)
        assert r.base_sha256 == hashlib.sha256(digest.encode()).hexdigest()
