"""Periodic runs against following every period from every word."""

import random

from namelink.llm.periodic_runs import collapse_runs, periodic_runs


def runs_one_by_one(words, shortest):
    periods = {}
    for period in range(len(words) // 2, 0, -1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(shortest, 2 * period):
                periods[start, length] = period  # smaller periods come later
            start = end + 1
    return sorted((start, period, length) for (start, length), period in periods.items())


def some_words(rng):
    words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 60))]
    return (words[: rng.randint(1, 60)] * 5)[: rng.randint(1, 150)] if rng.random() < 0.5 else words


def test_runs_of_several_texts_equal_those_of_each():
    rng = random.Random(3)
    for _ in range(300):
        texts, shortest = [some_words(rng) for _ in range(rng.randint(1, 6))], rng.choice([2, 4, 12])
        for words, (runs, collapsed) in zip(texts, collapse_runs([" ".join(w).encode() for w in texts], shortest)):
            expected = runs_one_by_one(words, shortest)
            assert [(start, period, length) for start, length, period in runs.tolist()] == expected
            kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, p, n in expected)]
            assert collapsed.decode() == " ".join(kept)


def test_every_row_is_searched(spark):
    rows = [(None, None), (1, " \n"), (2, "é  b " * 6), (2, "é  b " * 6), (3, "x x " * 11), (4, "a b c " * 20_000 + "end")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, runs int")
    found = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    assert found == [(0, [], ""), (1, [], ""), (2, [(0, 12, 2)], "é b"), (2, [(0, 12, 2)], "é b"),
                     (3, [], " ".join(["x x"] * 11)), (4, [(0, 60_000, 3)], "a b c end")]
    assert periodic_runs(docs.limit(0)).count() == 0
