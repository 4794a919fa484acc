"""Spelling variants against comparing all words with each other."""

import random

from namelink.llm.spelling import count_words, near_words, one_error_pairs, spelling_forms


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def some_words(seed, n, letters="abé", least=2, most=9):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(least, most))) for _ in range(n)})


def test_bitsets_find_all_words_with_one_error():
    for seed in range(20):
        words = [w for w in some_words(seed, 300) if len(w) in (5, 6)]
        queries = [w for w in words if len(w) == 5]
        found = {(queries[a], words[b]) for a, b in zip(*one_error_pairs(queries, words))}
        assert found == {(a, b) for a in queries for b in words if one_error(a, b)}


def test_blocks_lose_no_pair(spark):
    words = some_words(1, 600) + ["x" * 5000, "x" * 4999 + "y", "x" * 5001, "a"]
    table = spark.createDataFrame([(w,) for w in words], "word string")
    expected = {(a, b) for a in words for b in words if a < b and one_error(a, b) and min(len(a), len(b)) > 1}
    for size in (7, 2048):  # many words share a half, so small blocks split them
        pairs = [tuple(r) for r in near_words(table, block_words=size).collect()]
        assert len(pairs) == len(set(pairs))
        assert set(pairs) == expected


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "Été letters LETTERS-letterÉ7"), (2, "x " * 9999 + "Letters")],
                                 "doc_id long, text string")
    assert {tuple(r) for r in count_words(docs).collect()} == {("letters", 3)}
    assert {tuple(r) for r in count_words(docs, shortest=3, least=1).collect()} == {("letters", 3), ("letterÉ", 1), ("Été", 1)}


def test_forms_lead_to_the_most_frequent_word(spark):
    counts = {"letters": 500, "lettters": 50, "letttters": 5, "lettets": 50, "other": 9, "othes": 1, "others": 9}
    found = {r.word: tuple(r)[1:] for r in spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found == {
        "letters": (None, "letters", 500, 2, None),
        "lettters": ("letters", "letters", 50, 2, 500),
        "letttters": ("lettters", "letters", 5, 1, 50),
        "lettets": ("letters", "letters", 50, 1, 500),
        "other": (None, "other", 9, 2, None),
        "othes": (None, "othes", 1, 2, None),
        "others": (None, "others", 9, 2, None),
    }
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0
