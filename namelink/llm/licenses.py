"""Find license notices in documents by an exact set-similarity join with known templates.

Texts are cut into overlapping blocks of words.  A template is found in a block
that holds at least a given share of its distinct words, and all of those that
name the license.  Words are ordered from
rare to frequent over all documents: a block that reaches the threshold must
hold one of the few rarest words of the template (its prefix), enough words in
all, and enough of them from the shared one on.  Only blocks that pass these
filters are compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.session import ship_package, write_stage

CONTAINMENT = 0.85

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Short notices and the opening words of longer ones, each with its label.
TEMPLATES = (
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("this work is licensed under a creative commons attribution international license", "cc-by"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
)

# Words that tell a license from others with nearly the same notice: a template is not found without those it has.
NAMING_WORDS = frozenset("apache 2 cc by nc creative commons attribution gnu general mit mozilla".split())

# A-Z become lower case; ASCII characters other than letters and digits separate words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def fold_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text; null counts as empty."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """``(first word, label)`` of every place where a phrase's words stand in a row."""
    joined = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in phrases.items():
        wanted = b" " + phrase.encode() + b" "
        at, index, seen = joined.find(wanted), 0, 0
        while at >= 0:
            index, seen = index + joined.count(b" ", seen, at), at
            found.append((index, label))
            at = joined.find(wanted, at + 1)
    return found


def word_frequencies(docs: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """How often each word of a small vocabulary occurs in all texts."""
    wanted = {w.encode() for w in vocabulary}

    def counts(batches):
        for batch in batches:
            total = dict.fromkeys(wanted, 0)
            for text in batch.column(0):
                for word in fold_words(text.as_py()):
                    if word in total:
                        total[word] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.decode() for w in total]), pa.array(list(total.values()), pa.int64())], names=["word", "n"])

    summed = docs.select("text").mapInArrow(counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {w: 0 for w in vocabulary} | {r["word"]: r["n"] for r in summed.collect()}


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  containment: float = CONTAINMENT, naming: frozenset[str] = NAMING_WORDS) -> DataFrame:
    """License labels of every row of ``docs (doc_id, text)``; rows that repeat an id are scanned one by one.

    Returns ``doc_id, n_words``, ``places`` (array of first word and label of
    each phrase), ``notices`` (array of label, first word of the block and share
    of the template's words found) for whole texts.  A null or empty text has no
    words and no labels.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sets = [set(text.split()) for text, _ in templates]
    frequency = word_frequencies(docs, set().union(*sets))
    rank = {w: i for i, w in enumerate(sorted(frequency, key=lambda w: (frequency[w], w)))}
    ordered = [sorted(words, key=rank.get) for words in sets]
    need = [math.ceil(containment * len(words) - 1e-9) for words in ordered]
    prefix = [words[: len(words) - n + 1] for words, n in zip(ordered, need)]
    ranks = {w.encode(): r for w, r in rank.items()}
    rare = {w.encode() for words in prefix for w in words}
    step = max(len(text.split()) for text, _ in templates)

    def scan(batches):
        for batch in batches:
            out = {"doc_id": batch.column(0), "n_words": [], "places": [], "blocks": []}
            for text in batch.column(1):
                words = fold_words(text.as_py())
                out["n_words"].append(len(words))
                out["places"].append([{"word": i, "label": x} for i, x in phrase_places(words, phrases)])
                hits = {i // step for i, w in enumerate(words) if w in rare} if not rare.isdisjoint(words) else ()
                blocks = []
                for b in sorted({x for h in hits for x in (h - 1, h) if x >= 0}):
                    part = sorted({ranks[w] for w in words[b * step : (b + 2) * step] if w in ranks})
                    blocks.append({"first_word": b * step, "words": part})
                out["blocks"].append(blocks)
            yield pa.RecordBatch.from_arrays([
                out["doc_id"], pa.array(out["n_words"], pa.int64()),
                pa.array(out["places"], pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                pa.array(out["blocks"], pa.list_(pa.struct([("first_word", pa.int64()), ("words", pa.list_(pa.int32()))]))),
            ], names=list(out))

    scanned = write_stage(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            scan, "doc_id long, n_words long, places array<struct<word: long, label: string>>, "
                  "blocks array<struct<first_word: long, words: array<int>>>"
        ).withColumn("_row", F.monotonically_increasing_id()), "license-blocks")

    # The templates are a small fixed table, so it is broadcast.
    wanted = spark.createDataFrame(
        [(label, n, [rank[w] for w in words], [rank[w] for w in words if w in naming], rank[w], len(words) - i)
         for (_, label), words, n, first in zip(templates, ordered, need, prefix) for i, w in enumerate(first)],
        "label string, need int, template array<int>, naming array<int>, shared int, left int",
    )
    blocks = scanned.select("_row", F.explode("blocks").alias("b")).select(
        "_row", "b.first_word", "b.words", F.posexplode("b.words").alias("place", "shared")
    )
    # Length and positional filter: from the first shared word on, both sides must have enough words left.
    matched = (
        blocks.join(F.broadcast(wanted), "shared")
        .where("least(left, size(words) - place) >= need")
        .withColumn("common", F.size(F.array_intersect("template", "words")))
        .where("common >= need and size(array_except(naming, words)) = 0")
        .select("_row", "label", "first_word", (F.col("common") / F.size("template")).alias("share"))
    )
    notices = matched.groupBy("_row", "label").agg(F.max("share").alias("share"), F.min("first_word").alias("first_word"))
    notices = notices.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("label", "first_word", "share"))).alias("notices"))
    return scanned.select("_row", "doc_id", "n_words", "places").join(notices, "_row", "left").select(
        "doc_id", "n_words", "places", F.coalesce("notices", F.from_json(F.lit("[]"), notices.schema["notices"].dataType)).alias("notices")
    )
