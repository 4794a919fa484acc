"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

One error leaves the first or the last half of a word intact, so only words that
share a half are compared.  Blocks of them are indexed by position and letter:
one bit for every word that has that letter there.  Reading all words of a block
letter by letter against those bitsets keeps two sets for each: the words that
agree so far, and those that do but for one error.  An inserted letter shifts the
positions by one.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.session import ship_package, write_stage

LETTERS = "[A-Za-zÀ-ÿ]"
BLOCK_WORDS = 2048
_HELD_WORDS = 200_000


def count_words(docs: DataFrame, letters: str = LETTERS, shortest: int = 7, least: int = 2) -> DataFrame:
    """``(word, n)`` of all words in the whole texts of ``docs``, with A-Z in lower case.

    Words are runs of ``letters``, a regular expression for one character.  Words of fewer than ``shortest`` characters or ``least`` occurrences are left
    out, and null texts have none.  Other columns are ignored.
    """

    def counts(batches):
        find, total = re.compile(f"{letters}{{{shortest},}}").findall, Counter()

        def flush():
            out = pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())],
                                             names=["word", "n"])
            total.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                # Bytes are put in lower case for A-Z alone.
                total.update(find((text.as_py() or "").encode("utf-8", "replace").lower().decode()))
                if len(total) >= _HELD_WORDS:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least)


def letter_codes(words: list[str], width: int) -> np.ndarray:
    """The words' characters as numbers, one row each, filled up with zeros."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


class PositionIndex:
    """Bitsets over some words: which of them have a letter at a position."""

    def __init__(self, words: list[str], width: int):
        self._codes = letter_codes(words, width)
        self.lengths = np.array([len(w) for w in words])
        self.columns = -(-len(words) // 64)

    def pack(self, flags: np.ndarray) -> np.ndarray:
        """Flags over the words, in the last axis, as bitsets."""
        bits = np.packbits(flags, axis=-1, bitorder="little")
        return np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, 8 * self.columns - bits.shape[-1])]).view(np.uint64)

    def having(self, letters: np.ndarray, position: int) -> np.ndarray:
        """A bitset for each of ``letters``: the words that have it at ``position``."""
        distinct, row = np.unique(letters, return_inverse=True)
        return self.pack(self._codes[:, position] == distinct[:, None])[row]


def one_error_pairs(queries: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all ``(query, word)`` with one replaced letter or one more letter in the word.

    The queries all have one length; the words have that length or one more.
    """
    size = len(queries[0])
    index, letters = PositionIndex(words, size + 1), letter_codes(queries, size)
    longer = index.pack(index.lengths > size)
    same = np.repeat(index.pack(np.ones(len(words), bool))[None], len(queries), axis=0)  # no error so far
    replaced, inserted = np.zeros_like(same), np.zeros_like(same)  # one error so far
    for i in range(size):
        here = index.having(letters[:, i], i)
        inserted |= same  # the word's letter at i is the additional one
        inserted &= index.having(letters[:, i], i + 1)
        replaced &= here
        replaced |= same & ~here
        same &= here
    found = (replaced & ~longer) | ((inserted | same) & longer)
    rows, cells = np.nonzero(found)
    bits = np.unpackbits(found[rows, cells].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    pair, bit = np.nonzero(bits)
    return rows[pair], cells[pair] * 64 + bit


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(a, b)``, each pair once, of the distinct words in ``words (word)`` that differ by one error.

    Every word is compared with blocks of at most about ``block_words`` words
    that share its first or last half, however many share it.  Words of one
    character are left out, since they have no half to share.
    """
    ship_package(words.sparkSession)
    # A pair meets in the class of its shorter word's length; a word is also the longer one in the class below its own.
    size = F.length("word")
    classed = words.select("word", F.explode(F.array(size, size - 1)).alias("size")).where("size > 1")
    half = F.expr("size div 2")
    keyed = classed.select("word", "size", F.explode(F.array(
        F.xxhash64(F.lit("first"), "size", F.left("word", half)), F.xxhash64(F.lit("last"), "size", F.right("word", half))
    )).alias("half"))
    total = keyed.groupBy("size", "half").agg(F.count("*").alias("n"), F.count(F.when(size == F.col("size"), 1)).alias("short"))
    total = write_stage(total.where("n > 1 and short > 0"), "word-halves")
    # Halves with few words share a block with others of the same length.
    blocks = total.groupBy("size").agg(F.ceil(F.sum("n") / block_words).alias("blocks"))
    split = total.join(F.broadcast(blocks), "size").select("half", "blocks", F.ceil(F.col("n") / block_words).alias("parts"))
    keyed = keyed.join(split, "half")

    def block(part: str):
        return F.expr(
            f"if(parts = 1, pmod(half, blocks), pmod(xxhash64(half, {part}), blocks))").alias("block")

    indexed = keyed.select("size", block("pmod(xxhash64(word), parts)"), "word", F.lit(False).alias("query"))
    asked = keyed.where(size == F.col("size")).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "size", block("part"), "word", F.lit(True).alias("query"))

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("query")
        words = table.filter(pc.invert(asks)).column("word").unique().to_pylist()
        queries = table.filter(asks).column("word").unique().to_pylist()
        left, right = [], []
        for i in range(0, len(queries) if words else 0, block_words):
            part = queries[i : i + block_words]
            for query, word in zip(*one_error_pairs(part, words)):
                left.append(part[query])
                right.append(words[word])
        return pa.table({"a": pa.array(left, pa.string()), "b": pa.array(right, pa.string())})

    pairs = indexed.unionByName(asked).groupBy("size", "block").applyInArrow(compare, "a string, b string")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words (word, n)``, whose words are distinct.

    ``form`` is the most frequent near word, ties to the smallest, if it occurs
    at least ``ratio`` times as often, else null.  ``root`` is where forms lead
    in the end, the word itself if it has none.  An empty table gives an empty one.
    """
    words = write_stage(words.select("word", "n"), "words")
    pairs = write_stage(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = both.join(words.toDF("b", "near_n"), "b").groupBy("a").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("b").alias("form"))).alias("best"))
    formed = words.join(best.withColumnRenamed("a", "word"), "word", "left").withColumn("form_n", -F.col("best.less"))
    formed = write_stage(formed.withColumn("formed", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.expr("if(formed, best.form, null)").alias("form"), F.expr("if(formed, form_n, null)").alias("form_n")), "word-forms")

    # Each round doubles how far a word's root is followed; counts grow along the way, so there are few.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.toDF("root", "further")
        moved = write_stage(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
