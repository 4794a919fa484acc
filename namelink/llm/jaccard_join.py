"""Exact Jaccard join of documents on word n-grams, with the n-gram order cut into fragments.

All n-grams get one global order, rare ones first.  Two sets that are alike
enough must share one of their first few n-grams, so those alone are shuffled to
find candidates.  A short bitmap of each set, one bit for the parity of the
n-grams that fall on it, tells at least how many n-grams two sets don't share,
which rules out most wrong candidates.  The rest are compared by their texts:
overlaps are counted for every fragment of the order by itself and summed per pair.

Equal sets are joined as one.  Groups don't need every link, whose number grows
with the square of a group of near copies: each text is first compared with the
most similar of the texts that lead its n-grams, then with the others of those,
and further pairs are compared only between groups that are still apart.  No
link that could join two groups is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.llm.texts import SpanHasher, fold_ascii_case, mix64, text_bytes, text_slices, word_table, words
from namelink.operators.components import connected_components
from namelink.session import ship_package, write_stage

CELL_BITS = 18
FRAGMENTS = 8
HUB_TEXTS = 2000
_TOP = np.uint64(64 - CELL_BITS)


class NgramSets:
    """Sets of hashed n-grams of whole texts, in the global order that ``ranks`` gives."""

    def __init__(self, size: int, ranks: np.ndarray | None = None):
        self._size, self._ranks = size, ranks
        self._hash, self._is_word = SpanHasher(fold_ascii_case()), word_table(b" \t\n\r\x0b\x0c")

    def __call__(self, texts: pa.Array):
        """A sorted array of distinct keys for each text; empty for null texts and those without words."""
        data, offsets = text_bytes(texts)
        for i, j in text_slices(offsets):
            part = data[offsets[i] : offsets[j]]
            starts, ends, first = words(part, offsets[i : j + 1] - offsets[i], self._is_word)
            hashes = self._hash(part, starts, ends)
            grams = self._join(hashes, self._size)
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                if b - a < self._size:  # too short: the whole sequence is one n-gram
                    found = self._join(hashes[a:b], b - a)[: int(b > a)]
                else:
                    found = grams[a : b - self._size + 1]
                if self._ranks is not None:
                    found = self._ranks[(found >> _TOP).astype(np.int64)] | (found & np.uint64((1 << int(_TOP)) - 1))
                yield np.unique(found)

    @staticmethod
    def _join(hashes: np.ndarray, size: int) -> np.ndarray:
        count = len(hashes) - size + 1
        if size < 1 or count < 1:
            return np.zeros(0, np.uint64)
        joined = np.full(count, size, np.uint64)
        for k in range(size):
            joined = mix64(joined + hashes[k : k + count])
        return joined


def _signed(keys: np.ndarray) -> np.ndarray:
    """Unsigned keys as signed ones in the same order."""
    return (keys ^ np.uint64(1 << 63)).view(np.int64)


def _parities(keys: np.ndarray) -> np.ndarray:
    """A bitmap, at least as long as the set, of which bits an odd number of keys falls on."""
    size = max(64, 1 << (len(keys) - 1).bit_length())
    return np.packbits(np.bincount((keys & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).view(np.int64)


def _least_difference(a: str, b: str) -> Column:
    """How many n-grams two sets don't share, at least: each of them changes one bit.

    The longer bitmap's halves are combined to fit a shorter one.  Sets of far
    different sizes get 0.
    """
    def differing(x: str, y: str) -> str:
        return f"aggregate(zip_with({x}, {y}, (p, q) -> bit_count(p ^ q)), 0, (total, bits) -> total + bits)"

    def halved(x: str) -> str:
        half = f"cast(size({x}) div 2 as int)"
        return f"zip_with(slice({x}, 1, {half}), slice({x}, {half} + 1, {half}), (p, q) -> p ^ q)"

    return F.expr(f"case when size({a}) = size({b}) then {differing(a, b)} when size({a}) = 2 * size({b}) then "
                  f"{differing(halved(a), b)} when size({b}) = 2 * size({a}) then {differing(a, halved(b))} else 0 end")


def _global_order(docs: DataFrame, size: int) -> tuple[np.ndarray, list[int]]:
    """The rank of each cell of n-gram hashes, rare ones first, and the ranks at which fragments start.

    N-grams are counted in 2**18 cells over all texts, so the table that tasks
    get has a fixed size.  Any order gives the same links; rare ones first gives
    few candidates.
    """

    def count(batches):
        sets, total = NgramSets(size), np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for keys in sets(batch.column(0)):
                np.add.at(total, (keys >> _TOP).astype(np.int64), 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    counts = np.zeros(1 << CELL_BITS, np.int64)
    for row in docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[row["cell"]] = row["n"]
    order = np.argsort(counts, kind="stable")
    ranks = np.empty(1 << CELL_BITS, np.uint64)
    ranks[order] = np.arange(1 << CELL_BITS, dtype=np.uint64) << _TOP
    shares = np.cumsum(counts[order])
    return ranks, np.searchsorted(shares, shares[-1] * np.arange(1, FRAGMENTS) / FRAGMENTS).tolist()


def _compare_texts(docs: DataFrame, pairs: DataFrame, size: int, percent: int, ranks: np.ndarray, bounds: list[int]) -> DataFrame:
    """The pairs ``(a, b)`` whose texts reach the threshold, by the sum of their fragments' overlaps."""
    # Each b meets its partners in one task, or in several if it has many, with a copy of its text in each.
    hubs = write_stage(pairs.groupBy("b").agg(F.ceil(F.count("*") / HUB_TEXTS).alias("parts")), "hubs")
    visits = hubs.select(F.col("b").alias("id"), F.col("b").alias("hub"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                         F.lit(0).alias("turn")).unionByName(pairs.join(hubs, "b").select(
        F.col("a").alias("id"), F.col("b").alias("hub"), F.expr("pmod(xxhash64(a), parts)").alias("part"), F.lit(1).alias("turn")))
    # Texts take less room than their n-grams, so those are cut anew.
    texts = docs.join(write_stage(visits, "visits"), F.col("doc_id") == F.col("id")).select("hub", "part", "turn", "id", "text")

    def overlaps(batches):
        sets, starts = NgramSets(size, ranks), np.array([0, *bounds], np.uint64) << _TOP
        place, centres = None, []
        for batch in batches:
            rows = []
            for hub, part, turn, doc, keys in zip(*(c.to_pylist() for c in batch.columns[:4]), sets(batch.column(4))):
                if place != (hub, part):
                    place, centres = (hub, part), []
                if not turn:
                    centres.append(keys)
                    continue
                for centre in centres if len(keys) else ():
                    at = np.minimum(np.searchsorted(centre, keys), len(centre) - 1)
                    shared = keys[centre[at] == keys]
                    cuts = np.diff([*np.searchsorted(shared, starts), len(shared)])
                    texts = int((mix64(keys).sum() ^ mix64(centre).sum()).view(np.int64))
                    rows += [(doc, hub, texts, len(keys) + len(centre), f, n) for f, n in enumerate(cuts.tolist()) if n]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "texts", "total", "fragment", "common"])

    pair = ["a", "b", "texts", "total"]
    counted = texts.repartition("hub", "part").sortWithinPartitions("hub", "part", "turn").mapInArrow(
        overlaps, ", ".join(f"{c} long" for c in [*pair, "fragment", "common"]))
    # Repeated rows repeat their fragments, which count once.
    counted = counted.groupBy(*pair, "fragment").agg(F.max("common").alias("common")).groupBy(*pair).agg(F.sum("common").alias("common"))
    return counted.where(f"common * {100 + percent} >= {percent} * total").select("a", "b").distinct()


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text)``.

    Two texts are linked if their sets of ``size``-word n-grams (A-Z in lower
    case, words split at ASCII white space) have a Jaccard similarity of
    ``percent`` / 100 or more.  ``component_id`` is the smallest id that links
    lead to, the row's own included.  Texts with fewer words are one n-gram; null
    texts and those without words are linked with nothing.  Rows that repeat an
    id belong to one group, to which the links of any of them lead; a row without
    an id takes part under the smallest id of an equal text, and gets null if
    there is none.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ranks, bounds = _global_order(docs, size)

    def prefixes(batches):
        sets = NgramSets(size, ranks)
        kinds = (pa.int64(),) * 3 + (pa.list_(pa.int64()),) * 2
        for batch in batches:
            out = []
            for keys in sets(batch.column(1)):
                n, mixed = len(keys), mix64(keys)
                signature = [int(x.view(np.int64)) for x in (mixed.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix64(mixed)))] if n else [0, 0]
                out.append((n, *signature, _signed(keys[: n - -(-percent * n // 100) + 1]), _parities(mixed)) if n else (0, 0, 0, [], []))
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, kinds)]],
                                             names=["doc_id", "n", "sum", "xor", "prefix", "bits"])

    sets = write_stage(docs.mapInArrow(
        prefixes, "doc_id long, n long, sum long, xor long, prefix array<long>, bits array<long>"), "ngram-sets")
    same = ["n", "sum", "xor"]
    classes = write_stage(sets.where("n > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.first("prefix").alias("prefix"), F.first("bits").alias("bits")), "text-classes")

    # Every n-gram is led by the text in which it stands first.  The leaders are written before they are joined, so that
    # Spark can split an n-gram with many texts.
    entries = classes.select("id", "n", F.posexplode("prefix").alias("place", "gram"))
    leaders = write_stage(entries.groupBy("gram").agg(
        F.min(F.struct("place", "n", "id")).alias("lead"), F.min("id").alias("low"), F.max("id").alias("high")
    ).where("low < high").select("gram", "lead"), "leading-texts")
    shared = write_stage(entries.join(leaders, "gram"), "shared-ngrams")

    # What is left of both sets from a shared n-gram on must suffice for the threshold; so must their sizes.
    possible = (f"least(a_n - a_place, b_n - b_place) * {100 + percent} >= {percent} * (a_n + b_n)"
                f" and 100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n)")

    def side(name: str, rows: DataFrame) -> DataFrame:
        return rows.withColumnsRenamed({c: f"{name}_{c}" for c in rows.columns if c != "gram"})

    def close(pairs: DataFrame) -> DataFrame:
        """The distinct pairs whose bitmaps allow a link, with the least number of n-grams they don't share."""
        bitmaps = classes.select("id", "n", "bits")
        both = pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct().join(
            bitmaps.toDF("a", "a_n", "a_bits"), "a").join(bitmaps.toDF("b", "b_n", "b_bits"), "b")
        return both.withColumn("gap", _least_difference("a_bits", "b_bits")).where(
            f"gap * {100 + percent} <= {100 - percent} * (a_n + b_n)").groupBy("a", "b").agg(F.min("gap").alias("gap"))

    def compare(pairs: DataFrame, name: str) -> DataFrame:
        return pairs if pairs.isEmpty() else write_stage(_compare_texts(docs, pairs, size, percent, ranks, bounds), name)

    led = side("a", shared.select("gram", "id", "n", "place")).join(
        side("b", leaders.select("gram", "lead.*")), "gram").where(f"a_id <> b_id and {possible}")
    led = write_stage(close(led), "led-pairs")
    nearest = write_stage(led.groupBy("a").agg(F.min(F.struct("gap", "b"))["b"].alias("b")), "nearest-pairs")
    links = compare(nearest, "nearest-links")

    # Texts that lead to one text within two links are in one group already.
    onward = links.join(links.toDF("b", "next"), "b", "left").select("a", F.least("b", F.coalesce("next", "b")).alias("root"))
    more = led.join(nearest, ["a", "b"], "left_anti")
    for x in ("a", "b"):
        more = more.join(onward.toDF(x, f"{x}_root"), x, "left").withColumn(f"{x}_root", F.coalesce(f"{x}_root", x))
    more = more.where("a_root <> b_root").select("a", "b")
    links = links.unionByName(compare(write_stage(more, "more-led-pairs"), "more-links"))

    # Only n-grams with a text outside their leader's group can hold another link between groups.
    groups = write_stage(connected_components(links), "groups")
    members = shared.select("gram", "id", "n", "place", F.col("lead.id").alias("lead"))
    for x in ("id", "lead"):
        members = members.join(groups.toDF(x, f"{x}_group"), x, "left").withColumn(f"{x}_group", F.coalesce(f"{x}_group", x))
    members = write_stage(members, "group-ngrams")
    split = write_stage(members.where("id_group <> lead_group").select("gram").distinct(), "split-ngrams")
    component = groups
    if not split.isEmpty():
        members = members.join(split, "gram", "left_semi").drop("lead", "lead_group")
        across = side("a", members).join(side("b", members), "gram").where(f"a_id < b_id and a_id_group <> b_id_group and {possible}")
        rest = close(across).select("a", "b").join(led, ["a", "b"], "left_anti").join(
            led.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_anti")
        others = compare(write_stage(rest, "other-pairs"), "other-links")
        if not others.isEmpty():
            component = connected_components(links.unionByName(others))
    found = classes.select(*same, "id").join(component, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return sets.select("doc_id", *same).join(found, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
