"""Document operators against plain Python on small tables made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from namelink.llm import decontamination, edited_neighbours, jaccard_join, jobs, licenses, line_dedup, packing, sharding
from namelink.llm import quality, token_files, toxicity
from namelink.llm.fingerprints import fingerprints, likeness
from namelink.llm.labelled import labelled_texts
from namelink.llm.token_ids import encoder, tokenizer_path
from namelink.session import work_dir

ODD = [(None, None), (1, ""), (2, " \n "), (3, "one"), (3, "one"), (4, "Two  words  here, don't."), (None, "x " * 3000)]
SCHEMA = "doc_id long, text string, ids string, rank int"  # extra columns with names the operators use


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame([(*r, None, 1) for r in ODD], SCHEMA)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)


def some_texts(seed, n, words="a bb ccc dd e fff g hh".split()):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 30)))) for i in range(n)]


def test_piecewise_encoding_equals_whole_texts():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path())
    texts = [t for _, t in ODD] + ["a   b\n\n c", " x ", "“q” 　 z 3.14's", "<|endoftext|> \t tab", "a <|endoftext|> b",
                                   "a  <|endoftext|><|endoftext|>b.", "x<|endoftext|>", "<<|endof", "text|>", "<|endoftext|>"]
    ids, lengths = encoder(tokenizer_path()).encode(pa.array(texts))
    parts = np.split(ids, np.cumsum(lengths)[:-1])
    assert [p.tolist() for p in parts] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_blocks_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1023, 1024, 5000):
        ids = rng.integers(0, 50_000, n).astype(np.uint32)
        ids[::97] = 2**32 - 1
        payload = token_files.pack_ids(ids)
        assert (token_files.unpack_ids(payload) == ids).all()
        assert (token_files.unpack_ids(payload, 900, 2100) == ids[900:2100]).all()


def test_token_files_keep_order_and_rows(spark, odd_rows, no_rows):
    for docs, rows in ((odd_rows, len(ODD)), (no_rows, 0)):
        path = work_dir(spark, "test-tokens")
        token_files.write_token_files(docs, path, tokenizer_path())
        found = sorted((r.start, len(r.ids) // 4) for r in token_files.read_token_files(spark, path).collect())
        assert len(found) == rows
        assert all(a + n == b for (a, n), (b, _) in zip(found, found[1:]))


def test_plan_equals_best_fit_decreasing_piece_by_piece():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.choice([1, 5, 16, 100])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 60))]
        rooms = []
        for size in sorted(lengths, reverse=True):
            fitting = [(r, i) for i, r in enumerate(rooms) if r >= size]
            if fitting:
                rooms[min(fitting)[1]] -= size
            else:
                rooms.append(capacity - size)
        filled = Counter()
        for size, _, n, first, each, _ in packing.plan_best_fit(Counter(lengths), capacity):
            for k in range(n):
                filled[first + k // each] += size
        assert sorted(capacity - x for x in filled.values()) == sorted(rooms)


def test_packed_pieces_fill_sequences_without_gaps(odd_rows, no_rows):
    rows = packing.pack_pieces(packing.cut_documents(odd_rows, tokenizer_path())).collect()
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
        assert sum(n for _, n in places) <= packing.CAPACITY
    assert packing.pack_pieces(packing.cut_documents(no_rows, tokenizer_path())).count() == 0


def test_shards_keep_every_row_with_gapless_slots(spark, odd_rows, no_rows):
    rows = sharding.write_shards(odd_rows, work_dir(spark, "test-shards"), shards=3, bucket_bytes=200).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(ODD)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.write_shards(no_rows, work_dir(spark, "test-shards")).count() == 0


def repeated_lines_removed(docs, least):
    """Every repeated run of lines with enough words goes, but for its first copy."""
    lines = {i: t.split("\n") for i, t in docs}
    places, gone = defaultdict(list), defaultdict(set)
    for i in sorted(lines):
        for a in range(len(lines[i])):
            for b in range(a + 1, len(lines[i]) + 1):
                places[tuple(lines[i][a:b])].append((i, a))
    for run, at in places.items():
        if sum(max(1, len(x.split())) for x in run) >= least:
            for i, a in sorted(at)[1:]:
                gone[i].update(range(a, a + len(run)))
    return {i: "\n".join(x for k, x in enumerate(lines[i]) if k not in gone[i]) for i in lines}


def test_line_runs_equal_brute_force(spark, odd_rows, no_rows):
    rng = random.Random(3)
    kinds = ["a b", "c", "d e f", "g h", "", "x y z w"]
    docs = [(i, "\n".join(rng.choice([*kinds, f"u{rng.random()}"]) for _ in range(rng.randint(1, 14)))) for i in range(50)]
    found = line_dedup.remove_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"), 6)
    assert {r.doc_id: r.text for r in found.collect()} == repeated_lines_removed(docs, 6)
    odd = line_dedup.remove_repeated_runs(odd_rows, 1)
    assert odd.count() == len(ODD) and odd.columns == [*odd_rows.columns, "removed_lines"]
    assert line_dedup.remove_repeated_runs(no_rows).count() == 0


def test_similar_documents_equal_brute_force(spark, odd_rows, no_rows):
    docs = some_texts(4, 60)
    rng = random.Random(5)
    for i, text in docs[:40]:
        parts = text.split()
        if parts:
            parts[rng.randrange(len(parts))] = rng.choice(["a", "new"])
        docs.append((100 + i, " ".join(parts)))
    sets = {}
    for i, text in docs:
        w = re.findall(r"\S+", text.lower())
        sets[i] = {tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = jaccard_join.similar_documents(table, 2, 70).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard_join.similar_documents(odd_rows).count() == len(ODD)
    assert jaccard_join.similar_documents(no_rows).count() == 0


def test_bitmaps_never_overstate_the_difference(spark):
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(300):
        keys = rng.integers(0, 2**63, rng.integers(1, 400)).astype(np.uint64)
        a, b = (np.unique(rng.choice(keys, rng.integers(1, len(keys) + 1))) for _ in "ab")
        rows.append((len(np.setxor1d(a, b)), jaccard_join._parities(a).tolist(), jaccard_join._parities(b).tolist()))
    found = spark.createDataFrame(rows, "apart long, a array<long>, b array<long>").withColumn("least", jaccard_join._least_difference("a", "b"))
    assert found.where("least > apart").isEmpty()
    assert found.where("least > 0").count() > 100


def test_texts_with_many_partners_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "HUB_TEXTS", 3)
    words = [f"w{i}" for i in range(60)]
    copies = [(k, " ".join([*words[:k], "new", *words[k + 1 :]])) for k in range(12)]
    found = jaccard_join.similar_documents(spark.createDataFrame(copies, "doc_id long, text string"), 1, 80).collect()
    assert {r.component_id for r in found} == {0}


def test_edit_distance_equals_table():
    rng = random.Random(6)
    for _ in range(400):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (12, 25))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item):
            new = [i + 1]
            for j, y in enumerate(text):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        assert decontamination.best_end(item, text, len(item) - 1) == (
            (min(row), row.index(min(row))) if min(row) < len(item) else None)


def test_benchmark_items_are_found_with_edits(spark, odd_rows, no_rows):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from a distant hill"
    docs = [(1, f"Intro. {item.upper()}! End"), (2, item.replace("wizards", "wizard")), (3, item[:40]), (4, None)]
    items = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found.collect()) == [(1, 7, 0), (2, 7, 1)]
    assert decontamination.find_items(odd_rows, items).count() == 0
    assert decontamination.find_items(no_rows, items.limit(0)).count() == 0


def test_license_notices_and_phrases(spark, odd_rows, no_rows):
    docs = [(1, "All rights\nreserved. All rights reserved"), (2, "x " * 70 + "Licensed under the Apache License, Version 2.0."),
            (3, "a license of the apache"), (4, None)]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [(p.word, p.label) for p in found[1].places] == [(0, "reserved"), (3, "reserved")]
    assert [n.label for n in found[2].notices] == ["apache-2.0"] and found[2].n_words == 78
    assert not found[3].notices and not found[4].notices and found[4].n_words == 0
    assert licenses.scan_licenses(odd_rows).count() == len(ODD)
    assert licenses.scan_licenses(no_rows).count() == 0


def test_license_notices_need_the_words_that_name_them(spark):
    texts = ["Licensed under CC BY 4.0", "Licensed under the GNU General Public License, version 2.0",
             "Licensed under the Apache License, version 1.0", "Licensed under CC BY-NC 4.0"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [n.label for n in r.notices] for r in found} == {0: [], 1: [], 2: [], 3: ["cc-by-nc"]}


def test_fingerprints_estimate_weighted_jaccard():
    rng = random.Random(7)
    for share in (0.0, 0.5, 0.9):
        a = [f"w{rng.random()}" for _ in range(2000)]
        b = a[: int(2000 * share)] + [f"w{rng.random()}" for _ in range(2000 - int(2000 * share))]
        one, two = fingerprints(pa.array([" ".join(a), " ".join(b)]), 1024)
        assert abs(likeness(one, two) - share / (2 - share)) < 0.08


def test_neighbours_cross_partitions(spark, odd_rows, no_rows):
    docs = some_texts(8, 40)
    found = edited_neighbours.compare_neighbours(spark.createDataFrame(docs, "doc_id long, text string").repartition(7))
    import hashlib

    text = dict(docs)
    for r in found.collect():
        own, following = text[r.doc_id], text[(r.doc_id - 1) % 40]
        edited = own[: len(own) - len(own) // 2] + following[: len(own) // 2]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.n_chars == len(own)
    assert edited_neighbours.compare_neighbours(odd_rows).count() == len(ODD)
    assert edited_neighbours.compare_neighbours(no_rows).count() == 0


@pytest.mark.parametrize("job, label", [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, medium, job, label):
    scored = job(spark, medium).where("held_out").join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    scores = {y: [r.score for r in scored.where(f"{label} = {y}").collect()] for y in (0, 1)}
    above = np.mean([a > b for a in scores[1] for b in scores[0]])
    assert above > 0.85


@pytest.mark.parametrize("module, column", [(quality, "quality"), (toxicity, "toxicity")])
def test_odd_rows_are_scored(spark, odd_rows, no_rows, module, column):
    labels = spark.createDataFrame([(i % 5, int(i % 5 == 3)) for i in range(20)], "doc_id long, label int")
    for docs, sample in ((odd_rows, labelled_texts(odd_rows, labels, "label")), (odd_rows, labelled_texts(no_rows, labels, "label")),
                         (no_rows, labelled_texts(odd_rows, labels, "label"))):
        scores = module.score_documents(docs, sample)
        assert scores.columns == [*docs.columns, column]
        assert scores.count() == scores.where(F.col(column).between(0, 1)).count() == docs.count()


def test_equal_texts_get_the_share_of_their_labels(spark):
    sample = spark.createDataFrame([("same text", i % 4 // 3, 1.0) for i in range(80)], "text string, label int, weight double")
    scored = quality.score_documents(sample.drop("label", "weight").limit(1), sample).first()
    assert scored.quality == pytest.approx(0.25, abs=0.01)


@pytest.mark.parametrize("module, column", [(quality, "quality"), (toxicity, "toxicity")])
def test_scores_follow_class_shares_in_small_samples(spark, module, column):
    texts = ["a b c", "One, two. Three", "x y! 7 8 9"]
    docs = spark.createDataFrame([(i, texts[i % 3]) for i in range(600)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 = 0) as label")
    scored = module.score_documents(docs, labelled_texts(docs, labels, "label", rows=100))
    assert scored.agg({column: "avg"}).first()[0] == pytest.approx(0.1, abs=0.06)


def test_ordinary_dictionary_learns_from_every_text():
    texts = [f"plain words number {i}" for i in range(1000)] + ["zebras yawn under yellow umbrellas"] * 1000
    assert b"zebras" in toxicity.ToxicityModel._ordinary_dictionary(texts)


def test_sample_texts_are_read_in_parallel(spark):
    def tasks(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"text": ["a" * TaskContext.get().partitionId()]})

    sample = spark.range(0, 8, 1, 4).mapInArrow(tasks, "text string").selectExpr("text", "1 as label", "1.0 as weight")
    found = quality.sample_statistics(sample).withColumn("part", F.spark_partition_id()).collect()
    assert len({r.characters for r in found}) == 4 and {r.part for r in found} == {0}


def test_stages_remove_rows_without_or_with_repeated_ids(spark, tmp_path):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from a distant hill"
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    copy, other = "one two three four five six", "something else that nobody has copied at all"
    docs = spark.createDataFrame([(None, copy), (5, copy), (5, copy), (None, copy), (5, other), (6, None), (None, "")],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter([(5, copy), (5, other), (6, None), (None, "")])
    docs = spark.createDataFrame([(None, item), (5, item), (5, other), (None, other)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_items(spark, docs, str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter([(5, other), (None, other)])


def test_pipeline_keeps_columns_and_packs(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert len(corpus_pipeline.STAGES) == 5
    packed = corpus_pipeline.run(spark, small)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
