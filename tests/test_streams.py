"""Streaming jobs survive stops and replayed batches and end equal to the batch jobs."""

import os

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.operators import mappings as MP
from namelink.operators.carriers import dedupe_records
from namelink.plans import stream_jobs
from namelink.plans.context import MatchContext
from namelink.session import work_dir
from namelink.streaming import feeds


FEED_FILES = 4


def land_in_order(df: DataFrame, order: Column, landing: str, n_files: int = FEED_FILES) -> None:
    """Write ``df`` as ``n_files`` chunks of ascending ``order``, one write per chunk."""
    micros = order.cast("double")
    cuts = df.select(micros.alias("_m")).approxQuantile("_m", [i / n_files for i in range(1, n_files)], 0.0)
    bounds = [None, *cuts, None]
    for i in range(n_files):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > F.lit(lo))
        if hi is not None:
            cond = cond & (micros <= F.lit(hi))
        df.where(cond).coalesce(1).write.mode("append").parquet(landing)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _feed(spark, df, order, n_files=4):
    """Land ``df`` in ``n_files`` ordered files; return the landing folder and the file names in order."""
    landing = work_dir(spark, "test-landing")
    land_in_order(df, order, landing, n_files)
    files = sorted(f for f in os.listdir(landing.replace("file:", "")) if f.endswith(".parquet"))
    return landing, files


def _undo_last_commit(checkpoint):
    """Forget the last committed batch so the next start replays it, as after a crash before commit."""
    commits = os.path.join(checkpoint.replace("file:", ""), "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture(scope="module")
def records(spark, small):
    return spark.read.parquet(f"{small}/carrier_records.parquet")


def test_dedupe_restart_and_replay(spark, records):
    landing, _ = _feed(spark, records, F.unix_micros("loaded_at"))
    sink, ckpt = work_dir(spark, "t-dedup"), work_dir(spark, "t-ckpt-dedup")
    schema = records.schema
    feeds.dedupe_feed(spark, landing, schema, sink, ckpt, files_per_batch=1).awaitTermination()
    _undo_last_commit(ckpt)
    feeds.dedupe_feed(spark, landing, schema, sink, ckpt, files_per_batch=1).awaitTermination()
    assert _rows(spark.read.parquet(sink)) == _rows(dedupe_records(records))


def test_links_restart_and_replay(spark, small, records):
    landing = work_dir(spark, "t-landing-links")
    halves = records.randomSplit([0.5, 0.5], seed=1)
    land_in_order(halves[0], F.unix_micros("loaded_at"), landing, 2)
    root, ckpt = work_dir(spark, "t-links"), work_dir(spark, "t-ckpt-links")
    match = feeds.final_match_fn(lambda names: MatchContext(spark, small, names=names))
    feeds.carrier_links(spark, landing, records.schema, root, ckpt, match, files_per_batch=1).awaitTermination()
    land_in_order(halves[1], F.unix_micros("loaded_at"), landing, 2)
    feeds.carrier_links(spark, landing, records.schema, root, ckpt, match, files_per_batch=1).awaitTermination()
    _undo_last_commit(ckpt)
    feeds.carrier_links(spark, landing, records.schema, root, ckpt, match, files_per_batch=1).awaitTermination()
    ctx = MatchContext(spark, small)
    want = ctx.final.join(ctx.name_counts, "source_name").select(
        "source_name", "registry_name", "score", "method", F.col("n_records").cast("bigint"))
    assert _rows(feeds.current_links(spark, root)) == _rows(want)


def test_edits_out_of_order_restart(spark, small):
    edits = spark.read.parquet(f"{small}/mapping_edits.parquet")
    base = spark.read.parquet(f"{small}/manual_mappings.parquet")
    # Arrival order is the reverse of edit time, the hardest order for a replaying consumer.
    landing, _ = _feed(spark, edits, -F.unix_micros("edited_at"), 3)
    root, ckpt = work_dir(spark, "t-edits"), work_dir(spark, "t-ckpt-edits")
    feeds.mapping_edits(spark, landing, edits.schema, base, root, ckpt, files_per_batch=1).awaitTermination()
    _undo_last_commit(ckpt)
    feeds.mapping_edits(spark, landing, edits.schema, base, root, ckpt, files_per_batch=1).awaitTermination()
    want = MP.apply_edits(base, MP.prepare_edits(edits).valid)
    assert _rows(feeds.current_mappings(spark, root, base)) == _rows(want)


def test_jobs_stream_the_tables_own_files(spark, small, records):
    assert _rows(stream_jobs.stream_dedupe_records(spark, small)) == _rows(dedupe_records(records))
