"""Dated snapshots: mapping periods, changes and rebuilt dates against plain Python, one date at a time."""

import datetime as dt
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from namelink.operators import history as H
from namelink.operators.carriers import distinct_names
from namelink.operators.registry import filter_type_contains
from namelink.operators.two_pass import two_pass_mapping
from namelink.plans import history_jobs, ingest_jobs
from namelink.plans.context import MatchContext
from namelink.sources.tables import read_table


def in_order(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def rows_of(df):
    return in_order(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def by_date(spark, odd):
    """The two-pass mapping of every name, run for one snapshot date after the other."""
    ctx = MatchContext(spark, odd)
    names, snapshots = distinct_names(ctx.records).cache(), ctx.table("registry_snapshots").cache()
    dates = sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect())
    found = {}
    for date in dates:
        registry = filter_type_contains(snapshots.where(F.col("snapshot_date") == date))
        for r in two_pass_mapping(names, registry, ctx.aliases, ctx.stopwords, "2026-01-05").select("source_name", *H.MAPPED).collect():
            found[r.source_name, date] = tuple(r)[1:]
    return dates, found


def test_periods_equal_a_loop_over_dates(spark, odd, by_date):
    dates, found = by_date
    expected = set()
    for name in {n for n, _ in found}:
        i = 0
        for mapping, run in groupby(found.get((name, d)) for d in dates):
            n = len(list(run))
            if mapping:
                expected.add((name, *mapping, dates[i], dates[i + n] if i + n < len(dates) else None))
            i += n
    assert len(expected) > len({r[0] for r in expected})  # some mappings changed
    assert {tuple(r) for r in history_jobs.mapping_history(spark, odd).collect()} == expected


def test_records_keep_the_mapping_of_their_time(spark, odd, by_date):
    dates, found = by_date
    rows = history_jobs.link_records_as_of(spark, odd).withColumn("day", F.to_date("recorded_at")).collect()
    assert len(rows) == read_table(spark, odd, "carrier_records").select("record_id").distinct().count()
    for r in rows:
        date = max((d for d in dates if d <= r.day), default=None)
        assert r.snapshot_date == date
        assert tuple(r[c] for c in H.MAPPED) == found.get((r.carrier_name, date), (None,) * 6)


def test_a_gap_and_a_return_give_two_periods(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 5, 9)]
    rows = [(1, i, "Property & Casualty", None, "Acorn Motor", "1 Elm St", None, None, None, phone, None, day)
            for i, (day, phone) in enumerate([(days[0], None), (days[1], None), (days[1], "x"), (days[3], None)])]
    columns = ("file_id long, row_idx long, company_type string, naic string, company string, address string, city string, "
               "state string, zip string, phone string, update_dt date, snapshot_date date")
    snapshots = spark.createDataFrame([*rows, (9, 9, *[None] * 9, days[2])], columns)
    aliases = spark.createDataFrame([], "rule_id int, source_name string, target_name string, is_pattern boolean")
    names = spark.createDataFrame([("ACORN MOTOR INC",), ("Oak",)], "source_name string")
    periods = H.mapping_periods(H.dated_mappings(names, snapshots, aliases, ["INC"]), H.snapshot_dates(snapshots))
    assert sorted((r.valid_from, r.valid_to) for r in periods.collect()) == [(days[0], days[2]), (days[3], None)]


def test_changes_equal_comparing_sets(spark, odd):
    rows = read_table(spark, odd, "registry_snapshots").collect()
    known = ("company_type", "naic", "address", "city", "state", "zip", "phone")
    dates, states = sorted({r.snapshot_date for r in rows}), defaultdict(lambda: (set(), set()))
    for r in rows:
        if r.company is not None and any(r[c] is not None for c in known):
            for values, value in zip(states[r.snapshot_date, r.company], (r.address, r.phone)):
                values.update({value} - {None})
    expected = []
    for old, new in zip(dates, dates[1:]):
        for company in {c for d, c in states if d in (old, new)}:
            a, b = (states.get((d, company)) for d in (old, new))
            if a != b:
                lists = [sorted(s[k]) if s else [] for k in (0, 1) for s in (a, b)]
                expected.append((old, new, company, "removed" if b is None else "added" if a is None else "changed", *lists))
    assert rows_of(history_jobs.registry_snapshot_changes(spark, odd)) == in_order(expected)


def test_only_dates_with_readable_workbooks_are_rebuilt(spark, odd, tmp_path):
    workbooks = read_table(spark, odd, "workbooks")
    dated = workbooks.withColumn("day", F.to_date("fetched_at"))
    unreadable = ingest_jobs.unreadable_workbooks(spark, odd).select("file_id")
    rebuilt = {r.day for r in dated.join(unreadable, "file_id", "left_anti").select("day").distinct().collect()}
    expected = [tuple(r) for r in read_table(spark, odd, "registry_snapshots").select(
        "file_id", "row_idx", *ingest_jobs.C.REGISTRY_COLUMNS, "update_dt", "snapshot_date").collect() if r.snapshot_date not in rebuilt]
    for day in sorted(rebuilt)[:3]:  # each of them as a run of its own
        own = ingest_jobs.Decoded(spark, dated.where(F.col("day") == day))
        expected += [tuple(r) for r in ingest_jobs.build_snapshot(own, str(day)).collect()]
    found = ingest_jobs.rebuild_snapshots(spark, odd)
    some = found.where(~F.col("snapshot_date").isin(sorted(rebuilt)[3:])).select(
        "file_id", "row_idx", *ingest_jobs.C.REGISTRY_COLUMNS, "update_dt", "snapshot_date")
    assert rows_of(some) == in_order(expected)
    # Running again on the result changes nothing.
    path = str(tmp_path / "snapshots")
    found.write.partitionBy("snapshot_date").parquet(path)
    assert rows_of(ingest_jobs.rebuild_dates(path, workbooks)) == rows_of(found)
