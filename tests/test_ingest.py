"""Workbook decoding, header detection, B4 dates, archive names and listing-page links."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from namelink.plans import ingest_jobs as IJ
from namelink.sources import workbooks as WB
from namelink.sources import xlsx as X
from tests.workbook_maker import LABELS, base_rows, xlsx


def books(spark, payloads):
    rows = [(i, f"https://h.example/f{i}.xlsx", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "file_id long, url string, content binary")


def decoded_of(spark, payloads):
    wb = books(spark, payloads)
    d = WB.decode_workbooks(wb)
    return wb, d, WB.grid(d), WB.readable_ids(d, wb)


def test_decoder_cells():
    rows = X.read_first_sheet(xlsx({0: ["a", None, 2169, 12.5, True], 2: [" pad "]}))
    assert rows == [(0, ["a", None, "2169", "12.5", "TRUE"]), (2, [" pad "])]
    assert X.serial_to_date(45355).isoformat() == "2024-03-04"


def test_unreadable_reasons(spark):
    good = xlsx(base_rows())
    payloads = [good, b"", b"\xd0\xcf\x11\xe0junk", b"<html>error</html>", good[:200]]
    wb, d, grid, ids = decoded_of(spark, payloads)
    got = {r["file_id"]: (r["format"], r["reason"]) for r in WB.unreadable(d, wb).collect()}
    assert got == {1: ("xls", "empty"), 2: ("xls", "not_xlsx"), 3: ("xls", "not_xlsx"), 4: ("xlsx", "corrupt")}
    assert [r[0] for r in ids.collect()] == [0]


@pytest.mark.parametrize("b4,date_cell,expected", [
    ("3/4/2024", False, dt.date(2024, 3, 4)),
    (45355, True, dt.date(2024, 3, 4)),
    (45355, False, None),
    ("March 04, 2024", False, dt.date(2024, 3, 4)),
    ("march 4, 2024", False, dt.date(2024, 3, 4)),
    ("2024-03-04", False, dt.date(2024, 3, 4)),
    ("not a date", False, None),
    (None, False, None),
])
def test_b4_date(spark, b4, date_cell, expected):
    payload = xlsx(base_rows(b4=b4), date_cells={(3, 1)} if date_cell else ())
    _, _, grid, ids = decoded_of(spark, [payload])
    assert WB.sheet_as_of_date(grid, ids).first()["as_of_date"] == expected


@pytest.mark.parametrize("header_row,labels,expected", [
    (5, LABELS, (5, True)),
    (5, LABELS[:4], (5, True)),
    (5, LABELS[:3], (0, False)),
    (39, LABELS, (39, True)),
    (40, LABELS, (0, False)),
    (0, [x.upper() for x in LABELS], (0, False)),
])
def test_detect_header(spark, header_row, labels, expected):
    rows = {r: v for r, v in base_rows().items() if r in (0, 3)} if header_row > 5 else base_rows(labels=labels)
    if header_row != 5:
        rows = {0: ["title"]} if header_row else {}
        rows[header_row] = labels
        rows[header_row + 1] = ["Property & Casualty", "1", "Acorn"]
    _, _, grid, ids = decoded_of(spark, [xlsx(rows)])
    r = WB.detect_header(grid, ids).first()
    assert (r["header_row"], r["found"]) == expected


def test_promote_reordered_and_missing(spark):
    labels = ["Company", "Line of Business", "Company Type", "NAIC #", "Address", "City", "State", "Zip"]
    data = [["Acorn", "Auto", "Property & Casualty", 12345, "1 Main", "Quincy", "MA", 2169]]
    _, _, grid, ids = decoded_of(spark, [xlsx(base_rows(labels=labels, data=data))])
    recs = WB.promote_header(grid, WB.detect_header(grid, ids)).orderBy("row_idx").collect()
    first = recs[0]
    assert (first["company"], first["company_type"], first["naic"], first["zip"], first["phone"]) == (
        "Acorn", "Property & Casualty", "12345", "2169", None)
    assert recs[-1]["company"] == "Total: 1"


def test_promote_upper_labels_in_row_zero(spark):
    rows = {0: [x.upper() for x in LABELS], 1: ["Property & Casualty", "1", "Acorn"]}
    _, _, grid, ids = decoded_of(spark, [xlsx(rows, shared=False)])
    r = WB.promote_header(grid, WB.detect_header(grid, ids)).first()
    assert (r["row_idx"], r["company"]) == (1, "Acorn")


def test_archive_names(spark):
    zip_bytes = xlsx(base_rows())
    df = spark.createDataFrame(
        [(1, "https://h.example/x/My%20List%3F.xls", zip_bytes), (2, "https://h.example/download/", zip_bytes),
         (3, "https://h.example/a/companies-list?x=1#f", b"junk"), (4, "https://h.example/a/.hidden", b""),
         (5, "https://h.example/a/A+B.xlsx", zip_bytes), (6, "https://h.example/", zip_bytes)],
        "file_id long, url string, content binary")
    got = {r[0]: r[1] for r in df.select("file_id", WB.archive_name(F.col("url"), F.col("content"),
                                                                         "2026-01-05")).collect()}
    assert got == {1: "My List__01052026.xls", 2: "download_01052026.xlsx", 3: "companies-list_01052026.xls",
                   4: ".hidden_01052026.xls", 5: "A+B_01052026.xlsx", 6: "registry_list_01052026.xls"}


def test_refresh_reruns_replace_only_their_date(spark, tmp_path):
    wb = books(spark, [xlsx(base_rows()), b""])
    root = str(tmp_path / "out")
    first = IJ.refresh(spark, wb, root, "2026-01-04")
    IJ.refresh(spark, wb, root, "2026-01-05")
    again = IJ.refresh(spark, wb, root, "2026-01-05")
    snap = spark.read.parquet(f"{root}/registry_snapshot")
    counts = {r[0]: r[1] for r in snap.groupBy("snapshot_date").count().collect()}
    assert counts == {dt.date(2026, 1, 4): first.count(), dt.date(2026, 1, 5): again.count()}
    r = again.where(F.col("company") == "Acorn Insurance Company").first()
    assert (r["update_dt"], r["zip"], r["state"]) == (dt.date(2024, 3, 4), "02169", "MA")


PAGE = """<html><head><script>var s='<a href="/old/Licensed Or Approved Companies.xls">x</a>';</script>
<style>a{}</style></head><body><!-- <a href="/c/Licensed_or_Approved_Companies.xls">old</a> -->
<a name="top">no href</a><a class="x" href='/docs/list.xlsx'>Licensed&nbsp;or <b>Approved</b> Companies</a>
<a href="/second/Licensed-Or-Approved-Companies.xlsx">again</a></body></html>"""


def test_sheet_dates_follow_the_listed_forms(spark):
    from namelink.sources.workbooks import parse_sheet_date

    rows = spark.createDataFrame([("\t2024-03-04 ",), ("2024-3-4",), ("3/4/2024",), ("soon",)], "t string")
    assert [str(r[0]) for r in rows.select(parse_sheet_date(rows["t"])).collect()] == ["2024-03-04", "None", "2024-03-04", "None"]


def test_large_numbers_keep_their_digits():
    from namelink.sources.xlsx import _format_number

    assert _format_number(1e17) == "100000000000000000"
    assert _format_number(0.00001) == "0.00001"
    assert _format_number(-1.5) == "-1.5"


@pytest.mark.parametrize("code,is_date", [
    ("yyyy-mm-dd", True), ("m/d/yy h:mm", True), ("mmm", True), ('"day" 0', False), ("h:mm", False), ("h:mm AM/PM", False),
    ("[h]:mm:ss", False), ("mm:ss.0", False), ("mmmm h:mm", True), ("0.00", False), ("MM/YY", True),
])
def test_time_formats_are_no_dates(code, is_date):
    from namelink.sources.xlsx import _is_date_format

    assert _is_date_format(code) is is_date


def test_rerun_of_a_date_replaces_only_that_date(spark, tmp_path):
    path = str(tmp_path / "archive")
    some = books(spark, [b"PK", b"x"]).withColumn("fetched_at", F.current_timestamp())
    assert IJ.archive_payloads(some, path, "2026-01-04").count() == 2
    assert IJ.archive_payloads(some, path, "2026-01-05").count() == 2
    assert IJ.archive_payloads(some.where("file_id < 0"), path, "2026-01-05").count() == 0
    assert [str(r[0]) for r in spark.read.parquet(path).select("run_date").collect()] == ["2026-01-04"] * 2


def test_audit_counts_what_each_workbook_links(spark, small):
    from collections import Counter

    from namelink.session import output_root

    audit = {r["file_id"]: r for r in IJ.audit_daily_run(spark, small).collect()}
    root = output_root(spark)
    bad = {r["file_id"]: r["reason"] for r in IJ.unreadable_workbooks(spark, small).collect()}
    assert {i: r["status"] for i, r in audit.items() if r["status"] != "ok"} == bad
    snapshot = spark.read.parquet(f"{root}/registry_snapshot").where("snapshot_date = '2026-01-05'").collect()
    assert {i: r["n_rows"] for i, r in audit.items() if r["n_rows"]} == Counter(r["file_id"] for r in snapshot)
    assert {i: r["n_companies"] for i, r in audit.items() if r["n_companies"]} == Counter(
        r["file_id"] for r in snapshot if "property & casualty" in (r["company_type"] or "").lower())
    assert len(audit) == spark.read.parquet(f"{small}/workbooks.parquet").count()

    published = {r["source_name"] for r in spark.read.parquet(f"{root}/mapping").collect()}
    records = {r["record_id"]: r["carrier_name"] for r in spark.read.parquet(f"{small}/carrier_records.parquet").collect()}
    names = {n for n in records.values() if n is not None}
    assert published and sum(r["n_names"] for r in audit.values()) == len(published)
    assert sum(r["n_records"] for r in audit.values()) == sum(n in published for n in records.values())
    assert all(r["names_share"] == r["n_names"] / len(names) for r in audit.values())


def test_audit_of_files_without_rows(spark):
    from namelink.operators.audit import audit_workbooks

    snapshot = spark.createDataFrame([(1, "Property & Casualty"), (1, None)], "file_id long, company_type string")
    files = spark.createDataFrame([(1,), (2,)], "file_id long")
    mapping = spark.createDataFrame([("a", 1)], "source_name string, file_id long")
    names = spark.createDataFrame([("a", 3), ("b", 1)], "source_name string, n_records long")
    assert sorted(map(tuple, audit_workbooks(files, snapshot, mapping, names).collect())) == [(1, 2, 1, 1, 3, 0.5), (2, 0, 0, 0, 0, 0.0)]
    assert [r["names_share"] for r in audit_workbooks(files, snapshot, mapping, names.limit(0)).collect()] == [None, None]
