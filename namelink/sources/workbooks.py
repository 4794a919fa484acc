"""Landed registry workbooks: format sniffing, decoding, header detection, archive names.

Decoding is the only step that needs Python on executors.  It is one
``mapInArrow`` over ``(file_id, content)``: each task decodes its payloads
with :mod:`namelink.sources.xlsx` and emits grid rows ``(file_id, row_idx,
cells)``, or one error row for an unreadable payload, so a bad file never
stops the job.  Everything after decoding (B4 date, header search, column
promotion) is built-in DataFrame work over the grid.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.cleaning import REGISTRY_COLUMNS
from namelink.session import ship_package
from namelink.sources import xlsx

# The eight sheet labels, in registry column order.
SHEET_LABELS = ("Company Type", "NAIC #", "Company", "Address", "City", "State", "Zip", "Phone")
HEADER_SEARCH_ROWS = 40
HEADER_MIN_LABELS = 4

DEFAULT_ARCHIVE_NAME = "registry_list.xls"
DEFAULT_ARCHIVE_STEM = "registry_list"

DECODED_SCHEMA = "file_id long, row_idx long, cells array<string>, reason string"


def sniff_format(content: Column) -> Column:
    """``xlsx`` when the first four bytes are the ZIP signature ``50 4B 03 04``, else ``xls``."""
    magic = F.lit(bytearray(xlsx.ZIP_MAGIC))
    return F.when(F.substring(content, 1, 4) == magic, F.lit("xlsx")).otherwise(F.lit("xls"))


OUTPUT_BATCH_ROWS = 10_000


def _grid_batch(ids, rows, cells, reasons) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array(rows, pa.int64()),
            pa.array(cells, pa.list_(pa.string())),
            pa.array(reasons, pa.string()),
        ],
        names=["file_id", "row_idx", "cells", "reason"],
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each payload; emit grid rows in batches of at most ``OUTPUT_BATCH_ROWS``."""
    out = ([], [], [], [])
    for batch in batches:
        ids = batch.column("file_id").to_pylist()
        for i, fid in enumerate(ids):
            content = batch.column("content")[i].as_py()
            try:
                rows = xlsx.read_first_sheet(content)
            except xlsx.UnreadableWorkbook as exc:
                rows = None
                for col, v in zip(out, (fid, None, None, exc.reason)):
                    col.append(v)
            for row_idx, cells in rows or ():
                for col, v in zip(out, (fid, row_idx, cells, None)):
                    col.append(v)
                if len(out[0]) >= OUTPUT_BATCH_ROWS:
                    yield _grid_batch(*out)
                    out = ([], [], [], [])
            del content
    if out[0]:
        yield _grid_batch(*out)


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Grid rows of every readable payload plus one error row per unreadable payload.

    Grid rows have ``reason`` NULL; error rows have ``row_idx`` and ``cells``
    NULL and ``reason`` one of ``empty``, ``not_xlsx``, ``corrupt``.
    """
    ship_package(workbooks.sparkSession)
    return workbooks.select("file_id", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def grid(decoded: DataFrame) -> DataFrame:
    """``(file_id, row_idx, cells)`` of readable workbooks."""
    return decoded.where(F.col("reason").isNull()).select("file_id", "row_idx", "cells")


def unreadable(decoded: DataFrame, workbooks: DataFrame) -> DataFrame:
    """``(file_id, format, reason)`` for payloads that could not be decoded."""
    errs = decoded.where(F.col("reason").isNotNull()).select("file_id", "reason")
    fmt = workbooks.select("file_id", sniff_format(F.col("content")).alias("format"))
    return errs.join(fmt, "file_id").select("file_id", "format", "reason")


def readable_ids(decoded: DataFrame, workbooks: DataFrame) -> DataFrame:
    """File ids of readable workbooks (an empty readable sheet still counts)."""
    bad = decoded.where(F.col("reason").isNotNull()).select("file_id")
    return workbooks.select("file_id").join(bad, "file_id", "left_anti")


def parse_sheet_date(text: Column) -> Column:
    """A date from trimmed text: ISO, ``M/D/YYYY`` or ``Month D, YYYY``; else NULL."""
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.coalesce(
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")),
        F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "M/d/yyyy")),
        F.when(
            t.rlike(r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"),
            F.try_to_date(F.initcap(F.lower(t)), "MMMM d, yyyy"),
        ),
    )


def sheet_as_of_date(grid_rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``(file_id, as_of_date)`` from cell B4 of each readable workbook."""
    b4 = grid_rows.where(F.col("row_idx") == 3).select(
        "file_id", parse_sheet_date(F.try_element_at(F.col("cells"), F.lit(2))).alias("as_of_date")
    )
    return ids.join(b4, "file_id", "left").select("file_id", "as_of_date")


def detect_header(grid_rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``(file_id, header_row, found)``: first of rows 0-39 holding at least 4 distinct labels."""
    labels = F.array(*[F.lit(x) for x in SHEET_LABELS])
    stripped = F.transform(F.col("cells"), lambda c: F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    hits = grid_rows.where(F.col("row_idx") < HEADER_SEARCH_ROWS).where(
        F.size(F.array_intersect(F.array_distinct(stripped), labels)) >= HEADER_MIN_LABELS
    )
    first = hits.groupBy("file_id").agg(F.min("row_idx").alias("header_row"))
    out = ids.join(first, "file_id", "left")
    return out.select(
        "file_id",
        F.coalesce(F.col("header_row"), F.lit(0)).cast("bigint").alias("header_row"),
        F.col("header_row").isNotNull().alias("found"),
    )


def promote_header(grid_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows below each file's header row as records with the eight registry columns.

    Each column takes the first header position whose stripped text equals its
    label ignoring case; a missing label or cell gives NULL.
    """
    header_cells = grid_rows.join(headers, (grid_rows.file_id == headers.file_id) & (
        grid_rows.row_idx == headers.header_row)).select(grid_rows.file_id, grid_rows.cells.alias("_hdr"))
    lowered = F.transform(F.col("_hdr"), lambda c: F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")))
    positions = header_cells.select(
        "file_id",
        *[F.array_position(lowered, F.lit(label.lower())).alias(f"_p_{col}")
          for label, col in zip(SHEET_LABELS, REGISTRY_COLUMNS)],
    )
    body = grid_rows.join(headers.select("file_id", "header_row"), "file_id").where(
        F.col("row_idx") > F.col("header_row")
    )
    joined = body.join(positions, "file_id", "left")
    cols = []
    for col in REGISTRY_COLUMNS:
        pos = F.col(f"_p_{col}")
        cols.append(F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int"))).alias(col))
    return joined.select("file_id", "row_idx", *cols)


def archive_name(url: Column, content: Column, run_date: str, style: str = "url", stem: str = "registry_list") -> Column:
    """Dated, sanitised archive file name of a payload.

    ``url`` style: last path segment of the URL (no query or fragment, trailing
    ``/`` dropped), percent-decoded with ``+`` kept; stem and extension split
    at the last dot that does not start the name; a missing extension comes
    from the payload format; each of ``< > : " / \\ | ? *`` becomes ``_``;
    the stem is stripped; ``_MMDDYYYY`` goes before the extension.
    ``fixed`` style: ``<stem>_YYYYMMDD`` plus the extension of the format.
    """
    fmt_ext = F.concat(F.lit("."), sniff_format(content))
    date = F.to_date(F.lit(run_date))
    if style == "fixed":
        return F.concat(F.lit(stem), F.lit("_"), F.date_format(date, "yyyyMMdd"), fmt_ext)
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)
    path = F.regexp_replace(path, "/+$", "")
    segment = F.regexp_extract(path, "([^/]*)$", 1)
    decoded = F.coalesce(F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B"))), segment)
    name = F.when(decoded == "", F.lit(DEFAULT_ARCHIVE_NAME)).otherwise(decoded)
    from_end = F.locate(".", F.reverse(name))
    dot = F.length(name) - from_end + 1
    has_ext = (from_end > 0) & (dot > 1)
    unsafe = r'[<>:"/\\|?*]'
    stem_col = F.when(has_ext, F.substring(name, F.lit(1), dot - 1)).otherwise(name)
    stem_col = F.regexp_replace(F.regexp_replace(stem_col, unsafe, "_"), r"(?U)^\s+|\s+$", "")
    stem_col = F.when(stem_col == "", F.lit(DEFAULT_ARCHIVE_STEM)).otherwise(stem_col)
    ext_col = F.when(
        has_ext, F.concat(F.lit("."), F.regexp_replace(F.substring_index(name, ".", -1), unsafe, "_"))
    ).otherwise(fmt_ext)
    return F.concat(stem_col, F.lit("_"), F.date_format(date, "MMddyyyy"), ext_col)
