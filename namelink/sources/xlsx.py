"""Decoder for the first sheet of one ``.xlsx`` payload, using only the standard library.

This runs inside Spark tasks (see :mod:`namelink.sources.workbooks`), one
payload at a time; Spark spreads the payloads over executors.  Legacy
``.xls`` payloads are not decoded.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
import xml.etree.ElementTree as ET
from decimal import Decimal

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ZIP_MAGIC = b"PK\x03\x04"

# Built-in number formats that display a date; 18 to 21, 32, 33 and 45 to 47 display times alone.
BUILTIN_DATE_FORMATS = frozenset((*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)))

_CELL_REF = re.compile(r"([A-Za-z]+)(\d+)")


class UnreadableWorkbook(Exception):
    """The payload is not a readable xlsx workbook with a first sheet."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


def sniff(content: bytes | None) -> str:
    """``xlsx`` when the payload starts with the ZIP signature, else ``xls``."""
    return "xlsx" if content is not None and content[:4] == ZIP_MAGIC else "xls"


def _is_date_format(code: str) -> bool:
    """True when a custom number format code displays a day, a year or a month; an ``m`` beside hours or seconds is minutes."""
    cleaned = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", code)
    cleaned = re.sub(r"(h+[^a-z]*)m{1,2}(?!m)|(?<!m)m{1,2}([^a-z]*s)", r"\1\2", cleaned.split(";")[0].lower())
    return bool(re.search("[dmy]", cleaned.replace("am/pm", "").replace("a/p", "")))


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(si: ET.Element) -> str:
    """Text of a shared or inline string, rich-text runs joined, phonetic runs skipped."""
    parts = []
    for child in si:
        tag = child.tag
        if tag == f"{NS_MAIN}t":
            parts.append(child.text or "")
        elif tag == f"{NS_MAIN}r":
            for t in child.iter(f"{NS_MAIN}t"):
                parts.append(t.text or "")
    return "".join(parts)


def _format_number(v: float) -> str:
    if math.isfinite(v) and v == int(v):
        return str(int(v))
    return format(Decimal(repr(v)), "f") if math.isfinite(v) else repr(v)


def serial_to_date(serial: float, date1904: bool = False) -> dt.date:
    """Date of a spreadsheet serial day number."""
    days = int(serial // 1)
    if date1904:
        return dt.date(1904, 1, 1) + dt.timedelta(days=days)
    if days < 60:
        # Serial 60 is the nonexistent 1900-02-29; earlier days are offset by one.
        return dt.date(1899, 12, 31) + dt.timedelta(days=days)
    return dt.date(1899, 12, 30) + dt.timedelta(days=days)


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    names = set(zf.namelist())
    try:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
    except KeyError as exc:
        raise UnreadableWorkbook("corrupt", "no workbook part") from exc
    sheets = wb.find(f"{NS_MAIN}sheets")
    if sheets is None or len(sheets) == 0:
        raise UnreadableWorkbook("corrupt", "no sheet")
    rid = sheets[0].get(f"{NS_REL}id")
    target = None
    if rid and "xl/_rels/workbook.xml.rels" in names:
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{NS_PKG_REL}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                break
    if target is None:
        target = "worksheets/sheet1.xml"
    path = target.lstrip("/") if target.startswith("/") else "xl/" + target
    if path not in names:
        raise UnreadableWorkbook("corrupt", f"missing sheet part {path}")
    return path


def _date1904(zf: zipfile.ZipFile) -> bool:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find(f"{NS_MAIN}workbookPr")
    return pr is not None and pr.get("date1904") in ("1", "true")


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        styles = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = styles.find(f"{NS_MAIN}numFmts")
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId"))] = f.get("formatCode") or ""
    out = set()
    xfs = styles.find(f"{NS_MAIN}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId") or 0)
            if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                out.add(i)
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text_of(si) for si in root.iter(f"{NS_MAIN}si")]


def read_first_sheet(content: bytes) -> list[tuple[int, list[str | None]]]:
    """Rows ``(row_idx, cells)`` of the first sheet holding at least one non-empty cell.

    ``row_idx`` is the sheet row number minus one.  ``cells`` runs from column
    A to the last non-empty cell; empty cells are ``None``.  Dates are ISO
    text, whole numbers have no decimal point, booleans are TRUE/FALSE.
    """
    if content is None or len(content) == 0:
        raise UnreadableWorkbook("empty")
    if sniff(content) != "xlsx":
        raise UnreadableWorkbook("not_xlsx")
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        sheet_path = _first_sheet_path(zf)
        shared = _shared_strings(zf)
        date_styles = _date_styles(zf)
        date1904 = _date1904(zf)
        sheet = ET.fromstring(zf.read(sheet_path))
        return _sheet_rows(sheet, shared, date_styles, date1904)
    except UnreadableWorkbook:
        raise
    except Exception as exc:  # any damage or encryption makes one payload unreadable, not the job
        raise UnreadableWorkbook("corrupt", str(exc)) from exc


def _sheet_rows(sheet: ET.Element, shared: list[str], date_styles: set[int], date1904: bool) -> list[tuple[int, list[str | None]]]:
    data = sheet.find(f"{NS_MAIN}sheetData")
    out: list[tuple[int, list[str | None]]] = []
    if data is None:
        return out
    next_row = 0
    for row in data.iter(f"{NS_MAIN}row"):
        r_attr = row.get("r")
        row_idx = int(r_attr) - 1 if r_attr else next_row
        next_row = row_idx + 1
        values: dict[int, str] = {}
        next_col = 0
        for c in row.iter(f"{NS_MAIN}c"):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = _column_index(m.group(1)) if m else next_col
            next_col = col + 1
            text = _cell_text(c, shared, date_styles, date1904)
            if text is not None and text != "":
                values[col] = text
        if values:
            last = max(values)
            out.append((row_idx, [values.get(i) for i in range(last + 1)]))
    return out


def _cell_text(c: ET.Element, shared: list[str], date_styles: set[int], date1904: bool) -> str | None:
    t = c.get("t", "n")
    if t == "inlineStr":
        is_ = c.find(f"{NS_MAIN}is")
        return _text_of(is_) if is_ is not None else None
    v = c.find(f"{NS_MAIN}v")
    if v is None or v.text is None:
        return None
    raw = v.text
    if t == "s":
        idx = int(raw)
        return shared[idx] if 0 <= idx < len(shared) else None
    if t in ("str", "e"):
        return raw
    if t == "d":
        return raw[:10]
    if t == "b":
        return "TRUE" if raw.strip() in ("1", "true") else "FALSE"
    try:
        num = float(raw)
    except ValueError:
        return raw
    style = int(c.get("s") or 0)
    if style in date_styles:
        try:
            return serial_to_date(num, date1904).isoformat()
        except (OverflowError, ValueError):  # no such date: keep the number
            pass
    return _format_number(num)
