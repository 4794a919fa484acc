"""Builds small .xlsx payloads for tests (made-up sheets, written with zipfile)."""

import io
import zipfile
from xml.sax.saxutils import escape

LABELS = ["Company Type", "NAIC #", "Company", "Address", "City", "State", "Zip", "Phone"]


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def xlsx(rows, date_cells=(), shared=True):
    """``rows``: {row_idx: [values]}; str -> text, int/float -> number, bool -> boolean, None -> no cell.

    ``date_cells`` lists (row_idx, col_idx) of numbers shown with a date format.
    """
    strings, index = [], {}
    sheet_rows = []
    for r in sorted(rows):
        cells = []
        for c, v in enumerate(rows[r]):
            ref = f"{_col(c)}{r + 1}"
            if v is None:
                continue
            if isinstance(v, bool):
                cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, (int, float)):
                style = ' s="1"' if (r, c) in date_cells else ""
                cells.append(f'<c r="{ref}"{style}><v>{v}</v></c>')
            elif shared:
                if v not in index:
                    index[v] = len(strings)
                    strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        sheet_rows.append(f'<row r="{r + 1}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types '
                   'xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook {ns} {rel_ns}><sheets>'
                   '<sheet name="List" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<?xml version="1.0"?><Relationships '
                   'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<?xml version="1.0"?><styleSheet {ns}><cellXfs count="2">'
                   '<xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>')
        sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {ns}>{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<?xml version="1.0"?><worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
    return buf.getvalue()


def base_rows(b4="3/4/2024", header_row=5, labels=None, data=None):
    rows = {0: ["Licensed or Approved Companies"], 3: ["List updated:", b4]}
    rows[header_row] = labels or list(LABELS)
    data = data or [["Property & Casualty", "12345", "Acorn Insurance Company", "1 Main St", "Quincy", "MA",
                     "02169", "(555) 010-0000"]]
    for i, d in enumerate(data):
        rows[header_row + 1 + i] = d
    rows[header_row + 1 + len(data)] = ["Total: 1"]
    return rows
