"""A small reader and writer for the parts of the XLSX format the exports use.

Workbooks hold text cells only. Cell text is escaped as the format requires:
characters XML 1.0 cannot carry, and a literal ``_xHHHH_``, are written as
``_xHHHH_``; a carriage return is written as a character reference so XML
parsing does not turn it into a line feed. Reading undoes both, so any text
survives a round trip.
"""

from __future__ import annotations

import io
import re
import zipfile
from functools import cache
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_NS = {"m": MAIN_NS}
_TEXT, _CELL, _ROW, _DIMENSION = (f"{{{MAIN_NS}}}{tag}" for tag in ("t", "c", "row", "dimension"))

# Characters XML 1.0 does not allow: C0 controls other than TAB, LF and CR,
# surrogates, U+FFFE and U+FFFF.
_ILLEGAL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
# What a cell's text must hold for writing to change it; most cells hold none.
_SPECIAL = re.compile("[&<>\x00-\x08\x0b-\x1f\ud800-\udfff\ufffe\uffff]|_x")


def _encode_text(text: str) -> str:
    if not _SPECIAL.search(text):
        return text
    encoded = _ILLEGAL.sub(lambda m: f"_x{ord(m.group(0)):04X}_", text)
    return escape(encoded).replace("\r", "&#13;")


def _decode_text(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


@cache
def column_letters(index: int) -> str:
    """Column letters of a 0-based column index: 0 -> A, 26 -> AA."""
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


@cache
def column_index(letters: str) -> int:
    """0-based column index of column letters."""
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _sheet_xml(rows: list[list[str]], width: int) -> str:
    parts = [f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<worksheet xmlns="{MAIN_NS}">']
    if rows and width:
        parts.append(f'<dimension ref="A1:{column_letters(width - 1)}{len(rows)}"/>')
    parts.append("<sheetData>")
    columns = [f'<c r="{column_letters(c)}' for c in range(width)]
    for r, row in enumerate(rows, start=1):
        after = f'{r}" t="inlineStr"><is><t xml:space="preserve">'
        cells = [
            f"{column}{after}{_encode_text(value)}</t></is></c>" for column, value in zip(columns, row) if value
        ]
        parts.append(f'<row r="{r}">{"".join(cells)}</row>')
    parts.append("</sheetData></worksheet>")
    return "".join(parts)


def write_workbook(sheets: list[tuple[str, list[list[str]]]]) -> bytes:
    """An XLSX file with the given sheets, in order; each row is a list of cell texts."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            f"{overrides}</Types>",
        )
        z.writestr(
            "_rels/.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{PKG_REL_NS}">'
            f'<Relationship Id="rId1" Type="{REL_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        )
        entries = "".join(
            f"<sheet name={quoteattr(name)} sheetId=\"{i}\" r:id=\"rId{i}\"/>"
            for i, (name, _) in enumerate(sheets, start=1)
        )
        z.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>{entries}</sheets></workbook>',
        )
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="{REL_NS}/worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{PKG_REL_NS}">{rels}</Relationships>',
        )
        for i, (_, rows) in enumerate(sheets, start=1):
            width = max((len(r) for r in rows), default=0)
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet_xml(rows, width))
    return buf.getvalue()


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str:
    kind = cell.get("t")
    if kind == "inlineStr":
        return _decode_text("".join([t.text or "" for t in cell.iter(_TEXT)]))
    v = cell.find("m:v", _NS)
    raw = "" if v is None or v.text is None else v.text
    if kind == "s":
        return shared[int(raw)] if raw else ""
    if kind == "b":
        return "TRUE" if raw == "1" else "FALSE"
    return _decode_text(raw)


def read_first_sheet(content: bytes) -> list[list[str]]:
    """Rows of the first sheet's used range as text, padded with '' to its width."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = workbook.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{REL_NS}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == rel_id)
        target = target.lstrip("/") if target.startswith("/") else "xl/" + target
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append(_decode_text("".join(t.text or "" for t in si.iter(f"{{{MAIN_NS}}}t"))))
        rows: dict[int, dict[int, str]] = {}
        dimension = ""
        # Each row is let go once read: the whole tree would be many times the size of its text.
        for _, element in ElementTree.iterparse(z.open(target)):
            if element.tag == _ROW:
                cells = rows.setdefault(int(element.get("r")) - 1, {})
                for c in element.iterfind(_CELL):
                    cells[column_index(c.get("r").rstrip("0123456789"))] = _cell_text(c, shared)
                element.clear()
            elif element.tag == _DIMENSION:
                dimension = element.get("ref", "")
    first_row, last_row, first_col, last_col = _used_range(dimension, rows)
    columns = range(first_col, last_col + 1)
    blank: dict[int, str] = {}
    return [[cells.get(c, "") for c in columns] for cells in (rows.get(r, blank) for r in range(first_row, last_row + 1))]


def _used_range(dimension: str, rows: dict[int, dict[int, str]]) -> tuple[int, int, int, int]:
    if ":" in dimension:
        a, b = dimension.split(":")
        ma, mb = _CELL_REF.match(a), _CELL_REF.match(b)
        return int(ma.group(2)) - 1, int(mb.group(2)) - 1, column_index(ma.group(1)), column_index(mb.group(1))
    filled = [r for r, cells in rows.items() if cells]
    if not filled:
        return 0, -1, 0, -1
    cols = [c for r in filled for c in (min(rows[r]), max(rows[r]))]
    return min(filled), max(filled), min(cols), max(cols)
