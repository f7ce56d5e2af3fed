"""Encoding a deal report as an .xlsx workbook.

An .xlsx file is a zip archive of XML parts. Cells are written as numbers or
inline strings, so no shared-string table or style sheet is needed. The
encoder runs inside a grouped Arrow task: one file per call.
"""

from __future__ import annotations

import io
import math
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from xml.sax.saxutils import escape

from pyarrow.fs import FileSystem

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    "{sheets}</Types>"
)
_SHEET_TYPE = (
    '<Override PartName="/xl/worksheets/sheet{i}.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    "<sheets>{sheets}</sheets></workbook>"
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    "{rels}</Relationships>"
)
_SHEET_REL = (
    '<Relationship Id="rId{i}" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet{i}.xml"/>'
)


def _column_letter(n: int) -> str:
    letters = ""
    n += 1
    while n:
        n, r = divmod(n - 1, 26)
        letters = chr(65 + r) + letters
    return letters


def _text_cell(ref: str, text: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def _cell(ref: str, value) -> str:
    if type(value) is str:
        return _text_cell(ref, value)
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if hasattr(value, "item"):  # numpy scalar
        return _cell(ref, value.item())
    return _text_cell(ref, str(value))


def sheet_xml(columns: list[str], rows) -> Iterator[str]:
    """One worksheet, piece by piece: a header row, then ``rows`` (iterables of cell values)."""
    letters = [_column_letter(i) for i in range(len(columns))]
    yield ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
           '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
    yield '<row r="1">' + "".join(_cell(f"{c}1", h) for c, h in zip(letters, columns)) + "</row>"
    for r, row in enumerate(rows, start=2):
        yield f'<row r="{r}">' + "".join(_cell(f"{c}{r}", v) for c, v in zip(letters, row)) + "</row>"
    yield "</sheetData></worksheet>"


def workbook_bytes(sheets: list[tuple[str, list[str], Iterable]]) -> bytes:
    """A workbook of ``(sheet name, columns, rows)`` in the given order, no index column."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        n = len(sheets)
        z.writestr("[Content_Types].xml", _CONTENT_TYPES.format(
            sheets="".join(_SHEET_TYPE.format(i=i) for i in range(1, n + 1))))
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _WORKBOOK.format(sheets="".join(
            f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>'
            for i, (name, _, _) in enumerate(sheets, 1))))
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS.format(
            rels="".join(_SHEET_REL.format(i=i) for i in range(1, n + 1))))
        for i, (_, cols, rows) in enumerate(sheets, 1):
            with z.open(f"xl/worksheets/sheet{i}.xml", "w") as part:
                for piece in sheet_xml(cols, rows):
                    part.write(piece.encode("utf-8"))
    return buf.getvalue()


def write_atomically(path: str, data: bytes) -> None:
    """Write ``data`` under a temporary name beside ``path`` (a plain path or a URI), then rename it into place.

    A retried task overwrites the same file; a reader never sees half a workbook.
    """
    files, target = FileSystem.from_uri(path)
    files.create_dir(target.rpartition("/")[0], recursive=True)
    tmp = f"{target}.{uuid.uuid4().hex}.partial"
    with files.open_output_stream(tmp) as f:
        f.write(data)
    files.move(tmp, target)


def read_sheet_names(path: str) -> list[str]:
    """Sheet names of a workbook in order (used to check written reports)."""
    import re

    with zipfile.ZipFile(path) as z:
        xml = z.read("xl/workbook.xml").decode("utf-8")
    return re.findall(r'<sheet name="([^"]*)"', xml)


def read_sheet_rows(path: str, index: int) -> int:
    """Number of rows (header included) of the ``index``-th sheet (1-based)."""
    with zipfile.ZipFile(path) as z:
        xml = z.read(f"xl/worksheets/sheet{index}.xml").decode("utf-8")
    return xml.count("<row ")
