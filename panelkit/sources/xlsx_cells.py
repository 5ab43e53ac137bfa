"""Cell values of an Office Open XML workbook, parsed on executors.

Imports only the standard library and pandas so Spark can ship it by value.
A workbook is a zip archive: ``xl/workbook.xml`` lists the sheets, the
relationships file maps them to worksheet parts, and ``xl/sharedStrings.xml``
holds the shared texts. Cells are read in a streaming pass over each sheet.
Values come back as text exactly as stored: shared and inline strings
(rich-text runs joined, ``_xHHHH_`` escapes decoded), numbers as written, and
cached results of formulas. Empty and merged-over cells have no value and
give no row.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def decode_escapes(text: str) -> str:
    """Decode ``_xHHHH_`` character escapes of spreadsheet text."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def column_number(letters: str) -> int:
    """1-based column number of a column name such as ``A`` or ``AB``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    """Concatenated ``t`` texts of a string item, skipping phonetic runs."""
    parts = []
    for child in node:
        if child.tag == MAIN + "t":
            parts.append(child.text or "")
        elif child.tag == MAIN + "r":
            for t in child.iter(MAIN + "t"):
                parts.append(t.text or "")
    return "".join(parts)


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    try:
        data = archive.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return [decode_escapes(_text_of(si)) for si in root.iter(MAIN + "si")]


def _sheets(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(PKG_REL + "Relationship")}
    out = []
    for sheet in book.iter(MAIN + "sheet"):
        target = targets.get(sheet.get(REL + "id"), "")
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), part))
    return out


def workbook_cells(data: bytes):
    """Yield ``(sheet, row_idx, col_idx, value)`` for every non-empty cell."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        shared = _shared_strings(archive)
        for name, part in _sheets(archive):
            with archive.open(part) as stream:
                for _, elem in ET.iterparse(stream, events=("end",)):
                    if elem.tag != MAIN + "c":
                        continue
                    ref = _REF.match(elem.get("r", ""))
                    kind = elem.get("t", "n")
                    value = None
                    if kind == "inlineStr":
                        inline = elem.find(MAIN + "is")
                        value = decode_escapes(_text_of(inline)) if inline is not None else None
                    else:
                        v = elem.find(MAIN + "v")
                        if v is not None and v.text is not None:
                            value = shared[int(v.text)] if kind == "s" else decode_escapes(v.text)
                    elem.clear()
                    if ref is None or value is None or value == "":
                        continue
                    yield name, int(ref.group(2)), column_number(ref.group(1)), value


def cells_of_files(batches, root: str):
    """``mapInPandas`` body: binary files in, one row per non-empty cell out."""
    prefix = root.rstrip("/") + "/"
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rel = path[len(prefix):] if path.startswith(prefix) else path
            for sheet, r, c, value in workbook_cells(bytes(content)):
                rows.append((rel, sheet, r, c, value))
        yield pd.DataFrame(rows, columns=["file", "sheet", "row_idx", "col_idx", "value"]).astype(
            {"row_idx": "int32", "col_idx": "int32"}
        )
