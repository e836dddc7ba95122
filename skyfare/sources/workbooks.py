"""Tables inside fetched ``.xlsx`` workbooks, every cell as text.

A workbook is a ZIP archive of XML files. Spark has no reader for it, so a task
reads the sheet it is asked for and returns the workbook as one row; sheets are
limited to a million rows by their format.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.sources.archives import UNREADABLE

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"


def sheet_file(book: zipfile.ZipFile, sheet: str | None) -> str | None:
    """The file of the sheet called ``sheet``, or of the workbook's first one."""
    listed = ET.fromstring(book.read("xl/workbook.xml")).iter(f"{MAIN}sheet")
    wanted = next((s.get(f"{REL}id") for s in listed if sheet is None or s.get("name") == sheet), None)
    for link in ET.fromstring(book.read("xl/_rels/workbook.xml.rels")):
        if link.get("Id") == wanted:
            return posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/")
    return None


def string_text(item: ET.Element) -> str:
    """The text of a string and its formatted parts, without reading aids."""
    parts = [item, *item.findall(f"{MAIN}r")]
    return "".join(t.text or "" for p in parts for t in p.findall(f"{MAIN}t"))


def column_place(reference: str) -> int:
    """The place, from 0, of a cell reference such as ``AB12``."""
    place = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        place = place * 26 + ord(letter) - 64
    return place - 1


def cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    """A cell's text; whole numbers have no decimal point, empty cells are None."""
    kind, value = cell.get("t"), cell.findtext(f"{MAIN}v")
    if kind == "inlineStr":
        value = string_text(cell.find(f"{MAIN}is"))
    elif kind == "s" and value is not None:
        value = shared[int(value)]
    elif kind in (None, "n") and value is not None:
        value = re.sub(r"^(-?\d+)\.0*$", r"\1", value)
    return value or None


def sheet_rows(content: bytes | None, sheet: str | None = None) -> list[tuple[int, list[str | None]]]:
    """``(row number, cells)`` of a workbook's sheet; raises one of ``UNREADABLE`` or an XML error."""
    book = zipfile.ZipFile(io.BytesIO(content or b""))
    file = sheet_file(book, sheet)
    if file is None:
        raise ValueError("no such sheet")
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        shared = [string_text(s) for s in ET.fromstring(book.read("xl/sharedStrings.xml")).findall(f"{MAIN}si")]
    rows = []
    for row in ET.fromstring(book.read(file)).iter(f"{MAIN}row"):
        cells: list[str | None] = []
        for cell in row.findall(f"{MAIN}c"):
            place = column_place(cell.get("r")) if cell.get("r") else len(cells)
            cells += [None] * (place + 1 - len(cells))
            cells[place] = cell_text(cell, shared)
        rows.append((int(row.get("r") or (rows[-1][0] + 1 if rows else 1)), cells))
    return rows


def column_name(title: str | None) -> str:
    """A header cell as a column name: trimmed, upper case, ``_`` for spaces, slashes and hyphens."""
    return re.sub("[ /-]", "_", (title or "").strip().upper())


def workbook_tables(payloads: DataFrame, header_row: int = 1, sheet: str | None = None, min_bytes: int = 0) -> DataFrame:
    """``(path, problem, rows)`` per payload: the rows below the header as maps from column name to text.

    ``problem`` says why a workbook can't be used: ``too_small`` (under
    ``min_bytes``, an error page) or ``not_workbook``. Its ``rows`` are then NULL.
    """
    def table(content):
        if len(content or b"") < min_bytes:
            return "too_small", None
        try:
            rows = sheet_rows(content, sheet)
        except (*UNREADABLE, ET.ParseError, KeyError, IndexError, AttributeError, TypeError):
            return "not_workbook", None
        names = [column_name(c) for c in next((cells for n, cells in rows if n == header_row), [])]
        return None, [[(name, cell) for name, cell in zip(names, cells + [None] * len(names)) if name]
                      for n, cells in rows if n > header_row]

    def each(batches):
        kind = pa.list_(pa.map_(pa.string(), pa.string()))
        for b in batches:
            found = [table(c.as_py()) for c in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([p for p, _ in found], pa.string()),
                                              pa.array([r for _, r in found], kind)], ["path", "problem", "rows"])

    return payloads.select("path", "content").mapInArrow(each, "path string, problem string, rows array<map<string,string>>")


def newest_table(tables: DataFrame) -> DataFrame:
    """``(path, fields)``: the rows of the usable workbook whose path comes last in text order."""
    newest = tables.where("problem is null").orderBy(F.desc("path")).limit(1)
    return newest.select("path", F.explode("rows").alias("fields"))
