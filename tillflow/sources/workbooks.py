"""Spreadsheet (.xlsx) workbooks held as files: read each workbook's first sheet
into rows of text.

Spark has no workbook reader, so each workbook is unpacked inside a task with
``mapInArrow`` using the standard library (an .xlsx file is a zip of XML parts).
Workbooks are the unit of parallelism; values come out as text, and typing or
date conversion happens afterwards with Spark expressions.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.sources.exports import STANDARD_ORDER

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_SCHEMA = pa.schema([("source_path", pa.string()), ("row_no", pa.int64()),
                     *[(c, pa.string()) for c in STANDARD_ORDER]])
WORKBOOK_DDL = "source_path string, row_no bigint, " + ", ".join(
    f"{c} string" for c in STANDARD_ORDER)


def _text_of(node) -> str:
    """All text runs of a string item, concatenated (plain and rich text, no phonetic guides)."""
    return "".join(t.text or "" for t in [*node.findall(f"{_MAIN}t"), *node.findall(f"{_MAIN}r/{_MAIN}t")])


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = first.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def sheet_rows(content: bytes):
    """(row number, [eight cell texts]) of the first sheet, header row excluded,
    for each row holding at least one cell. A filled cell after the eighth is an error."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.iter(f"{_MAIN}si")]
    sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    row_no = 0
    for row in sheet.iter(f"{_MAIN}row"):
        row_no = int(row.get("r") or row_no + 1)  # rows without a number follow each other
        if row_no == 1:
            continue
        values: list[str | None] = [None] * 8
        cells = 0
        for pos, c in enumerate(row.iter(f"{_MAIN}c")):
            ref = c.get("r")
            idx = _column_index(ref) if ref else pos
            kind = c.get("t")
            v = c.find(f"{_MAIN}v")
            if kind == "s":
                value = shared[int(v.text)] if v is not None else None
            elif kind == "inlineStr":
                is_ = c.find(f"{_MAIN}is")
                value = _text_of(is_) if is_ is not None else None
            else:
                value = v.text if v is not None else None
            if value is None:
                continue
            cells += 1
            if idx >= 8:
                raise ValueError(f"row {row_no}: a value in column {idx + 1} of 8")
            values[idx] = value
        if cells:
            yield row_no, values


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(),
                                 batch.column("content").to_pylist()):
            cols: dict[str, list] = {k: [] for k in _SCHEMA.names}
            for row_no, values in sheet_rows(content):
                cols["source_path"].append(path)
                cols["row_no"].append(row_no)
                for name, value in zip(STANDARD_ORDER, values):
                    cols[name].append(value)
            if cols["row_no"]:
                yield pa.RecordBatch.from_pydict(cols, schema=_SCHEMA)


def read_workbooks(files: DataFrame) -> DataFrame:
    """One text row per data row of each workbook's first sheet.

    String cells (shared or inline) come out exactly as written, number cells as
    the text stored in the cell, absent cells as null; ``row_no`` is the sheet
    row number (the header is row 1).
    """
    return files.select("path", "content").mapInArrow(_decode, WORKBOOK_DDL)
