"""Spreadsheet workbooks (.xlsx) to rows, one workbook per task.

An .xlsx file is a ZIP of XML parts. The reader opens each workbook in
memory inside a Spark task, finds the first sheet through the workbook
relationships, resolves shared and inline strings, skips the preamble rows,
takes the next row as the header and emits one row per data row as a map
from header to cell text, tagged with the file path and the row number.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxedges.session import ship_code

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROW_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
    T.StructField("status", T.StringType()),
])


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    n = 0
    for ch in letters.group(0) if letters else "":
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find(f"{MAIN}sheets/{MAIN}sheet")
    rel_id = sheet.get(f"{REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return "xl/worksheets/sheet1.xml"


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return [_unescape("".join(t.text or "" for t in si.iter(f"{MAIN}t"))) for si in root.iter(f"{MAIN}si")]


_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    """Decode the ``_xHHHH_`` escapes spreadsheet writers use for control characters."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return _unescape("".join(t.text or "" for t in cell.iter(f"{MAIN}t")))
    value = cell.find(f"{MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return value.text


def sheet_rows(content: bytes) -> list[list[str | None]]:
    """All rows of the first sheet as lists of cell texts (gaps filled with None)."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(book)
    sheet = ET.fromstring(book.read(_first_sheet(book)))
    rows = []
    for row in sheet.iter(f"{MAIN}row"):
        values: dict[int, str | None] = {}
        for i, cell in enumerate(row.iter(f"{MAIN}c")):
            ref = cell.get("r")
            values[_column_index(ref) if ref else i] = _cell_text(cell, shared)
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _unique_header(cells: list[str | None]) -> list[str]:
    """Header texts made unique (blank headers named by position, repeats suffixed)."""
    seen: dict[str, int] = {}
    out = []
    for i, h in enumerate(cells):
        name = h if h not in (None, "") else f"column_{i + 1}"
        seen[name] = seen.get(name, 0) + 1
        out.append(name if seen[name] == 1 else f"{name}_{seen[name]}")
    return out


def _scan(skip_rows: int):
    def run(batches):
        schema = pa.schema([("path", pa.string()), ("row_no", pa.int64()),
                            ("cells", pa.map_(pa.string(), pa.string())), ("status", pa.string())])
        for batch in batches:
            out = {"path": [], "row_no": [], "cells": [], "status": []}
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    rows = sheet_rows(content)
                except Exception:
                    out["path"].append(path)
                    out["row_no"].append(None)
                    out["cells"].append(None)
                    out["status"].append("bad_workbook")
                    continue
                body = rows[skip_rows:]
                header = _unique_header(body[0]) if body else []
                for n, values in enumerate(body[1:], start=1):
                    out["path"].append(path)
                    out["row_no"].append(n)
                    out["cells"].append([(h, values[i] if i < len(values) else None) for i, h in enumerate(header)])
                    out["status"].append("ok")
            yield pa.RecordBatch.from_pydict(out, schema=schema)
    return run


def scan_workbooks(files: DataFrame, skip_rows: int = 0) -> DataFrame:
    """(path, content) workbook rows to (path, row_no, cells, status) sheet rows."""
    ship_code(files.sparkSession)
    return files.select("path", "content").mapInArrow(_scan(skip_rows), ROW_SCHEMA)


def read_workbook_folder(spark: SparkSession, folder: str, skip_rows: int = 0, glob: str = "*.xlsx") -> DataFrame:
    """Every workbook below ``folder`` (recursively) as sheet rows."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    return scan_workbooks(files, skip_rows)


def project(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Typed columns from sheet rows: {output name: header text}; keeps path and row_no."""
    return rows.where(F.col("status") == "ok").select(
        "path", "row_no", *[F.try_element_at("cells", F.lit(h)).alias(name) for name, h in columns.items()])
