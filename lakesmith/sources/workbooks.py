"""Decoding XLSX workbooks in parallel on the executors.

A workbook is a zip of XML parts.  Files are read with the ``binaryFile``
source (path and bytes) and decoded by ``mapInPandas``: each task decodes
the workbooks of its own partition with the standard library, so no
workbook passes through the driver.  A single workbook must fit in one task.

Only the first sheet is read.  Cells give their cached value as text (shared
strings, inline strings, formula results, numbers as written); the first row
is the header; an empty or missing cell is NULL.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.workspace import ship_package

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}

ROW_SCHEMA = "source_file string, row_number int, cells map<string,string>, error string"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rel_id = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def decode_workbook(content: bytes) -> list[dict[str, str | None]]:
    """Data rows of the first sheet as {header: text} dictionaries."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", NS)]
    sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        values: dict[int, str | None] = {}
        for pos, cell in enumerate(row.findall("m:c", NS)):
            ref = cell.get("r")
            col = _column_index(ref) if ref else pos
            kind = cell.get("t")
            v = cell.find("m:v", NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                is_node = cell.find("m:is", NS)
                value = _text(is_node) if is_node is not None else None
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text if v is not None else None
            values[col] = value if value != "" else None
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    if not rows:
        return []
    header = [h if h is not None else f"column_{i}" for i, h in enumerate(rows[0])]
    out = []
    for r in rows[1:]:
        out.append({h: (r[i] if i < len(r) else None) for i, h in enumerate(header)})
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        records = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = decode_workbook(bytes(content))
            except (zipfile.BadZipFile, ET.ParseError, KeyError, ValueError, IndexError, AttributeError) as exc:
                records.append((path, None, None, f"Unreadable workbook: {exc}"[:500]))
            else:
                records += [(path, i, cells, None) for i, cells in enumerate(rows, start=2)]
        yield pd.DataFrame.from_records(records, columns=["source_file", "row_number", "cells", "error"])


def read_workbooks(spark: SparkSession, folder: str | list[str], glob: str = "*.xlsx") -> DataFrame:
    """One row per data row of every workbook under ``folder``, or in a list of files.

    A file that can't be decoded gives one row with an ``error`` and doesn't
    stop the others.
    """
    import lakesmith

    ship_package(spark, lakesmith)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    return files.load(folder).select("path", "content").mapInPandas(_decode_batches, ROW_SCHEMA)


def workbook_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Workbook rows as string columns named by the header."""
    return rows.where(F.col("error").isNull()).select(*[F.col("cells").getItem(c).alias(c) for c in columns], "source_file", "row_number")
