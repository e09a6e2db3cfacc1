"""A folder of ``.xlsx`` workbooks read as one table.

Files are listed and loaded by Spark's ``binaryFile`` source, so each workbook is parsed
by one task and a folder of many workbooks is read in parallel. A workbook is a zip of
XML parts; the first sheet's cells are read with the standard library (shared strings,
inline strings, numbers, booleans), ``skip_rows`` banner rows are dropped, and the next
row gives the column names that are matched to the schema by name.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(_REL_NS) if sheet is not None else None
    if rel_id and "xl/_rels/workbook.xml.rels" in zf.namelist():
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rel_id:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet, row by row, gaps as None."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    rows = []
    for row in sheet.findall("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind, ref = c.get("t"), c.get("r")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                text = shared[int(v.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif kind == "b" and v is not None:
                text = "TRUE" if v.text == "1" else "FALSE"
            else:
                text = v.text if v is not None else None
            cells[_column_index(ref) if ref else len(cells)] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, path: str, schema: StructType, skip_rows: int = 1,
                   glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook under ``path``, cast to ``schema``.

    Cells are read as text and cast with ``try_cast``, so an unreadable cell becomes NULL
    instead of failing the file; ``source_file`` tells where each row came from.
    """
    names = schema.fieldNames()
    text_schema = StructType([StructField("source_file", StringType())] +
                             [StructField(n, StringType()) for n in names])

    def parse(batches):
        for pdf in batches:
            out = []
            for file_path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content))[skip_rows:]
                if not rows:
                    continue
                header = [(h or "").strip() for h in rows[0]]
                pos = {h: i for i, h in enumerate(header)}
                for r in rows[1:]:
                    out.append([file_path] + [r[pos[n]] if n in pos and pos[n] < len(r) else None for n in names])
            yield pd.DataFrame(out, columns=["source_file", *names])

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    raw = files.mapInPandas(parse, text_schema)
    return raw.select("source_file", *[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])
