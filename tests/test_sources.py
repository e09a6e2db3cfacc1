import datetime as dt
import json
import os
import zipfile

from pyspark.sql import types as T

from tessa.sources.paged import read_paged
from tessa.sources.readers import read_delimited, read_edges
from tessa.sources.workbooks import read_workbooks

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("address", T.StringType())])


def _page(folder, key, token, data, next_token):
    d = os.path.join(folder, "deals", key)
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, f"{token}.json"), "w", encoding="utf-8") as fh:
        json.dump({"data": data, "next_token": next_token}, fh)


def test_paged_chains_one_partition_per_key(spark, tmp_path):
    # made-up API pages for the test
    base = str(tmp_path)
    _page(base, "900100", "first", [{"id": 1, "name": "a", "address": {"city": "X"}}], "t2")
    _page(base, "900100", "t2", [{"id": 2, "name": "b"}, {"id": 3}], "")
    _page(base, "900101", "first", [{"id": 4, "name": "d"}], None)
    df = read_paged(spark, SCHEMA, base, "deals", keys=[900100, 900101])
    assert df.rdd.getNumPartitions() == 2
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, "a", '{"city": "X"}'), (2, "b", None), (3, None, None), (4, "d", None)]


def _xlsx(path, rows):
    shared, sheet_rows = [], []
    for r_i, row in enumerate(rows, start=1):
        cells = []
        for c_i, v in enumerate(row):
            ref = f"{chr(65 + c_i)}{r_i}"
            if v is None:
                continue
            if isinstance(v, str):
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        sheet_rows.append(f'<row r="{r_i}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns}><sheets><sheet name="S" sheetId="1"/></sheets></workbook>')
        zf.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')


def test_workbooks_skip_banner_and_match_names(spark, tmp_path):
    # made-up workbooks for the test
    _xlsx(tmp_path / "a.xlsx", [["Pipeline export"], ["Property Name", "Units", "Latitude"],
                                ["Site A", 120, 35.5], ["Site B", "n/a", None]])
    _xlsx(tmp_path / "b.xlsx", [["banner"], ["Latitude", "Property Name"], [40.25, "Site C"]])
    schema = T.StructType([T.StructField("Property Name", T.StringType()), T.StructField("Units", T.IntegerType()),
                           T.StructField("Latitude", T.DoubleType())])
    rows = sorted((r["Property Name"], r["Units"], r["Latitude"])
                  for r in read_workbooks(spark, str(tmp_path), schema).collect())
    assert rows == [("Site A", 120, 35.5), ("Site B", None, None), ("Site C", None, 40.25)]


def test_delimited_and_edges(spark, tmp_path):
    # made-up corpus and edge lines for the test
    (tmp_path / "c.txt").write_text("1 ::: A Film (1999) ::: drama  ::: text one\n 2::: B ::: comedy:::two\n")
    df = read_delimited(spark, str(tmp_path / "c.txt"), ["id", "title", "genre", "text"], sep=":::", trim=("genre",))
    assert [r.genre for r in df.orderBy("text").collect()] == ["drama", "comedy"]
    (tmp_path / "e.txt").write_text("# comment\n1 2\n\n3\t4\n")
    assert sorted(tuple(r) for r in read_edges(spark, str(tmp_path / "e.txt")).collect()) == [("1", "2"), ("3", "4")]


def test_short_first_line_loses_no_fields(spark, tmp_path):
    (tmp_path / "d.txt").write_text("1:::a:::b\n2:::c:::d:::e\n")
    rows = read_delimited(spark, str(tmp_path / "d.txt"), ["id", "x", "y", "z"]).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", "a", "b", None), ("2", "c", "d", "e")]


def test_page_envelopes():
    import pytest

    from tessa.sources.paged import envelope
    inner = {"data": [{"id": 1}], "next_token": None}
    assert envelope({"deals": inner}, "deals") == envelope(inner, "deals") == inner
    with pytest.raises(ValueError):
        envelope({"error": "made up"}, "deals")
